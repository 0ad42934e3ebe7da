"""A corpus prepared for training: documents go through the stages below, each written before the next one reads it.

``run(spark, data_dir)`` applies all stages to the table ``documents`` and returns the token ids of
what is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import bpe, contamination, language, personal_data, simhash
from stockroom.llm.common import materialize, prepare, read_table

# Documents whose likeliest language has a lower probability are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def beside_input(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``, which reads and may change ``doc_id``, ``text`` and ``lang`` and may add any others."""
    aside = {c: f"input_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "lang")}
    return work(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or of no clear language.

    Where no document to learn from names its language, none can be told apart and all documents with letters stay.
    """
    prepare(spark)
    model = language.learn_languages(docs.where(~language.in_fold("doc_id", 4, 2) & F.col("doc_id").isNotNull()))
    if not model.languages:
        return docs.where(language.has_letters("text"))
    return beside_input(docs, lambda d: language.with_language(d, model).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; rows without id come last.

    Rows are judged one by one, so a repeated id loses no text that is unique.
    """
    prepare(spark)
    # Numbers must not change when a task runs again, so they are written with their rows.
    rows = materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered_documents")
    groups = simhash.near_duplicate_groups(rows.select("row", "doc.text"), doc_id="row", shingle_words=4, max_bits=4)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first")
    members = materialize(groups.join(rows.select("row", "doc.doc_id"), "row").select("row", "doc_id", "component_id"), "group_members")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    # Written, so that Spark knows how few they are and can leave the documents in place.
    dropped = materialize(members.select("row").join(kept, "row", "left_anti"), "dropped_documents")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return contamination.without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars`` follows the new text."""
    prepare(spark)
    learnt = personal_data.learn_candidates(docs)
    masked = beside_input(docs, lambda d: personal_data.with_personal_data(d, learnt).withColumn("text", personal_data.masked()))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, checked to decode to its text."""
    prepare(spark)
    ranks = bpe.read_ranks()
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    same = F.coalesce(F.col("text"), F.lit("")).cast("binary") == F.col("decoded")
    return decoded.select("doc_id", "lang", "source", "token_ids", same.alias("exact"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data masking", mask_personal_data),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
