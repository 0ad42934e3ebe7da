"""Ready-to-run jobs of the training-data operations: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, contamination, embeddings, fill_in_middle, language, mixing, personal_data, simhash, toxicity, url_rules
from .common import read_table


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint in hex and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector its number of near-duplicates, their group and whether it represents the group."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.95)


# Host, path and verdict of the rules that the page filter applies.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page its host, path, the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.with_benchmark_spans(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("benchmark_spans")["item_id"]))
    n_hit = contamination.covered_words("benchmark_spans")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number and digest of its tokens, and the digest of what they decode to."""
    ranks = bpe.read_ranks()
    docs = bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_ids(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its likeliest language; a quarter of the documents is never learnt from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = language.in_fold("doc_id", 4, 2)
    model = language.learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language.with_language(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the probability that it is toxic; a third of the documents is never learnt from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = language.in_fold("doc_id", 3, 1)
    model = toxicity.learn_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of spans of each kind, a digest of the exact patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.learn_candidates(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal_data", lambda s: s["base"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, personal_data.KINDS), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("personal_data")).alias("spans"))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its cuts, the digest of its rearranged text and that of the text read back from it."""
    docs = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    moved = F.col("form") != fill_in_middle.PLAIN
    return docs.withColumn("restored", fill_in_middle.restored()).select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n"), "form",
        F.when(moved, F.col("prefix_end")).alias("prefix_chars"),
        F.when(moved, F.col("middle_end") - F.col("prefix_end")).alias("middle_chars"),
        F.sha2("rearranged", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, its source's words and target, and how many words a training mix takes of it."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", mixing.taken_words().alias("taken"))
