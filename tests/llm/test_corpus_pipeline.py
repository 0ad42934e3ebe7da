"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
from stockroom.llm.common import prepare


def test_one_row_of_each_group_stays_and_unique_texts_of_repeated_ids_too(spark):
    rng = random.Random(6)
    text = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(80))
    a, b, c, d = text(), text(), text(), text()
    rows = [(5, a, "x"), (3, a, "y"), (5, b, "z"), (None, a, "n"), (None, c, "n"), (None, c, "n"), (7, b, "u"), (7, d, "v")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row string, component_id int").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(3, a, "y", 0), (5, b, "z", 0), (None, c, "n", 0), (7, d, "v", 0)], key=repr)


def test_stages_leave_other_columns_alone(spark, tmp_path):
    prepare(spark)
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Made-up documents; the address is no real one. Column names are those that stages use themselves.
    rows = [(1, f"so {passage} it goes", "p", 1, "q", "r"), (2, "write to someone@example.test today", "p", 2, "q", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string, n_words int, benchmark_spans string, lang_pred string") \
        .selectExpr("*", "'en' AS lang", "0L AS n_chars")
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    (left,) = corpus_pipeline.mask_personal_data(spark, clean, str(tmp_path)).collect()
    assert "@" not in left.text and left.n_chars == len(left.text)
    assert tuple(left)[2:7] == ("p", 2, "q", "r", "en")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert kept.columns == docs.columns and {(r.n_words, r.lang_pred) for r in kept.collect()} <= {(1, "r"), (2, "r")}
