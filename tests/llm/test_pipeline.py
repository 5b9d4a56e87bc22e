"""The stages of the training-data pipeline on a small made-up corpus."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm.samples import labelled_sample

NAMES = ["base", "spans", "keep", "kept_id", "kept_key", "bad_id", "bad_key", "row", "rows", "expected_grade", "text_key"]
rng = random.Random(4)
WORDS = ["river", "stone", "light", "green", "paper", "winter", "north", "garden", "silver", "bridge", "summer", "letter"]


def prose(n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Sound texts, junk, a copy, a near copy, a contaminated text, a made-up address and odd rows."""
    sound, item = {i: prose(60) for i in range(150)}, prose(20)
    junk = {i: "!!! $$$ " * 30 for i in range(150, 200)}
    extra = {300: sound[0], 301: sound[2] + " more", 302: prose(30) + " " + item + " " + prose(30), 303: prose(40) + " mail a.b@example.com", 304: None, 305: ""}
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in (sound | junk | extra).items()]
    folder = tmp_path_factory.mktemp("corpus")
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_the_whole_pipeline(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {r.doc_id for r in pieces} == {*range(150), 303}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_of_any_name(spark, corpus, stage):
    documents = spark.read.parquet(f"{corpus}/documents.parquet").select("*", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in NAMES))
    kept = stage(spark, documents, corpus)
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert len(rows) >= 150
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)


def test_repeated_ids_do_not_multiply_in_a_sample(spark):
    rows = spark.range(3000).select((F.col("id") % 3 + 1).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit(1).alias("grade"))
    found = labelled_sample(rows, rows, "grade", 100).collect()
    learnt = [(i, t) for i, t in ((1, "text 0"), (2, "text 1"), (3, "text 1001")) if zlib.crc32(str(i).encode()) % 5]
    assert learnt and sorted((r.doc_id, r.text) for r in found) == learnt
