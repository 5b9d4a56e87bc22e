import math
import re

import pytest
from pyspark.sql import functions as F

from reelrank.llm.source_mix import mix_sources, rating_weights, word_count


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight; stop sources at their limit and share what they leave, until none is above."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in stopped]
        share = {s: (total - sum(stopped.values())) * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = {s: most * sizes[s] for s in rest if share[s] > most * sizes[s]}
        if not over:
            return {**stopped, **share}
        stopped |= over


def corpus(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 7}", "w " * (i % 23 + 1)) for i in range(3000)]
    rows += [(5000, None, "a b"), (5001, "empty", None), (5002, "empty", " \t\n"), (5003, "tiny", "one"), (5004, "long", "w " * 40000), (5003, "tiny", "one")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7).withColumn("weight", F.lit("own")).withColumn("part", F.lit(1))


def test_sources_get_their_targets(spark):
    docs = corpus(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 900)] + [(3, None), (None, 1), (4, 1)], "doc_id long, quality int")
    got = mix_sources(docs, rating_weights(labels)).collect()
    assert len(got) == docs.count()
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert math.isclose(r.target, want[r.source], rel_tol=1e-12, abs_tol=1e-9)
    for source, words in taken.items():
        assert abs(words - want[source]) <= 0.5
    # Every document is taken whole as often as all others of its source, at most once more, and one is cut.
    for source in sizes:
        parts = [r.taken % r.size for r in got if r.source == source and r.size]
        assert sum(p > 0 for p in parts) <= 1
    again = mix_sources(docs.repartition(3), rating_weights(labels)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "a").otherwise("b").alias("source"), F.lit("x y").alias("text"))
    weights = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("weight"))
    drawn = mix_sources(docs, weights).where("source = 'a' AND taken > 0").groupBy((F.col("doc_id") % 2).alias("odd")).count().collect()
    found = {r.odd: r["count"] for r in drawn}
    # Two thirds of source a are drawn. Solving 2000 (1 - t^4) + 2000 (1 - t) = 2667 gives t = 0.565.
    assert sum(found.values()) == pytest.approx(2667, abs=1)
    assert found[0] == pytest.approx(1797, abs=50)


def test_no_rows_and_only_empty_texts(spark):
    docs = corpus(spark)
    none = rating_weights(spark.createDataFrame([], "doc_id long, quality int"))
    assert mix_sources(docs.limit(0), none).count() == 0
    assert [tuple(r) for r in mix_sources(docs.where("doc_id = 5001"), none).collect()] == [(5001, "empty", 0, 0, 0.0, 0)]


def test_words_are_counted_as_by_a_pattern(spark):
    texts = ["", " ", "a", " a  b\n", "a b c", "\x0b\x0cx\x0b", "é ü", "\x1f", "a\tb\rc"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", word_count(F.col("text")).alias("n")).collect()
    assert {r.text: r.n for r in rows} == {t: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts}
