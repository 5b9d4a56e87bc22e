import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm.vector_search import best_in_block, exact_top_k


def brute(rows, asked, k):
    vectors = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    out = set()
    for q in asked:
        scored = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return out


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)]) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 420)]
    odd = [(1000, None), (1001, [1.0, None] * 4), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1004, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    asked = table.where(F.col("vec_id") % 20 == 0)
    got = exact_top_k(table, asked, 20, candidates_per_block=50, queries_per_block=7)
    assert {tuple(r) for r in got.collect()} == brute(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert got.count() == 21 * 20


def test_few_rows_give_all_others(spark):
    table = spark.createDataFrame([(0, [1.0]), (20, [-1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, exact_top_k(table, table).collect())) == [(0, 1, 20, -4096), (20, 1, 0, -4096)]
    assert exact_top_k(table.limit(0), table.limit(0)).count() == 0


def test_coarse_cells_lose_nothing():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 40, (500, 16)).astype(float)
    for cells in (1, 3, 200):
        ids, found, scores = best_in_block(np.arange(9), vectors[:9], np.arange(500), vectors, 10, cells)
        for q in range(9):
            order = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(500) if i != q)[:10]
            assert [(-s, i) for s, i in zip(scores[ids == q], found[ids == q])] == order


def test_large_components_count_whole(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 1, 4) * 2.0 ** (i % 22)]) for i in range(200)]
    rows += [(200, [2.0**26, 0.0, 0.0, 0.0]), (201, [0.0, 2.0**22, 0.0, 1.0]), (202, [0.0, 2.0**23, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = table.where("vec_id % 10 = 1")
    got = exact_top_k(table, asked, 5, candidates_per_block=60)
    assert {tuple(r) for r in got.collect()} == brute(rows, [i for i, _ in rows if i % 10 == 1], 5)


def test_scores_beyond_a_long_fail(spark):
    table = spark.createDataFrame([(0, [2.0**30]), (1, [2.0**30])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="does not fit a long"):
        exact_top_k(table, table).collect()


def test_a_vector_far_off_leaves_the_others_right(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [-(2.0**60), 2.0**60])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, exact_top_k(table, table.where("vec_id < 2"), 1).collect())) == [(0, 1, 1, 8192), (1, 1, 0, 8192)]
