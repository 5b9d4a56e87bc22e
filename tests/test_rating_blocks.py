"""Packed rating rows: the same factors however the rows are cut, and no files left from step to step."""

import os

import numpy as np
from pyspark.sql import functions as F

from reelrank.operators import aggregated_als, rating_blocks
from reelrank.session import shared_root


def _rows(spark):
    pairs = spark.range(3000).select((F.col("id") % 101 - 1).alias("user_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 37).alias("movie_id"))
    return pairs.withColumn("rating", 1.0 + F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5)))


def _factors(model):
    return {(side, r.id): r.features for side, table in enumerate((model.userFactors, model.itemFactors)) for r in table.collect()}


def test_shared_movies_get_the_same_factors(spark):
    whole, cut = (_factors(aggregated_als.fit(_rows(spark), 3, 2, 0.05, rows_per_block=rows, rows_per_share=share)) for rows, share in ((10**6, 10**6), (200, 40)))
    assert whole.keys() == cut.keys() and len(whole) == 101 + 37
    assert all(np.allclose(whole[k], cut[k], atol=1e-4) for k in whole)


def test_long_factors_travel_in_waves(spark):
    model = aggregated_als.fit(_rows(spark), 45, 1, 0.05)
    assert {len(f) for f in _factors(model).values()} == {45}


def test_every_large_block_is_a_task_at_high_ranks_too(spark, monkeypatch):
    monkeypatch.setattr(rating_blocks, "ROWS_PER_TASK", 100)
    layout = rating_blocks.lay_out(_rows(spark))
    users = rating_blocks.begin(layout, 0, lambda ids: aggregated_als.initial_factors(ids, 45, 1), 45)
    factors = []
    for sent in (rating_blocks.SENT_AT_ONCE, 200):
        monkeypatch.setattr(rating_blocks, "SENT_AT_ONCE", sent)
        movies, _ = rating_blocks.step(layout, users, aggregated_als.ridge(0.05))
        factors.append((movies.blocks.rdd.getNumPartitions(), {r.id: r.features for r in rating_blocks.factor_rows(layout, movies).collect()}))
    (tasks, at_once), (_, in_waves) = factors
    assert tasks == layout.n_blocks
    assert at_once.keys() == in_waves.keys() and all(np.allclose(at_once[k], in_waves[k], atol=1e-5) for k in at_once)


def test_ids_with_few_rows_get_the_same_factors(spark):
    layout = rating_blocks.lay_out(_rows(spark))
    users = rating_blocks.begin(layout, 0, lambda ids: aggregated_als.initial_factors(ids, 50, 1), 50)
    movies, _ = rating_blocks.step(layout, users, aggregated_als.ridge(0.05))
    whole, short = (
        {r.id: r.features for r in rating_blocks.factor_rows(layout, rating_blocks.step(layout, movies, aggregated_als.ridge(0.05), few=few)[0]).collect()}
        for few in (None, aggregated_als.ridge_of_few(0.05))
    )
    assert whole.keys() == short.keys() and len(short) == 101
    assert all(np.allclose(whole[k], short[k], atol=1e-5) for k in whole)


def _stored(spark):
    root = shared_root(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)


def test_disk_does_not_grow_with_the_iterations(spark):
    taken = []
    for n in (1, 6):
        before = _stored(spark)
        aggregated_als.fit(_rows(spark), 8, n)
        taken.append(_stored(spark) - before)
    assert taken[1] < 1.2 * taken[0]
