"""Approximate statistics over the whole rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import approx
from reelrank.plans import common


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie, from a HyperLogLog++ sketch per task."""
    return approx.approx_distinct_raters(common.ratings(spark, data_dir))


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of movie support, to choose the rarity threshold."""
    return approx.approx_support_quantiles(common.ratings(spark, data_dir))


def approx_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating of each kept movie, a robust alternative to the mean."""
    return approx.approx_median_rating(common.kept_rows(spark, data_dir))


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most rated movies, from one pre-aggregated pass over the ratings."""
    return approx.approx_top_movies(common.ratings(spark, data_dir), common.TOP_K)
