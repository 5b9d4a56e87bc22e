"""reelrank: a movie-rating recommender built on Spark SQL and pyspark.ml.

The package turns raw rating, catalog and questionnaire tables into cleaned
tables, baseline and factor models, error reports and top-k recommendations.
Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
each job as a whole and the same code runs on a laptop or a cluster.

Layout:

- ``sources``: readers of the raw tables and text lines, and the preference sink.
- ``functions``: column expressions shared by several operators.
- ``operators``: the table operators (support, split, baseline, metrics, ranking,
  factor models, quality reports, approximate statistics).
- ``plans``: whole jobs; each takes ``(spark, data_dir)`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and running-count jobs.
"""

__version__ = "0.1.0"
