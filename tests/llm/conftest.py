import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Make a documents table of (doc_id, text) pairs; the other columns are null."""
    return lambda rows: spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS).repartition(3)
