"""Tables that a job computes once and reads several times."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from reelrank.session import work_path


def numbered(documents: DataFrame, *kept: str) -> DataFrame:
    """The rows with plain names for all columns but `kept`, so that columns added beside them never clash.

    `toDF` with the old names undoes it.
    """
    return documents.toDF(*(c if c in kept else f"column_{i}" for i, c in enumerate(documents.columns)))


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared folder and read it back.

    Later steps read the finished table: they neither repeat the work before it nor depend on the
    executors that did it. Each call writes a folder of its own.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
