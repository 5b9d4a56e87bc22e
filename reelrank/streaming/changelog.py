"""Exactly-once micro-batch output and merge-on-read keyed tables.

Each micro-batch writes its rows below ``batch_id=N`` of a table folder with
overwrite semantics, so a batch replayed after a failure replaces its own
earlier attempt and nothing is written twice. A table is read by merging what
its batches wrote: most keep, per key, the rows of the latest batch that wrote it.

So that reading does not slow down with every batch, the merged rows are
written as a snapshot from time to time. Readers take the newest finished
snapshot and the batches after it. A snapshot counts once Spark has marked its
folder as complete, so a stop halfway leaves readers with the one before.
Nothing is deleted: folders up to the newest snapshot's number may be removed
by whoever manages the storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"
#: Batches since the last snapshot that call for a new one.
BATCHES_PER_SNAPSHOT = 10

Merge = Callable[[DataFrame], DataFrame]


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={int(batch_id)}")


def _complete(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N, in order, of the folders ``path/name=N`` that were written to their end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [entry.getPath() for entry in files.listStatus(folder) if entry.getPath().getName().startswith(f"{name}=")]
    return sorted(int(f.getName().split("=")[1]) for f in found if files.exists(hadoop.Path(f, "_SUCCESS")))


def _snapshots(path: str) -> str:
    return f"{path}-snapshots"


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest snapshot and of all batches after it, with their ``batch_id``."""
    kept = _complete(spark, _snapshots(path), "upto")
    newer = [n for n in _complete(spark, path, BATCH_COL) if not kept or n > kept[-1]]
    rows = spark.createDataFrame([], f"{schema}, {BATCH_COL} BIGINT")
    if newer:
        batches = spark.read.option("basePath", path).parquet(*(f"{path}/{BATCH_COL}={n}" for n in newer))
        rows = batches.withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint"))
    if kept:
        snapshot = spark.read.parquet(f"{_snapshots(path)}/upto={kept[-1]}")
        rows = snapshot.withColumn(BATCH_COL, F.lit(kept[-1]).cast("bigint")).unionByName(rows)
    return rows


def latest_of(*keys: str) -> Merge:
    """Keep, per key, the rows of the latest batch that wrote that key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(*keys).agg(F.max(BATCH_COL).alias(BATCH_COL))
        return rows.join(latest, [*keys, BATCH_COL], "left_semi").drop(BATCH_COL)

    return merge


def read_merged(spark: SparkSession, path: str, merge: Merge, schema: str, batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> DataFrame:
    """The table as its batches leave it, after writing a snapshot if enough batches have come since the last one.

    Call this between runs of the stream that writes the table, not during one.
    """
    kept, batches = _complete(spark, _snapshots(path), "upto"), _complete(spark, path, BATCH_COL)
    if len([n for n in batches if not kept or n > kept[-1]]) >= batches_per_snapshot:
        merge(read_all(spark, path, schema)).write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={batches[-1]}")
    return merge(read_all(spark, path, schema))


def read_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the last batch before this one wrote: the state that a batch, or its replay, starts from."""
    earlier = [n for n in _complete(spark, path, BATCH_COL) if n < batch_id]
    return spark.read.parquet(f"{path}/{BATCH_COL}={earlier[-1]}") if earlier else spark.createDataFrame([], schema)


def run_available(writer_factory: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes everything available now, and wait for it."""
    query = writer_factory()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
