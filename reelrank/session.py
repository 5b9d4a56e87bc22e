"""Where jobs keep what they write, and how they read the input tables."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and quarantines below it, so
    every executor sees them and a lost executor loses nothing. A local session
    without the setting gets a fresh folder of its own; a cluster session
    without it is refused, as a machine-local folder is not shared there.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or None
    if root is None:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="reelrank-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside the block, a query's shuffle files go when it ends, not when the driver next collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def drop_checkpoint(table: DataFrame) -> None:
    """Delete the files of a table that was checkpointed in this run, or of a union of such tables."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        made = leaves.apply(i).rdd().getCheckpointFile()
        if made.isDefined():
            path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(made.get())
            path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job's output below :func:`shared_root`."""
    return "/".join([shared_root(spark), "reelrank", job, *parts])


def source_key(data_dir: str) -> str:
    """Short stable key of an input folder, so outputs of two inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the input folder; columns are pruned by the plan."""
    return spark.read.parquet(table_path(data_dir, name))
