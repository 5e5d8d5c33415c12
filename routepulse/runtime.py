"""Session-level helpers: work folders and global row positions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a private temporary folder; on a cluster the
    setting is required, because a machine-local folder is not visible to
    every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="routepulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/routepulse/{name}-{uuid.uuid4().hex}"


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based row number of each row in the total order ``order``.

    A global ``row_number()`` window would pull every row into one task.
    Instead the frame is range-partitioned by a distributed sort, each row is
    tagged with its partition and its index inside it, and the tagged frame
    is checkpointed so that partition layout is fixed. Row positions are then
    the partition's offset (a prefix sum over one count per partition) plus
    the index. Only the per-partition counts are broadcast; their number is
    the partition count, not the data size. ``order`` must be total (no ties)
    for positions to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_rp_part", F.spark_partition_id())
        .withColumn("_rp_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_rp_part").agg(F.count(F.lit(1)).alias("_rp_n"), F.min("_rp_row").alias("_rp_first"))
    # One row per partition: this tiny window runs in one task by design.
    preceding = Window.orderBy("_rp_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_rp_offset", F.coalesce(F.sum("_rp_n").over(preceding), F.lit(0)))
    positioned = tagged.join(F.broadcast(offsets), "_rp_part")
    position = F.col("_rp_offset") + (F.col("_rp_row") - F.col("_rp_first")) + F.lit(1)
    return positioned.withColumn(name, position.cast("bigint")).drop(
        "_rp_part", "_rp_row", "_rp_n", "_rp_first", "_rp_offset"
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, hpath = _hadoop_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that a Spark write finished: it leaves a ``_SUCCESS`` file last."""
    fs, hpath = _hadoop_fs(spark, f"{pattern}/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(hpath) or [])


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
