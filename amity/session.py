"""Session settings and the shared work folder.

Jobs that save an intermediate result (a stage of a two-stage job, a lineage
cut in an iterative algorithm) write it under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can read.  Nothing is written
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on.  Adaptive execution coalesces small shuffle
# partitions and splits skewed ones (hot accounts); timestamps are UTC.  The
# optimizer underestimates saved tables, so only adaptive execution, which
# knows what a stage has written, may decide to broadcast a side by its size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: jobs that save intermediate results
    need a folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate results"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def save_table(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh folder under the shared folder and read it back.

    What follows starts from the written files.  Unlike a checkpoint, the saved
    table's size is known to the optimizer.
    """
    spark = table.sparkSession
    folder = new_work_dir(spark, name)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


#: Tables of at most so many rows of a few numbers are sent whole to every task.
SMALL_ROWS = 500_000


def broadcast_if_small(saved: DataFrame) -> DataFrame:
    """Have a saved table sent to every task if it is small, so that a large table joined with it stays where it is.

    Adaptive execution finds out that a side is small only when the other one has been shuffled too.
    """
    return F.broadcast(saved) if saved.count() <= SMALL_ROWS else saved


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty if it is missing)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
