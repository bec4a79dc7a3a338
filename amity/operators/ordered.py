"""Running values over a global order without a single-task window.

Rows are range-partitioned on the order, so partition i holds only keys
before those of partition i + 1.  A running value is then the combination of
a window inside each partition and a prefix over the per-partition totals,
a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.session import ensure_checkpoint_dir


def max_before(df: DataFrame, order: list[str], value: str, out: str, carried: Column | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly before each row
    in ``order`` (null for the first row), also over ``carried`` if given.

    ``order`` must be a total order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    # Saved so both uses below see the same range partitioning.
    ranged = df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(inside))
    totals = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    earlier = totals.select(
        "_pid", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev")
    )
    joined = local.join(F.broadcast(earlier), "_pid")
    candidates = [F.col("_local"), F.col("_prev")] + ([carried] if carried is not None else [])
    return joined.withColumn(out, F.greatest(*candidates)).drop("_pid", "_local", "_prev")
