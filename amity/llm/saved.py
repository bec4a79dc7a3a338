"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity import session

#: A table of up to so many numbers (80 MB) may be sent to every executor; a larger one is joined by a shuffle.
BROADCAST_NUMBERS = 10_000_000

#: Rows that a Python task gets at once.
BATCH_ROWS = 1000


def in_short_batches(table: DataFrame) -> DataFrame:
    """Have Python tasks get few rows at once: texts can be long, and a batch must fit into memory several times."""
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return table


def save(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    What follows starts from the written files: it is not computed again, and a
    lost executor takes nothing with it.
    """
    spark = table.sparkSession
    folder = session.new_work_dir(spark, name)
    table.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def mark_if_small(saved: DataFrame, array: str | None = None) -> DataFrame:
    """Mark a saved table for broadcast if it holds at most ``BROADCAST_NUMBERS`` numbers.

    Its columns are numbers, but for ``array``, the name of one that holds many.
    """
    numbers = F.lit(len(saved.columns)) + (F.greatest(F.size(array), F.lit(0)) if array else 0)
    return F.broadcast(saved) if (saved.agg(F.sum(numbers)).first()[0] or 0) <= BROADCAST_NUMBERS else saved
