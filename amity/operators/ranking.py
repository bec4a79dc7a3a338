"""Top-k selection.

A global top k is ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
travel to the final merge, so the cost is one pass over the data.  The rank
is numbered afterwards over at most k rows.

A top k per group uses ``row_number() <= k`` over a window partitioned by the
group; Spark inserts a partial group limit before the shuffle, so a hot group
sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` with a 1-based rank.

    ``order`` must be a total order (end it with the key) so ties are cut
    deterministically.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1 to k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )
