"""Accounts whose audiences together reach many users.

An account's audience is everybody who lists it.  Accounts are chosen one after
another, each time the one that adds most users to those reached before, which comes
within 1 - 1/e of the best choice of as many accounts (Nemhauser, Wolsey and Fisher, 1978).
Listings by users who are reached are dropped, so each round reads less than the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.session import save_table


def announcement_seeds(edges: DataFrame, k: int = 10) -> DataFrame:
    """``rank, account_id, audience, added, reached`` of up to ``k`` accounts; ties go to the smaller id."""
    chosen, reached, left = [], 0, edges.select("user_id", "friend_id")
    for rank in range(1, k + 1):
        best = left.groupBy("friend_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "friend_id").first()
        if best is None:
            break
        audience = edges.where(F.col("friend_id") == best["friend_id"]).select("user_id")
        reached += best["n"]
        chosen.append((rank, best["friend_id"], audience.count(), best["n"], reached))
        left = save_table(left.join(audience, "user_id", "left_anti"), "users_to_reach")
    return edges.sparkSession.createDataFrame(chosen, "rank int, account_id bigint, audience bigint, added bigint, reached bigint")
