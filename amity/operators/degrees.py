"""Degree and reciprocity statistics of the friendship graph.

Everything here is an aggregate over the edge table with a map-side partial
step, so a hot account costs one partial row per map task rather than all of
its listings in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators import ranking


def reciprocated_edges(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Edges with ``reciprocated``: the listed id lists the lister back.

    Joins each edge to its pair on the ordered key, so no edge is joined to
    the hot account's whole list.
    """
    lo = F.least("user_id", "friend_id")
    hi = F.greatest("user_id", "friend_id")
    flags = pairs.select(
        "user_a", "user_b", (F.col("a_lists_b") & F.col("b_lists_a")).alias("reciprocated")
    )
    keyed = edges.select("user_id", "friend_id", lo.alias("user_a"), hi.alias("user_b"))
    return keyed.join(flags, ["user_a", "user_b"]).select("user_id", "friend_id", "reciprocated")


def two_sided_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of every two-sided pair: ``user_id, friend_id``."""
    both = pairs.where(F.col("a_lists_b") & F.col("b_lists_a"))
    return both.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")).unionByName(
        both.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))
    )


def friend_degrees(pairs: DataFrame) -> DataFrame:
    """Per id that lists or is listed: out, in and two-sided degree.

    Built from the pair table, where each pair contributes to both ends.
    """
    a_side = pairs.select(
        F.col("user_a").alias("user_id"),
        F.col("a_lists_b").alias("lists"),
        F.col("b_lists_a").alias("listed"),
    )
    b_side = pairs.select(
        F.col("user_b").alias("user_id"),
        F.col("b_lists_a").alias("lists"),
        F.col("a_lists_b").alias("listed"),
    )
    sides = a_side.unionByName(b_side)
    return sides.groupBy("user_id").agg(
        F.sum(F.col("lists").cast("bigint")).alias("out_degree"),
        F.sum(F.col("listed").cast("bigint")).alias("in_degree"),
        F.sum((F.col("lists") & F.col("listed")).cast("bigint")).alias("two_sided_degree"),
    )


def degree_histogram(edges_with_degree: DataFrame) -> DataFrame:
    """How many users list exactly d friends, for every occurring d >= 1."""
    per_user = edges_with_degree.select("user_id", "degree").distinct()
    return per_user.groupBy(F.col("degree").cast("bigint").alias("degree")).agg(
        F.count(F.lit(1)).alias("users")
    )


def top_users_by_degree(degrees: DataFrame, k: int = 10) -> DataFrame:
    """The k users listing the most friends, ties by smaller id."""
    listing = degrees.where(F.col("out_degree") > 0).select(
        "user_id", F.col("out_degree").alias("friends"), F.col("two_sided_degree").alias("two_sided")
    )
    ranked = ranking.top_k(listing, k, [F.desc("friends"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "friends", "two_sided")


def one_sided_friendships(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Every listing not listed back, with whether the listed id has a line."""
    one = pairs.where(F.col("a_lists_b") != F.col("b_lists_a"))
    oriented = one.select(
        F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b")).alias("lister"),
        F.when(F.col("a_lists_b"), F.col("user_b")).otherwise(F.col("user_a")).alias("listed"),
    )
    users = edges.select(F.col("user_id").alias("listed")).distinct().withColumn("has", F.lit(True))
    return oriented.join(users, "listed", "left").select(
        "lister", "listed", F.coalesce("has", F.lit(False)).alias("listed_has_line")
    )


def reciprocity_summary(edges_with_degree: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: users, listings, pairs, two- and one-sided pairs, reciprocity.

    The edge and pair statistics are two global aggregates stacked with a
    union and summed, so no join is needed to put them in one row.
    """
    zero = F.lit(0).cast("bigint")
    users = edges_with_degree.select(
        F.lit(0).cast("bigint").alias("users"),
        F.lit(1).cast("bigint").alias("listings"),
        zero.alias("pairs"),
        zero.alias("two_sided_pairs"),
    )
    first_listing = edges_with_degree.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(1).cast("bigint").alias("users"), zero.alias("listings"), zero.alias("pairs"),
        zero.alias("two_sided_pairs"),
    )
    both = F.col("a_lists_b") & F.col("b_lists_a")
    pair_rows = pairs.select(
        zero.alias("users"), zero.alias("listings"), F.lit(1).cast("bigint").alias("pairs"),
        both.cast("bigint").alias("two_sided_pairs"),
    )
    totals = users.unionByName(first_listing).unionByName(pair_rows).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ["users", "listings", "pairs", "two_sided_pairs"]]
    )
    return totals.select(
        "users",
        "listings",
        "pairs",
        "two_sided_pairs",
        (F.col("pairs") - F.col("two_sided_pairs")).alias("one_sided_pairs"),
        F.when(F.col("listings") == 0, F.lit(0.0))
        .otherwise(2.0 * F.col("two_sided_pairs") / F.col("listings"))
        .alias("reciprocity"),
    )
