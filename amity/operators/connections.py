"""How two users are connected: a shortest chain of two-sided friends for each pair.

Most short chains run through a few hub accounts with very many friends, and searches that
expand a hub reach half the network.  So the distance of every user to each hub is found first,
in one breadth-first search for all hubs: a shortest chain through a hub is the way to it from
both users.  What could still be shorter avoids all hubs.  It is searched for from both ends at
once, without the hubs, and only up to the length already known.  Two users of whom a hub reaches
only one are not linked at all, so nothing is searched for them.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators import neighbourhood as NB
from amity.session import broadcast_if_small, save_table

HUBS = 8

PAIR = ["user_a", "user_b"]
_PATHS = "user_a bigint, user_b bigint, path array<bigint>"


def _hops_to_hubs(lists: DataFrame, hubs: list[int]) -> DataFrame:
    """``user_id, hops``: how far every user is from each of ``hubs``, in their order (null: not linked).

    Users whom no hub reaches are left out.  ``new`` and ``reached`` have a bit for each hub.
    """
    start = [(hub, 1 << i, 1 << i, [0 if i == j else None for j in range(len(hubs))]) for i, hub in enumerate(hubs)]
    known = lists.sparkSession.createDataFrame(start, "user_id bigint, new bigint, reached bigint, hops array<int>")
    known = save_table(known, "hops_to_hubs")
    for step in count(1):
        newest = known.where("new != 0").select("user_id", "new")
        if newest.isEmpty():
            return known.select("user_id", "hops")
        told = lists.join(broadcast_if_small(newest), "user_id").select(F.explode("ids").alias("user_id"), "new")
        told = told.groupBy("user_id").agg(F.bit_or("new").alias("told"))
        reached, told_by = F.coalesce("reached", F.lit(0)), F.coalesce("told", F.lit(0))
        both = known.drop("new").join(told, "user_id", "full").select(
            "user_id", "hops", told_by.bitwiseAND(F.bitwise_not(reached)).alias("new"), reached.bitwiseOR(told_by).alias("reached")
        )
        hops = [F.when(F.col("new").bitwiseAND(F.lit(1 << i)) != 0, step).otherwise(F.get("hops", F.lit(i))) for i in range(len(hubs))]
        known = save_table(both.withColumn("hops", F.array(*hops)), "hops_to_hubs")


def _through_hubs(pairs: DataFrame, lists: DataFrame, hops: DataFrame, hubs: list[int]) -> DataFrame:
    """``user_a, user_b, path``: the chain through a hub for ``pairs``, which name its place in ``hubs`` and both distances to it."""
    ends = [F.struct(F.lit(end).alias("end"), F.col(end).alias("at"), F.col(f"{end}_hops").alias("left")) for end in PAIR]
    ways = pairs.select(*PAIR, "hub", F.inline(F.array(*ends))).withColumn("way", F.array("at"))
    ways = save_table(ways, "hub_ways")
    while True:
        # Users are added until each way ends at its hub or beside it.
        wanted = save_table(ways.where("left > 1").select("hub", "at", "left").distinct(), "ways_to_go")
        if wanted.isEmpty():
            break
        near = lists.withColumnRenamed("user_id", "at").join(broadcast_if_small(wanted), "at")
        near = near.select("hub", "at", "left", F.explode("ids").alias("user_id")).join(hops, "user_id")
        near = near.where(F.get("hops", F.col("hub")) == F.col("left") - 1).groupBy("hub", "at").agg(F.min("user_id").alias("next"))
        moved = F.col("next").isNotNull()
        ways = save_table(ways.join(near, ["hub", "at"], "left").select(
            *PAIR, "hub", "end", F.coalesce("next", "at").alias("at"), (F.col("left") - moved.cast("int")).alias("left"),
            F.when(moved, F.array_append("way", F.col("next"))).otherwise(F.col("way")).alias("way"),
        ), "hub_ways")
    sides = [ways.where(F.col("end") == end).select(*PAIR, "hub", F.when(F.col("left") > 0, F.col("way")).alias(end + "_way")) for end in PAIR]
    none = F.array().cast("array<bigint>")
    hub = F.array(F.get(F.array(*[F.lit(h).cast("bigint") for h in hubs]), F.col("hub")))
    path = F.concat(F.coalesce("user_a_way", none), hub, F.reverse(F.coalesce("user_b_way", none)))
    return sides[0].join(sides[1], [*PAIR, "hub"]).select(*PAIR, path.alias("path"))


def _around_hubs(pairs: DataFrame, lists: DataFrame, hubs: list[int]) -> DataFrame:
    """``user_a, user_b, path``: a shortest chain without ``hubs`` that has fewer than ``limit`` hops (null: any number)."""
    spark = pairs.sparkSession
    found = spark.createDataFrame([], _PATHS)
    lists = lists.withColumnRenamed("user_id", "at")
    layers = {side: pairs.select(*PAIR, F.col(side).alias("at"), F.array(side).alias("way")) for side in PAIR}
    seen = {side: layer.select(*PAIR, "at") for side, layer in layers.items()}
    waiting, hops = pairs, 0
    while True:
        hops += 1
        waiting = save_table(waiting.where(F.col("limit").isNull() | (F.col("limit") > hops)), "open_pairs")
        side = PAIR[(hops - 1) % 2]
        layer = save_table(layers[side].join(waiting.select(*PAIR), PAIR, "left_semi"), "search_layers")
        further = lists.join(broadcast_if_small(layer), "at").select(*PAIR, "way", F.explode("ids").alias("at"))
        further = further.where(~F.col("at").isin(hubs)).groupBy(*PAIR, "at").agg(F.min("way").alias("way"))
        further = further.join(seen[side], [*PAIR, "at"], "left_anti")
        layers[side] = save_table(further.select(*PAIR, "at", F.array_append("way", F.col("at")).alias("way")), "search_layers")
        if layers[side].isEmpty():
            return found
        seen[side] = seen[side].unionByName(layers[side].select(*PAIR, "at"))
        ways = [layers[name].select(*PAIR, "at", F.col("way").alias(name + "_way")) for name in PAIR]
        met = ways[0].join(ways[1], [*PAIR, "at"])
        back = F.slice(F.reverse("user_b_way"), F.lit(2), F.size("user_b_way"))
        met = met.select(*PAIR, F.concat("user_a_way", back).alias("path")).groupBy(*PAIR).agg(F.min("path").alias("path"))
        met = save_table(met.join(waiting.select(*PAIR), PAIR, "left_semi"), "met_pairs")
        found = found.unionByName(met)
        waiting = waiting.join(met, PAIR, "left_anti")


def connection_paths(pairs: DataFrame, friends: DataFrame, hubs: int = HUBS) -> DataFrame:
    """``user_a, user_b, hops, path`` for each of ``pairs`` (``user_a, user_b``).

    ``friends`` holds both directions of every two-sided friendship.  ``hops`` and ``path`` are
    null for users whom no chain links.
    """
    pairs = save_table(pairs.select(*PAIR).distinct(), "pairs_to_connect")
    direct = friends.toDF(*PAIR).join(broadcast_if_small(pairs), PAIR, "left_semi").distinct()
    direct = save_table(direct.withColumn("path", F.array(*PAIR)), "direct_friends")

    links = friends.toDF("user_id", "id")
    lists = save_table(NB.in_lists(links, NB.busy_users(links)), "friend_lists")
    degrees = lists.groupBy("user_id").agg(F.sum(F.size("ids")).alias("n"))
    top = [row["user_id"] for row in degrees.orderBy(F.desc("n"), "user_id").limit(hubs).collect()]
    hops = _hops_to_hubs(lists, top)

    strangers = pairs.join(direct, PAIR, "left_anti")
    for end in PAIR:
        strangers = strangers.join(hops.toDF(end, f"{end}_hops"), end, "left")
    sums = F.zip_with("user_a_hops", "user_b_hops", lambda a, b: a + b)
    strangers = strangers.withColumn("sums", sums).withColumn("limit", F.array_min("sums"))
    # Nothing links two users if a hub reaches only one of them.
    linked = F.col("limit").isNotNull() | (F.col("user_a_hops").isNull() & F.col("user_b_hops").isNull())
    hub = (F.array_position("sums", F.col("limit")) - 1).cast("int")
    strangers = strangers.where(linked).withColumn("hub", hub).select(
        *PAIR, "limit", "hub", *[F.get(f"{end}_hops", F.col("hub")).alias(f"{end}_hops") for end in PAIR]
    )
    strangers = save_table(strangers, "strangers")

    # Every chain from or to a hub runs through one.
    apart = strangers.where(~F.col("user_a").isin(top) & ~F.col("user_b").isin(top)).select(*PAIR, "limit")
    around = _around_hubs(apart.where("limit IS NULL OR limit > 2"), lists, top)
    through = _through_hubs(strangers.where("limit IS NOT NULL").join(around, PAIR, "left_anti"), lists, hops, top)
    paths = pairs.join(direct.unionByName(around).unionByName(through), PAIR, "left")
    return paths.select(*PAIR, F.when(F.col("path").isNotNull(), F.size("path") - 1).alias("hops"), "path")
