"""Friend pairs and their common friends.

A friend pair is an unordered pair ``user_a < user_b`` where at least one
side lists the other.  Its mutual friends are the ids both sides list, and
only when each side lists the other; a one-sided pair has none, even if the
two lists overlap.

Shipping every user's whole list to each of its pairs costs the sum of
squared degrees, which one account listed by half the network makes
quadratic in the number of users.  Two plans avoid that.

All pairs: a pair and its common friend are three users of whom any two are a
pair.  Each such trio is found once.  Users are put in order, those with many
pairs last, and every user tells those after it in its list about the rest of the list.
A trio then adds a common friend to each of its pairs that has one.

Some pairs: each two-sided pair picks a *pivot*: the endpoint with the smaller
(degree, id).  The pivot's listings are the candidates, and each candidate ``w``
is kept when the other endpoint lists ``w`` too: by intersecting both lists, or, if
the other list is long, by a semi-join on the edge key ``(user_id, friend_id)``.
The work is the sum over pairs of the smaller degree, which is bounded by
``O(m^1.5)`` for ``m`` listings (Chiba and Nishizeki, 1985): a hot account is
almost never a pivot, since its partners nearly all have smaller degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators import adjacency as A
from amity.session import save_table

#: Lists with more ids than this are never gathered in one row.
LONG_LIST = 1000

#: Who lists whom in an ordered pair: the first user the second, the second the first, or each the other.
FIRST, SECOND, BOTH = 1, 2, 3

FRIEND_STRUCT = "struct<friend_id:bigint,first_name:string,state:string>"


def friend_pairs(edges: DataFrame, with_degrees: bool = False) -> DataFrame:
    """One row per pair ``user_a < user_b`` listed by at least one side.

    ``a_lists_b`` / ``b_lists_a`` say which sides list the other.  With
    ``with_degrees`` the out-degrees ``deg_a`` / ``deg_b`` of the listing
    sides are attached (null for a side that does not list the other).
    """
    src = A.with_lister_degree(edges) if with_degrees else edges
    lo = F.least("user_id", "friend_id")
    hi = F.greatest("user_id", "friend_id")
    from_a = F.col("user_id") == lo
    aggs = [
        F.max(from_a).alias("a_lists_b"),
        F.max(~from_a).alias("b_lists_a"),
    ]
    if with_degrees:
        aggs += [
            F.max(F.when(from_a, F.col("degree"))).alias("deg_a"),
            F.max(F.when(~from_a, F.col("degree"))).alias("deg_b"),
        ]
    return src.groupBy(lo.alias("user_a"), hi.alias("user_b")).agg(*aggs)


def listings(pairs: DataFrame) -> DataFrame:
    """The edges ``user_id, friend_id`` that a table of all pairs stands for."""
    sides = [
        F.struct(F.col(user).alias("user_id"), F.col(friend).alias("friend_id"), F.col(lists).alias("lists"))
        for user, friend, lists in (("user_a", "user_b", "a_lists_b"), ("user_b", "user_a", "b_lists_a"))
    ]
    return pairs.select(F.inline(F.array(*sides))).where("lists").drop("lists")


def with_degrees(pairs: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """``pairs`` with ``deg_a`` and ``deg_b``, the numbers of ids both users list (null if none).

    ``every`` is the table of all pairs, if ``pairs`` are some of them.
    """
    degrees = A.out_degrees(listings(pairs if every is None else every))
    return pairs.join(degrees.toDF("user_a", "deg_a"), "user_a", "left").join(degrees.toDF("user_b", "deg_b"), "user_b", "left")


def two_sided_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("a_lists_b") & F.col("b_lists_a"))


def common_friends(pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, friend_id``: one row per common friend of each of ``pairs``, which are all pairs of a graph."""
    trios = _trios(pairs)

    def common(one: str, other: str, friend: str, when: Column) -> Column:
        ends = [F.least(one, other).alias("user_a"), F.greatest(one, other).alias("user_b")]
        return F.struct(*ends, F.when(when, F.col(friend)).alias("friend_id"))

    # Both users list each other and the friend.
    found = F.array(
        common("x", "y", "z", (F.col("xy") == BOTH) & _first_lists("xz") & _first_lists("yz")),
        common("x", "z", "y", (F.col("xz") == BOTH) & _first_lists("xy") & _second_lists("yz")),
        common("y", "z", "x", (F.col("yz") == BOTH) & _second_lists("xy") & _second_lists("xz")),
    )
    return trios.select(F.inline(found)).where(F.col("friend_id").isNotNull())


def _first_lists(how: str) -> Column:
    return F.col(how).bitwiseAND(F.lit(FIRST)) != 0


def _second_lists(how: str) -> Column:
    return F.col(how).bitwiseAND(F.lit(SECOND)) != 0


def _later_users(pairs: DataFrame) -> DataFrame:
    """``user_id, later``: the users after each user in order that form a pair with it.

    Users come by id, but the busy ones come last.  Each is written as ``4 * id + how``, with who lists whom.
    Ids have at most 18 digits, so this fits.
    """
    sizes = pairs.groupBy("user_a").agg(F.count(F.lit(1)).alias("n"))
    # They are few, since each takes up so many pairs.
    busy = save_table(sizes.where(F.col("n") > LONG_LIST).select("user_a", F.lit(True).alias("busy")), "busy_users")
    marked = pairs
    for end in ("user_a", "user_b"):
        marked = marked.join(F.broadcast(busy.toDF(end, f"{end}_busy")), end, "left")
    swap = F.col("user_a_busy").isNotNull() & F.col("user_b_busy").isNull()
    a_lists, b_lists = F.col("a_lists_b").cast("bigint"), F.col("b_lists_a").cast("bigint")
    how = F.when(swap, b_lists * FIRST + a_lists * SECOND).otherwise(a_lists * FIRST + b_lists * SECOND)
    later = F.when(swap, F.col("user_a")).otherwise(F.col("user_b")) * 4 + how
    is_busy = F.col("user_a_busy").isNotNull() | F.col("user_b_busy").isNotNull()
    ordered = marked.select(
        F.when(swap, F.col("user_b")).otherwise(F.col("user_a")).alias("user_id"),
        F.when(is_busy, later).alias("busy"), F.when(~is_busy, later).alias("other"),
    )
    # Lists leave nulls out.  Rows take less room on their way than lists begun before it.
    return ordered.repartition("user_id").groupBy("user_id").agg(
        F.concat(F.array_sort(F.collect_list("other")), F.array_sort(F.collect_list("busy"))).alias("later")
    )


def _trios(pairs: DataFrame) -> DataFrame:
    """``x, y, z, xy, xz, yz``: three users of whom any two are a pair, in order, and who lists whom."""
    # Both sides of the join below read the same rows, so that they are sent once.
    lists = _later_users(pairs).where(F.col("user_id").isNotNull())
    told = lists.select(F.col("user_id").alias("x"), "later", F.posexplode("later").alias("at", "y"))
    told = told.where(F.col("at") + 1 < F.size("later")).select(
        "x", F.shiftright("y", 2).alias("y"), F.col("y").bitwiseAND(F.lit(BOTH)).cast("tinyint").alias("xy"),
        F.slice("later", F.col("at") + 2, F.size("later")).alias("x_later"),
    )
    def ids(later: str) -> Column:
        return F.transform(later, lambda code: F.shiftright(code, 2))

    def how(side: str) -> Column:
        code = F.get(f"{side}_later", F.array_position(f"{side}_ids", F.col("z")).cast("int") - 1)
        return code.bitwiseAND(F.lit(BOTH)).alias(f"{side}z")

    # Lists are the small side, and need no order.
    met = told.join(lists.toDF("y", "y_later").hint("shuffle_hash"), "y")
    met = met.select("*", ids("x_later").alias("x_ids"), ids("y_later").alias("y_ids"))
    met = met.select("*", F.explode(F.array_intersect("x_ids", "y_ids")).alias("z"))
    return met.select("x", "y", "z", "xy", how("x"), how("y"))


def _with_every_pair(pairs: DataFrame) -> DataFrame:
    """The common friends of all pairs, and one row without a friend for each pair."""
    return common_friends(pairs).unionByName(pairs.select("user_a", "user_b", F.lit(None).cast("bigint").alias("friend_id")))


def all_mutual_friend_counts(pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_count`` for all pairs of a graph, zeros included."""
    return _with_every_pair(pairs).groupBy("user_a", "user_b").agg(F.count("friend_id").alias("mutual_count"))


def all_mutual_friend_lists(pairs: DataFrame) -> DataFrame:
    """``user_a, user_b, mutual_friends`` (ascending) for all pairs of a graph."""
    return _with_every_pair(pairs).groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("friend_id")).alias("mutual_friends"))


def mutual_friend_rows(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, friend_id``: one row per mutual friend of a pair.

    ``pairs`` (from :func:`friend_pairs` with degrees) may be restricted
    beforehand, e.g. to requested pairs.
    """
    lists = mutual_friend_lists(edges, pairs)
    return lists.select("user_a", "user_b", F.explode("mutual_friends").alias("friend_id"))


def mutual_friend_counts(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, mutual_count`` for every friend pair, zeros included."""
    lists = mutual_friend_lists(edges, pairs)
    return lists.select("user_a", "user_b", F.size("mutual_friends").cast("bigint").alias("mutual_count"))


def mutual_friend_lists(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``user_a, user_b, mutual_friends`` (ascending) for every friend pair."""
    if pairs is None:
        pairs = friend_pairs(edges, with_degrees=True)
    a_is_pivot = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("user_a") < F.col("user_b"))
    )
    pivoted = two_sided_pairs(pairs).select(
        F.when(a_is_pivot, F.col("user_a")).otherwise(F.col("user_b")).alias("pivot"),
        F.when(a_is_pivot, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
        (F.greatest("deg_a", "deg_b") > LONG_LIST).alias("long"),
    )
    one_sided = pairs.where(~(F.col("a_lists_b") & F.col("b_lists_a"))).select(
        "user_a", "user_b", F.array().cast("array<bigint>").alias("mutual_friends")
    )
    # Few users have long lists, since each takes up so many listings.  Adaptive execution sends them to all tasks.
    long = A.out_degrees(edges).where(F.col("degree") > LONG_LIST).select("user_id")
    lists = edges.join(long, "user_id", "left_anti").groupBy("user_id").agg(
        F.array_sort(F.collect_list("friend_id")).alias("ids")
    )
    both = _common_of_short_lists(pivoted.where(~F.col("long")), lists).unionByName(
        _common_with_long_lists(pivoted.where("long"), lists, edges.join(long, "user_id", "left_semi"))
    )
    return one_sided.unionByName(both.select(
        F.least("pivot", "other").alias("user_a"), F.greatest("pivot", "other").alias("user_b"), "mutual_friends"
    ))


def _common_of_short_lists(pivoted: DataFrame, lists: DataFrame) -> DataFrame:
    """Whole lists meet: an id takes far less room in one than in a row of its own."""
    walked = pivoted.select("pivot", "other").join(lists.select(F.col("user_id").alias("pivot"), "ids"), "pivot")
    met = walked.join(lists.select(F.col("user_id").alias("other"), F.col("ids").alias("other_ids")), "other")
    return met.select("pivot", "other", F.array_intersect("ids", "other_ids").alias("mutual_friends"))


def _common_with_long_lists(pivoted: DataFrame, lists: DataFrame, listings: DataFrame) -> DataFrame:
    """The pivot's friends are looked up one by one among ``listings``, those of all users with long lists."""
    pivoted = pivoted.select("pivot", "other")
    candidates = pivoted.join(lists.select(F.col("user_id").alias("pivot"), "ids"), "pivot")
    candidates = candidates.select("pivot", "other", F.explode("ids").alias("friend_id")).unionByName(
        pivoted.join(listings.select(F.col("user_id").alias("pivot"), "friend_id"), "pivot")
    )
    probe = listings.select(F.col("user_id").alias("other"), "friend_id")
    common = candidates.join(probe, ["other", "friend_id"], "left_semi").groupBy("pivot", "other").agg(
        F.array_sort(F.collect_list("friend_id")).alias("ids")
    )
    return pivoted.join(common, ["pivot", "other"], "left").select(
        "pivot", "other", F.coalesce("ids", F.array().cast("array<bigint>")).alias("mutual_friends")
    )


def mutual_friend_labels(
    edges: DataFrame, profiles: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """``user_a, user_b, friends``: mutual friends that have a profile, with
    first name and state, ascending by friend id; empty when none has one.

    The profile join is an ordinary equi-join on the friend id, so Spark
    picks broadcast or sort-merge by the profile table's size.
    """
    if pairs is None:
        pairs = friend_pairs(edges, with_degrees=True)
    return label_friends(mutual_friend_rows(edges, pairs), profiles, pairs)


def label_friends(common: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """The same from the common friends of ``pairs``, one a row."""
    labels = profiles.select(F.col("user_id").alias("friend_id"), "first_name", "state")
    labelled = (
        common.join(labels, "friend_id")
        .repartition("user_a", "user_b")
        .groupBy("user_a", "user_b")
        .agg(F.array_sort(F.collect_list(F.struct("friend_id", "first_name", "state"))).alias("fs"))
    )
    return pairs.select("user_a", "user_b").join(labelled, ["user_a", "user_b"], "left").select(
        "user_a",
        "user_b",
        F.coalesce("fs", F.array().cast(f"array<{FRIEND_STRUCT}>")).alias("friends"),
    )


def restrict_pairs(pairs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the pairs named in ``wanted(user_a, user_b)`` (already ordered)."""
    return pairs.join(wanted.select("user_a", "user_b").distinct(), ["user_a", "user_b"], "left_semi")
