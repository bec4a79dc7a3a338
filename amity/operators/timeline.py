"""The friendship graph and profiles as they were on a day.

A listing starts on the date in the name of the first file that holds it, and is never
taken back.  Two users are friends from the day on which the later of their two
listings starts.  Files without a date in their name are left out.  When a file
arrived does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions import text_rules as R
from amity.operators import adjacency as A
from amity.operators import triangles as TR


def listing_days(lines: DataFrame) -> DataFrame:
    """``user_id, friend_id, day``: the first day of every listing."""
    listed = A.listed_ids(lines, "src_file").where(~F.col("friend_id").eqNullSafe(F.col("user_id")))
    dated = listed.select("user_id", "friend_id", R.file_date(F.col("src_file")).alias("day"))
    # Sent as they are: hardly any listing repeats within a task, and to find that out it would have to hold all of its own.
    dated = dated.repartition("user_id", "friend_id")
    return dated.groupBy("user_id", "friend_id").agg(F.min("day").alias("day")).where(F.col("day").isNotNull())


def friendship_days(listings: DataFrame) -> DataFrame:
    """``user_a, user_b, day``: the day on which two users became friends."""
    ends = [F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b")]
    sides = listings.groupBy(*ends).agg(F.count(F.lit(1)).alias("sides"), F.max("day").alias("day"))
    return sides.where(F.col("sides") == 2).drop("sides")


def closure_per_day(friendships: DataFrame) -> DataFrame:
    """Per day: new friendships, and how many of them joined users with common friends.

    Of a triangle's three friendships, one that is younger than both others closed
    it: the third user was a common friend before.  So every triangle is listed
    once and adds one common friend to one friendship at most.
    """
    both = friendships.withColumns({"a_lists_b": F.lit(True), "b_lists_a": F.lit(True)})
    values = friendships.select("user_a", "user_b", F.struct("day", "user_a", "user_b").alias("value"))
    triangles = TR.triangles_of_values(both, values)
    last = triangles.select(F.array_sort(F.array("v1", "v2", "v3")).alias("v"))
    closed = last.where(F.col("v")[2]["day"] > F.col("v")[1]["day"]).select(F.col("v")[2].alias("v")).select("v.*")
    common = closed.groupBy("user_a", "user_b", "day").agg(F.count(F.lit(1)).alias("common"))
    closing = common.groupBy("day").agg(F.count(F.lit(1)).alias("closing_pairs"), F.sum("common").alias("common_friends"))
    new = friendships.groupBy("day").agg(F.count(F.lit(1)).alias("new_pairs"))
    return new.join(closing, "day", "left").select(
        "day", "new_pairs", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("closing_pairs", "common_friends")]
    )


def answers_as_of_day(requests: DataFrame, listings: DataFrame, history: DataFrame) -> DataFrame:
    """Answer each lookup with the common friends, names and states of its own day.

    ``requests`` are normalized (``request_id, user_lo, user_hi, requested_at``) and
    ``history`` holds every profile's periods.  Only pairs of which one lists the
    other by that day are answered.  The user with fewer listings supplies the
    candidates, so a hot account's list is probed and not walked.
    """
    asked = requests.select("request_id", F.to_date("requested_at").alias("day"), "user_lo", "user_hi")
    degrees = listings.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))

    def by_day(user: str, friend: str, name: str) -> DataFrame:
        return listings.select(F.col("user_id").alias(user), F.col("friend_id").alias(friend), F.col("day").alias(name))

    def degree(user: str, name: str) -> DataFrame:
        return degrees.select(F.col("user_id").alias(user), F.col("degree").alias(name))

    sides = asked.join(by_day("user_lo", "user_hi", "lo_from"), ["user_lo", "user_hi"], "left")
    sides = sides.join(by_day("user_hi", "user_lo", "hi_from"), ["user_lo", "user_hi"], "left")
    lo_lists, hi_lists = (F.coalesce(F.col(name) <= F.col("day"), F.lit(False)) for name in ("lo_from", "hi_from"))
    listed = sides.where(lo_lists | hi_lists).select("request_id", "day", "user_lo", "user_hi", (lo_lists & hi_lists).alias("both"))

    friends = listed.where("both").join(degree("user_lo", "lo_degree"), "user_lo").join(degree("user_hi", "hi_degree"), "user_hi")
    lo_walks = F.col("lo_degree") <= F.col("hi_degree")
    friends = friends.select(
        "request_id",
        "day",
        F.when(lo_walks, F.col("user_lo")).otherwise(F.col("user_hi")).alias("walked"),
        F.when(lo_walks, F.col("user_hi")).otherwise(F.col("user_lo")).alias("probed"),
    )
    friends = friends.join(by_day("walked", "common", "walked_from"), "walked").where(F.col("walked_from") <= F.col("day"))
    friends = friends.join(by_day("probed", "common", "probed_from"), ["probed", "common"]).where(F.col("probed_from") <= F.col("day"))
    periods = history.select(F.col("user_id").alias("common"), "valid_from", "valid_to", "first_name", "state")
    valid = (F.col("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    labels = friends.join(periods, "common").where(valid).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("common").alias("friend_id"), "first_name", "state"))).alias("friends")
    )
    none = F.array().cast("array<struct<friend_id:bigint,first_name:string,state:string>>")
    return listed.join(labels, "request_id", "left").select(
        "request_id", "day", F.col("user_lo").alias("user_a"), F.col("user_hi").alias("user_b"), F.coalesce("friends", none).alias("friends")
    )


def friend_moves(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Tell every user which listed friend moved to another city or state, and on which day."""
    by_time = Window.partitionBy("user_id").orderBy("valid_from")
    place = F.struct(R.state_key(F.col("city")), R.state_key(F.col("state")))
    periods = history.select(
        "user_id",
        F.col("valid_from").alias("moved"),
        F.lag("city").over(by_time).alias("from_city"),
        F.lag("state").over(by_time).alias("from_state"),
        F.col("city").alias("to_city"),
        F.col("state").alias("to_state"),
        place.alias("place"),
        F.lag(place).over(by_time).alias("place_before"),
    )
    moves = periods.where(F.col("place_before").isNotNull() & (F.col("place") != F.col("place_before")))
    moves = moves.withColumnRenamed("user_id", "friend_id").drop("place", "place_before")
    # Moves are few and kept at hand, so that listings, also those of a popular friend, need no order.
    told = listings.join(moves.hint("shuffle_hash"), "friend_id").where(F.col("day") <= F.col("moved"))
    return told.select("user_id", "friend_id", F.col("moved").alias("day"), "from_city", "from_state", "to_city", "to_state")
