"""Every query of the library as a function of ``(spark, base_dir)``.

``base_dir`` is a folder holding the raw tables ``friend_lines``,
``profile_lines`` and ``pair_requests`` as Parquet.  Each function parses what
it needs once (see :mod:`amity.plans.inputs`) and returns a DataFrame whose
columns are the query's result.  Functions that stand for a staged job run
its stages under the shared work folder and return the final stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from amity.operators import adjacency as A
from amity.operators import degrees as D
from amity.operators import pairs as P
from amity.operators import profiles as PR
from amity.operators import ranking
from amity.operators import timeline as TL
from amity.plans import inputs as I
from amity.plans import jobs as J
from amity.session import save_table
from amity.sources import tables as T

AS_OF = PR.DEFAULT_AS_OF
TOP_K = 10


# ---------------------------------------------------------------- cleaning


def clean_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned graph table: one merged, sorted friend list per user."""
    return A.clean_adjacency(T.friend_lines(spark, base_dir))


def friend_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friend lines rejected, or losing tokens, with the reason."""
    return A.friend_line_rejects(T.friend_lines(spark, base_dir))


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid profile of every user id."""
    return PR.current_profiles(T.profile_lines(spark, base_dir))


def profile_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile lines rejected, with the reason and field count."""
    return PR.profile_line_rejects(T.profile_lines(spark, base_dir))


def profile_version_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user id: distinct valid versions, lines, and where the winner is."""
    return PR.profile_version_counts(T.profile_lines(spark, base_dir))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which profile each user had from which day to which."""
    return PR.profile_history(T.profile_lines(spark, base_dir))


def adjacency_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned graph as adjacency text lines."""
    return A.adjacency_text(clean_adjacency(spark, base_dir))


# ------------------------------------------------------------------- graph


def friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The directed edge list with whether each listing is returned."""
    graph = I.load_graph(spark, base_dir)
    return D.reciprocated_edges(graph.edges, graph.pairs)


def friend_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unordered friend pairs with which sides list the other."""
    graph = I.load_graph(spark, base_dir)
    return graph.pairs.select("user_a", "user_b", "a_lists_b", "b_lists_a")


def friend_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out, in and two-sided degree of every id in the graph."""
    return D.friend_degrees(I.load_graph(spark, base_dir).pairs)


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users list exactly d friends."""
    return D.degree_histogram(I.load_graph(spark, base_dir).edges_with_degree)


def top_users_by_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten users listing the most friends."""
    return D.top_users_by_degree(friend_degrees(spark, base_dir), TOP_K)


def one_sided_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that are not returned."""
    graph = I.load_graph(spark, base_dir)
    return D.one_sided_friendships(graph.pairs, graph.edges)


def reciprocity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of users, listings and pair reciprocity."""
    graph = I.load_graph(spark, base_dir)
    return D.reciprocity_summary(graph.edges_with_degree, graph.pairs)


def dangling_friend_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed ids with no adjacency line of their own."""
    graph = I.load_graph(spark, base_dir)
    listed = graph.edges.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("listed_by")
    )
    users = graph.edges.select("user_id").distinct()
    dangling = listed.join(users, "user_id", "left_anti")
    profiles = _profile_ids(spark, base_dir).withColumn("_p", F.lit(True))
    return dangling.join(profiles, "user_id", "left").select(
        "user_id", "listed_by", F.coalesce("_p", F.lit(False)).alias("has_profile")
    )


def friends_missing_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed ids without a current profile, with how many users list each."""
    graph = I.load_graph(spark, base_dir)
    listed = graph.edges.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("listed_by")
    )
    return listed.join(_profile_ids(spark, base_dir), "user_id", "left_anti")


def _profile_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of all users with a current profile."""
    return PR.valid_profile_lines(I.spread(T.profile_lines(spark, base_dir))).select("user_id").distinct()


# ---------------------------------------------------------- mutual friends


def mutual_friends_all_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common friends of every friend pair (empty for one-sided pairs)."""
    return P.all_mutual_friend_lists(I.load_pairs(spark, base_dir))


def mutual_friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of common friends of every friend pair, zeros included."""
    return P.all_mutual_friend_counts(I.load_pairs(spark, base_dir))


def mutual_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many pairs have exactly c common friends."""
    counts = mutual_friend_counts(spark, base_dir)
    return counts.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("pairs"))


def top_mutual_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten pairs with the most common friends, as the two-stage job:
    stage one saves every pair count as text, stage two ranks the saved text."""
    return J.top_mutual_pairs_stages(spark, T.table_path(base_dir, T.FRIEND_LINES), TOP_K)


def best_friend_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the pair partner with the most common friends."""
    counts = mutual_friend_counts(spark, base_dir)
    # Both sides of a pair come from one row, so that the pairs are counted once.
    ends = [F.struct(F.col(user).alias("user_id"), F.col(other).alias("other")) for user, other in (("user_a", "user_b"), ("user_b", "user_a"))]
    sides = counts.select("mutual_count", F.inline(F.array(*ends)))
    best = sides.groupBy("user_id").agg(
        F.max(F.struct("mutual_count", (-F.col("other")).alias("neg"))).alias("b")
    )
    return best.select(
        "user_id",
        (-F.col("b.neg")).alias("best_friend_id"),
        F.col("b.mutual_count").alias("mutual_count"),
    )


def mutual_friend_labels_all_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and states of the common friends of every friend pair."""
    pairs = I.load_pairs(spark, base_dir)
    return P.label_friends(P.common_friends(pairs), I.load_profiles(spark, base_dir), pairs)


def mutual_friend_profiles_for_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and states of the common friends of the top-ranked pair, asked
    for with the larger id first."""
    pairs = I.load_pairs(spark, base_dir)
    top = _top_pair(pairs)
    if not top:
        return J.profiles_for_pair(spark, base_dir, None, None)
    listings = P.listings(pairs).where(F.col("user_id").isin(top["user_a"], top["user_b"]))
    graph = I.Graph(I.saved(A.with_lister_degree(listings)))
    return J.profiles_for_pair(spark, base_dir, top["user_b"], top["user_a"], graph=graph)


def _top_pair(pairs: DataFrame) -> Row | None:
    """The pair with the most common friends, if there is any pair."""
    counts = P.all_mutual_friend_counts(pairs)
    return ranking.top_k(counts, 1, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")]).first()


# ------------------------------------------------------------------ triangles


# ---------------------------------------------------------------- profiles


def profile_ages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age in whole 365-day years of every current profile."""
    return PR.profile_ages(current_profiles(spark, base_dir), AS_OF)


def profile_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``first_name:state`` of every current profile."""
    return PR.profile_labels(current_profiles(spark, base_dir))


def profile_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address, city and state of every current profile."""
    return PR.profile_addresses(current_profiles(spark, base_dir))


def unparseable_birth_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles whose birth date is unparsed, rolled over or in the future."""
    return PR.birth_date_problems(current_profiles(spark, base_dir), AS_OF)


def top_users_by_youngest_friend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten users whose youngest friend is oldest, with their address, as
    the two-stage job (stage one saves the ranking as text)."""
    return J.youngest_friend_stages(
        spark, T.table_path(base_dir, T.FRIEND_LINES), T.table_path(base_dir, T.PROFILE_LINES), AS_OF, TOP_K
    )


def state_friendship_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sided friend pairs counted by the pair of home states."""
    from amity.functions.text_rules import state_key

    graph = I.load_graph(spark, base_dir)
    states = I.load_profiles(spark, base_dir).select("user_id", state_key(F.col("state")).alias("s"))
    both = graph.pairs.where(F.col("a_lists_b") & F.col("b_lists_a")).select("user_a", "user_b")
    joined = both.join(states.select(F.col("user_id").alias("user_a"), F.col("s").alias("sa")), "user_a").join(
        states.select(F.col("user_id").alias("user_b"), F.col("s").alias("sb")), "user_b"
    )
    return joined.groupBy(
        F.least("sa", "sb").alias("state_a"), F.greatest("sa", "sb").alias("state_b")
    ).agg(F.count(F.lit(1)).alias("pairs"))


# ------------------------------------------------------------------ reports


def report_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top pairs as report lines in rank order."""
    return J.pair_count_report(top_mutual_pairs(spark, base_dir))


def report_youngest_friend_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The youngest-friend ranking as report lines in id text order."""
    return J.youngest_friend_report(top_users_by_youngest_friend(spark, base_dir))


# ------------------------------------------------------------ recommendation


# ------------------------------------------------------------------- history


def _listing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first day of every listing, saved."""
    return save_table(TL.listing_days(I.spread(T.friend_lines(spark, base_dir))), "listing_days")


def new_friends_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file date, the listings first seen that day and the users gaining them."""
    return TL.listing_days(I.spread(T.friend_lines(spark, base_dir))).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_listings"),
        F.count_distinct("user_id").alias("users_gaining"),
    )


def friendship_closure_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how many new friendships join users who already had common friends."""
    friendships = save_table(TL.friendship_days(_listing_days(spark, base_dir)), "friendship_days")
    return TL.closure_per_day(friendships)


def friend_moves_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user, which listed friends moved to another city or state, and when."""
    history = save_table(profile_history(spark, base_dir), "profile_history")
    return TL.friend_moves(history, _listing_days(spark, base_dir))


# -------------------------------------------------------- graph algorithms


# ------------------------------------------------------------ approximate


# --------------------------------------------------------------- learning

LINK_CUTOFF = "2026-03-01"


def announcement_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten accounts whose audiences together reach many users."""
    from amity.operators import audiences as AU

    return AU.announcement_seeds(I.load_graph(spark, base_dir).edges, TOP_K)
