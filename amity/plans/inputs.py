"""The cleaned inputs shared by every job.

A job parses the raw line tables once and saves the result under the shared
work folder (``DataFrame.checkpoint`` into ``spark.checkpoint.dir``).  Every
later stage reads that saved table, so the text is never parsed twice, and a lost
executor recomputes from the saved table rather than from the raw text.  The
optimizer underestimates saved tables; ``session.configure`` therefore leaves
broadcasts to adaptive execution, which measures them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import adjacency as A
from amity.operators import pairs as P
from amity.operators import profiles as PR
from amity.session import broadcast_if_small, ensure_checkpoint_dir, save_table
from amity.sources import tables as T


def saved(df: DataFrame) -> DataFrame:
    """Save ``df`` under the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class Graph:
    """The cleaned friendship graph, saved once per job.

    ``edges``: ``user_id, friend_id, degree`` with ``degree`` the out-degree
    of ``user_id``.  ``pairs`` (built on first use): one row per friend pair
    with which sides list the other and both out-degrees.
    """

    edges_with_degree: DataFrame
    _pairs: DataFrame | None = field(default=None, repr=False)

    @property
    def edges(self) -> DataFrame:
        return self.edges_with_degree.select("user_id", "friend_id")

    @property
    def pairs(self) -> DataFrame:
        if self._pairs is None:
            self._pairs = saved(pairs_with_degrees(self.edges_with_degree))
        return self._pairs

    def adjacency(self) -> DataFrame:
        return A.adjacency_from_edges(self.edges)


def pairs_with_degrees(edges_with_degree: DataFrame) -> DataFrame:
    lo = F.least("user_id", "friend_id")
    hi = F.greatest("user_id", "friend_id")
    from_a = F.col("user_id") == lo
    # Who lists has a degree.
    degrees = edges_with_degree.groupBy(lo.alias("user_a"), hi.alias("user_b")).agg(
        F.max(F.when(from_a, F.col("degree"))).alias("deg_a"),
        F.max(F.when(~from_a, F.col("degree"))).alias("deg_b"),
    )
    return degrees.select(
        "user_a", "user_b", F.col("deg_a").isNotNull().alias("a_lists_b"), F.col("deg_b").isNotNull().alias("b_lists_a"), "deg_a", "deg_b"
    )


def spread(lines: DataFrame) -> DataFrame:
    """Spread a line table read as fewer splits than there are cores.

    A large input already arrives as many splits and is left alone; a small
    one (a single Parquet row group is one split) would otherwise be parsed
    by one task while the others wait.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def graph_from_lines(lines: DataFrame) -> Graph:
    """Parse friend lines and save the cleaned edge table."""
    return Graph(saved(A.with_lister_degree(A.friend_edges_from_lines(spread(lines)))))


def pairs_from_lines(lines: DataFrame) -> DataFrame:
    """Parse friend lines and save all friend pairs: ``user_a, user_b, a_lists_b, b_lists_a``.

    Repeated listings meet in their pair, so they are not removed before.
    """
    # Null-safe for the same reason as in the edge table.
    listed = A.listed_ids(spread(lines)).where(~F.col("friend_id").eqNullSafe(F.col("user_id")))
    return save_table(P.friend_pairs(listed), "friend_pairs")


def load_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All friend pairs of the ``friend_lines`` table in ``base_dir``, saved."""
    return pairs_from_lines(T.friend_lines(spark, base_dir))


def requested_graph(lines: DataFrame, requests: DataFrame) -> Graph:
    """The listings of the accounts that normalized requests name, which is all that their answers need."""
    users = requests.select(F.explode(F.array("user_lo", "user_hi")).alias("user_id")).distinct()
    edges = A.friend_edges_from_lines(spread(lines)).join(users, "user_id", "left_semi")
    return Graph(saved(A.with_lister_degree(edges)))


def listings_of_requested(graph: Graph, requests: DataFrame) -> Graph:
    """The part of a saved graph that answers normalized requests: the listings of the accounts they name."""
    users = requests.select(F.explode(F.array("user_lo", "user_hi")).alias("user_id")).distinct()
    users = broadcast_if_small(save_table(users, "requested_users"))
    return Graph(saved(graph.edges_with_degree.join(users, "user_id", "left_semi")))


def profiles_from_lines(lines: DataFrame) -> DataFrame:
    """Parse profile lines and save the current profile table."""
    return saved(PR.current_profiles(spread(lines)))


def load_graph(spark: SparkSession, base_dir: str) -> Graph:
    """The cleaned graph of the ``friend_lines`` table in ``base_dir``."""
    return graph_from_lines(T.friend_lines(spark, base_dir))


def load_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile table of the ``profile_lines`` table in ``base_dir``, saved."""
    return profiles_from_lines(T.profile_lines(spark, base_dir))
