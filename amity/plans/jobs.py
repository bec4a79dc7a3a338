"""Staged, restartable jobs and the report writers.

Two results are built in two stages, each stage saving text a restart can
pick up:

* top pairs: stage one writes every pair count as ``a,b<TAB>count``; stage
  two ranks the saved counts.
* youngest friend: stage one writes the ranked users as ``id<TAB>AGE:n``;
  stage two attaches addresses to the saved ranking.

A stage is done when its folder holds Spark's ``_SUCCESS`` marker, so
rerunning a job after a stop skips the finished stage instead of recomputing
it.  The folder's name depends on the input files and the parameters: after a change
of either the stage is run again.  Report writers fail when the output folder exists.

Every job reads Parquet line tables, or folders of text files with ``text_input``.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from amity.operators import adjacency as A
from amity.operators import erasure as E
from amity.operators import friend_ages as FA
from amity.operators import pairs as P
from amity.operators import profiles as PR
from amity.operators import ranking
from amity.operators import requests as RQ
from amity.plans import inputs as I
from amity.session import child_dirs, new_work_dir, path_exists
from amity.sources import reports as REP
from amity.sources import tables as T

PAIR_COUNTS_STAGE = "pair_counts"
RANKED_STAGE = "ranked_users"

LABELS_SCHEMA = T_.StructType(
    [
        T_.StructField("user_a", T_.LongType()),
        T_.StructField("user_b", T_.LongType()),
        T_.StructField(
            "friends",
            T_.ArrayType(
                T_.StructType(
                    [
                        T_.StructField("friend_id", T_.LongType()),
                        T_.StructField("first_name", T_.StringType()),
                        T_.StructField("state", T_.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def finished_stage(spark: SparkSession, stage: str) -> str | None:
    """The folder of a stage's finished attempt, if there is one.

    Each attempt writes to a folder of its own inside ``stage``, so one that was
    stopped halfway neither blocks the next attempt nor is taken for a result.
    """
    attempts = (f"{stage}/{name}" for name in child_dirs(spark, stage))
    return next((path for path in attempts if stage_done(spark, path)), None)


def stage_folder(spark: SparkSession, work_dir: str, name: str, inputs: list[str], *parameters) -> str:
    """The folder of a stage for these input paths and parameters.

    Files count by name, size and time; their content is not read.
    """
    files = spark.read.format("binaryFile").load(inputs).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    state = files.agg(F.count(F.lit(1)), F.bit_xor("file")).first()
    return f"{work_dir}/{name}/{hashlib.sha256(repr((tuple(state), parameters)).encode()).hexdigest()[:16]}"


def new_attempt(stage: str) -> str:
    """A folder for one attempt at a stage."""
    return f"{stage}/{uuid.uuid4().hex}"


def stage_done(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


# ---------------------------------------------------------------- top pairs


def write_pair_counts(counts: DataFrame, path: str) -> None:
    """Stage one of the top-pairs job: every count as ``a,b<TAB>count``."""
    counts.select(REP.pair_count_line().alias("value")).write.mode("errorifexists").text(path)


def rank_saved_pair_counts(spark: SparkSession, path: str | list[str], k: int = 10) -> DataFrame:
    """Stage two: read saved ``a,b<TAB>count`` text and rank it.

    Lines whose key or count does not parse are skipped.  Ranking is the
    distributed top k (ties by smaller ids), so the saved counts are never
    gathered in one place.
    """
    kv = REP.read_keyed(spark, path)
    ids = F.split(F.col("key"), ",", -1)
    parsed = kv.select(
        F.when(F.size(ids) == 2, F.get(ids, 0).try_cast("bigint")).alias("user_a"),
        F.when(F.size(ids) == 2, F.get(ids, 1).try_cast("bigint")).alias("user_b"),
        F.col("value").try_cast("bigint").alias("mutual_count"),
    ).dropna()
    ranked = ranking.top_k(parsed, k, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")])
    return ranked.select("rank", "user_a", "user_b", "mutual_count")


def top_mutual_pairs_stages(
    spark: SparkSession, friend_lines_path: str, k: int = 10, work_dir: str | None = None, text_input: bool = False
) -> DataFrame:
    """Run (or resume) the two stages and return the ranked pairs."""
    work = work_dir or new_work_dir(spark, "top_mutual_pairs")
    stage = stage_folder(spark, work, PAIR_COUNTS_STAGE, [friend_lines_path])
    finished = finished_stage(spark, stage)
    if not finished:
        finished = new_attempt(stage)
        pairs = I.pairs_from_lines(T.read_lines(spark, friend_lines_path, text_input))
        write_pair_counts(P.all_mutual_friend_counts(pairs), finished)
    return rank_saved_pair_counts(spark, finished, k)


def pair_count_report(top: DataFrame) -> DataFrame:
    """``line_no, line`` of ranked pairs."""
    return top.select(F.col("rank").cast("bigint").alias("line_no"), REP.pair_count_line().alias("line"))


def run_top_mutual_pairs(
    spark: SparkSession, friend_lines_path: str, work_dir: str, output_dir: str, k: int = 10, text_input: bool = False
) -> DataFrame:
    """The whole job: stages under ``work_dir``, report in ``output_dir``."""
    top = top_mutual_pairs_stages(spark, friend_lines_path, k, work_dir, text_input)
    REP.write_lines(pair_count_report(top), output_dir)
    return top


# ----------------------------------------------------------- youngest friend


def write_ranked_users(ranked: DataFrame, path: str) -> None:
    """Stage one of the youngest-friend job: ``id<TAB>AGE:n`` in rank order."""
    line = F.concat(F.col("user_id").cast("string"), F.lit("\tAGE:"), F.col("min_friend_age").cast("string"))
    ranked.orderBy("rank").select(line.alias("value")).coalesce(1).write.mode("errorifexists").text(path)


def read_ranked_users(spark: SparkSession, path: str | list[str], k: int = 10) -> DataFrame:
    """Saved ``id<TAB>AGE:n`` lines as ``rank, user_id, min_friend_age``."""
    kv = REP.read_keyed(spark, path)
    parsed = kv.select(
        F.col("key").try_cast("bigint").alias("user_id"),
        F.regexp_extract("value", r"^AGE:(-?[0-9]+)$", 1).try_cast("bigint").alias("min_friend_age"),
    ).dropna()
    return ranking.top_k(parsed, k, [F.desc("min_friend_age"), F.asc("user_id")]).select(
        "rank", "user_id", "min_friend_age"
    )


def youngest_friend_ranking(edges: DataFrame, profiles: DataFrame, as_of: str, k: int) -> DataFrame:
    ages = PR.profile_ages(profiles, as_of)
    min_ages = FA.min_friend_age(FA.friend_ages(edges, ages))
    return FA.rank_by_youngest_friend(min_ages, k)


def youngest_friend_stages(
    spark: SparkSession,
    friend_lines_path: str,
    profile_lines_path: str,
    as_of: str,
    k: int = 10,
    work_dir: str | None = None,
    text_input: bool = False,
) -> DataFrame:
    """Run (or resume) the two stages and return the ranked users with addresses."""
    work = work_dir or new_work_dir(spark, "youngest_friend")
    stage = stage_folder(spark, work, RANKED_STAGE, [friend_lines_path, profile_lines_path], as_of, k)
    profiles = I.profiles_from_lines(T.read_lines(spark, profile_lines_path, text_input))
    finished = finished_stage(spark, stage)
    if not finished:
        finished = new_attempt(stage)
        graph = I.graph_from_lines(T.read_lines(spark, friend_lines_path, text_input))
        write_ranked_users(youngest_friend_ranking(graph.edges, profiles, as_of, k), finished)
    return finish_youngest_friend_report(spark, finished, profiles, k)


def finish_youngest_friend_report(
    spark: SparkSession, ranked_path: str | list[str], profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Stage two: attach addresses to a saved ranking."""
    return FA.attach_addresses(read_ranked_users(spark, ranked_path, k), profiles)


def youngest_friend_report(ranked: DataFrame) -> DataFrame:
    """``line_no, line`` of ranked users with addresses."""
    keyed = ranked.select(F.col("user_id").cast("string").alias("key"), REP.youngest_friend_line().alias("line"))
    return REP.number_small_by_key(keyed)


def run_youngest_friend_report(
    spark: SparkSession,
    friend_lines_path: str,
    profile_lines_path: str,
    work_dir: str,
    output_dir: str,
    as_of: str,
    k: int = 10,
    text_input: bool = False,
) -> DataFrame:
    """The whole job: stages under ``work_dir``, report in ``output_dir``."""
    result = youngest_friend_stages(spark, friend_lines_path, profile_lines_path, as_of, k, work_dir, text_input)
    REP.write_lines(youngest_friend_report(result), output_dir)
    return result


# -------------------------------------------------------------- one pair


def profiles_for_pair(
    spark: SparkSession, base_dir: str, x, y,
    graph: I.Graph | None = None, profiles: DataFrame | None = None,
) -> DataFrame:
    """Common friends of one pair with first name and state; the ids may come
    in either order.

    ``graph`` and ``profiles`` may be passed when the caller already parsed
    the tables in ``base_dir``.
    """
    profiles = profiles if profiles is not None else I.load_profiles(spark, base_dir)
    return labels_for_pair(graph or T.friend_lines(spark, base_dir), profiles, x, y)


def labels_for_pair(graph: I.Graph | DataFrame, profiles: DataFrame, x, y) -> DataFrame:
    """The one-pair answer from a graph, or from friend lines.

    Of lines only the two users' are split and kept, and no global pair table is built.
    """
    if x is None or y is None or x == y:
        return profiles.sparkSession.createDataFrame([], LABELS_SCHEMA)
    lo, hi = min(int(x), int(y)), max(int(x), int(y))
    if isinstance(graph, I.Graph):
        small = graph.edges_with_degree.where(F.col("user_id").isin(lo, hi))
    else:
        edges = A.friend_edges_from_lines(graph)
        small = I.saved(A.with_lister_degree(edges.where(F.col("user_id").isin(lo, hi))))
    pair = I.pairs_with_degrees(small).where((F.col("user_a") == lo) & (F.col("user_b") == hi))
    return P.mutual_friend_labels(small.select("user_id", "friend_id"), profiles, pair)


def run_profiles_for_pair(
    spark: SparkSession, friend_lines_path: str, profile_lines_path: str, x, y, output_dir: str, text_input: bool = False
) -> DataFrame:
    """The one-pair job: labels of the common friends written as a report."""
    profiles = I.profiles_from_lines(T.read_lines(spark, profile_lines_path, text_input))
    labels = labels_for_pair(T.read_lines(spark, friend_lines_path, text_input), profiles, x, y)
    lines = labels.select(F.lit(1).cast("bigint").alias("line_no"), REP.friend_labels_line().alias("line"))
    REP.write_lines(lines, output_dir)
    return labels


# ----------------------------------------------------------- all-pair lists


def mutual_friends_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Common friends of every friend pair, from a folder of adjacency text files."""
    return P.all_mutual_friend_lists(I.pairs_from_lines(T.read_text_lines(spark, folder, numbered=False)))


def run_mutual_friends_report(
    spark: SparkSession, friend_lines_path: str, output_dir: str, text_input: bool = False
) -> DataFrame:
    """From raw adjacency lines to the common-friend report in ``output_dir``.

    ``friend_lines_path`` is a Parquet line table, or a folder of adjacency
    text files when ``text_input`` is set.
    """
    lists = P.all_mutual_friend_lists(I.pairs_from_lines(T.read_lines(spark, friend_lines_path, text_input)))
    REP.write_lines(REP.number_by_key(REP.mutual_list_line(lists)), output_dir)
    return lists


def run_requested_pairs_report(
    spark: SparkSession, friend_lines_path: str, requests: DataFrame, output_dir: str, text_input: bool = False
) -> DataFrame:
    """Common friends of the requested pairs only, written in the layout of the all-pairs report."""
    normal = RQ.normalized_requests(requests)
    graph = I.requested_graph(T.read_lines(spark, friend_lines_path, text_input), normal)
    lists = P.mutual_friend_lists(graph.edges, P.restrict_pairs(graph.pairs, RQ.requested_pairs(normal)))
    REP.write_lines(REP.number_by_key(REP.mutual_list_line(lists)), output_dir)
    return lists


def run_all_reports(
    spark: SparkSession,
    friend_lines_path: str,
    profile_lines_path: str,
    requests: DataFrame,
    output_dir: str,
    as_of: str = PR.DEFAULT_AS_OF,
    k: int = 10,
    text_input: bool = True,
) -> DataFrame:
    """All four reports in one run, from text folders by default: ``report, line_no, line``.

    ``mutual_lists`` and ``friend_labels`` cover the requested pairs; ``pair_counts`` and
    ``youngest_friend`` are the two rankings.  Each is written to a folder of that name in
    ``output_dir``, which must not exist yet.  Graph and profiles are parsed once.
    """
    if path_exists(spark, output_dir):
        raise FileExistsError(output_dir)
    every = I.pairs_from_lines(T.read_lines(spark, friend_lines_path, text_input))
    edges = P.listings(every)
    profiles = I.profiles_from_lines(T.read_lines(spark, profile_lines_path, text_input))
    pairs = P.restrict_pairs(every, RQ.requested_pairs(RQ.normalized_requests(requests)))
    pairs = I.saved(P.with_degrees(pairs, every))
    common = I.saved(P.mutual_friend_lists(edges, pairs))
    labels = P.label_friends(common.select("user_a", "user_b", F.explode("mutual_friends").alias("friend_id")), profiles, pairs)
    labels = labels.select(F.concat_ws(",", "user_a", "user_b").alias("key"), REP.friend_labels_line().alias("line"))
    counts = P.all_mutual_friend_counts(every)
    top = ranking.top_k(counts, k, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")])
    youngest = FA.attach_addresses(youngest_friend_ranking(edges, profiles, as_of, k), profiles)
    reports = {
        "mutual_lists": REP.number_by_key(REP.mutual_list_line(common)),
        "friend_labels": REP.number_by_key(labels),
        "pair_counts": pair_count_report(top),
        "youngest_friend": youngest_friend_report(youngest),
    }
    written = []
    for name, lines in reports.items():
        lines = I.saved(lines.select("line_no", "line"))
        REP.write_lines(lines, f"{output_dir}/{name}")
        written.append(lines.select(F.lit(name).alias("report"), "line_no", "line"))
    return reduce(DataFrame.unionByName, written)


def run_adjacency_export(spark: SparkSession, friend_lines_path: str, output_dir: str) -> DataFrame:
    """Write the cleaned graph as adjacency text files."""
    text = A.adjacency_text(A.clean_adjacency(T.read_lines(spark, friend_lines_path)))
    text.select(F.col("line").alias("value")).write.mode("errorifexists").text(output_dir)
    return text


# ------------------------------------------------------------ stored tables


def run_clean_adjacency(spark: SparkSession, friend_lines_path: str, table_dir: str, quarantine_dir: str) -> None:
    """Write the cleaned graph table, and the lines it rejects to a quarantine beside it."""
    lines = T.read_lines(spark, friend_lines_path)
    A.clean_adjacency(lines).write.mode("errorifexists").parquet(table_dir)
    A.friend_line_rejects(lines).write.mode("errorifexists").parquet(quarantine_dir)


def run_current_profiles(spark: SparkSession, profile_lines_path: str, table_dir: str, quarantine_dir: str) -> None:
    """Write the current profile table, and the lines it rejects to a quarantine beside it."""
    lines = T.read_lines(spark, profile_lines_path)
    PR.current_profiles(lines).write.mode("errorifexists").parquet(table_dir)
    PR.profile_line_rejects(lines).write.mode("errorifexists").parquet(quarantine_dir)


def run_profile_history(spark: SparkSession, profile_lines_path: str, table_dir: str) -> None:
    """Write the history of every profile."""
    PR.profile_history(T.read_lines(spark, profile_lines_path)).write.mode("errorifexists").parquet(table_dir)


def run_account_erasure(spark: SparkSession, base_dir: str, accounts: DataFrame, output_dir: str) -> None:
    """Write the three raw tables of ``base_dir`` again without ``accounts`` (``user_id``).

    ``output_dir`` gets tables of the same names and columns; none may exist there yet.
    """
    accounts = I.saved(accounts.select("user_id").distinct())
    left = {
        T.FRIEND_LINES: E.without_mentions(T.friend_lines(spark, base_dir), accounts),
        T.PROFILE_LINES: E.without_accounts(T.profile_lines(spark, base_dir), accounts),
        T.PAIR_REQUESTS: E.without_requests(T.pair_requests(spark, base_dir), accounts),
    }
    for name, table in left.items():
        table.select(T.SCHEMAS[name].names).write.mode("errorifexists").parquet(T.table_path(output_dir, name))
