"""Token rules at line ends, staged jobs that were stopped, and replayed stream batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from amity.functions.text_rules import id_value
from amity.operators import pairs as P
from amity.plans import inputs as I
from amity.plans import jobs as J
from amity.sources import tables as T


@pytest.mark.parametrize("end", ["\r", "\n", "\x85", "\u2028"])
def test_id_followed_by_a_line_end_is_no_id(spark, end):
    row = spark.createDataFrame([(f"12{end}",)], "token string").select(id_value(F.col("token")).alias("id")).first()
    assert row.id is None


def test_stopped_first_stage_is_run_again(spark, scratch_dir):
    """A half-written stage neither blocks the next run nor is used by it."""
    when = dt.datetime(2026, 1, 1)
    lines = ["1\t2,3", "2\t1,3", "3\t1,2"]
    rows = [("adj/2026-01-01-snapshot/a", when, i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, T.LINE_TABLE_SCHEMA).write.parquet(f"{scratch_dir}/lines")
    half = J.stage_folder(spark, f"{scratch_dir}/work", J.PAIR_COUNTS_STAGE, [f"{scratch_dir}/lines"]) + "/stopped"
    os.makedirs(half)
    with open(f"{half}/part-00000.txt", "w") as file:
        file.write("8,9\t99\n")
    for run in ("first", "second"):
        J.run_top_mutual_pairs(spark, f"{scratch_dir}/lines", f"{scratch_dir}/work", f"{scratch_dir}/{run}")
        report = [r.value for r in spark.read.text(f"{scratch_dir}/{run}").collect()]
        assert sorted(report) == ["1,2\t1", "1,3\t1", "2,3\t1"]
    with pytest.raises(AnalysisException):
        J.run_top_mutual_pairs(spark, f"{scratch_dir}/lines", f"{scratch_dir}/work", f"{scratch_dir}/first")


def test_large_text_files_are_read_in_splits(spark, scratch_dir):
    """Line numbers go on from split to split; only LF ends a line."""
    lines = [f"{i}\t{i + 1},{i + 2}" + "\r" * (i % 7 == 0) for i in range(5000)]
    for name, part in (("a", lines), ("b", lines[:3]), ("c", [])):
        with open(f"{scratch_dir}/{name}.txt", "w", newline="") as file:
            file.write("".join(f"{line}\n" for line in part))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        table = T.read_text_lines(spark, scratch_dir)
        assert T.read_text_lines(spark, scratch_dir, numbered=False).rdd.getNumPartitions() > 5
        rows = {(r.src_file[-5:], r.line_no): r.line for r in table.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("a.txt", i + 1): line for i, line in enumerate(lines)}
    assert rows == want | {("b.txt", i + 1): line for i, line in enumerate(lines[:3])}


def test_report_from_text_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    for name, text in (("x", "# user\tfriends\n1\t2,3\r\n2\t1,3\n"), ("y", "3\t1\n3\t2,z\n")):
        with open(f"{scratch_dir}/in/{name}.txt", "w", newline="") as file:
            file.write(text)
    J.run_mutual_friends_report(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", text_input=True)
    report = [r.value for r in spark.read.text(f"{scratch_dir}/out").collect()]
    assert sorted(report) == ["1,2\t3,", "1,3\t2,", "2,3\t1,"]
    with pytest.raises(AnalysisException):
        J.run_mutual_friends_report(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", text_input=True)


def test_one_pair_is_looked_up_without_the_rest_of_the_graph(spark, scratch_dir):
    """Names and lines are made up for the test."""
    when = dt.datetime(2026, 1, 1)
    friends = ["1\t2,3", "2\t1,3", "3\t1,2", "9\t1,2,3"]
    profile = "3,Di,Dale,4 Ash St,Reno,Nevada,89501,US,di3,12/31/1950"
    for name, lines in ((T.FRIEND_LINES, friends), (T.PROFILE_LINES, [profile])):
        rows = [("2026-01-01", when, i + 1, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, T.LINE_TABLE_SCHEMA).write.parquet(T.table_path(scratch_dir, name))
    (found,) = J.profiles_for_pair(spark, scratch_dir, 2, 1).collect()
    assert (found.user_a, found.user_b, [tuple(f) for f in found.friends]) == (1, 2, [(3, "Di", "Nevada")])


def test_tables_are_written_with_their_quarantine(spark, scratch_dir):
    when = dt.datetime(2026, 1, 1)
    rows = [("adj/2026-01-01-snapshot/a", when, 1, "1\t2"), ("adj/2026-01-01-snapshot/a", when, 2, "one\t2")]
    spark.createDataFrame(rows, T.LINE_TABLE_SCHEMA).write.parquet(f"{scratch_dir}/lines")
    J.run_clean_adjacency(spark, f"{scratch_dir}/lines", f"{scratch_dir}/table", f"{scratch_dir}/rejects")
    J.run_current_profiles(spark, f"{scratch_dir}/lines", f"{scratch_dir}/profiles", f"{scratch_dir}/bad_profiles")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/table").collect()] == [(1, [2])]
    assert [r.line for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()] == ["one\t2"]
    assert spark.read.parquet(f"{scratch_dir}/profiles").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/bad_profiles").count() == 2


def test_edges_are_not_broadcast_by_their_estimated_size(spark, data_root):
    """The optimizer underestimates saved tables, so only measured sizes may decide."""
    graph = I.load_graph(spark, os.path.join(data_root, "sf0.1"))
    plan = P.mutual_friend_counts(graph.edges, graph.pairs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
