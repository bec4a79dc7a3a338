"""Steps that must not give a single task, or a repeated step, more work as the input grows.

All lines and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
from amity.operators import timeline as TL
from amity.plans import queries as Q
from amity.sources import tables as T


def _lines(spark, lines: list[str]):
    day = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([("adj/2026-01-01-snapshot/a.txt", day, i, line) for i, line in enumerate(lines, 1)], T.LINE_TABLE_SCHEMA)


def test_listings_are_sent_before_they_are_grouped(spark):
    days = TL.listing_days(_lines(spark, ["1\t2,3", "1\t2"]))
    assert {(r.user_id, r.friend_id) for r in days.collect()} == {(1, 2), (1, 3)}
    steps = days._jdf.queryExecution().sparkPlan().toString() + days._jdf.queryExecution().executedPlan().toString()
    below = steps.split("Exchange hashpartitioning(user_id")[-1]
    assert "Aggregate" not in below


def test_best_friends_count_the_pairs_once(spark, scratch_dir):
    _lines(spark, ["1\t2,3", "2\t1,3", "3\t1,2,4"]).write.parquet(f"{scratch_dir}/friend_lines.parquet")
    best = Q.best_friend_per_user(spark, scratch_dir)
    assert {r.user_id: (r.best_friend_id, r.mutual_count) for r in best.collect()} == {1: (2, 1), 2: (1, 1), 3: (1, 1), 4: (3, 0)}
    assert best._jdf.queryExecution().optimizedPlan().toString().count("array_intersect(") == 1
