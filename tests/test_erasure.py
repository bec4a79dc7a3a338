"""Erasing accounts against a plain version. All lines are made up for the test."""

from __future__ import annotations

import re

import fixtures as FX
from amity.operators import erasure as E

ERASED = {7, 42, 9000000000}

FRIENDS = [
    "1\t2,3", "7\t1,2", "007\t1", " 7\t1", "1\t7,2,7", "2\t42", "2\t0042,x7y,8,,\r", "3\t1,,7,", "3\t17,70,427", "x7\t1", "# user 7\tfriends",
    "no tab", "no tab 42", "4\t5\t7", "4\t5\t6", "5\t9000000000", "6\t", "", "42", "8\t9\t", "8\t7\t", "1\t" + ",".join(map(str, range(1, 3000))),
]
PROFILES = ["1,Ann,7 Elm St", "7,Bo", "007,Cy", "x 42 y,Di", "", "77,Ed", "id,first"]


def _names(text: str) -> bool:
    return any(int(run) in ERASED for run in re.findall("[0-9]+", text))


def _rewritten(line: str) -> str | None:
    body = line.removesuffix("\r")
    fields = re.sub("\t+$", "", body).split("\t") if body.strip("\t") else []
    if len(fields) != 2 or not re.fullmatch("[0-9]{1,18}", fields[0].strip(" ")):
        return None if _names(line) else line
    owner, _, rest = line.partition("\t")
    end = "\r" if rest.endswith("\r") else ""
    kept = [piece for piece in rest.removesuffix("\r").split(",") if not _names(piece)]
    return None if _names(owner) else f"{owner}\t{','.join(kept)}{end}"


def test_every_mention_goes_and_all_else_stays(spark):
    accounts = spark.createDataFrame([(i,) for i in ERASED], "user_id long")
    lines = FX.line_table(spark, FRIENDS)
    left = E.without_mentions(lines.union(lines), accounts)
    want = {i + 1: _rewritten(line) for i, line in enumerate(FRIENDS)}
    got = [(r.line_no, r.line) for r in left.collect()]
    assert sorted(got) == [(i, line) for i, line in want.items() if line is not None]
    again = E.without_mentions(left, accounts)
    assert sorted((r.line_no, r.line) for r in again.collect()) == sorted(got)

    profiles = E.without_accounts(FX.line_table(spark, PROFILES), accounts)
    assert sorted(r.line for r in profiles.collect()) == sorted(p for p in PROFILES if not _names(p.split(",")[0]))
