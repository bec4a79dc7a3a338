"""Every report from a folder of text files, and saved stages after a change of their input.

Names, addresses and ids are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

import fixtures as FX
from amity.plans import jobs as J
from amity.sources import tables as T


def _folder(path: str, files: dict[str, str]) -> str:
    os.makedirs(path)
    for name, text in files.items():
        with open(f"{path}/{name}.txt", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return path


def _report(spark, path: str) -> list[str]:
    return [r.value for r in spark.read.text(path).collect()]


@pytest.fixture()
def folders(scratch_dir):
    """The hand-built graph and profiles as text, the later profile file holding the newer line."""
    lines = FX.ADJACENCY
    friends = _folder(f"{scratch_dir}/friends", {"a": "\n".join(lines[:4]) + "\n", "b": "\r\n".join(lines[4:])})
    old = "0,Old,Ash,9 Elm St,Utica,Maine,73301,US,ann0,1/15/1900\n"
    return friends, _folder(f"{scratch_dir}/profiles", {"a": old, "b": "\n".join(FX.PROFILES)})


def test_top_pairs_from_text(spark, folders, scratch_dir):
    J.run_top_mutual_pairs(spark, folders[0], f"{scratch_dir}/work", f"{scratch_dir}/out", k=3, text_input=True)
    assert _report(spark, f"{scratch_dir}/out") == ["0,1\t3", "0,2\t2", "0,10\t2"]


def test_one_pair_from_text(spark, folders, scratch_dir):
    J.run_profiles_for_pair(spark, *folders, 1, 0, f"{scratch_dir}/out", text_input=True)
    assert _report(spark, f"{scratch_dir}/out") == ["0,1\t[Cy:Oregon,Di:Nevada]"]


def test_youngest_friend_from_text(spark, folders, scratch_dir):
    J.run_youngest_friend_report(spark, *folders, f"{scratch_dir}/work", f"{scratch_dir}/out", FX.AS_OF, k=3, text_input=True)
    assert _report(spark, f"{scratch_dir}/out") == ["4\t5 Bay St,Provo,Utah,69", "6\tnull,49", "7\t7 Pine St,Macon,Georgia,69"]


def test_all_reports_in_one_run(spark, folders, scratch_dir):
    asked = [(1, None, None, 1, 0), (2, None, None, 0, 2), (3, None, None, 4, 3), (4, None, None, 0, 9), (5, None, None, 1, None)]
    requests = spark.createDataFrame(asked, T.PAIR_REQUEST_SCHEMA)
    J.run_all_reports(spark, *folders, requests, f"{scratch_dir}/out", FX.AS_OF)
    assert _report(spark, f"{scratch_dir}/out/mutual_lists") == ["0,1\t2,3,10,", "0,2\t1,10,", "3,4\t"]
    assert _report(spark, f"{scratch_dir}/out/friend_labels") == ["0,1\t[Cy:Oregon,Di:Nevada]", "0,2\t[Bo:Idaho]", "3,4\t[]"]
    assert len(_report(spark, f"{scratch_dir}/out/pair_counts")) == 10
    assert len(_report(spark, f"{scratch_dir}/out/youngest_friend")) == 9
    with pytest.raises(FileExistsError):
        J.run_all_reports(spark, *folders, requests, f"{scratch_dir}/out", FX.AS_OF)
    J.run_requested_pairs_report(spark, folders[0], requests, f"{scratch_dir}/lists", text_input=True)
    assert _report(spark, f"{scratch_dir}/lists") == ["0,1\t2,3,10,", "0,2\t1,10,", "3,4\t"]


def test_saved_stages_belong_to_their_input(spark, folders, scratch_dir, monkeypatch):
    """One work folder serves any input; an unchanged one skips the first stage."""
    other = _folder(f"{scratch_dir}/other", {"a": "1\t2,3\n2\t1,3\n3\t1,2\n"})
    work = f"{scratch_dir}/work"
    J.run_top_mutual_pairs(spark, folders[0], work, f"{scratch_dir}/out1", k=1, text_input=True)
    J.run_top_mutual_pairs(spark, other, work, f"{scratch_dir}/out2", k=1, text_input=True)
    assert _report(spark, f"{scratch_dir}/out2") == ["1,2\t1"]
    for n, as_of in enumerate(("2020-01-01", "2030-01-01")):
        J.run_youngest_friend_report(spark, *folders, work, f"{scratch_dir}/age{n}", as_of, k=1, text_input=True)
    assert [_report(spark, f"{scratch_dir}/age{n}")[0][-2:] for n in range(2)] == ["69", "79"]

    def fail(*_):
        raise AssertionError("the first stage ran again")

    monkeypatch.setattr(J, "write_pair_counts", fail)
    J.run_top_mutual_pairs(spark, folders[0], work, f"{scratch_dir}/out3", k=1, text_input=True)
    assert _report(spark, f"{scratch_dir}/out3") == ["0,1\t3"]


def test_byte_order_marks_stay_on_their_line(spark, scratch_dir):
    folder = _folder(f"{scratch_dir}/in", {"a": "﻿1\t2\n3\t4", "b": "﻿5\t6\n", "c": "7\t8"})
    lines = {(r.src_file[-5:], r.line_no): r.line for r in T.read_lines(spark, folder, text_input=True).collect()}
    assert lines == {("a.txt", 1): "﻿1\t2", ("a.txt", 2): "3\t4", ("b.txt", 1): "﻿5\t6", ("c.txt", 1): "7\t8"}
