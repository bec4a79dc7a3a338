"""Shortest chains of friends against breadth-first search."""

from __future__ import annotations

import os
import random

import pytest

import brute_force as B
from amity.operators import connections as CN


def _check(rows, nb, asked):
    assert {(r.user_a, r.user_b) for r in rows} == asked and len(rows) == len(asked)
    for r in rows:
        hops = B.hops(nb, r.user_a).get(r.user_b)
        assert r.hops == hops
        if hops is not None:
            assert (r.path[0], r.path[-1], len(set(r.path)), len(r.path)) == (r.user_a, r.user_b, hops + 1, hops + 1)
            assert all(b in nb[a] for a, b in zip(r.path, r.path[1:]))


@pytest.mark.parametrize("hubs", [1, 3])
def test_chains_in_a_sparse_graph(spark, hubs):
    """Long chains, a hub, and users that nothing links."""
    rng = random.Random(hubs)
    edges = {(i, i + 1) for i in range(30)} | {(0, i) for i in range(100, 120)} | {(i, i + 3) for i in range(200, 212)}
    edges |= {tuple(sorted(rng.sample(range(40, 80), 2))) for _ in range(45)}
    nb = {}
    for a, b in edges:
        nb.setdefault(a, set()).add(b)
        nb.setdefault(b, set()).add(a)
    friends = spark.createDataFrame([(a, b) for a in nb for b in nb[a]], "user_id long, friend_id long")
    asked = {tuple(sorted(rng.sample([*nb, 999], 2))) for _ in range(150)} | {(0, 30), (1, 2)}
    rows = CN.connection_paths(spark.createDataFrame(list(asked), "user_a long, user_b long"), friends, hubs).collect()
    _check(rows, nb, asked)


def test_only_pairs_that_may_be_linked_are_searched(spark, monkeypatch):
    """A search for a chain that cannot exist would walk through the whole network."""
    searched = []
    around = CN._around_hubs

    def recorded(pairs, *args):
        searched.extend((r.user_a, r.user_b) for r in pairs.collect())
        return around(pairs, *args)

    monkeypatch.setattr(CN, "_around_hubs", recorded)
    edges = [(0, i) for i in range(1, 6)] + [(10, 11), (11, 12)]
    friends = spark.createDataFrame(edges + [(b, a) for a, b in edges], "user_id long, friend_id long")
    asked = spark.createDataFrame([(1, 2), (1, 10), (3, 99), (10, 12)], "user_a long, user_b long")
    rows = CN.connection_paths(asked, friends, 1).collect()
    assert {(r.user_a, r.user_b): r.path for r in rows} == {(1, 2): [1, 0, 2], (1, 10): None, (3, 99): None, (10, 12): [10, 11, 12]}
    assert searched == [(10, 12)]
