"""Operators that send whole friend lists: users with very many friends are handled row by row, with the same results."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from amity.operators import pairs as P


@pytest.fixture(scope="module")
def listed() -> dict[int, set[int]]:
    """Forty users who list some of each other; user 0 lists everybody and nearly all list it."""
    pick = random.Random(5)
    lists = {u: set(pick.sample(range(1, 40), 6)) - {u} for u in range(1, 40)}
    for u in range(1, 40):
        for v in [v for v in lists[u] if pick.random() < 0.8]:
            lists[v].add(u)
        if u % 7:
            lists[u].add(0)
    return lists | {0: set(range(1, 40))}


@pytest.fixture(scope="module")
def edges(spark, listed):
    return spark.createDataFrame([(u, v) for u in listed for v in listed[u]], "user_id long, friend_id long")


def _best(listed: dict[int, set[int]], most: int) -> set[tuple[int, int, int, int]]:
    """The three best recommendations of each user through friends with at most ``most`` friends."""
    friends = {u: {v for v in listed[u] if u in listed[v]} for u in listed}
    rows = set()
    for u in listed:
        strangers = [c for c in listed if c != u and c not in listed[u] and u not in listed[c]]
        scores = {c: sum(len(friends[w]) <= most for w in friends[u] & friends[c]) for c in strangers}
        ranked = sorted((-n, c) for c, n in scores.items() if n)[:3]
        rows |= {(u, rank, c, -n) for rank, (n, c) in enumerate(ranked, 1)}
    return rows


@pytest.mark.parametrize("long", [9, 1000])
def test_mutual_friends(spark, listed, edges, monkeypatch, long):
    monkeypatch.setattr(P, "LONG_LIST", long)
    got = {(row.user_a, row.user_b): row.mutual_friends for row in P.mutual_friend_lists(edges).collect()}
    pairs = [(a, b) for a, b in combinations(sorted(listed), 2) if a in listed[b] or b in listed[a]]
    both = {(a, b) for a, b in pairs if a in listed[b] and b in listed[a]}
    want = {(a, b): sorted(listed[a] & listed[b]) if (a, b) in both else [] for a, b in pairs}
    assert got == want

    # All pairs at once.
    every = P.friend_pairs(edges)
    assert {(row.user_a, row.user_b): row.mutual_friends for row in P.all_mutual_friend_lists(every).collect()} == want
    counts = {(row.user_a, row.user_b): row.mutual_count for row in P.all_mutual_friend_counts(every).collect()}
    assert counts == {pair: len(friends) for pair, friends in want.items()}


def test_friends_of_all_pairs_are_told_once(spark):
    """In a circle of five friends each tells those after it about the rest: ten ids, not three for each of ten pairs."""
    circle = spark.createDataFrame([(u, v) for u in range(5) for v in range(5) if u != v], "user_id long, friend_id long")
    trios = P._trios(P.friend_pairs(circle))
    assert {row[:3] for row in trios.collect()} == set(combinations(range(5), 3))
    assert trios.count() == 10
