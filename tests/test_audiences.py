"""Announcement seeds against choosing them in plain Python."""

from __future__ import annotations

import os

import brute_force as B
from amity.operators import audiences as AU
from amity.plans import queries as Q


def test_each_seed_adds_most_users(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    lists, _ = B.graph(base)
    audience = {}
    for user, friends in lists.items():
        for friend in friends:
            audience.setdefault(friend, set()).add(user)
    reached, want = set(), []
    for rank in range(1, 11):
        best = min(audience, key=lambda a: (-len(audience[a] - reached), a))
        added = len(audience[best] - reached)
        reached |= audience[best]
        want.append((rank, best, len(audience[best]), added, len(reached)))
    assert [tuple(r) for r in Q.announcement_seeds(spark, base).orderBy("rank").collect()] == want


def test_choosing_ends_when_all_are_reached(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (2, 1)], "user_id long, friend_id long")
    assert [tuple(r) for r in AU.announcement_seeds(edges).collect()] == [(1, 2, 2, 2, 2), (2, 1, 1, 1, 3)]
    assert AU.announcement_seeds(edges.limit(0)).count() == 0
