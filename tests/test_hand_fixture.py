"""The library on the hand-built graph, where every answer is known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import fixtures as FX
from amity.operators import adjacency as A
from amity.operators import pairs as P
from amity.operators import profiles as PR
from amity.operators import ranking
from amity.plans import inputs as I


@pytest.fixture(scope="module")
def graph(spark):
    return I.graph_from_lines(FX.line_table(spark, FX.ADJACENCY))


@pytest.fixture(scope="module")
def profiles(spark):
    return PR.current_profiles(FX.line_table(spark, FX.PROFILES, "users/2026-01-01-full/part-0.txt"))


def test_adjacency_drops_trailing_comma_and_empty_list(graph):
    adj = {r.user_id: list(r.friends) for r in graph.adjacency().collect()}
    assert adj[2] == [0, 1, 10]
    assert 5 not in adj
    assert adj[11] == [0, 1]


def test_mutual_friends_keep_one_sided_pairs_empty(graph):
    got = {(r.user_a, r.user_b): list(r.mutual_friends) for r in P.mutual_friend_lists(graph.edges, graph.pairs).collect()}
    assert got == {pair: ids for pair, (ids, _) in FX.EXPECTED_PAIRS.items()}


def test_counts_equal_list_sizes(graph):
    counts = {(r.user_a, r.user_b): r.mutual_count for r in P.mutual_friend_counts(graph.edges, graph.pairs).collect()}
    assert counts == {pair: len(ids) for pair, (ids, _) in FX.EXPECTED_PAIRS.items()}


def test_top_pairs_break_ties_by_ids(graph):
    counts = P.mutual_friend_counts(graph.edges, graph.pairs)
    top = ranking.top_k(counts, 10, [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")]).orderBy("rank")
    got = [(r.rank, r.user_a, r.user_b, r.mutual_count) for r in top.collect()]
    assert got[:4] == [(1, 0, 1, 3), (2, 0, 2, 2), (3, 0, 10, 2), (4, 1, 2, 2)]
    assert [r[0] for r in got] == list(range(1, 11))


def test_labels_skip_friends_without_profile(graph, profiles):
    labels = P.mutual_friend_labels(graph.edges, profiles, graph.pairs).collect()
    got = {(r.user_a, r.user_b): [tuple(f) for f in r.friends] for r in labels}
    assert got == {pair: lab for pair, (_, lab) in FX.EXPECTED_PAIRS.items()}


def test_profiles_with_wrong_field_count_are_rejected(spark, profiles):
    assert sorted(r.user_id for r in profiles.collect()) == [0, 1, 2, 3, 4, 7]
    rejects = PR.profile_line_rejects(FX.line_table(spark, FX.PROFILES, "users/x.txt")).collect()
    assert sorted((r.line_no, r.reason, r.n_fields) for r in rejects) == [(6, "fields", 9), (8, "fields", 11)]


def test_ages_follow_the_lenient_date_rules(profiles):
    ages = {r.user_id: r.age for r in PR.profile_ages(profiles, FX.AS_OF).collect()}
    assert ages == FX.EXPECTED_AGES
    born = {r.user_id: r.born for r in PR.profile_ages(profiles, FX.AS_OF).collect()}
    assert str(born[7]) == "1970-02-01" and born[4] is None


def test_adjacency_text_round_trip(spark, graph):
    text = A.adjacency_text(graph.adjacency())
    again = A.clean_adjacency(FX.line_table(spark, [r.line for r in text.collect()]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, graph.adjacency().collect()))
