"""Graph algorithms and estimates against plain-Python answers.

The edges for the plain-Python side come from the DuckDB statement of the
cleaning rules, so the two sides share only the rules' text.
"""

from __future__ import annotations

import pytest

import brute_force as B
from amity.plans import inputs as I


def test_a_batch_of_requests_reads_the_listings_it_asks_for(spark):
    """The lists of other users play no part in an answer."""
    edges = spark.createDataFrame([(1, 2, 2), (1, 3, 2), (2, 1, 1), (3, 1, 2), (3, 4, 2)], "user_id long, friend_id long, degree long")
    asked = I.listings_of_requested(I.Graph(edges), spark.createDataFrame([(1, 2)], "user_lo long, user_hi long"))
    assert {tuple(r) for r in asked.edges.collect()} == {(1, 2), (1, 3), (2, 1)}
