"""Linked vectors against a comparison of all pairs; fingerprints of small texts. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from amity.llm import vector_duplicates
from amity.llm.spot_signatures import fingerprint, likeness
from amity.llm.vector_duplicates import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, leaf int"


def test_linked_vectors_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.05 * random.normal(size=16)).tolist(), i % 2, 1) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2], 1) for i in range(50)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(500 + i, vector, 0, 1) for i, vector in enumerate(odd)] + [(600, rows[0][1], None, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    want = {row[0]: (0, row[0]) for row in rows}
    for label in (0, 1):
        own = [row for row in rows[:450] if row[2] == label]
        ids = np.array([row[0] for row in own])
        vectors = np.array([row[1] for row in own], dtype=np.float32).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= 0.98
        group = ids.copy()
        for _ in ids:
            group = np.where(linked, group, 1 << 40).min(axis=1)
        want |= {int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group, strict=True)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()} == want
    assert link_vectors(table.limit(0)).count() == 0


def test_trees_part_no_links_of_a_large_tight_group(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "LEAF_VECTORS", 400)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] / np.linalg.norm(vectors[0]) + np.sqrt(0.02 / 64) * vectors[:1000]
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0, 1) for i, v in enumerate(vectors)], SCHEMA)
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    want = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert want.sum() > 100_000
    assert {r.vec_id: r.n_links for r in link_vectors(table).collect()} == dict(enumerate(want.tolist()))


def test_fingerprints(spark):
    text = "The cat sat on the mat and the old dog slept by the warm fire of the house"
    rows = [(text, text.upper()), (text, text.replace("fire", "stove")), (text, "Menu | Login"), ("", None), ("the of", "!?")]
    pairs = spark.createDataFrame(rows, "a string, b string")
    pairs = pairs.select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    found = pairs.select("*", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert found[0].near == 1 and 0.3 < found[1].near < 1 and found[2].near == 0
    assert (found[3].a, found[3].b, found[3].near) == ("", "", 1) and found[4].near == 0 and found[4].a and found[4].b
