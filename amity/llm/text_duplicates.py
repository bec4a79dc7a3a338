"""Link texts that share most of their word shingles: SuperMinHash, banding, verification, grouping.

A text's set holds its runs of five words; a shorter text is one run as a whole. Texts
whose signatures agree in some band share a bucket and may be alike. Whether they are is
decided on the full sets. No bucket is ever written out as all its pairs:

1. texts with equal sets are one class, compared once;
2. each class is compared with the smallest id of each of its buckets, which already
   joins most groups of near copies;
3. where a bucket still holds several groups, its classes are compared by signature,
   in blocks, and only pairs of different groups that may be alike go to verification.

Case of ASCII letters does not count. Null and empty texts, and those of white space,
have an empty set and link with nothing, as do rows without a doc_id. Ids are expected to
be unique; rows that share one stay apart and each get the group of their own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.components import connected_components
from amity.llm.saved import in_short_batches, save
from amity.llm.super_minhash import signatures
from amity.llm.word_arrays import NOT_SPACE, Texts, find_words, group_bounds, mix, run_hashes, sequence_hashes, text_blocks

SHINGLE_WORDS = 5
#: Texts are linked if 100 times the shared shingles are at least so many times all of theirs.
SIMILAR_PERCENT = 75
#: 32 bands of 4 values: a pair just similar enough shares no band once in 200,000 times.
BANDS, BAND_VALUES = 32, 4
#: Share of equal signature bytes from which a pair is verified, some four deviations below what similar texts have.
PLAUSIBLE = 0.58
#: Sets of up to so many shingles travel to the buckets that need them, so that a pair of them is decided on the spot.
CARRIED_SHINGLES = 2000
#: Classes of a bucket that are compared with each other at once.
BLOCK_CLASSES = 2000

_SETS = "doc_id long, n_shingles long, key1 long, key2 long, signature binary, bands array<long>"


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The sets of a block of texts: text index and hash of each distinct shingle, in text order."""
    words = find_words(texts, NOT_SPACE, fold_case=True)
    start, hashes = run_hashes(words, SHINGLE_WORDS)
    bounds = group_bounds(words.text, len(texts.bounds) - 1)
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE_WORDS))
    owner = np.concatenate([words.text[start], short])
    hashes = np.concatenate([hashes, sequence_hashes(words, bounds[short], bounds[short + 1])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity, signature and bands of every text's set."""
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            n = len(texts.bounds) - 1
            owner, hashes = shingles(texts)
            zero = np.zeros(1, dtype=np.uint64)
            totals = np.concatenate([zero, np.cumsum(mix(hashes))])
            others = np.concatenate([zero, np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
            bounds = group_bounds(owner, n)
            values = signatures(owner, hashes, n, BANDS * BAND_VALUES)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS))
            for k in range(BAND_VALUES):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, k::BAND_VALUES])
            yield pa.record_batch(
                [
                    batch.column(0).slice(texts.first_row, n),
                    pa.array(np.diff(bounds)),
                    pa.array((totals[bounds[1:]] - totals[bounds[:-1]]).view(np.int64)),
                    pa.array((others[bounds[1:]] - others[bounds[:-1]]).view(np.int64)),
                    pa.array([row.tobytes() for row in mix(values).astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                ],
                names=[column.split()[0] for column in _SETS.split(", ")],
            )


def _small_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of texts (id, text) that have few enough shingles to carry."""
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            n = len(texts.bounds) - 1
            owner, hashes = shingles(texts)
            bounds = group_bounds(owner, n).tolist()
            sets = [hashes[a:b].tobytes() if b - a <= CARRIED_SHINGLES else None for a, b in pairwise(bounds)]
            ids = batch.column(0).slice(texts.first_row, n)
            yield pa.record_batch([ids, pa.array(sets, pa.binary())], names=["id", "small_set"])


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose full sets are similar enough."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for texts in text_blocks(column):
            owner, hashes = shingles(texts)
            yield from np.split(hashes, group_bounds(owner, len(texts.bounds) - 1)[1:-1])

    for batch in batches:
        similar = []
        for x, y in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
            similar.append(_similar(x, y))
        yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))


def _plausible(table: pa.Table) -> pa.Table:
    """Pairs of one bucket, or of two blocks of it, that are in different groups and may be similar.

    Two classes may share several buckets; the first one of them settles the pair.
    """
    ids, groups, sizes = (table[name].to_numpy() for name in ("id", "component", "n_shingles"))
    blocks, two = table["block"].to_numpy(), table["first"][0].as_py() != table["second"][0].as_py()
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
    sets = [None if own is None else np.frombuffer(own, np.uint64) for own in table["small_set"].to_pylist()]
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    number = table["number"][0].as_py()
    found = [np.zeros((2, 0), dtype=np.int64)]
    for i in range(len(ids) - 1):
        j = np.arange(i + 1, len(ids))
        small, large = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
        j = j[(groups[j] != groups[i]) & (100 * small >= SIMILAR_PERCENT * large) & ((blocks[j] != blocks[i]) | (not two))]
        j = j[(signature[j] == signature[i]).mean(axis=1) >= PLAUSIBLE]
        j = j[(bands[j] == bands[i]).argmax(axis=1) == number]
        j = j[[sets[i] is None or sets[k] is None or _similar(sets[i], sets[k]) for k in j.tolist()]] if len(j) else j
        found.append(np.stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def link_texts(docs: DataFrame) -> DataFrame:
    """Link similar texts: doc_id, n_shingles (size of the set) and component_id of every document.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    """
    docs = in_short_batches(docs.select("doc_id", "text"))
    sets = save(docs.mapInArrow(_describe, _SETS), "text_sets")
    usable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    same = ["n_shingles", "key1", "key2"]
    classes = sets.filter(usable).groupBy(same).agg(F.min("doc_id").alias("id"))

    # A class is looked up by its smallest document, so signatures needn't be grouped.
    firsts = classes.select(F.col("id").alias("doc_id"), *same)
    firsts = sets.join(firsts, ["doc_id", *same], "left_semi").withColumnRenamed("doc_id", "id")
    rows = firsts.select("id", "n_shingles", F.posexplode("bands").alias("number", "band"))
    pivots = rows.groupBy("band").agg(F.min_by(F.struct("id", "n_shingles"), "id").alias("pivot"), F.count("*").alias("n"))
    pivots = pivots.filter("n > 1").select("band", "pivot", "n")
    buckets = save(rows.join(pivots, "band"), "text_buckets")

    involved = buckets.select(F.col("id").alias("doc_id")).distinct()
    texts = save(docs.join(involved, "doc_id", "left_semi"), "similar_texts")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_verify, "a long, b long")

    sizes = F.col("n_shingles"), F.col("pivot.n_shingles")
    alike = 100 * F.least(*sizes) >= SIMILAR_PERCENT * F.greatest(*sizes)
    pairs = buckets.filter(alike).select(F.col("pivot.id").alias("a"), F.col("id").alias("b")).filter("a != b").distinct()
    links = save(verified(pairs), "text_links")

    grouped = buckets.join(connected_components(links), "id", "left")
    grouped = grouped.select("band", "number", "id", "n_shingles", "n", F.coalesce("component", "id").alias("component"))
    several = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_buckets = grouped.join(several.filter("low < high").select("band"), "band")
    blocks = F.ceil(F.col("n") / BLOCK_CLASSES)
    open_buckets = open_buckets.join(firsts.select("id", "signature", "bands"), "id")
    open_buckets = open_buckets.join(texts.mapInArrow(_small_sets, "id long, small_set binary"), "id")
    open_buckets = open_buckets.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    open_buckets = open_buckets.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    open_buckets = open_buckets.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    more = open_buckets.groupBy("band", "first", "second").applyInArrow(_plausible, "a long, b long").distinct()
    links = links.union(verified(more))

    groups = connected_components(links)
    members = sets.drop("signature", "bands").join(classes, same, "left").join(groups, "id", "left")
    component = F.when(usable, F.coalesce("component", "id")).otherwise(F.col("doc_id"))
    return members.select("doc_id", "n_shingles", component.alias("component_id"))
