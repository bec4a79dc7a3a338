"""Link vectors of one label whose cosine is high, with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection.
Vectors near a split go to both sides, so that close neighbours are rarely parted,
and several trees with different projections make up for those that are. Vectors are
compared within leaves only, in double precision.

Trees grow in passes: a node with too many vectors is split by a subtree fitted on a
sample of its own, all nodes at once, until no node is left that is too large and can
be split. So leaves keep their size however many vectors there are. Tight groups of near
copies can't be split: they are compared in blocks, each pair of blocks a task of its
own. Equal vectors are compared once and counted as often as they occur.

Null labels, and vectors that are null, empty, zero or hold a null or a non-finite
number, link with nothing. Vectors of different lengths don't link. Rows that share a
vec_id keep their rows and share their component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.components import connected_components
from amity.llm.saved import mark_if_small, save
from amity.llm.word_arrays import mix

#: A linked pair that splits part in one tree meets in another; four trees part about one pair in a million.
TREES = 4
#: A node with more vectors is split. So many vectors are also compared with each other at once.
LEAF_VECTORS = 3000
#: Vectors of a node that its subtree is fitted on, picked by a hash, and the fewest that a split is fitted on.
NODE_SAMPLE = 10_000
LEAST_SAMPLE = 64
#: A node is split only if each side gets less than this share of it. Tight groups of near copies stay whole that
#: way: splits would part many of their links, and with larger shares save hardly any comparisons.
LARGEST_SIDE = 0.65

_DIRECTIONS = 128
_ROOT = -1


@cache
def _directions(size: int, tree: int) -> np.ndarray:
    """The directions that a tree can split vectors of one length by."""
    directions = np.random.default_rng([size, tree]).normal(size=(_DIRECTIONS, size))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def _unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.astype(np.float64).reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow_tree(projections: np.ndarray, margin: float, smallest: float, random: np.random.Generator) -> np.ndarray:
    """Split a sample's projections until a leaf holds ``smallest`` or can't be split.

    Each row is a split: direction, threshold, and what lies below and above it: another row, or a leaf's number
    if negative. No row means no split.
    """
    nodes: list[list[float]] = []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > smallest:
            some = random.choice(_DIRECTIONS, 16, replace=False)
            # The median may cut through a tight group that another direction leaves on one side.
            for direction in some[np.argsort(-projections[np.ix_(rows, some)].std(axis=0))].tolist():
                values = projections[rows, direction]
                threshold = float(np.median(values))
                below, above = rows[values <= threshold + margin], rows[values > threshold - margin]
                if max(len(below), len(above)) < LARGEST_SIDE * len(rows):
                    at = len(nodes)
                    nodes.append([direction, threshold])
                    nodes[at] += [grow(below), grow(above)]
                    return at
        leaves += 1
        return -leaves

    grow(np.arange(len(projections)))
    return np.array(nodes, dtype=np.float64).reshape(-1, 4)


def find_leaves(nodes: np.ndarray, projections: np.ndarray, margin: float) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that vectors fall into, each with the rows in it."""
    todo = [(0, np.arange(len(projections)))]
    while todo:
        at, rows = todo.pop()
        if at < 0:
            yield -at, rows
            continue
        direction, threshold, below, above = nodes[at]
        values = projections[rows, int(direction)]
        todo.append((int(below), rows[values <= threshold + margin]))
        todo.append((int(above), rows[values > threshold - margin]))


def _place(classes: DataFrame, threshold: float, trees: int) -> DataFrame:
    """The leaves of every vector: vec_id, key1, leaf."""
    row = ["vec_id", "key1"]

    def margin(size: int) -> float:
        # One standard deviation of the difference between a linked pair's projections, to each side: only pairs
        # that differ by more than two can be parted.
        return float(np.sqrt(2 - 2 * threshold) / np.sqrt(size))

    def fit(table: pa.Table) -> pa.Table:
        """Subtrees of one node, from its sample; a root gets one of each tree."""
        vectors = _unit_vectors(table["embedding"])
        node, tree, n = (table[name][0].as_py() for name in ("node", "tree", "n"))
        smallest = max(LEAST_SAMPLE, LEAF_VECTORS * len(vectors) / n)
        found = {}
        for t in range(trees) if tree == _ROOT else [tree]:
            projections = vectors @ _directions(vectors.shape[1], t).T
            random = np.random.default_rng([abs(node), t])
            found[t] = grow_tree(projections, margin(vectors.shape[1]), smallest, random).ravel().tolist()
        # A node that one of its trees can't split stays whole.
        found = found if all(found.values()) else {}
        size = len(found)
        columns = {"node": pa.array([node] * size, pa.int64()), "subtree": pa.array(list(found), pa.int32())}
        columns["splits"] = pa.array(list(found.values()), pa.list_(pa.float64()))
        return pa.table(columns | {"parts": pa.array([-(-n // NODE_SAMPLE)] * size, pa.int64())})

    def route(vectors: pa.Table, subtrees: pa.Table) -> pa.Table:
        """Run a part of a node's vectors through its subtrees."""
        rows, leaves, numbers = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int32)]
        if len(vectors):
            units, node = _unit_vectors(vectors["embedding"]), np.array([vectors["node"][0].as_py()]).view(np.uint64)
            for subtree, splits in zip(subtrees["subtree"].to_pylist(), subtrees["splits"].to_pylist(), strict=True):
                projections = units @ _directions(units.shape[1], subtree).T
                for leaf, inside in find_leaves(np.reshape(splits, (-1, 4)), projections, margin(units.shape[1])):
                    rows.append(inside)
                    leaves.append(np.repeat(mix(mix(node) + np.uint64((subtree << 32) | leaf)).view(np.int64), len(inside)))
                    numbers.append(np.full(len(inside), subtree, dtype=np.int32))
        placed = vectors.select(row).take(pa.array(np.concatenate(rows)))
        return placed.append_column("tree", pa.array(np.concatenate(numbers))).append_column("node", pa.array(np.concatenate(leaves)))

    vectors = classes.select(*row, "embedding")
    nodes = classes.select(*row, F.lit(_ROOT).alias("tree"), F.xxhash64("label", F.size("embedding")).alias("node"))
    leaves = []
    while True:
        large = mark_if_small(save(nodes.groupBy("node").agg(F.count("*").alias("n")).filter(F.col("n") > LEAF_VECTORS), "large_nodes"))
        picked = F.pmod(F.xxhash64("vec_id", "node"), F.lit(1 << 30)) < NODE_SAMPLE / F.col("n") * (1 << 30)
        sample = nodes.join(large, "node").filter(picked).join(vectors, row).select("node", "tree", "n", "embedding")
        subtrees = sample.groupBy("node").applyInArrow(fit, "node long, subtree int, splits array<double>, parts long")
        subtrees = save(subtrees, "subtrees")
        if subtrees.isEmpty():
            return reduce(DataFrame.union, [*leaves, nodes.select(*row, F.col("node").alias("leaf"))])
        split = mark_if_small(save(subtrees.select("node", "parts").distinct(), "split_nodes"))
        leaves.append(nodes.join(split, "node", "left_anti").select(*row, F.col("node").alias("leaf")))
        inside = nodes.join(split, "node").join(vectors, row).select(*row, "node", "embedding", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))
        subtrees = subtrees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        routed = inside.groupBy("node", "part").cogroup(subtrees.groupBy("node", "part"))
        nodes = save(routed.applyInArrow(route, "vec_id long, key1 long, tree int, node long"), "vector_nodes")


def _compare(threshold: float):
    """Compare the vectors of one leaf, or of two blocks of it."""

    def compare(table: pa.Table) -> pa.Table:
        n, vectors = len(table), _unit_vectors(table["embedding"])
        ids, copies, block = (table[name].to_numpy() for name in ("vec_id", "copies", "block"))
        two_blocks = table["first"][0].as_py() != table["second"][0].as_py()
        # Leaves with smaller numbers that each vector is in, too, as rows of small numbers.
        earlier = table["earlier"].combine_chunks()
        sizes = earlier.value_lengths().to_numpy()
        numbers = np.full((n, sizes.max()), -1, dtype=np.int32)
        numbers[np.arange(sizes.max()) < sizes[:, None]] = np.unique(earlier.flatten().to_numpy(), return_inverse=True)[1]
        linked, pairs = np.zeros(n, dtype=np.int64), []
        for at in range(0, n, 500):
            a, b = np.nonzero(vectors[at : at + 500] @ vectors.T >= threshold)
            a += at
            kept = (a < b) & ((block[a] != block[b]) if two_blocks else True)
            a, b = a[kept], b[kept]
            pairs.append(np.stack([a, b]).astype(np.int32))
            # Two vectors may meet in several leaves; the first one that they share counts the link.
            for start in range(0, len(a), 20_000):
                x, y = a[start : start + 20_000], b[start : start + 20_000]
                met = (numbers[x][:, :, None] == numbers[y][:, None, :]) & (numbers[x] >= 0)[:, :, None]
                x, y = x[~met.any(axis=(1, 2))], y[~met.any(axis=(1, 2))]
                np.add.at(linked, x, copies[y])
                np.add.at(linked, y, copies[x])
        a, b = np.concatenate(pairs, axis=1)
        # The smallest id of those that are linked inside the table stands for all of them.
        root = ids.copy()
        while len(a):
            before = root.copy()
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            if (before == root).all():
                break
        found = (root != ids) | (linked > 0)
        return pa.table({"vec_id": ids[found], "linked": linked[found], "root": root[found]})

    return compare


def link_vectors(embeddings: DataFrame, threshold: float = 0.98, trees: int = TREES) -> DataFrame:
    """Link all vectors of one label with a cosine of at least ``threshold``.

    Returns one row for each vector: vec_id, n_links (other vectors it is linked with)
    and component_id (the smallest vec_id that links lead to, its own included).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = embeddings.select("vec_id", "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Two hashes with different seeds stand for a vector where its copies are looked up.
    key = [F.xxhash64("label", "embedding").alias("key1"), F.xxhash64(F.lit(1), "embedding").alias("key2")]
    members = rows.filter("usable").select("vec_id", "label", *key)
    classes = rows.filter("usable").select("vec_id", "label", "embedding", *key).groupBy("label", "key1", "key2")
    classes = classes.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    classes = save(classes, "vector_classes")

    placed = save(_place(classes, threshold, trees), "vector_leaves")
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_VECTORS).alias("blocks")).filter("blocks > 1")
    placed = placed.join(mark_if_small(save(blocks, "leaf_blocks")), "leaf", "left")
    leaves = placed.groupBy("vec_id", "key1").agg(F.collect_list(F.struct("leaf", F.coalesce("blocks", F.lit(1)).alias("blocks"))).alias("leaves"))
    copies = classes.join(leaves, ["vec_id", "key1"]).withColumn("at", F.explode("leaves"))
    earlier = F.filter("leaves.leaf", lambda leaf: leaf < F.col("at.leaf"))
    copies = copies.select("vec_id", "label", "copies", "embedding", F.size("embedding").alias("size"), "at.*", earlier.alias("earlier"))
    copies = copies.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    copies = copies.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    copies = copies.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    found = copies.drop("blocks", "other").groupBy("leaf", "label", "size", "first", "second")
    found = save(found.applyInArrow(_compare(threshold), "vec_id long, linked long, root long"), "vector_links")

    linked = found.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    reached = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = classes.drop("embedding").join(linked, "vec_id", "left")
    classes = classes.join(reached.withColumnRenamed("id", "vec_id"), "vec_id", "left").withColumnRenamed("vec_id", "class")
    counted = members.join(classes, ["label", "key1", "key2"]).select(
        "vec_id",
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    others = rows.filter("not usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return counted.union(others)
