"""Connected components of a table of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.saved import save


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): each linked id as ``id``, and ``component``, the smallest id reachable from it.

    Alternates two steps until nothing changes (large-star and small-star of Kiveris
    et al., 2014): every id hangs its larger neighbours, then its smaller ones, on its
    smallest neighbour. The number of steps grows with the logarithm of the longest
    path, and no step needs an id's neighbours in one place.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = save(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").filter("v != least").select("v", "least").union(least).distinct()
        edges = save(small.toDF("u", "v"), "components")
