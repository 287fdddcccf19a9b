"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pagestream.llm.storage import cut


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
    return row[0], row[1]


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest neighbour of u, u itself included, as m.

    The minimum combines before its shuffle and the join is left to adaptive execution, so a
    vertex with a large share of all edges is split over tasks.
    """
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(smallest, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every vertex of ``edges``; component is its smallest reachable vertex.

    Edges have no direction; null ends and loops add nothing, so a vertex without another
    neighbour has no row.  The number of contractions grows with the logarithm of the longest
    chain, and each works on edges alone.
    """
    now = cut(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
              .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    mark = _mark(now)
    while mark[0]:
        both = now.union(now.select("v", "u").toDF("u", "v"))
        large = (_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        small = (_to_smallest(large)
                 .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u > v").distinct())
        now, before = cut(small), mark
        mark = _mark(now)
        if mark == before:
            break
    return now.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
