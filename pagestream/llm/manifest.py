"""A Merkle manifest of a table: one hash tree per group of rows, a root over the groups, and a proof for every row.

A row's leaf is the hash of its columns.  The leaves of a group stand in the order of their ids, and
every ``FANOUT`` neighbouring nodes have the hash of their digests as parent, until one node is left.
The tops of all groups, in the order of the groups, form a tree of the same kind, with the root.

Proofs are made together for blocks of neighbouring leaves.  A block derives the nodes below its own
top from its leaves, and fetches only what it can't derive: the siblings on the way from there to the
root, each once for the whole block.  A row's proof is its siblings within the block, then these.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from pagestream.llm.storage import cut
from pagestream.operators.ordering import number_rows

FANOUT = 16
#: Levels of the tree that a block of leaves derives by itself.
BLOCK_LEVELS = 3
BLOCK_LEAVES = FANOUT ** BLOCK_LEVELS

PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """Hash of a row: each value as its length in UTF-8 bytes, ``:`` and the value, or ``-`` where it is null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the manifest's only if the row is as it was."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hash of a proof's digests, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _grow(leaves: DataFrame, lowest: int) -> tuple[DataFrame, int]:
    """The nodes (tree, level, at, width, digest) from level ``lowest`` on over ``leaves`` (tree, at, width, digest), and the number of levels.

    The top of every tree, which is the only node of its level, is among them in any case.
    """
    kept = lambda nodes, number: (nodes if number >= lowest else nodes.where("width = 1")).withColumn("level", F.lit(number))
    most = leaves.agg(F.max("width")).first()[0] or 0
    level, number, nodes = leaves, 0, kept(leaves, 0)
    while most > 1:
        number, most = number + 1, -(-most // FANOUT)
        run = F.array_sort(F.collect_list(F.struct("at", "digest")))
        level = cut(level.where("width > 1").groupBy("tree", F.expr(f"at div {FANOUT}").alias("at"))
                    .agg(F.ceil(F.first("width") / FANOUT).alias("width"), F.sha2(F.array_join(run["digest"], ""), 256).alias("digest")))
        nodes = nodes.unionByName(kept(level, number))
    return nodes, number


def _paths(starts: DataFrame, nodes: DataFrame, start_level: int, levels: int) -> DataFrame:
    """(tree, at, path): the siblings that lead from a start (tree, at, width) on ``start_level`` to the top of its tree."""
    steps = (starts.withColumn("up", F.explode(F.sequence(F.lit(0), F.lit(levels)))).withColumn("step", F.expr(f"cast(power({FANOUT}, up) as long)"))
             .selectExpr("tree", "at", f"up + {start_level} as level", "at div step as own", "(width + step - 1) div step as nodes").where("nodes > 1"))
    run = f"sequence(own - own % {FANOUT}, least(own - own % {FANOUT} + {FANOUT - 1}, nodes - 1))"
    asked = steps.selectExpr("tree", "at", "level", "own", f"explode_outer(filter({run}, x -> x != own)) as other")
    found = asked.join(nodes.selectExpr("tree", "level", "at as other", "digest"), ["tree", "level", "other"], "left")
    side = lambda which: F.array_join(F.array_sort(F.collect_list(F.when(F.expr(which), F.struct("other", "digest"))))["digest"], "")
    return (found.groupBy("tree", "at", "level").agg(side("other < own").alias("before"), side("other > own").alias("after"))
            .groupBy("tree", "at").agg(F.array_sort(F.collect_list(F.struct("level", "before", "after"))).alias("path"))
            .select("tree", "at", F.transform("path", lambda p: F.struct(p["before"], p["after"])).cast(PROOF).alias("path")))


def _within_block(block: pa.Table) -> pa.Table:
    """Adds the part of each leaf's proof that lies within its block of neighbouring leaves."""
    block = block.sort_by("at")
    nodes, width = block.column("leaf").to_pylist(), block.column("width")[0].as_py()
    own, before, after = np.arange(len(nodes)), [], []
    for _ in range(BLOCK_LEVELS):
        if width == 1:
            break
        runs = ["".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        size = len(nodes[0])
        left = [runs[i // FANOUT][:i % FANOUT * size] for i in range(len(nodes))]
        right = [runs[i // FANOUT][(i % FANOUT + 1) * size:] for i in range(len(nodes))]
        before.append([left[i] for i in own])
        after.append([right[i] for i in own])
        nodes, own, width = [hashlib.sha256(run.encode()).hexdigest() for run in runs], own // FANOUT, -(-width // FANOUT)
    flat = lambda levels: pa.array([s for row in zip(*levels) for s in row], pa.string())
    proofs = pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * len(before),
                                      pa.StructArray.from_arrays([flat(before), flat(after)], ["before", "after"]))
    return block.append_column("within", proofs)


def prove_rows(docs: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id",
               keep: dict[str, Column] | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof) of every row, and the expressions over ``docs`` that ``keep`` names.

    ``columns`` make up the leaf.  Groups stand in the order of their names, null first, and rows in
    that of their ids, null first and rows with equal ids by their leaves.  ``proof`` has the siblings
    on each level from the leaf to the root (see ``fold``).  A group of one row has its leaf as
    subroot, and a single group's subroot is the root.  An empty table has no rows and no root.
    """
    keep = keep or {}
    leaves = cut(docs.select(F.col(group).alias("group"), F.col(order).alias("id"), leaf_digest(*map(F.col, columns)).alias("leaf"),
                             F.struct(F.lit(0), *[c.alias(n) for n, c in keep.items()]).alias("kept")))
    numbered = number_rows(leaves, [F.col("group"), F.col("id"), F.col("leaf")])
    groups = number_rows(numbered.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("width")), [F.col("group")])
    trees = cut(groups.select("group", "first", "width", (F.col("position") - 1).alias("tree")))
    placed = (numbered.alias("l").join(trees.alias("t"), F.expr("l.group <=> t.group"))
              .selectExpr("tree", "position - first as at", "width", "id", "leaf", "kept"))

    nodes, levels = _grow(placed.select("tree", "at", "width", F.col("leaf").alias("digest")), BLOCK_LEVELS)
    subroots, n_trees = cut(nodes.where("width = 1").select("tree", F.col("digest").alias("subroot"))), trees.count()
    tops = subroots.selectExpr("0L as tree", "tree as at", f"{n_trees}L as width", "subroot as digest")
    over, over_levels = _grow(tops, 0)
    root = over.where("width = 1").select("digest").first()

    starts = trees.selectExpr("tree", f"explode(sequence(0, (width - 1) div {BLOCK_LEAVES})) as at", f"(width - 1) div {BLOCK_LEAVES} + 1 as width")
    to_subroot = _paths(starts, nodes, BLOCK_LEVELS, levels).withColumnRenamed("path", "lower")
    to_root = _paths(tops, over, 0, over_levels).selectExpr("at as tree", "path as upper")
    none = F.array().cast(PROOF)
    blocks = (starts.select("tree", "at").join(to_subroot, ["tree", "at"], "left").join(to_root, "tree", "left").join(subroots, "tree")
              .select("tree", F.col("at").alias("block"), "subroot", F.concat(F.coalesce("lower", none), F.coalesce("upper", none)).alias("fetched")))

    placed = placed.withColumn("block", F.expr(f"at div {BLOCK_LEAVES}"))
    schema = StructType([*placed.schema.fields, *StructType.fromDDL(f"within {PROOF}").fields])
    return (placed.groupBy("tree", "block").applyInArrow(_within_block, schema).join(blocks, ["tree", "block"])
            .select("id", "leaf", "subroot", F.lit(root and root[0]).alias("root"), F.concat("within", "fetched").alias("proof"), *[f"kept.{n}" for n in keep]))
