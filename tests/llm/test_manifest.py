"""Manifests of small made-up tables against hash trees built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pagestream.llm import manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The top of a tree, and for each of its leaves the siblings on every level."""
    where, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, at in zip(siblings, where):
            path.extend(node for i, node in enumerate(runs[at // 16]) if i != at % 16)
        nodes, where = [digest("".join(run)) for run in runs], [at // 16 for at in where]
    return nodes[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {name: tree([d for _, d in sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]) for name in names}
    root, over = tree([tops[name][0] for name in names])
    found = []
    for name, upper in zip(names, over):
        top, paths = tops[name]
        in_order = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        found += [(i, d, top, root, digest("".join(path + upper))) for (i, d), path in zip(in_order, paths)]
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [[1], [17], [4097, 1, 2, 16], [300] + [1] * 17, [9000, 40]], ids=str)
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(1000 * g + i if i % 50 else None, f"é{g}" if g else None, "a" * (i % 3) if i % 4 else None) for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("at", F.lit(1)).repartition(3)
    proofs = manifest.prove_rows(docs, COLUMNS, keep={"text": F.col("text")}).cache()
    have = proofs.select("id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, have), key=str) == expected(rows)
    changed = F.when(F.col("text") == "a", F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    wrong = proofs.where((manifest.fold(changed, F.col("proof")) == F.col("root")) == F.coalesce(F.col("text") == "a", F.lit(False)))
    assert wrong.count() == 0


def test_an_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.prove_rows(docs, COLUMNS).count() == 0
