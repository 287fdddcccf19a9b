"""Links between whole texts whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

Two sets of a and b elements reach 0.8 when at most (a + b) / 9 elements are in only one of them.
The feature domain is cut into parts, about half as many as a set of the size band has elements;
the elements of a set within one part make a signature.  As each differing element spoils one part
at most, similar sets share all signatures but a few, and so share one among any k + 1 of them, k
being the most elements that may differ.  Every set gives its first k + 1 signatures, in its own
size band and, near the upper end, in the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pagestream.llm.components import connected_components
from pagestream.llm.shingles import U64, mix, shingle_sets, slices
from pagestream.llm.storage import cut, cut_texts

#: A signature in more sets than this is common: a passage of many texts, or a group of near copies.
COMMON = 32
SKETCH_BITS = 1024


def signatures(elements: np.ndarray, band: int) -> np.ndarray:
    """One hash per domain part in which the sorted set has elements, parts with the most elements first."""
    parts = max(1, int(0.65 * 2 ** band))
    part = ((elements >> U64(32)) * U64(parts)) >> U64(32)
    first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    found = mix(np.add.reduceat(mix(elements ^ U64(7)), first) + part[first] * U64(0x9E3779B97F4A7C15) + U64(band))
    return found[np.lexsort((found, -np.diff(np.r_[first, len(elements)])))]


def bands(size: int) -> list[int]:
    """The size bands in which a set meets those it may be similar to: powers of two, and the next one in reach."""
    own = size.bit_length() - 1
    return [own, own + 1] if 5 * size // 4 >= 2 ** (own + 1) else [own]


def all_signatures(elements: np.ndarray) -> np.ndarray:
    """Signatures in all bands, or single elements too where a band has too few parts with elements.

    Two similar sets share one among the first k + 1 if either fills more than k parts.  Sets that
    don't, nearly all very small, meet each other by their elements.
    """
    most_differ = len(elements) // 4
    found = [signatures(elements, b) for b in bands(len(elements))]
    if min(map(len, found)) <= most_differ:
        found.append(mix(elements + U64(1)))
    return found


def sketch(elements: np.ndarray) -> np.ndarray:
    """Parity of the elements in each of ``SKETCH_BITS`` cells: two sketches differ in no more bits than the sets do."""
    odd = np.bincount((elements & U64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _sets(docs: DataFrame, make, schema: str) -> DataFrame:
    """Rows that ``make`` gives for the id and the shingle set of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: set = set()
        for batch in batches:
            for part in slices(batch, "text"):
                yield make(part.column("id"), shingle_sets(part.column("text")), state)
    return docs.select("id", "text").mapInArrow(run, schema)


def _name(elements: np.ndarray) -> np.ndarray:
    """Two 64-bit sums that identify a set."""
    return np.array([mix(elements).sum(dtype=U64), mix(elements ^ U64(99)).sum(dtype=U64)]).view(np.int64)


def _describe(ids: pa.Array, sets: Iterator[np.ndarray], _: set) -> pa.RecordBatch:
    sets = list(sets)
    names = np.stack([_name(s) for s in sets])
    cells = np.concatenate([sketch(s) for s in sets])
    lists = pa.ListArray.from_arrays(np.arange(0, len(cells) + 1, SKETCH_BITS // 64, dtype=np.int32), pa.array(cells))
    return pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(names[:, 0]), pa.array(names[:, 1]), lists],
                                      ["id", "n", "set", "check", "sketch"])


def _first_signatures(ids: pa.Array, sets: Iterator[np.ndarray], seen: set) -> pa.RecordBatch:
    """(signature, set) of the first k + 1 in each band; a task gives those of equal sets once."""
    signature, name = [np.empty(0, U64)], [np.empty(0, np.int64)]
    for elements in sets:
        own = _name(elements)[0]
        if len(elements) and own not in seen:
            seen.add(own)
            found = np.concatenate([s[:len(elements) // 4 + 1] for s in all_signatures(elements)])
            signature.append(found)
            name.append(np.full(len(found), own))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(signature).view(np.int64)), pa.array(np.concatenate(name))], ["signature", "set"])


def _every_signature(ids: pa.Array, sets: Iterator[np.ndarray], _: set) -> pa.RecordBatch:
    """(id, band, signature, k) of all signatures."""
    rows = [(i, b, s, len(e) // 4) for i, e in zip(ids.to_numpy(zero_copy_only=False), sets) if len(e)
            for b, s in enumerate(all_signatures(e))]
    repeat = lambda k: np.concatenate([np.full(len(r[2]), r[k], dtype=np.int64) for r in rows] or [np.empty(0, np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(repeat(0)), pa.array(repeat(1)), pa.array(np.concatenate(
        [r[2] for r in rows] or [np.empty(0, U64)]).view(np.int64)), pa.array(repeat(3))], ["id", "band", "signature", "k"])


def _differ(a: str, b: str) -> Column:
    """In how many bits two sketches differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that their sizes and sketches leave possible; this drops no similar pair."""
    side = lambda s: sets.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where("5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)")
            .where(9 * _differ("sketch_a", "sketch_b") <= F.col("n_a") + F.col("n_b")).select("a", "b"))


def _within(hits: DataFrame) -> DataFrame:
    """All pairs of sets that share one of the ``hits`` (signature, id), which are in few sets each."""
    other = hits.select("signature", F.col("id").alias("b"))
    return hits.withColumnRenamed("id", "a").join(other, "signature").where("a < b").select("a", "b").distinct()


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts' shingle sets are similar."""
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                keep = []
                for a, b in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b"))):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * common >= 80 * (len(a) + len(b) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs whose sides aren't connected by ``links`` yet."""
    groups = connected_components(links, "a", "b")
    side = lambda s: groups.select(F.col("id").alias(s), F.col("component").alias(f"of_{s}"))
    return (pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
            .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b"))


def _centred(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(signature, centre, id) for the members of ``groups`` (signature, id) that are too large to pair all.

    The centre is the member that consists most of what is common.
    """
    shares = groups.groupBy("id").count().join(sets.select("id", "n"), "id").select("id", (F.col("count") / F.col("n")).alias("share"))
    centres = groups.join(shares, "id").groupBy("signature").agg(F.min_by("id", F.struct(-F.col("share"), "id")).alias("centre"))
    return groups.join(centres, "signature").select("signature", "centre", "id")


def _candidates(hits: DataFrame, centred: DataFrame, sets: DataFrame) -> DataFrame:
    """Possible pairs: all within small groups, and every member of a large one with its centre."""
    to_centre = centred.where("id != centre").select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct()
    return cut(_near(_within(hits.where(F.col("holders") <= COMMON).select("signature", "id")).union(to_centre).distinct(), sets))


def _compare(pairs: DataFrame, texts: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Links that connect all similar ``pairs``, together with those found before.

    One comparison for each set joins nearly all groups; then only pairs that are still apart are compared.
    """
    once = pairs if links is None else _apart(pairs, links)
    found = _verify(once.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), texts)
    links = cut(found if links is None else links.union(found))
    return cut(links.union(_verify(_apart(pairs, links), texts)))


def _placed(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the component that ``links`` put their id in, as ``group``."""
    groups = connected_components(links, "a", "b").withColumnRenamed("component", "group")
    return members.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``; the component's smallest id names it.

    Equal sets stand for one, by their smallest id.  Sets that share an uncommon signature are
    compared with each other, and those that share a common one with a centre.  That connects groups
    of near copies.  Only where sets with a common signature are still apart, they take a second pass
    among themselves, which orders their signatures by how many of them have each, rarest first; a
    passage that many texts hold then brings together only texts that are mostly this passage.  What
    is common even there is compared with a centre again, and what remains apart from it with all.
    Sizes and parity sketches rule out most pairs before texts are fetched for the exact comparison.

    Texts without words have no links.  Rows without id keep a row of their own and link with
    nothing; of rows that repeat an id, the greatest text is compared.
    """
    all_docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = cut(_sets(all_docs, _describe, "id long, n long, set long, check long, sketch array<long>"))
    named = described.where("n > 0 and id is not null")
    sets = cut(named.groupBy("set", "check").agg(F.min("id").alias("id"), F.min("n").alias("n"), F.first("sketch").alias("sketch")))

    by_signature = Window.partitionBy("signature").orderBy("set")
    met = (_sets(all_docs.where("id is not null"), _first_signatures, "signature long, set long")
           .withColumn("before", F.lag("set").over(by_signature)).withColumn("after", F.lead("set").over(by_signature))
           .where("before != set or after != set").select("signature", "set").distinct())
    hits = cut(met.join(sets.select("set", "id"), "set").select("signature", "id"))
    hits = hits.join(hits.groupBy("signature").agg(F.count("*").alias("holders")), "signature")
    large = cut(_centred(hits.where(F.col("holders") > COMMON).select("signature", "id"), sets))
    pairs = _candidates(hits, large, sets)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(large.select("id")).distinct()
    texts = cut_texts(all_docs.join(wanted, "id").groupBy("id").agg(F.max("text").alias("text")))
    links = _compare(pairs, texts)

    placed = cut(_placed(large, links))
    unsettled = placed.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    crowded = placed.join(unsettled, "signature", "left_semi").select("id").distinct()
    everything = _sets(texts.join(crowded, "id"), _every_signature, "id long, band long, signature long, k long")
    held = everything.withColumn("holders", F.count("*").over(Window.partitionBy("signature")))
    turn = F.row_number().over(Window.partitionBy("id", "band").orderBy("holders", "signature"))
    rarest = cut(held.withColumn("turn", turn).where("turn <= k + 1 and holders > 1").select("signature", "id", "holders").distinct())
    members = cut(_centred(rarest.where(F.col("holders") > COMMON).select("signature", "id"), sets).select("centre", "id").distinct())
    links = _compare(_candidates(rarest, members, sets), texts, links)

    placed = cut(_placed(members, links))
    centred = placed.where("id = centre").select("centre", F.col("group").alias("main"))
    side = lambda df, s: df.join(sets.select("id", "n", "sketch"), "id").select("centre", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "group", "n", "sketch")])
    rest = (side(placed.join(centred, "centre").where("group != main"), "a").join(side(placed, "b"), "centre")
            .where("group_a != group_b and 5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)")
            .where(9 * _differ("sketch_a", "sketch_b") <= F.col("n_a") + F.col("n_b"))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
    components = connected_components(links.union(_verify(rest, texts)), "a", "b").withColumnRenamed("id", "first_id")
    return (described.join(sets.select("set", "check", F.col("id").alias("first_id")), ["set", "check"], "left")
            .join(components, "first_id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.coalesce("component", "first_id")).otherwise(F.col("id")).alias("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the component of similar documents it is in."""
    return link_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
