"""Hard negatives: for every anchor and positive, the other-label vectors that score nearly as high as the positive.

Negatives of a positive score at most as high as it and at least ``HARDNESS`` percent as high, so an
anchor's windows overlap.  The scores of its positives are the windows' upper limits, and split the
scale into disjoint slots.  A negative belongs to one slot.  Tasks keep the best few of each slot, and
so does the merge of their results.  The best of a window are then the best of its own slot and all
lower ones, which one pass from the lowest slot up gives for all windows.

Anchors are compared with all vectors in blocks of bounded size: each block is sent to the tasks, which
read the vectors in partitions and multiply matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pagestream.llm.storage import cut, prepare
from pagestream.session import work_dir

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least so many percent of what the positive does.
HARDNESS = 80
#: Components become whole numbers by this factor, so that scores are exact.
SCALE = 256
#: Numbers in a block of anchors (16 MB) and in a matrix of scores, and hits that wait for being merged.
BLOCK_NUMBERS = SCORES = WAITING = 2_000_000

LOWEST = np.iinfo(np.int64).min
#: Doubles hold whole numbers up to this one exactly.
EXACT = 2.0 ** 53

PAIRS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(id, label, vector) of the rows that have all three and only finite components; these are scaled and rounded down."""
    x, given = F.col(vector_col), F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    return vectors.where(given & finite).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones end in zeros, and what is longer is cut off."""
    sizes, numbers = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return numbers.reshape(len(sizes), width)
    out, row = np.zeros((len(sizes), width)), np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = numbers[place < width]
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, exact as long as they fit 64 bits."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Best:
    """The ``k`` best hits of each anchor and slot: high scores first, equal ones by id."""

    def __init__(self, anchors: int, slots: int, k: int):
        self.k, self.waiting, self.hits = k, 0, [np.empty((4, 0), np.int64)]
        self.bars = np.full((anchors, slots), LOWEST)

    @property
    def low(self) -> np.ndarray:
        """Per anchor, a score below which no hit can be among the best."""
        return self.bars.min(1)

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, other: np.ndarray) -> None:
        good = score >= self.bars[anchor, slot]
        self.hits.append(np.stack([anchor, slot, score, other])[:, good])
        self.waiting += good.sum()
        if self.waiting > WAITING:
            self.merge()

    def merge(self) -> np.ndarray:
        hits = np.concatenate(self.hits, 1)
        hits = hits[:, np.lexsort((hits[3], -hits[2], hits[1], hits[0]))]
        new = np.ones(hits.shape[1], bool)
        new[1:] = (hits[:2, 1:] != hits[:2, :-1]).any(0)
        first = np.flatnonzero(new)
        place = np.arange(len(new)) - np.repeat(first, np.diff(np.r_[first, len(new)]))
        last = hits[:, place == self.k - 1]
        self.bars[last[0], last[1]] = last[2]
        self.hits, self.waiting = [hits[:, place < self.k]], 0
        return self.hits[0]


def _same_label(block: dict, scores: np.ndarray, labels: np.ndarray, low: np.ndarray) -> tuple:
    """(anchor, row, slot) of pairs with one label; they have a single slot."""
    a, r = np.nonzero((scores >= low[:, None]) & (block["label"][:, None] == labels))
    return a, r, np.zeros(len(a), np.int64)


def _below_positives(block: dict, scores: np.ndarray, labels: np.ndarray, low: np.ndarray) -> tuple:
    """(anchor, row, slot) of pairs with different labels in one of the anchor's windows.

    A slot's number is that of positives with at least this score, less one: the last slot is the lowest.
    """
    low = np.maximum(low, block["floor"])
    a, r = np.nonzero((scores >= low[:, None]) & (scores <= block["limits"][:, :1]) & (block["label"][:, None] != labels))
    return a, r, (block["limits"][a] >= scores[a, r][:, None]).sum(1) - 1


def _scan(rows: DataFrame, block: dict[str, np.ndarray], pick: Callable, slots: int, k: int) -> DataFrame:
    """(anchor, slot, score, id, place): the ``k`` best rows of each slot, of those that ``pick`` takes."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        best = Best(len(block["id"]), slots, k)
        step = max(1, SCORES // len(block["id"]))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                ids = part.column("id").to_numpy()
                scores = _products(block["vector"], _matrix(part.column("vector"), block["vector"].shape[1]))
                a, r, slot = pick(block, scores, part.column("label").to_numpy(), best.low)
                other = block["id"][a] != ids[r]
                a, r = a[other], r[other]
                best.add(a, slot[other], scores[a, r], ids[r])
        anchor, slot, score, other = best.merge()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block["id"][anchor], slot, score, other)], ["anchor", "slot", "score", "id"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    hits = rows.mapInArrow(run, "anchor long, slot long, score long, id long")
    return hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _answer_windows(positives: DataFrame, negatives: DataFrame, n_slots: int, k: int, hardness: int) -> DataFrame:
    """The best ``k`` negatives of every positive's window, from those of the slots."""
    hits = F.array_sort(F.collect_list(F.struct("slot", "place", "score", "id")))
    merged, windows = F.array().cast("array<struct<slot:long,place:int,score:long,id:long>>"), []
    for slot in reversed(range(n_slots)):
        merged = F.slice(F.concat(F.expr(f"filter(hits, h -> h.slot = {slot})"), merged), 1, k)
        windows.insert(0, merged)
    of_anchor = negatives.groupBy("anchor").agg(hits.alias("hits")).select("anchor", F.array(*windows).alias("windows"))
    return (positives.join(of_anchor, "anchor")
            .select("anchor", "id", "score", F.posexplode(F.get("windows", F.col("place") - 1)).alias("at", "n"))
            .where((hardness * F.col("score") <= 100 * F.col("n.score")) & (F.col("n.score") <= F.col("score")))
            .select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("n.id").alias("negative_id"), F.col("score").alias("positive_score"), F.col("n.score").alias("negative_score")))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                        positives: int = POSITIVES, negatives: int = NEGATIVES, hardness: int = HARDNESS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``anchors``.

    An anchor's positives are the ``positives`` best vectors of its label, and a positive's negatives
    the ``negatives`` best of its window.  Rows with a null id, label or vector, or with a component
    that is null or not finite, take no part.  Of vectors of different lengths, only the components
    that both have count.  Rows with the anchor's id are never its partners; other rows that repeat an
    id count each, and of anchors that do, the one with the smallest label and vector stands for all.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = usable_vectors(vectors, id_col, label_col, vector_col)
    chosen = cut(usable_vectors(anchors, id_col, label_col, vector_col).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*"))
    count, width = chosen.agg(F.count("*"), F.max(F.size("vector"))).first()
    folder, blocks = work_dir(spark, "negatives"), -(-count * max(width or 0, 1) // BLOCK_NUMBERS)
    for number in range(blocks):
        taken = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not len(taken):
            continue
        lists = taken.column("vector").chunk(0)
        block = {"id": taken.column("id").to_numpy(), "label": taken.column("label").to_numpy(), "vector": _matrix(lists, width)}
        friends = cut(_scan(rows, block, _same_label, 1, positives))
        scores = friends.select("anchor", "place", "score").toArrow()
        limits = np.full((len(taken), positives), LOWEST)
        by_id = np.argsort(block["id"])
        limits[by_id[np.searchsorted(block["id"], scores.column("anchor"), sorter=by_id)], scores.column("place").to_numpy() - 1] = scores.column("score")
        floors = np.where(limits >= 0, -(-hardness * np.maximum(limits, 0) // 100), np.iinfo(np.int64).max)
        found = _scan(rows, block | {"limits": limits, "floor": floors.min(1)}, _below_positives, positives, negatives)
        _answer_windows(friends, found, positives, negatives, hardness).write.parquet(f"{folder}/block-{number}")
    return spark.read.schema(PAIRS).option("recursiveFileLookup", "true").parquet(folder) if blocks else spark.createDataFrame([], PAIRS)
