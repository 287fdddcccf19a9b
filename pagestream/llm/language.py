"""Language identification by cross-parsing: the language whose text explains a document in the fewest phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

SAMPLE_TEXTS = 48
SAMPLE_CHARS = 1200
PIECE = 256
SLICE_BYTES = 4_000_000
#: Of 256 byte values: 0 for what separates words, else a letter's own class, capitals as small letters.
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:192] = np.arange(27, 91)
_CLASS[192:256] = np.arange(91, 155)
CLASSES = 155


def held_out(id_col: str) -> Column:
    """True for the fourth of all documents that labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def spell(data: np.ndarray) -> np.ndarray:
    """Classes of bytes, with runs of separators as one."""
    classes = _CLASS[data]
    keep = np.ones(len(classes), dtype=bool)
    keep[1:] = (classes[1:] != 0) | (classes[:-1] != 0)
    return classes[keep]


def suffix_automaton(classes: list[int]) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``classes``; 0 is none, row 1 the start."""
    size = 2 * len(classes) + 2
    steps = np.zeros((size, CLASSES), dtype=np.int32)
    link, length = [0] * size, [0] * size
    last, used = 1, 2
    for c in classes:
        new, used = used, used + 1
        length[new] = length[last] + 1
        p = last
        while p and not steps[p, c]:
            steps[p, c] = new
            p = link[p]
        if not p:
            link[new] = 1
        else:
            q = int(steps[p, c])
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy, used = used, used + 1
                steps[copy] = steps[q]
                length[copy], link[copy] = length[p] + 1, link[q]
                link[q] = link[new] = copy
                while p and steps[p, c] == q:
                    steps[p, c] = copy
                    p = link[p]
        last = new
    return steps[:used]


def phrases(pieces: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Into how many longest matches each row of ``pieces`` (classes, -1 for the end) falls."""
    flat, width = steps.ravel(), steps.shape[1]
    state = np.ones(len(pieces), dtype=np.int64)
    count = np.ones(len(pieces), dtype=np.int64)
    for column in np.ascontiguousarray(pieces.T):
        live = int(np.searchsorted(-column, 1))  # rows are sorted by length, the longest first
        c = column[:live]
        after = flat[state[:live] * width + c]
        ended = after == 0
        count[:live] += ended
        state[:live] = np.where(ended, np.maximum(flat[width + c], 1), after)
    return count


class Languages:
    """One automaton per language, built once in a Python worker."""

    latest: tuple[dict[str, bytes], Languages] | None = None

    def __init__(self, samples: dict[str, bytes]):
        self.names = sorted(samples)
        self.steps = [suffix_automaton(spell(np.frombuffer(samples[n], dtype=np.uint8)).tolist()) for n in self.names]

    @classmethod
    def of(cls, samples: dict[str, bytes]) -> Languages:
        if cls.latest is None or cls.latest[0] != samples:
            cls.latest = samples, cls(samples)
        return cls.latest[1]

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language of each text, and how far it is ahead of the second, from 0 to 1."""
        rows, owner = [], []
        for i, text in enumerate(texts):
            classes = spell(np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)).astype(np.int16)
            full = np.full(-(-max(len(classes), 1) // PIECE) * PIECE, -1, dtype=np.int16)
            full[:len(classes)] = classes
            rows.append(full.reshape(-1, PIECE))
            owner.append(np.full(len(rows[-1]), i))
        pieces, owner = np.concatenate(rows), np.concatenate(owner)
        order = np.argsort(-(pieces >= 0).sum(axis=1), kind="stable")
        pieces, owner = pieces[order], owner[order]
        counts = np.stack([np.bincount(owner, phrases(pieces, s), len(texts)) for s in self.steps])
        best = counts.argmin(axis=0)
        ranked = np.sort(counts, axis=0)
        second = ranked[1] if len(counts) > 1 else 2 * ranked[0]
        return [self.names[b] for b in best], 1 - ranked[0] / second


def labelled_samples(docs: DataFrame, id_col: str, text_col: str, lang_col: str, texts: int, chars: int) -> dict[str, bytes]:
    """Per language, the beginnings of ``texts`` labelled documents in the order of a hash of their ids.

    ``texts`` and ``chars`` bound what the models are fitted on, and so what reaches the driver.
    """
    labelled = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & F.col(text_col).rlike("\\p{L}")).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, 1, chars).alias("text"), F.xxhash64(id_col).alias("turn"))
    first = labelled.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("turn", "text"))).where(F.col("n") <= texts)
    rows = first.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")).collect()
    return {r.lang: r.text.encode() for r in rows}


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """(id, held_out, lang_pred, score) for every row of ``docs``.

    A suffix automaton of sample text per language gives the longest match at each place of a
    document; going on behind each match cuts the whole text into phrases, in pieces of
    ``PIECE`` letters that are parsed side by side.  The language that needs the fewest phrases
    wins, and the first by name among equals.  ``score`` is the share of phrases that it saves
    against the second.  Texts that are null or hold no letter are ``und`` with score 0, and so are
    all where there is no labelled text to learn from.
    """
    samples = docs.sparkSession.sparkContext.broadcast(labelled_samples(docs, id_col, text_col, lang_col, sample_texts, sample_chars))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out(id_col), F.lit(False)).alias("held_out"),
                       F.when(F.col(text_col).rlike("\\p{L}"), F.col(text_col)).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([0] + [len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("body")])
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SLICE_BYTES, side="right")) - 1)
                part = batch.slice(at, to - at)
                known = part.column("body").is_valid().to_numpy(zero_copy_only=False) & bool(samples.value)
                names, scores = np.full(len(part), "und", dtype=object), np.zeros(len(part))
                if known.any():
                    names[known], scores[known] = Languages.of(samples.value).judge(part.column("body").filter(pa.array(known)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"), pa.array(names, pa.string()),
                                                  pa.array(scores)], ["id", "held_out", "lang_pred", "score"])
                at = to

    schema = rows.select(F.col("id"), "held_out", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with the share of phrases it saves."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang"))
