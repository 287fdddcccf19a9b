"""Toxicity of whole texts: a support vector machine on a gapped-subsequence kernel with learnt landmarks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pagestream.llm.language import held_out
from pagestream.llm.storage import cut

SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 20_000
LANDMARKS = 64
DECAY = 0.5
FLOOR = 0.7
SHARPEN = 4
SMOOTH = 60
COVER = 3
KNOWN_WORDS = 300_000
THRESHOLD = 0.3

_JUNK = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_GAPS = [(a, b, DECAY ** (a + b)) for a in (0, 1) for b in (0, 1)]


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of three letters with at most one letter skipped at each step: (word, triple, weight).

    A word is given with ``^`` before it and, unless it stands for all words that begin so, ``$`` behind.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64) & 0xFFFFF
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = []
    for a, b, weight in _GAPS:
        n = max(len(codes) - 2 - a - b, 0)
        mid, end = 1 + a, 2 + a + b
        same = owner[:n] == owner[end:end + n]
        triple = (codes[:n] << 40) | (codes[mid:mid + n] << 20) | codes[end:end + n]
        found.append((owner[:n][same], triple[same], np.full(int(same.sum()), weight)))
    return tuple(np.concatenate(x) for x in zip(*found))


@dataclass
class Kernel:
    """Subsequence kernel between words and landmarks, relative to the landmark's own value, sharpened by a power.

    A word that contains a whole landmark has the value 1, whatever else it contains.
    """

    landmarks: list[str]

    def __post_init__(self):
        owner, triple, weight = _triples(self.landmarks)
        norm = np.bincount(owner, weight ** 2, len(self.landmarks))
        order = np.argsort(triple, kind="stable")
        self.owner, self.weight = owner[order], (weight / norm[owner])[order]
        self.triples, self.first, self.count = np.unique(triple[order], return_index=True, return_counts=True)

    def __call__(self, words: list[str]) -> dict[str, np.ndarray]:
        """The values of all words that have one of ``FLOOR`` or more; lower ones count as 0."""
        if not words or not self.landmarks:
            return {}
        owner, triple, weight = _triples([f"^{w}$" for w in words])
        at = np.minimum(np.searchsorted(self.triples, triple), len(self.triples) - 1)
        known = self.triples[at] == triple
        owner, at, weight = owner[known], at[known], weight[known]
        times = self.count[at]
        entry = np.repeat(self.first[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        many = len(self.landmarks)
        values = np.bincount(np.repeat(owner, times) * many + self.owner[entry], np.repeat(weight, times) * self.weight[entry],
                             len(words) * many).reshape(-1, many)
        values = np.where(values >= FLOOR, np.minimum(values, 1) ** SHARPEN, 0).astype(np.float32)
        return {words[w]: values[w] for w in np.flatnonzero(values.any(axis=1))}


def words_of(text: str) -> list[str]:
    """Lower-case words without ASCII punctuation, in or around them."""
    return text.lower().encode().translate(None, _JUNK).decode().split()


class Scorer:
    """Measures whole texts against the landmarks, keeping the words met in earlier texts."""

    latest: tuple[tuple, Scorer] | None = None

    def __init__(self, landmarks: list[str], weights: np.ndarray, bias: float):
        self.kernel, self.weights, self.bias, self.known = Kernel(landmarks), weights, bias, {}

    @classmethod
    def of(cls, model: tuple) -> Scorer:
        if cls.latest is None or cls.latest[0] is not model:
            cls.latest = model, cls(*model)
        return cls.latest[1]

    def features(self, texts: list[str]) -> np.ndarray:
        """The kernel value of each text and landmark: the sum over words, by the text's length.

        ``SMOOTH`` words are added to the length, so that a few words alone prove little.
        """
        split = [words_of(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list({w for words in split for w in words} - self.known.keys())
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            self.known.update(dict.fromkeys(part))
            self.known.update(self.kernel(part))
        out = np.zeros((len(texts), len(self.kernel.landmarks)))
        for i, words in enumerate(split):
            if near := [v for v in map(self.known.get, words) if v is not None]:
                out[i] = np.sum(near, axis=0) * SMOOTH / (len(words) + SMOOTH)
        return out

    def margins(self, texts: list[str]) -> np.ndarray:
        return self.features(texts) @ self.weights + self.bias


def choose_landmarks(toxic: list[str], clean: list[str], most: int) -> list[str]:
    """Words and beginnings of words that are much commoner in toxic texts.

    Each choice is the one with the most evidence in the toxic texts that hold fewer than
    ``COVER`` earlier ones, where evidence is how much oftener it stands in toxic text.
    """
    def forms(text: str) -> list[str]:
        words = [f"^{w}$" for w in words_of(text)]
        return [w[:n] for w in words for n in range(5, min(len(w), 12))] + [w for w in words if len(w) > 4]

    within: dict[str, set[int]] = {}
    bad: Counter[str] = Counter()
    for i, text in enumerate(toxic):
        found = Counter(forms(text))
        bad.update(found)
        for form in found:
            within.setdefault(form, set()).add(i)
    within = {f: texts for f, texts in within.items() if len(texts) > 1 + len(toxic) // 500}
    good = Counter(f for text in clean for f in forms(text) if f in within)
    lengths = sum(map(len, clean)) / max(sum(map(len, toxic)), 1)
    rarity = {f: np.log(bad[f] * lengths / (good[f] + 0.5)) for f in within}
    within = {f: within[f] for f in sorted(within) if rarity[f] > 2}
    chosen: list[str] = []
    held: Counter[int] = Counter()
    while within and len(chosen) < most:
        best = max(within, key=lambda f: (len(within[f]) * rarity[f], len(f)))
        chosen.append(best)
        held.update(texts := within.pop(best))
        covered = {t for t in texts if held[t] >= COVER}
        within = {f: left for f, texts in within.items() if len(left := texts - covered) > 1}
    return chosen


def fit(toxic: list[str], clean: list[str], landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray, float]:
    """(landmarks, weights, bias) from labelled texts.

    The Nystrom map turns kernel values with the landmarks into coordinates, in which a linear
    machine is trained on the hinge loss; the weights returned take kernel values directly.  They
    are scaled so that a logistic curve of the margin fits the labels.
    """
    words = choose_landmarks(toxic, clean, landmarks)
    if not words or not clean:
        return [], np.zeros(0), -3.0
    scorer = Scorer(words, np.ones(len(words)), 0.0)
    between = np.stack([scorer.kernel([w]).get(w, np.zeros(len(words))) for w in (w.strip("^$") for w in words)])
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.1))) @ vectors.T
    x, y = scorer.features(toxic + clean) @ root, np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    cost = np.where(y > 0, 0.5 / len(toxic), 0.5 / len(clean))
    w, b = np.zeros(x.shape[1]), 0.0
    for step in range(1, 3001):
        wrong = cost * y * (y * (x @ w + b) < 1)
        rate = 50 / (50 + step)
        w += rate * (x.T @ wrong - 1e-4 * w)
        b += rate * wrong.sum()
    margin, slope, shift = x @ w + b, 1.0, 0.0
    for _ in range(3000):
        error = (y > 0) - 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        slope, shift = slope + (error * margin).mean(), shift + error.mean()
    return words, slope * (root @ w), float(slope * b + shift)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   texts: int, chars: int) -> tuple[list[str], list[str]]:
    """Toxic and clean texts to learn from: of each, the first ``texts`` by a hash of the id, up to ``chars`` long."""
    known = labels.where(~held_out(id_col) & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).alias("label"))
    fair = docs.where(F.length(text_col).between(1, chars)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    turn = F.xxhash64("id")
    able = cut(fair.select("id").join(known.where("label in (0, 1)"), "id"))
    # Twice as many hashes as are wanted lie below this bound, so that only these are ranked.
    share = able.groupBy("label").count().select("label", F.least(F.lit(1.0), (2.0 * texts + 100) / F.col("count")).alias("share"))
    first = Window.partitionBy("label").orderBy(turn, "id")
    chosen = (able.join(F.broadcast(share), "label").where(turn / 2.0 ** 64 + 0.5 <= F.col("share"))
              .withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts).select("id", "label").distinct())
    rows = fair.join(F.broadcast(chosen), "id").select("label", "text").collect()
    return [r.text for r in rows if r.label == 1], [r.text for r in rows if r.label == 0]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> DataFrame:
    """Each row of ``docs`` as ``row`` with a score from 0 to 1, higher for a likelier toxic text.

    Words count by their likeness to landmark words, measured on subsequences of letters, so
    skipped, inserted and punctuated letters lower it only a little.  The model is fitted on a bounded sample of labelled rows; every row's whole text is
    scored.  Null and empty texts score as texts without any suspicious word; without labelled
    rows of both kinds all texts do.
    """
    toxic, clean = labelled_texts(docs, labels, id_col, text_col, label_col, sample_texts, sample_chars)
    model = docs.sparkSession.sparkContext.broadcast(fit(toxic, clean))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer.of(model.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                margin = scorer.margins(part.column("body").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["row", "score"])

    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and 1 where it reaches the threshold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("row.doc_id", F.coalesce(held_out("row.doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
