"""Byte-level BPE encoding and decoding, for all new words of a partition's slice at a time.

Words are contracted together, a pair of each in every step; long ones by recursive SQL, which
takes more pairs in a step.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The vocabulary's split pattern: each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 1_000_000
KNOWN_WORDS = 200_000
LONG_WORD = 64

#: Stands for the rank of a pair that isn't in the merge table.
NO_RANK = 1 << 30

#: Long words would take as many steps as they have pairs.  Here a step contracts all pairs of the
#: lowest rank that don't overlap, unless a merge of the new token comes before it.  Rows of ``state``
#: are tokens of words; ``rank`` is that of the token merged with its right neighbour, and ``best``
#: the word's lowest.  Words without a pair in the merge table are done.
_CONTRACT_LONG = """
with recursive state as (
  select word, pos, token, rank, min(rank) over (partition by word) as best
  from (select n.word, n.pos, n.token, m.merged as rank
        from (select *, lead(token) over (partition by word order by pos) as next from start) n
        left join merges m on m.pair = n.token::bigint * 4294967296 + n.next)
  union all
  select word, pos, token, rank, min(rank) over (partition by word)
  from (select n.word, n.pos, n.token, m.merged as rank
        from (select *, lead(token) over (partition by word order by pos) as next
              from (select word, pos, if(chosen, best, token) as token
                    from (select *, coalesce(lag(chosen) over (partition by word order by pos), false) as swallowed
                          from (select *, hit and if(best in (select merged from early), nth_hit = 1,
                                                     row_number() over (partition by word, hit, nth - nth_hit order by pos) % 2 = 1) as chosen
                                from (select *, row_number() over (partition by word, hit order by pos) as nth_hit
                                      from (select word, pos, token, best, coalesce(rank = best, false) as hit,
                                                   row_number() over (partition by word order by pos) as nth
                                            from state where best is not null))))
                    where not swallowed)) n
        left join merges m on m.pair = n.token::bigint * 4294967296 + n.next)
)
select word, list(token order by pos) as tokens from state where best is null group by word order by word
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Codec:
    """Encodes and decodes slices of texts in one Python worker."""

    latest: Codec | None = None

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Codec:
        """The worker's codec from an earlier task if it has the same vocabulary, with the words it knows."""
        if cls.latest is None or cls.latest.ranks != ranks:
            cls.latest = cls(ranks)
        return cls.latest

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pattern, self.known = ranks, regex.compile(PATTERN), {}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        found = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(found, dtype=np.int64).T
        order = np.argsort(left * (1 << 32) + right)
        self.left, self.right, self.merged = left[order], right[order], merged[order]
        self.pairs = self.left * (1 << 32) + self.right
        spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            spelled[rank] = token
        self.spelled, self.sql = pa.array(spelled, pa.binary()), None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of adjoining tokens."""
        pair = left * (1 << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_RANK)

    def _contract(self, word: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens in the order of their words, and where each word's begin; ``word`` ascends.

        Each step merges every word's leftmost pair of the lowest rank, and works out the ranks of
        the pairs beside it anew.  Words without a pair in the merge table are done.
        """
        done = []
        token = token.astype(np.int64)
        rank = np.append(np.where(word[1:] == word[:-1], self._rank(token[:-1], token[1:]), NO_RANK), NO_RANK)
        while len(word):
            begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), begin)
            going = best < NO_RANK << 32
            keep = np.repeat(going, np.diff(np.r_[begin, len(word)]))
            done.append((word[~keep], token[~keep]))
            at = best[going] & (1 << 32) - 1
            token[at] = rank[at]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            word, token, rank = word[keep], token[keep], rank[keep]
            for one in (at, at[at > 0] - 1):
                after = np.minimum(one + 1, len(word) - 1)
                rank[one] = np.where((after > one) & (word[after] == word[one]), self._rank(token[one], token[after]), NO_RANK)
        word, token = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word = word[order]
        return token[order].astype(np.int32), np.flatnonzero(np.r_[True, word[1:] != word[:-1], True])

    def _contract_long(self, word: np.ndarray, pos: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.sql is None:
            first = np.r_[self.left[self.merged < self.left], self.right[self.merged < self.right]]
            self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
            for name, table in (("merges", pa.table({"pair": self.pairs, "merged": self.merged.astype(np.int32)})),
                                ("early", pa.table({"merged": np.unique(first).astype(np.int32)}))):
                self.sql.register("loaded", table)
                self.sql.execute(f"create table {name} as from loaded")
                self.sql.unregister("loaded")
        self.sql.register("start", pa.table({"word": word, "pos": pos.astype(np.int32), "token": token}))
        lists = self.sql.sql(_CONTRACT_LONG).to_arrow_table()["tokens"].combine_chunks()
        self.sql.unregister("start")
        return lists.values.to_numpy(), lists.offsets.to_numpy()

    def _learn(self, words: list[str]) -> None:
        """Add the tokens of new words, as the bytes of 32-bit ids."""
        hard = []
        for word in words:
            spelled = word.encode()
            if spelled in self.ranks:
                self.known[word] = np.int32(self.ranks[spelled]).tobytes()
            else:
                hard.append((word, spelled))
        self._add([h for h in hard if len(h[1]) <= LONG_WORD], long=False)
        self._add([h for h in hard if len(h[1]) > LONG_WORD], long=True)

    def _add(self, words: list[tuple[str, bytes]], long: bool) -> None:
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            sizes = np.array([len(s) for _, s in part])
            tokens = self.single[np.frombuffer(b"".join(s for _, s in part), dtype=np.uint8)]
            word = np.repeat(np.arange(len(part), dtype=np.int32), sizes)
            places = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids, ends = self._contract_long(word, places, tokens) if long else self._contract(word, tokens)
            coded, ends = ids.tobytes(), (ends * 4).tolist()
            for (spelled, _), lo, hi in zip(part, ends[:-1], ends[1:]):
                self.known[spelled] = coded[lo:hi]

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = [self.pattern.findall(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        self._learn(list({word for words in split for word in words} - self.known.keys()))
        coded = [b"".join([self.known[word] for word in words]) for words in split]
        ends = np.cumsum([0] + [len(c) // 4 for c in coded])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), dtype=np.int32)))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The bytes that each list of tokens spells."""
        ends = tokens.offsets.to_numpy()
        letters = self.spelled.take(tokens.values[ends[0]:ends[-1]])
        starts = np.frombuffer(letters.buffers()[1], dtype=np.int32)[letters.offset:][ends - ends[0]]
        return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(starts), letters.buffers()[2]])


def encode_and_decode(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as ``row`` with ``tokens`` and ``decoded``, the bytes that the tokens spell.

    Whole texts are encoded as ordinary text, without special tokens; null counts as empty and has
    no tokens.  A partition's new words are encoded together, a slice of its texts at a time, so
    memory holds a slice, the vocabulary and a bounded table of words met before.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(ranks.value)
        for batch in batches:
            texts = batch.column("body")
            sizes = np.cumsum([0] + [len(t) for t in texts.to_pylist()])
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SLICE_CHARS, side="right")) - 1)
                tokens = codec.encode(texts[at:to].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row")[at:to], tokens, codec.decode(tokens)], ["row", "tokens", "decoded"])
                at = to

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    schema = rows.select("row", F.array(F.lit(1)).alias("tokens"), F.lit(b"").alias("decoded")).schema
    return rows.mapInArrow(run, schema)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of what they decode to."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))


def token_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``docs``."""
    keyed = docs.select("doc_id", "text").select(F.struct("doc_id").alias("key"), "text")
    coded = encode_and_decode(keyed, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return coded.select("row.key.doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
