"""Lines that nearly repeat an earlier line of the corpus, by an exact set-similarity join on their words.

Lines are sets of lower-case words, and match at a Jaccard similarity of 0.8 or more.  Two such
sets of a and b words have at most (a + b) / 9 words in only one of them.  The domain of words is
cut into parts, and the words of a line within one part make a signature.  As each differing word
spoils one part at most, similar lines share one among the first k + 1 signatures of both in any
common order, k being the most words that may differ.  The order here is by how unlikely a
signature is, so that lines seldom meet by chance, however often their words occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pagestream.llm.shingles import U64, distinct, mix, slices, word_chunks
from pagestream.llm.storage import cut, cut_texts

#: A word counts as frequent from this share of all words on, which at most 1 / FREQUENT words can reach.
FREQUENT = 2e-5
#: Up to this many words, a sketch of 64 cells tells lines apart.
SHORT = 64
#: Signatures are compared in so many shares, and one more for every ``SHARE`` words of the corpus.
SHARES, SHARE = 512, 2_000_000
#: So many signatures are dealt to the shares at a time.
DEALT = 1_000_000
#: Bits of the filter that picks the lines to compare; it passes all of these, and few others.
FILTER_BITS = 1 << 26


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of some texts, with the position of each one's text and its number in it, from 0."""
    split = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), "\n")
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return split.flatten(), owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _frequent_words(counts: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Hashes of the frequent words, and how unlikely each is, in sixteenths of a bit; and the number of all words.

    ``counts`` has (set, n) rows of ``_often``; the order of words only steers the work, so what
    falls short in some batches does no harm.
    """
    counts = cut(counts.groupBy(F.col("set").alias("word")).agg(F.sum("n").alias("count")))
    total = counts.where("word = 0").agg(F.sum("count")).first()[0] or 0
    rows = counts.where((F.col("word") != 0) & (F.col("count") >= FREQUENT * total)).toPandas().sort_values("word")
    words = rows["word"].to_numpy(dtype=np.int64).view(U64)
    order = np.argsort(words)
    return (words[order], _unlikely(rows["count"].to_numpy(dtype=np.int64)[order] / max(total, 1))), total


def _unlikely(share: np.ndarray | float) -> np.ndarray:
    return np.rint(-16 * np.log2(share)).astype(np.int64)


def _by_line(words: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The order of words within their lines; sorting by one number that holds the line and most of the word is fastest."""
    key = ((line - line[:1]).astype(U64) << U64(40)) | (words >> U64(24))
    order = np.argsort(key)
    clash = (np.diff(key[order]) == 0) & (np.diff(words[order]) != 0)
    return np.lexsort((words, line)) if clash.any() else order


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some lines with words at a time: text ids, line numbers, the lines' distinct words in a row, and where each line begins."""
    for batch in batches:
        for part in slices(batch, "text"):
            ids = part.column("id").to_numpy(zero_copy_only=False)
            lines, owner, number = _lines(part.column("text"))
            at = 0
            for words, begin in word_chunks(lines):
                line = np.repeat(np.arange(at, at + len(begin) - 1), np.diff(begin))
                at += len(begin) - 1
                words = words[_by_line(words, line)]
                new = np.r_[True, (words[1:] != words[:-1]) | (line[1:] != line[:-1])][:len(words)]
                words, line = words[new], line[new]
                starts = np.flatnonzero(np.r_[True, line[1:] != line[:-1]][:len(line)])
                if len(starts):
                    yield ids[owner[line[starts]]], number[line[starts]], words, starts


def _names(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two values that identify a set: a sum of hashes, and a sketch with the parity of its words in each of 64 cells.

    No more bits differ between two sketches than words do between the sets.
    """
    return (np.add.reduceat(mix(words), starts).view(np.int64),
            np.bitwise_xor.reduceat(U64(1) << (words & U64(63)), starts).view(np.int64))


def _finer(words: np.ndarray, starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Half of a sketch of 128 cells, for lines of more than ``SHORT`` words; the plain sketch holds the sum of both halves."""
    bits = np.where(words & U64(64), U64(1) << (words & U64(63)), U64(0))
    return np.where(n > SHORT, np.bitwise_xor.reduceat(bits, starts), U64(0)).view(np.int64)


_PLACE = ["id", "line", "set", "sketch", "n", "fine"]


def _often(words: np.ndarray) -> pa.RecordBatch:
    """Rows without id that count words, as set and n: those with at least half the share of a frequent word here, and all as word 0."""
    found, count = np.unique(words, return_counts=True)
    often = count >= max(2, FREQUENT / 2 * len(words))
    none = pa.nulls(int(often.sum()) + 1, pa.int64())
    return pa.RecordBatch.from_arrays([none, none, pa.array(np.r_[found[often], U64(0)].view(np.int64)), none,
                                       pa.array(np.r_[count[often], len(words)]), none], _PLACE)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, line, set, sketch, n, fine) of every line that has words: its size and sketches; and the rows of ``_often``."""
    for ids, numbers, words, starts in _sets(batches):
        n = np.diff(np.r_[starts, len(words)])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, numbers, *_names(words, starts), n, _finer(words, starts, n))], _PLACE)
        yield _often(words)


def _first(owner: np.ndarray, unlikely: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions of the ``count[i]`` most unlikely entries of each owner i; owners ascend, and the earlier of equal entries comes first."""
    order = np.argsort((owner << 24) - np.minimum(unlikely, (1 << 24) - 1), kind="stable")
    at = np.arange(len(owner))
    begin = np.maximum.accumulate(np.where(np.r_[True, owner[1:] != owner[:-1]][:len(owner)], at, 0))
    return order[at - begin < count[owner]]


def _in_band(words: np.ndarray, line: np.ndarray, unlikely: np.ndarray, n: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k + 1 signatures of some lines in a size band, their lines, and the lines that don't fill more than k parts."""
    parts = np.maximum(1, 0.53 * 2.0 ** band).astype(U64)
    part = ((words >> U64(32)) * parts[line]) >> U64(32)
    begin = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (line[1:] != line[:-1])][:len(line)])
    if not len(begin):
        return words[:0], line[:0], line[:0]
    owner = line[begin]
    found = mix(np.add.reduceat(mix(words ^ U64(7)), begin) + part[begin] * U64(0x9E3779B97F4A7C15) + band[owner].astype(U64))
    most = (n + np.minimum(5 * n // 4, 2 ** (band + 1) - 1)) // 9
    filled = np.bincount(owner, minlength=len(n))
    first = _first(owner, np.add.reduceat(unlikely, begin), most + 1)
    return found[first], owner[first], np.flatnonzero((filled > 0) & (filled <= most))


def _signatures(frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes (signature, set, sketch, n, fine): what similar lines share, of equal lines close together only once.

    A line has signatures in its own size band, a power of two, and in the next one if a similar line
    may be there.  Lines that fill too few parts, nearly all very short, meet by their most unlikely words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, known = frequent.value
        # Of frequent words that begin with the same 20 bits, one counts as frequent.
        index = np.zeros(1 << 20, dtype=np.int32)
        index[often >> U64(44)] = np.arange(len(often))
        for _, _, words, starts in _sets(batches):
            sets, sketches = _names(words, starts)
            n = np.diff(np.r_[starts, len(words)])
            line = np.repeat(np.arange(len(n)), n)
            unlikely = np.full(len(words), _unlikely(FREQUENT))
            if len(often):
                at = index[words >> U64(44)]
                unlikely = np.where(often[at] == words, known[at], unlikely)
            once = np.zeros(len(n), dtype=bool)
            once[np.unique(sets, return_index=True)[1]] = True
            band = np.frexp(n)[1].astype(np.int64) - 1
            own = once[line]
            next_too = (once & (5 * n // 4 >= 2 ** (band + 1)))[line]
            found, owner, few = zip(*(_in_band(words[some], line[some], unlikely[some], n, b) for some, b in ((own, band), (next_too, band + 1))))
            sparse = np.zeros(len(n), dtype=bool)
            sparse[np.concatenate(few)] = True
            short = sparse[line]
            alone = np.flatnonzero(short)[_first(line[short], unlikely[short], n - -(-4 * n // 5) + 1)]
            signature = np.concatenate([*found, mix(words[alone] + U64(1))])
            owner = np.concatenate([*owner, line[alone]])
            yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), *(pa.array(x[owner]) for x in (sets, sketches, n, _finer(words, starts, n)))],
                                             ["signature", "set", "sketch", "n", "fine"])
    return run


def _deal(frequent: Broadcast, shares: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals the signatures to shares by value: a row has many of one share as lists, shortest lines first, which takes little room.

    32 bits of a signature tell it from others of its share, and 32 bits of a set's name from others with its sketch.
    """
    def rows(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        signature, name, sketch, n, fine = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in range(5))
        share = ((signature.view(U64) >> U64(32)) * U64(shares)) >> U64(32)
        order = np.argsort((share << U64(32)) | n.astype(U64))
        share = share[order]
        begin = np.flatnonzero(np.r_[True, share[1:] != share[:-1]][:len(share)])
        offsets = pa.array(np.r_[begin, len(share)].astype(np.int32))
        lists = (x[order] for x in (signature.astype(np.int32), name.astype(np.int32), sketch, n.astype(np.int32), fine))
        return pa.RecordBatch.from_arrays([pa.array(share[begin].view(np.int64)), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists)],
                                          ["share", "signature", "name", "sketch", "n", "fine"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in _signatures(frequent)(batches):
            held.append(batch)
            if sum(map(len, held)) >= DEALT:
                yield rows(held)
                held = []
        if held:
            yield rows(held)
    return run


def _with_partner(begin: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Whether each line may be similar to another one of its group, which begins at ``begin`` and has ``size`` lines.

    A line is done with its first partner, so lines that are all alike take one step each.
    """
    found = np.zeros(len(size), dtype=bool)
    seeking, step = np.flatnonzero(size > 1), 1
    while len(seeking):
        first, count = begin[seeking], size[seeking]
        other = first + (seeking - first + step) % count
        # In the second half of its round, a line only meets those that were done before they came to it.
        due = (2 * step <= count) | found[other]
        a, b = seeking[due], other[due]
        fits = _possible(lines[:, a], lines[:, b])
        found[a[fits]] = True
        found[b[fits]] = True
        step += 1
        seeking = seeking[~found[seeking] & (step < count)]
    return found


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes (signature, name, sketch) of the lines that may be similar to another one with their signature; rows come by share."""
    def partners(rows: pa.Table) -> pa.RecordBatch:
        lists = [rows[c].combine_chunks() for c in ("signature", "name", "sketch", "n", "fine")]
        share = np.repeat(rows["share"].to_numpy(), pc.list_value_length(lists[0]).to_numpy())
        signature, name, *lines = (x.flatten().to_numpy() for x in lists)
        signature = (share << 32) | signature.view(np.uint32)
        order = np.argsort(signature)
        same = signature[order[1:]] == signature[order[:-1]]
        order = order[(np.r_[False, same] | np.r_[same, False])[:len(order)]]
        order = order[np.lexsort((name[order], signature[order]))]
        signature, name, lines = signature[order], name[order], np.array([x[order] for x in lines], dtype=np.int64)
        new = np.r_[True, (signature[1:] != signature[:-1]) | (name[1:] != name[:-1]) | (lines[0, 1:] != lines[0, :-1])][:len(name)]
        signature, name, lines = signature[new], name[new], lines[:, new]
        first = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]][:len(name)])
        size = np.diff(np.r_[first, len(name)])
        found = _with_partner(np.repeat(first, size), np.repeat(size, size), lines)
        return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (signature, name.view(np.uint32).astype(np.int64), lines[0])],
                                          ["signature", "name", "sketch"])

    held = None
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            share = rows["share"].to_numpy()
            last = int(np.searchsorted(share, share[-1]))
            if last:
                yield partners(rows.slice(0, last))
            held = rows.slice(last)
    if held is not None:
        yield partners(held)


def _slots(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Each line's bit in the filter."""
    return mix(mix(ids.astype(np.int64).view(U64)) + numbers.astype(U64)) & U64(FILTER_BITS - 1)


def _filter(lines: DataFrame) -> np.ndarray:
    """A filter of fixed size that passes the given lines (id, line)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = _slots(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "line")))
            yield pa.RecordBatch.from_arrays([pa.array((slot >> U64(6)).view(np.int64)), pa.array((U64(1) << (slot & U64(63))).view(np.int64))], ["at", "bits"])

    cells = lines.mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[cells["at"].to_numpy(dtype=np.int64)] = cells["bits"].to_numpy(dtype=np.int64)
    return bits.view(U64)


def _texts(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """(id, line, words) with the texts of the given lines (id, line), and of a few others."""
    passing = rows.sparkSession.sparkContext.broadcast(_filter(lines))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, owner, number = _lines(part.column("text"))
                ids = part.column("id").to_numpy(zero_copy_only=False)[owner]
                slot = _slots(ids, number)
                wanted = (passing.value[slot >> U64(6)] >> (slot & U64(63))) & U64(1) == 1
                yield pa.RecordBatch.from_arrays([pa.array(ids[wanted]), pa.array(number[wanted]), texts.filter(pa.array(wanted)).cast(pa.string())],
                                                 ["id", "line", "words"])

    return cut_texts(rows.mapInArrow(run, "id long, line long, words string").distinct())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether the words of both lines of a pair are similar, as ``similar``.

    Rows that repeat an id may have other words at the same place; these are left out.
    """
    def sets(lines: pa.Array) -> Iterator[np.ndarray]:
        return (distinct(words[lo:hi]) for words, begin in word_chunks(lines) for lo, hi in zip(begin[:-1], begin[1:]))

    def fits(words: np.ndarray, spot: int, sketch: int) -> bool:
        name, own = _names(words, np.array([0]))
        return (int(name[0]) ^ spot) & 65535 == 0 and own[0] == sketch

    for batch in batches:
        for part in slices(batch, "words_a"):
            similar, meant = [], []
            keys = [zip(*(pc.struct_field(part.column(s), f).to_pylist() for f in ("spot", "sketch"))) for s in "ab"]
            for a, b, key_a, key_b in zip(sets(part.column("words_a")), sets(part.column("words_b")), *keys):
                meant.append(fits(a, *key_a) and fits(b, *key_b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= 80 * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(similar, pa.bool_())],
                                             ["a", "b", "similar"]).filter(pa.array(meant, pa.bool_()))


_AT = "struct<id:long,spot:long,sketch:long>"
_NEVER = (1 << 63) - 1
_PAIR = f"a {_AT}, b {_AT}, last boolean"
_HELD = ["signature", "id", "spot", "sketch", "n", "fine"]
#: So many times more candidates of a line are tried when those before weren't similar.
MORE = 64


def _possible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines keep the bounds of sketch and size that every two similar lines keep; rows are sketch, n and fine."""
    (sketch_a, n_a, fine_a), (sketch_b, n_b, fine_b) = a, b
    count = lambda x: np.bitwise_count(x.view(U64)).astype(np.int64)
    apart, both = sketch_a ^ sketch_b, n_a + n_b
    near = 9 * count(apart) <= both
    at = np.flatnonzero(near)
    n_a, n_b, apart, both, fine = n_a[at], n_b[at], apart[at], both[at], fine_a[at] ^ fine_b[at]
    least = np.minimum(n_a, n_b)
    near[at] = (5 * least >= 4 * np.maximum(n_a, n_b)) & ((least <= SHORT) | (9 * (count(fine) + count(apart ^ fine)) <= both))
    return near


def _behind(a: np.ndarray, id_b: np.ndarray, spot_b: np.ndarray) -> np.ndarray:
    return (a[1] > id_b) | ((a[1] == id_b) & (a[2] > spot_b))


def _search(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes (a, b, last): for each signature of a line b, the first ``most`` lines a behind (after_id, after_spot) that may be similar.

    Rows come by signature, id and spot.  The search for a line ends with its last candidate, so lines
    that are all alike take one step each.  ``last`` marks a candidate that others may follow.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((8, 0), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            done = held.shape[1]
            held = np.concatenate([held, [batch.column(c).to_numpy(zero_copy_only=False) for c in (*_HELD, "after_id", "after_spot")]], axis=1)
            first = np.flatnonzero(np.r_[True, held[0, 1:] != held[0, :-1]])
            begin = np.repeat(first, np.diff(np.r_[first, held.shape[1]]))
            b = done + np.flatnonzero(held[6, done:] < _NEVER)
            a, left = begin[b], np.full(len(b), most)
            found = []
            while len(b):
                one, two = held[:, a], held[:, b]
                fits = _possible(one[3:6], two[3:6]) & _behind(two, one[1], one[2]) & _behind(one, two[6], two[7])
                left = left - fits
                found.append((a[fits], b[fits], left[fits] == 0))
                a = a + 1
                going = (left > 0) & (a < b)
                a, b, left = a[going], b[going], left[going]
            if found:
                a, b, last = map(np.concatenate, zip(*found))
                at = lambda i: pa.StructArray.from_arrays([pa.array(x) for x in held[1:4, i]], ["id", "spot", "sketch"])
                yield pa.RecordBatch.from_arrays([at(a), at(b), pa.array(last)], ["a", "b", "last"])
            held = held[:, begin[-1]:]
    return run


def _spot(line: str, name: str) -> Column:
    """The line number, and 16 bits of the set's name: rows that repeat an id may have several sets at one place."""
    return F.shiftleft(line, 16).bitwiseOR(F.col(name).bitwiseAND(65535))


def _candidates(held: DataFrame, after: DataFrame | None, most: int) -> DataFrame:
    """(b, edge, a) with the earliest candidates of each line b, up to ``edge``; null where there are no others.

    All lines take part, or those of ``after`` (b, edge), whose candidates up to ``edge`` are known.
    """
    if after is None:
        rows = held.withColumns({"after_id": F.lit(-_NEVER - 1), "after_spot": F.lit(0).cast("long")})
    else:
        seeking = after.select("b.*", F.col("edge.id").alias("after_id"), F.col("edge.spot").alias("after_spot"))
        shared = cut_texts(held.join(seeking, ["id", "spot", "sketch"], "left_semi").select("signature").distinct())
        rows = (held.join(shared, "signature", "left_semi").join(seeking, ["id", "spot", "sketch"], "left")
                .withColumns({"after_id": F.coalesce("after_id", F.lit(_NEVER)), "after_spot": F.coalesce("after_spot", F.lit(0))}))
    found = (rows.select(*_HELD, "after_id", "after_spot").repartition("signature").sortWithinPartitions("signature", "id", "spot")
             .mapInArrow(_search(most), _PAIR))
    edge = F.min(F.when(F.col("last"), F.col("a"))).alias("edge")
    if most == 1:
        return found.groupBy("b").agg(edge).withColumn("a", F.col("edge"))
    return (found.groupBy("b").agg(edge, F.collect_set("a").alias("all")).select("b", "edge", F.explode("all").alias("a"))
            .where("edge is null or a <= edge"))


def _earliest(held: DataFrame, rows: DataFrame) -> DataFrame:
    """(a, b) with the earliest similar line a of each line b that has one, tried in order, a few candidates at a time."""
    matches, after, most = None, None, 1
    while True:
        tried = cut(_candidates(held, after, most))
        if matches is not None and tried.isEmpty():
            return matches
        place = lambda s: tried.select(f"{s}.id", F.shiftright(f"{s}.spot", 16).alias("line"))
        alike = _compare(tried.select("a", "b"), _texts(rows, place("a").union(place("b")))).where("similar").groupBy("b").agg(F.min("a").alias("a"))
        matches = alike if matches is None else matches.union(alike)
        # Stored as a table, whose size Spark knows: small ones are broadcast, so that the held lines aren't shuffled for them.
        after = cut_texts(tried.where("edge is not null").select("b", "edge").distinct().join(alike, "b", "left_anti"))
        if after.isEmpty():
            return matches
        most *= MORE


def _compare(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(a, b, similar) for pairs of lines, by their texts."""
    side = lambda s: words.select(F.col("id").alias(f"id_{s}"), F.col("line").alias(f"line_{s}"), F.col("words").alias(f"words_{s}"))
    at = lambda s: (F.col(f"{s}.id") == F.col(f"id_{s}")) & (F.shiftright(f"{s}.spot", 16) == F.col(f"line_{s}"))
    both = pairs.join(side("a"), at("a")).join(side("b"), at("b")).select("a", "b", "words_a", "words_b")
    return cut(both.mapInArrow(_verify, f"a {_AT}, b {_AT}, similar boolean"))


def match_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line, kept, match_id, match_line) for every line of ``docs`` that has words.

    ``line`` counts from 0.  The match is the earliest line of the corpus, by id and line, that the
    line is similar to; only a line whose match is itself is kept.  A line also goes if the earlier
    line that it matches goes, so of a chain of slowly changing lines the first one stays.

    Lines with the same words are taken as one for the join.  Length and a parity sketch rule out
    most candidates before texts are fetched.  Each line is compared with its earliest candidate, and only
    where these two aren't similar with those that follow, so many lines alike don't meet in all pairs.  Lines without words have no row, and belong to their text
    as they are; so do rows without id, and null texts have no lines.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    stored = cut_texts(rows.mapInArrow(_places, "id long, line long, set long, sketch long, n long, fine long"))
    frequent, total = _frequent_words(stored.where("id is null"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent)
    places = stored.where("id is not null")
    firsts = cut_texts(places.groupBy("set", "sketch").agg(F.min(F.struct("id", "line", "n", "fine")).alias("first")))

    at = F.struct("first.id", _spot("first.line", "set").alias("spot"), "sketch")
    lists = "signature array<int>, name array<int>, sketch array<long>, n array<int>, fine array<long>"
    met = (rows.mapInArrow(_deal(frequent, SHARES + total // SHARE), f"share long, {lists}").repartition("share").sortWithinPartitions("share")
           .mapInArrow(_meet, "signature long, name long, sketch long"))
    named = firsts.withColumn("name", F.col("set").bitwiseAND((1 << 32) - 1))
    held = cut_texts(met.join(named, ["sketch", "name"]).select("signature", at.alias("at"), "first").select("signature", "at.*", "first.n", "first.fine"))
    matches = _earliest(held, rows)

    settled = (firsts.select("set", "sketch", "first", at.alias("b")).join(matches, "b", "left")
               .select("set", "sketch", F.when(F.col("a").isNull(), F.struct("first.id", "first.line"))
                       .otherwise(F.struct("a.id", F.shiftright("a.spot", 16).alias("line"))).alias("match")))
    return places.join(settled, ["set", "sketch"]).select(
        F.col("id").alias(id_col), "line", ((F.col("id") == F.col("match.id")) & (F.col("line") == F.col("match.line"))).alias("kept"),
        F.col("match.id").alias("match_id"), F.col("match.line").alias("match_line"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that match an earlier one; all other lines stay as they are.

    Where rows repeat an id, a line goes only if the lines at its place match earlier ones in all of them.
    """
    gone = (match_lines(docs, id_col, text_col).groupBy(F.col(id_col).alias("id"), "line").agg(F.max("kept").alias("kept"))
            .where("not kept").groupBy("id").agg(F.collect_set("line").alias("gone")))
    row = F.col("row")
    lines = F.filter(F.split(row[text_col], "\n"), lambda x, i: ~F.array_contains("gone", i.cast("long")))
    text = F.when(F.col("gone").isNull(), row[text_col]).otherwise(F.array_join(lines, "\n"))
    joined = docs.select(F.struct("*").alias("row")).join(gone, row[id_col] == F.col("id"), "left")
    return joined.select(*[(text if c == text_col else row[c]).alias(c) for c in docs.columns])


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that has words, and the earliest line it is similar to."""
    return match_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
