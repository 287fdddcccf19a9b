"""Word-shingle sets of whole texts, computed on Arrow string buffers with numpy.

Words are runs of bytes other than space and ``\\t``-``\\r``, with A-Z lower-cased.  A text's
set holds the 64-bit hashes of its distinct five-word sequences; a text of one to four words has
its whole word sequence as the only element, and a text without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
CHUNK_BYTES = 2_000_000

U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE = np.arange(256, dtype=np.uint8)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
_BYTE_VALUE = mix(_LOWER.astype(U64) + U64(1))
_PLACE = mix(np.arange(1, WORDS + 1, dtype=U64)) | U64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_ODD, CHUNK_BYTES), _powers(_ODD_INVERSE, CHUNK_BYTES)]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of adjoining texts, and for each text where its words begin.

    ``offsets`` has one entry more than there are texts; text i is ``data[offsets[i]:offsets[i+1]]``.
    """
    size = len(data)
    powers, inverse = _POWERS if size <= CHUNK_BYTES else (_powers(_ODD, size), _powers(_ODD_INVERSE, size))
    word = ~_SPACE[data]
    before = np.empty(size + 1, dtype=bool)
    before[0], before[1:] = False, word
    before[offsets] = False
    starts = np.flatnonzero(word & ~before[:-1])
    after = np.empty(size + 1, dtype=bool)
    after[-1], after[:-1] = False, word
    after[offsets] = False
    ends = np.flatnonzero(word & ~after[1:]) + 1
    total = np.zeros(size + 1, dtype=U64)
    np.cumsum(_BYTE_VALUE[data] * powers[:size], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(U64))
    return hashes, np.searchsorted(starts, offsets)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts have about ``CHUNK_BYTES`` bytes together; a longer text has a part to itself."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        limit = CHUNK_BYTES + (sizes[at - 1] if at else 0)
        to = max(at + 1, int(np.searchsorted(sizes, limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def word_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Word hashes of some adjoining texts at a time, and where each one's words begin and end; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        bounds = offsets[at:to + 1]
        words, begin = word_hashes(data[bounds[0]:bounds[-1]], bounds - bounds[0])
        yield words, begin.tolist()
        at = to


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The hashes in ascending order, each once."""
    own = np.sort(hashes)
    keep = np.ones(len(own), dtype=bool)
    np.not_equal(own[1:], own[:-1], out=keep[1:])
    return own[keep]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, in order, the sorted distinct hashes of its shingles."""
    for words, begin in word_chunks(texts):
        n = len(words) - WORDS + 1
        full = np.zeros(max(n, 0), dtype=U64)
        for j in range(WORDS if n > 0 else 0):
            full += words[j:j + n] * _PLACE[j]
        full = mix(full)
        for lo, hi in zip(begin[:-1], begin[1:]):
            if hi - lo >= WORDS:
                yield distinct(full[lo:hi - WORDS + 1])
            elif hi > lo:
                yield mix(np.sum(words[lo:hi] * _PLACE[:hi - lo], keepdims=True, dtype=U64) + U64(hi - lo))
            else:
                yield words[:0]
