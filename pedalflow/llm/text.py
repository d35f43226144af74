"""Texts as arrays: word boundaries, word hashes and blocks of bounded size.

The operators that read every word of a corpus work on whole Arrow batches
instead of one Python string at a time.  A word is a run of characters other
than the six ASCII white-space characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18    # an operator takes up to 100 times as much while it works on a block

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20240501).integers(1, 2**63, 256).astype(np.uint64)
_powers: dict[str, np.ndarray] = {}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array (null: empty) and where each text begins, with the end last."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES, each: int = 0) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes each; one longer text is a block of its own.

    ``each`` is what a row counts besides its text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64) + each)
        begin = 0
        while begin < batch.num_rows:
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


@dataclass
class Words:
    """All words of a block of texts, in order."""

    buf: np.ndarray     # lower-cased bytes of all texts
    at: np.ndarray      # where each text begins in buf, with the end last
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    doc: np.ndarray     # which text each word belongs to
    count: np.ndarray   # words of each text


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text of an Arrow string array."""
    raw, at = text_bytes(texts)
    buf = LOWER[raw]
    solid = ~SPACE[raw]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    opens, closes = at[:-1][at[:-1] < len(buf)], at[1:][at[1:] > 0] - 1
    first[opens] = solid[opens]
    last[closes] = solid[closes]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.searchsorted(at, start, side="right") - 1
    return Words(buf, at, start, end, doc, np.bincount(doc, minlength=len(texts)))


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(kind, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums over the whole block."""
    n = len(words.buf) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(_LETTERS[words.buf] * _power("up", _BASE, n)[:-1], out=sums[1:])
    back = _power("down", pow(_BASE, -1, 2**64), n)
    return mix((sums[words.end] - sums[words.start]) * back[words.start]
               + (words.end - words.start).astype(np.uint64))
