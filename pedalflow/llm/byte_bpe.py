"""Byte-level BPE encoding and decoding with the ranks of a given vocabulary.

A text is split by a pattern, and each piece is merged on its own: again and
again the neighbouring tokens whose joined bytes have the lowest rank become
one.  The positions that wait are kept in buckets by rank, below a bitmap of two
levels, so that two find-first-set steps give the next rank whatever the length
of the piece.  A piece of a million letters therefore takes time in proportion
to its length.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.frames import with_row
from pedalflow.llm.text import blocks

RANK_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 600_000
WORD_BITS = 8           # ranks in one word of the lower bitmap level, as a power of 2
CACHED_BYTES = 40
BLOCK = 4 << 20         # bytes of text whose new pieces are merged together


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file; its folder is by default the one that TOKENIZER_DIR names."""
    with open(f"{folder or os.environ['TOKENIZER_DIR']}/{name}", "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class BytePairCoder:
    """Encodes texts by the ranks of one vocabulary, whose ranks are its token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = [ranks.get(bytes([x]), -1) for x in range(256)]
        self.marks = [0] * ((max(ranks.values()) >> WORD_BITS) + 1)
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                       for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.pairs, self.joined = np.array(pairs or [(-1, -1)], np.int64).T.copy()
        if -1 in self.single:
            raise ValueError("the vocabulary lacks some of the 256 bytes")
        self.split = regex.compile(pattern).findall
        self.cache: dict[str, bytes] = {}          # ids of a piece as 32-bit numbers

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, n = [self.single[x] for x in piece], len(piece)
        tokens, rank_of, marks, low = self.tokens, self.ranks.get, self.marks, (1 << WORD_BITS) - 1
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waits = [rank_of(piece[k:k + 2], -1) for k in range(n)]     # rank of the pair that begins here
        waits[-1] = -1
        buckets: dict[int, list[int]] = {}
        used = 0                            # upper level: which words of the lower one have marks
        for k, rank in enumerate(waits):
            if rank in buckets:
                buckets[rank].append(k)
            elif rank >= 0:
                buckets[rank] = [k]
                marks[rank >> WORD_BITS] |= 1 << (rank & low)
                used |= 1 << (rank >> WORD_BITS)
        while used:
            at = (used & -used).bit_length() - 1
            word = marks[at]
            rank = at << WORD_BITS | (word & -word).bit_length() - 1
            marks[at] = word = word & (word - 1)
            if not word:
                used &= used - 1
            positions = buckets.pop(rank)
            if len(positions) > 1:
                positions.sort()
            for done, k in enumerate(positions, 1):
                if waits[k] != rank:
                    continue                # stale: a neighbour was merged meanwhile
                gone = after[k]
                ids[k], ids[gone], waits[gone] = rank, -1, -1
                after[k] = follower = after[gone]
                left, least = before[k], rank
                if follower < n:
                    before[follower] = k
                    new = [(k, rank_of(tokens[rank] + tokens[ids[follower]], -1))]
                else:
                    new = [(k, -1)]
                if left >= 0:
                    new.append((left, rank_of(tokens[ids[left]] + tokens[rank], -1)))
                for begin, joined in new:
                    waits[begin] = joined
                    if joined in buckets:
                        buckets[joined].append(begin)
                    elif joined >= 0:
                        buckets[joined] = [begin]
                        marks[joined >> WORD_BITS] |= 1 << (joined & low)
                        used |= 1 << (joined >> WORD_BITS)
                        if joined < least:
                            least = joined
                if least < rank and done < len(positions):      # a lower rank appeared: it goes first
                    buckets[rank] = positions[done:]
                    marks[rank >> WORD_BITS] |= 1 << (rank & low)
                    used |= 1 << (rank >> WORD_BITS)
                    break
        return [x for x in ids if x >= 0]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens' joined bytes, or -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.joined[at], -1)

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of many pieces as 32-bit numbers, merged side by side: all positions under a rank at once.

        A merge may rarely make a pair of a lower rank than its own, which then
        goes before others of the same piece; such pieces are merged by themselves.
        """
        sizes = np.array([len(x) for x in pieces])
        ends = np.cumsum(sizes)
        n = int(ends[-1])
        ids = np.append(np.array(self.single, np.int64)[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)           # position n stands for no neighbour
        after[ends - 1], before[ends - sizes] = n, n
        waits = np.append(self.pair_ranks(ids[:n], ids[after[:n]]), -1)
        marks, low, buckets, used = self.marks, (1 << WORD_BITS) - 1, {}, 0
        odd: set[int] = set()
        begins, ranks = np.arange(n), waits[:n]
        while True:
            wait = ranks >= 0
            begins, ranks = begins[wait], ranks[wait]
            order = np.argsort(ranks, kind="stable")
            begins, ranks = begins[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()] if len(ranks) else []
            for start, stop, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist() if starts else []):
                buckets.setdefault(rank, []).append(begins[start:stop])
                marks[rank >> WORD_BITS] |= 1 << (rank & low)
                used |= 1 << (rank >> WORD_BITS)
            if not used:
                break
            at = (used & -used).bit_length() - 1
            word = marks[at]
            rank = at << WORD_BITS | (word & -word).bit_length() - 1
            marks[at] = word = word & (word - 1)
            if not word:
                used &= used - 1
            here = np.concatenate(buckets.pop(rank))
            here = here[waits[here] == rank]                            # others are stale
            here.sort()
            here = here[np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]])[:len(here)])]
            # Of pairs that overlap in a row, every second one goes with the merge before it.
            overlaps = after[here[:-1]] == here[1:]
            if overlaps.any():
                number = np.arange(len(here))
                begin = np.where(np.concatenate([[False], overlaps]), 0, number)
                here = here[(number - np.maximum.accumulate(begin)) % 2 == 0]
            gone = after[here]
            follower = after[gone]
            ids[here], ids[gone], waits[gone] = rank, -1, -1
            after[here], before[follower] = follower, here
            left = before[here]
            begins = np.concatenate([here, left[left < n]])
            ranks = waits[begins] = self.pair_ranks(ids[begins], ids[after[begins]])
            lower = begins[(ranks >= 0) & (ranks < rank)]
            if len(lower):
                odd.update(np.searchsorted(ends, lower, side="right").tolist())
        kept = ids[:n] >= 0
        flat = ids[:n][kept].astype(np.int32).tobytes()
        stops = (4 * np.cumsum(kept)[ends - 1]).tolist()
        found = [flat[a:b] for a, b in zip([0, *stops], stops)]
        for k in odd:
            found[k] = array("i", self.merge(pieces[k])).tobytes()
        return found

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(text) for text in texts]
        cache = self.cache
        if len(cache) > CACHED_PIECES:
            cache.clear()
        new = list(set().union(*split).difference(cache))
        raw = [piece.encode("utf-8", "surrogatepass") for piece in new]
        cache.update((piece, array("i", [self.ranks[x]]).tobytes()) for piece, x in zip(new, raw) if x in self.ranks)
        rest = [(piece, x) for piece, x in zip(new, raw) if x not in self.ranks]
        if rest:
            cache.update(zip((piece for piece, _ in rest), self.merge_all([x for _, x in rest])))
        found = [np.frombuffer(b"".join(map(cache.__getitem__, pieces)), np.int32) for pieces in split]
        for piece, _ in rest:
            if len(piece) > CACHED_BYTES:
                del cache[piece]
        return found

    def encode(self, text: str) -> np.ndarray:
        """The token ids of one text."""
        return self.encode_all([text])[0]


_coders: dict[str, BytePairCoder] = {}


def coder_of(ranks: dict[bytes, int], pattern: str) -> BytePairCoder:
    """The coder of a vocabulary; a worker's next task finds the pieces that its last one encoded."""
    last = _coders.get(pattern)
    if last is None or last.ranks != ranks:
        _coders.clear()
        last = _coders[pattern] = BytePairCoder(ranks, pattern)
    return last


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, *keep: str) -> DataFrame:
    """Columns (row, ids) for every row of ``docs``: the token ids of its ``text``; none for null and empty texts.

    ``row`` holds the columns named in ``keep``, by default all of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = with_row(docs, "text", *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(shared.value, pattern)
        for block in blocks(batches, limit=BLOCK, each=64):
            found = coder.encode_all([x or "" for x in block.column(0).to_pylist()])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([block.column(1), lists], ["row", "ids"])

    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (row, ids) with a column ``decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in shared.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, x.values.tolist())) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["row", "ids", "decoded"])

    return (encoded.select("row", "ids")
            .mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])))


def run_byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the ids and the decoded bytes are returned as SHA-256 digests."""
    ranks = read_ranks(tokenizer_dir)
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    both = decode(encode(documents, ranks, PATTERN, "doc_id"), ranks)
    return both.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
