"""Pack encoded documents into training sequences of one length with little padding.

Documents longer than a sequence are cut into full ones and a rest.  All pieces
are then placed by best-fit decreasing: the longest first, each into the open
sequence with the least room that still holds it.  That only depends on how many
pieces have each length, so the placing is worked out once, on one count per
length, for runs of equally filled sequences at a time.  A piece finds its place
by its number among those of its length.  The result is that of best-fit
decreasing over the whole corpus, however the corpus is partitioned.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pedalflow.llm.frames import broadcast_if_small, with_row
from pedalflow.llm.text import blocks
from pedalflow.session import work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE = 2048
END_ID = 1
# How the tokenizer splits a lower-case word, each part of which is merged on its own; here a line end closes a word.
PARTS = r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
CACHED_PARTS = 600_000
CACHED_LETTERS = 40
BLOCK = 4 << 20         # bytes of text that are encoded together


def byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(x if x in shown else next(others)) for x in range(256))


class WordCoder:
    """Encodes texts with a tokenizer that lower-cases them and merges the parts of each word.

    Every different word of a block is split once, and every different part
    merged once.  Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self.merge = Tokenizer.from_str(definition).model.tokenize
        self.letters = byte_letters()
        self.split = regex.compile(PARTS).findall
        self.cache: dict[str, bytes] = {"\n": b""}      # ids of a part as 32-bit numbers

    def merge_new(self, parts: Iterable[str]) -> None:
        """Add the ids of parts that the cache lacks."""
        for part in parts:
            letters, _ = charmap_decode(part.encode(), "strict", self.letters)
            self.cache[part] = array("i", [token.id for token in self.merge(letters)]).tobytes()

    def encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """The token ids of each word."""
        line = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("\n", words.type))[0].as_py()
        # Only the lower case of this letter would depend on its neighbours.
        lower = unicodedata.normalize("NFC", line).replace("\u03a3", "\u03c3").lower()
        parts = self.split(lower + "\n") if len(words) else []
        new = set(parts).difference(self.cache)
        self.merge_new(new)
        found = [self.cache[part] for part in parts]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = np.cumsum(sizes)[sizes == 0]
        if len(self.cache) > CACHED_PARTS:
            self.cache = {"\n": b""}
        for part in new:
            if len(part) > CACHED_LETTERS:
                self.cache.pop(part, None)
        return pa.LargeListArray.from_arrays(np.append(0, ends), np.frombuffer(b"".join(found), np.int32))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids begin, with the end last; null is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        distinct = words.flatten().dictionary_encode()
        picked = self.encode_words(distinct.dictionary).take(distinct.indices)
        ends = picked.offsets.to_numpy() if len(picked) else np.zeros(1, np.int64)
        at = words.offsets.to_numpy().astype(np.int64)
        return picked.flatten().to_numpy(), (ends - ends[0])[at - at[0]]


_coders: dict[str, WordCoder] = {}


def coder_of(definition: str) -> WordCoder:
    """The coder of a tokenizer; a worker's next task finds the words that its last one encoded."""
    if definition not in _coders:
        _coders.clear()
        _coders[definition] = WordCoder(definition)
    return _coders[definition]


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Definition of a tokenizer; its folder is by default the one that TOKENIZER_DIR names."""
    with open(f"{folder or os.environ['TOKENIZER_DIR']}/{name}", encoding="utf-8") as file:
        return file.read()


def cut_documents(docs: DataFrame, definition: str, *keep: str, length: int = SEQUENCE, end_id: int = END_ID,
                  with_ids: bool = True) -> DataFrame:
    """The encoded ``text`` of every row, followed by ``end_id``, in pieces of at most ``length`` ids.

    Columns: row (the columns named in ``keep``, by default all), doc_tokens,
    start (ids of the document before the piece), length, ids_crc32 (of the ids
    as little-endian 32-bit numbers) and, unless ``with_ids`` is false, ids.
    A null or empty text gives one piece that holds ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = with_row(docs, "text", *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(shared.value)
        for block in blocks(batches, limit=BLOCK, each=64):
            flat, at = coder.encode_all(block.column(0))
            ids = np.insert(flat, at[1:], end_id).astype("<i4")
            at = at + np.arange(len(at))
            total = np.diff(at)
            count = -(-total // length)
            doc = np.repeat(np.arange(len(total)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * length
            begin, size = at[doc] + start, np.minimum(total[doc] - start, length)
            view = memoryview(ids).cast("B")
            checks = [zlib.crc32(view[4 * a:4 * (a + n)]) for a, n in zip(begin.tolist(), size.tolist())]
            columns = [block.column(1).take(pa.array(doc)), *map(pa.array, (total[doc], start, size)),
                       pa.array(checks, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)).astype(np.int32)), ids))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    numbers = [T.StructField(name, T.LongType()) for name in ("doc_tokens", "start", "length", "ids_crc32")]
    schema = T.StructType([rows.schema["row"], *numbers,
                           *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])
    return rows.mapInArrow(run, schema)


class OpenSequences:
    """Runs of equally filled sequences by the room they have left, below a segment tree over all rooms."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.filled = bytearray(2 * self.leaves)        # whether a node has any run below it
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences, numbered from ``first``; full ones aren't open."""
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            node = room + self.leaves
            while node and not self.filled[node]:
                self.filled[node] = 1
                node >>= 1

    def take(self, need: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, count) of a run with the least room that is at least ``need``."""
        node = need + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        run = self.runs[room].pop()
        if not self.runs[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, *run


class Placement(NamedTuple):
    """Where the pieces numbered from ``first_piece`` among those of one length go: ``each`` to a sequence."""

    length: int
    first_piece: int
    pieces: int
    each: int
    first_sequence: int
    offset: int


def best_fit_decreasing(counts: dict[int, int], length: int = SEQUENCE) -> list[Placement]:
    """Place ``counts[n]`` pieces of each length n, longest first, in the open sequence with the least room.

    A sequence that just took a piece has less room than before, so it stays
    the tightest one until no further piece of that length fits.  Equally filled
    sequences therefore take their pieces in one step.
    """
    waiting, sequences, placed = OpenSequences(length), 0, []
    for size in sorted(counts, reverse=True):
        done, left = 0, counts[size]
        while left:
            found = waiting.take(size)
            room, first, count = found or (length, sequences, left)
            each = min(room // size, left)
            used = min(count, left // each)
            if found:
                waiting.put(room, first + used, count - used)
            else:
                sequences += used
            placed.append(Placement(size, done, used * each, each, first, length - room))
            waiting.put(room - each * size, first, used)
            done, left = done + used * each, left - used * each
    return placed


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces``, whose ``length`` is from 1 to the given one, with their sequence_id and the offset in it.

    Sequences are numbered from 0 and filled from offset 0 without gaps.  Each
    row is placed, repeated ones too.  The counts on the driver and the places
    that every task holds are bounded by the sequence length, whatever the
    number of pieces.  No pieces give no rows.
    """
    spark = pieces.sparkSession
    work_dir(spark)
    rows = pieces.withColumn("_seat", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_part", F.shiftright("_seat", 33))      # the partition that a row was in
    here = rows.groupBy("_part", "length").agg(F.count("*").alias("n")).checkpoint()
    counts = {r.length: r.n for r in here.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = here.select("_part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    own = Window.partitionBy("_part", "length").orderBy("_seat")
    numbered = (rows.withColumn("_own", F.row_number().over(own) - 1)
                .join(broadcast_if_small(before), ["_part", "length"])
                .withColumn("_number", F.col("_own") + F.col("_before")))
    places = spark.createDataFrame(best_fit_decreasing(counts, length),
                                   "_length long, _first long, _pieces long, _each long, _sequence long, _offset long")
    nth = F.col("_number") - F.col("_first")
    return (numbered.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (nth >= 0)
                          & (nth < F.col("_pieces")))
            .select(*pieces.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset")))


def sequences(packed: DataFrame, length: int = SEQUENCE, pad_id: int = 0) -> DataFrame:
    """Rows (sequence_id, ids, starts): the ids of each sequence and the offsets at which its pieces begin.

    Sequences are padded to ``length``, except those whose length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
    pad = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(length - F.size("ids"))
    return whole.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id), pad)).alias("ids"), "starts")


def run_packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    pieces = cut_documents(documents, read_tokenizer(tokenizer_dir), "doc_id", with_ids=False)
    return pack(pieces).select("row.doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
