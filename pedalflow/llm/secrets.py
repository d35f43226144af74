"""Find secrets in texts: fixed patterns and a linear-chain conditional random field.

Three patterns find assignments to secret names, access keys and long
hexadecimal runs.  The field learns from those findings what secrets and their
surroundings look like: each word is tagged as the beginning of a secret, its
inside or outside, from its shape, its neighbours and features of its file.
So that it finds what the patterns miss, it also learns from the same places
with the name taken away or the value written in other characters.
Viterbi decoding gives the best tags of whole texts, and what it finds beside
the patterns' spans is added to them.

Most words are so clearly outside that no choice of neighbouring tags could
change it: their score for outside exceeds the others by more than their two
transitions can gain.  Viterbi runs on the stretches between such words, which
gives the same tags as running it on the whole text.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.frames import with_row
from pedalflow.llm.text import blocks, split_words, text_bytes, word_hashes
from pedalflow.session import work_dir

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("passw", "secret", "token", "api")
NAMED = re.compile(rb"passw(?:or)?d|secret|token|api_?key")
ALPHABETS = ("0123456789ABCDEF", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits,
             string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/_-")
MARKS = "!$#%&*@^~?"
LEADS = ("password=", "password = ", "PASSWORD: ", "passwd=", "secret=", "secret: ", "token=", "token: ", "api_key=")
AROUND = " \t\n\r\v\f\"'`()[]{}<>,;"
DISGUISES = 3               # of each kind for each of the patterns' matches

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES, TEXTURES, NAMES_HASHED, FILES = 256, 48, 512, 4
SIDE = 6                    # words on either side of a training example's middle
SAMPLE_ROWS = 3000          # training examples with and without a secret, at most, of each
STEPS = 150
CAUTION = 1.5               # added to the log-odds of a secret's beginning

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the patterns' matches, leftmost and without overlap within a kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], x[2]))


@dataclass
class Tokens:
    """The words of a block of texts with the numbers of their features."""

    start: np.ndarray       # byte positions within each word's own text
    end: np.ndarray
    first: np.ndarray       # index of each text's first word, with the end last
    features: np.ndarray    # one row of feature numbers for each word
    ordinary: np.ndarray    # words that can't well be a secret which the patterns miss


def tokenize(texts: pa.Array) -> Tokens:
    """Words and features: shape, texture, own and neighbouring words, and how much of the file looks like code.

    The texture tells names of secrets, and random characters by how often
    letters, digits and cases take turns.
    """
    words = split_words(texts)
    raw, _ = text_bytes(texts)
    letter = (words.buf >= 97) & (words.buf <= 122) | (raw >= 128)
    digit, upper = (raw >= 48) & (raw <= 57), (raw >= 65) & (raw <= 90)
    turn = np.zeros(len(raw), bool)
    turn[1:] = digit[1:] & letter[:-1] | letter[1:] & digit[:-1] | upper[1:] & (letter & ~upper)[:-1]
    sums = {}
    for name, flag in (("digit", digit), ("upper", upper), ("letter", letter), ("assign", (raw == 61) | (raw == 58)),
                       ("turn", turn)):
        total = np.concatenate([[0], np.cumsum(flag, dtype=np.int32)])
        sums[name] = total[words.end] - total[words.start]
    size = words.end - words.start
    other = size - sums["letter"] - sums["digit"] - sums["assign"]
    shape = np.searchsorted([6, 12, 18, 30], size, side="right")
    shape = shape * 3 + (sums["digit"] > 0) + (sums["digit"] * 4 > size)
    shape = shape * 3 + np.minimum(sums["upper"], 4) // 2
    shape = shape * 2 + (sums["assign"] > 0)
    shape = shape * 2 + (other > 1)                                     # below 5 * 3 * 3 * 2 * 2
    named = np.zeros(len(size), bool)
    at = [m.start() for m in NAMED.finditer(words.buf.tobytes())]
    named[np.searchsorted(words.start, at, side="right") - 1] = True
    turns = np.searchsorted([1, 2, 3, 5, 8, 12, 20], sums["turn"] - turn[words.start], side="right")
    texture = turns * 2 + ((sums["digit"] > 0) | (other > 1))
    texture = texture * 3 + named * (1 + (sums["assign"] > 0))          # below 8 * 2 * 3
    near = named.copy()                                                 # a name, or at most two words after one
    near[1:] |= named[:-1]
    near[2:] |= named[:-2]
    name = (word_hashes(words) % np.uint64(NAMES_HASHED)).astype(np.int64)
    odd = (sums["digit"] > 0) | (other > 1)
    file = np.minimum(np.bincount(words.doc, odd, len(texts)) * 20 / np.maximum(words.count, 1), FILES - 1)
    first = np.concatenate([[0], np.cumsum(words.count)])
    opens = np.arange(len(size)) == first[words.doc]
    closes = np.arange(len(size)) == first[words.doc + 1] - 1
    columns, base = [], 1                                               # number 0: no such neighbour
    for values, span in ((shape, SHAPES), (texture, TEXTURES), (name, NAMES_HASHED)):
        before, after = np.roll(values, 1), np.roll(values, -1)
        columns += [values + base, np.where(opens, 0, before + base + span), np.where(closes, 0, after + base + 2 * span)]
        base += 3 * span
    columns.append(file.astype(np.int64)[words.doc] + base)
    offset = words.at[words.doc]
    return Tokens(words.start - offset, words.end - offset, first, np.stack(columns, axis=1).astype(np.int32),
                  ~near & (turns < 3))


FEATURES = 1 + 3 * (SHAPES + TEXTURES + NAMES_HASHED) + FILES


@dataclass
class SecretTagger:
    """Weights of the features for each tag and of each tag after another."""

    emission: np.ndarray
    transition: np.ndarray


def disguises(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """The surroundings of a pattern's match with something else in its place: (text, start and end of the secret).

    A key without a name, a named value with characters that end a pattern's
    match, and, as what isn't a secret, a name with a short plain word.
    """
    rng = random.Random(zlib.crc32(text[start:end].encode("utf-8", "surrogatepass")))
    before = " ".join(text[max(0, start - 400):start].split()[-SIDE - 1:])
    after = " ".join(re.sub(r"^\S+", "", text[end:end + 400]).split()[:SIDE + 1])
    named = ASSIGN.match(text, start, end)
    own = [text[start:named.start(2)]] if named else []
    words = [x for x in before.split() + after.split() if x.isalpha() and len(x) < 6] or ["none"]
    made = []
    for _ in range(DISGUISES):
        key = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(20, 64)))
        value = rng.choices(string.ascii_letters + string.digits, k=rng.randint(4, 16))
        for extra in [rng.choice(string.digits), *rng.choices(MARKS, k=rng.randint(1, 3))]:
            value.insert(rng.randint(1, len(value)), extra)
        for new, secret in ((key, True), (rng.choice([*own, *LEADS]) + "".join(value), True),
                            (rng.choice([*own, *LEADS]) + rng.choice(words), False)):
            made.append((f"{before} {new} {after}", len(before) + 1, len(before) + 1 + len(new) * secret))
    return made


def tag_spans(tokens: Tokens, k: int, text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[int]]:
    """Tags of the words of text ``k`` for secrets at ``spans``, and the first word of each."""
    a, b = tokens.first[k], tokens.first[k + 1]
    tags, begins = np.zeros(b - a, np.int8), []
    for start, end in spans:
        begin = len(text[:start].encode("utf-8", "surrogatepass"))
        finish = begin + len(text[start:end].encode("utf-8", "surrogatepass"))
        inside = np.flatnonzero((tokens.end[a:b] > begin) & (tokens.start[a:b] < finish))
        if not tags[inside].any():
            tags[inside], tags[inside[0]] = INSIDE, BEGIN
            begins.append(int(inside[0]))
    return tags, begins


def block_examples(texts: pa.Array) -> list[tuple[bool, list[int], list[int]]]:
    """Training examples (secret, features, tags) of a block of texts."""
    tokens, found, made = tokenize(texts), [], []

    def add(features: np.ndarray, tags: np.ndarray, usable: np.ndarray, middle: int) -> None:
        # Words that may be missed secrets are no examples of what is outside.
        bad = np.flatnonzero(~usable)
        at = np.searchsorted(bad, middle)
        low = max(0, middle - SIDE, bad[at - 1] + 1 if at else 0)
        high = min(len(tags), middle + SIDE + 1, bad[at] if at < len(bad) else len(tags))
        found.append((bool(tags[low:high].any()), features[low:high].ravel().tolist(), tags[low:high].tolist()))

    for k, text in enumerate(texts.to_pylist()):
        a, b = tokens.first[k], tokens.first[k + 1]
        if a == b:
            continue
        spans = [(start, end) for start, end, _ in pattern_spans(text)]
        tags, middles = tag_spans(tokens, k, text, spans)
        free = np.flatnonzero(tokens.ordinary[a:b] & (tags == OUTSIDE))
        if len(free):
            # Any word, and one of any shape: addresses and numbers are rare, but no secrets.
            rng = np.random.default_rng(int(b - a) + int(tokens.features[a, 0]))
            shapes = tokens.features[a:b, 0][free]
            middles += {int(rng.choice(free)), int(rng.choice(free[shapes == rng.choice(np.unique(shapes))]))}
        for middle in middles:
            add(tokens.features[a:b], tags, tokens.ordinary[a:b] | (tags != OUTSIDE), middle)
        made += [(tokens.features[a, -1], *new) for span in spans for new in disguises(text, *span)]
    if made:
        tokens = tokenize(pa.array([text for _, text, _, _ in made], pa.string()))
        for k, (file, text, start, end) in enumerate(made):
            features = tokens.features[tokens.first[k]:tokens.first[k + 1]]
            features[:, -1] = file
            tags, _ = tag_spans(tokens, k, text, [(start, end)] if end > start else [])
            add(features, tags, np.ones(len(tags), bool), len(text[:start].split()))
    return found


def examples(docs: DataFrame) -> DataFrame:
    """Training rows (secret, features, tags): words around pattern spans, their disguises and ordinary words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            columns = list(zip(*block_examples(block.column(0)))) or [(), (), ()]
            kinds = (pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int8()))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                             ["secret", "features", "tags"])

    return (docs.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "secret boolean, features array<int>, tags array<tinyint>"))


def fit(features: list[np.ndarray], tags: list[np.ndarray], steps: int = STEPS) -> SecretTagger:
    """Maximise the conditional likelihood of the tag sequences by gradient ascent, with a penalty on large weights."""
    longest = max(map(len, tags))
    x = np.zeros((len(tags), longest, features[0].shape[1]), np.int32)
    y = np.zeros((len(tags), longest), np.int64)
    real = np.zeros((len(tags), longest), bool)
    for k, (row, tag) in enumerate(zip(features, tags)):
        x[k, :len(tag)], y[k, :len(tag)], real[k, :len(tag)] = row, tag, True
    emission, transition = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (emission, transition)]
    both = real[:, 1:]
    observed = np.zeros((3, 3))
    np.add.at(observed, (y[:, :-1][both], y[:, 1:][both]), 1)
    for step in range(1, steps + 1):
        scores = np.exp(np.clip(emission[x].sum(axis=2), -30, 30)) * real[..., None]
        move = np.exp(transition)
        ahead, behind = np.zeros_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            new = (ahead[:, t - 1] @ move) * scores[:, t]
            ahead[:, t] = new / np.maximum(new.sum(axis=1, keepdims=True), 1e-300)
        for t in range(longest - 2, -1, -1):
            new = (scores[:, t + 1] * behind[:, t + 1]) @ move.T
            total = new.sum(axis=1, keepdims=True)
            behind[:, t] = np.where(total > 0, new / np.maximum(total, 1e-300), 1)
        tag = ahead * behind
        tag /= np.maximum(tag.sum(axis=2, keepdims=True), 1e-300)
        pair = ahead[:, :-1, :, None] * move * (scores * behind)[:, 1:, None, :]
        pair = (pair / np.maximum(pair.sum(axis=(2, 3), keepdims=True), 1e-300))[both].sum(axis=0)
        error = (np.eye(3)[y] - tag)[real]
        slope = np.stack([np.bincount(x[real].ravel(), np.repeat(error[:, k], x.shape[2]), FEATURES)
                          for k in range(3)], axis=1)
        for weights, gradient, (mean, square) in zip((emission, transition), (slope, observed - pair), moments):
            gradient = gradient / len(tags) - 1e-4 * weights
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    # A missed secret costs more than a false alarm.  Each word has exactly one of the file's features.
    emission[-FILES:, BEGIN] += CAUTION
    return SecretTagger(emission.astype(np.float32), transition)


def sample(rows: DataFrame, n: int, most: int) -> list:
    """The ``most`` rows with the smallest hashes, of ``n`` rows with a column ``order`` of 64-bit hashes.

    A bound on the hash leaves out nearly all others before anything is sorted.
    """
    below = min(2**63 - 1, -(2**63) + 2**64 * 3 * most // (2 * max(n, 1)))
    return rows.where(F.col("order") <= below).orderBy("order").limit(most).checkpoint().collect()


def train(docs: DataFrame) -> SecretTagger | None:
    """A tagger fitted on at most ``SAMPLE_ROWS`` examples with and without a secret each; None if no text has any."""
    found = examples(docs).withColumn("order", F.xxhash64("features", "tags")).checkpoint()
    counts = {r.secret: r.n for r in found.groupBy("secret").agg(F.count("*").alias("n")).collect()}
    rows = [row for secret in (True, False)
            for row in sample(found.where(F.col("secret") == secret), counts.get(secret, 0), SAMPLE_ROWS)]
    if not any(row["secret"] for row in rows):
        return None
    tags = [np.array(row["tags"], np.int64) for row in rows]
    return fit([np.array(row["features"], np.int32).reshape(len(tag), -1) for row, tag in zip(rows, tags)], tags)


def viterbi(scores: np.ndarray, transition: np.ndarray) -> list[int]:
    """The best tags of one sequence."""
    moves, best, back = transition.tolist(), scores[0].tolist(), []
    for row in scores[1:].tolist():
        origin = [max(range(3), key=lambda a, b=b: best[a] + moves[a][b]) for b in range(3)]
        best = [best[origin[b]] + moves[origin[b]][b] + row[b] for b in range(3)]
        back.append(origin)
    tags = [max(range(3), key=best.__getitem__)]
    for origin in reversed(back):
        tags.append(origin[tags[-1]])
    return tags[::-1]


def tag_words(tokens: Tokens, tagger: SecretTagger) -> np.ndarray:
    """The best tag of every word, each text being one sequence."""
    tags = np.zeros(len(tokens.start), np.int8)
    if not len(tags):
        return tags
    scores = sum(tagger.emission[tokens.features[:, k]] for k in range(tokens.features.shape[1])).astype(np.float64)
    # What a tag's transitions can gain over those of outside, from the word before and to the word after.
    move = tagger.transition
    gain = (np.maximum((move - move[:, :1]).max(axis=0), 0) + np.maximum((move - move[:1]).max(axis=1), 0))[BEGIN:]
    open_ = (scores[:, :1] - scores[:, BEGIN:] <= gain + 1e-3).any(axis=1)
    first = np.zeros(len(tags) + 1, bool)
    first[tokens.first] = True
    at = np.flatnonzero(open_)
    cuts = np.flatnonzero((np.diff(at) > 1) | first[at[1:]]) + 1 if len(at) else []
    for run in np.split(at, cuts) if len(at) else []:
        # The certain neighbours on either side, if the text has them, belong to the stretch.
        low = int(run[0]) - (not first[run[0]])
        high = int(run[-1]) + 1 + (not first[run[-1] + 1])
        tags[low:high] = viterbi(scores[low:high], tagger.transition)
    return tags


def uncovered(text: str, start: int, end: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The parts of a tagged span that no known span covers, without quotes, brackets and separators around them.

    A quote that closes a known span's value ends the secret.
    """
    parts, at = [], start
    for a, b, _ in sorted(known):
        if b <= at or a >= end:
            continue
        parts.append((at, a))
        at = max(at, b)
        if text[at:at + 1] in ("'", '"') and text[at] in text[a:b]:
            at += len(re.match(r"\S*", text[at:])[0])
    parts.append((at, end))
    found = []
    for a, b in parts:
        part = text[a:b]
        a += len(part) - len(part.lstrip(AROUND))
        b -= len(part) - len(part.rstrip(AROUND))
        if a < b:
            found.append((a, b))
    return found


def find_secrets(docs: DataFrame, tagger: SecretTagger | None) -> DataFrame:
    """Columns (row, text, spans) for every row of ``docs``: each span's kind, start and end in characters.

    The spans of the patterns come as they are; those of kind ``tagged`` are
    what the tagger finds beside them, also within the same word.  A null text counts as empty.  Without a tagger only the
    patterns are used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    rows = with_row(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = [x or "" for x in block.column(0).to_pylist()]
            found = [pattern_spans(text) for text in texts]
            if shared.value is not None:
                tokens = tokenize(block.column(0))
                tags = tag_words(tokens, shared.value)
                secret = np.flatnonzero(tags)
                owner = np.searchsorted(tokens.first, secret, side="right") - 1
                joined: list[list[int]] = []
                for word, doc in zip(secret.tolist(), owner.tolist()):
                    if tags[word] == INSIDE and joined and joined[-1][:2] == [doc, word - 1]:
                        joined[-1][1], joined[-1][3] = word, int(tokens.end[word])
                    else:
                        joined.append([doc, word, int(tokens.start[word]), int(tokens.end[word])])
                for doc, _, begin, end in joined:
                    raw = texts[doc].encode("utf-8", "surrogatepass")
                    start = len(raw[:begin].decode("utf-8", "surrogatepass"))
                    stop = start + len(raw[begin:end].decode("utf-8", "surrogatepass"))
                    found[doc] += [(a, b, 3) for a, b in uncovered(texts[doc], start, stop, found[doc])]
                found = [sorted(each, key=lambda x: (x[0], x[2])) for each in found]
            spans = [[{"kind": KINDS[kind], "start": a, "end": b} for a, b, kind in each] for each in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([block.column(1), block.column(0), pa.array(spans, kind)],
                                             ["row", "text", "spans"])

    schema = T.StructType([rows.schema["row"], rows.schema["text"], T.StructField("spans", SPANS)])
    return rows.mapInArrow(run, schema)


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` brought up to date."""
    work_dir(docs.sparkSession)
    found = find_secrets(docs, train(docs))
    # From left to right: the text between what is covered so far and the next span, then the mark; touching spans
    # share one.
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    part = lambda s, x: F.when((x["start"] > s["at"]) | (s["at"] == 0), F.struct(
        F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.lit(mark)).alias("text"),
        x["end"].alias("at"))).otherwise(F.struct(s["text"].alias("text"), F.greatest(s["at"], x["end"]).alias("at")))
    clean = F.aggregate("spans", state, part, lambda s: F.concat(
        s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    new = F.when(F.size("spans") == 0, F.col("text")).otherwise(clean)
    changed = found.select("row", new.alias("new"), (F.size("spans") > 0).alias("found"))
    columns = {"text": F.col("new"),
               "n_chars": F.when(F.col("found"), F.length("new")).otherwise(F.col("row.n_chars"))
               if "n_chars" in docs.columns else None}
    return changed.select(*((columns[c] if c in columns else F.col("row")[c]).cast(docs.schema[c].dataType).alias(c)
                            for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def run_secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: their number by kind, a digest of the patterns' spans, and all spans."""
    work_dir(spark)
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents, train(documents)).select(
        "row.doc_id", *map(count, KINDS),
        F.sha2(_listed(F.filter("spans", lambda x: x["kind"] != KINDS[3])), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
