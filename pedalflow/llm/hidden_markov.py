"""Language-model scores by a hidden Markov model.

A text is a sequence of words and one end mark.  Each word belongs to one of
``CLASSES`` spelling classes, made from its first and last letters and length.
The hidden states choose classes; within a class, words follow their own
frequency, which is learned from the whole corpus.  The likelihood of a text is
therefore the product of two parts:

* the smoothed frequency of each token, whose table has a row for every word of
  the corpus and is joined to the documents by word, and
* how much likelier than average the model finds each token's class at its
  place, which the scaled forward recursion sums over all state sequences.

Baum-Welch steps train the states: every task counts over its texts, and the
counts are summed across the cluster.  Long texts are trained on in stretches;
scores follow whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.frames import fold
from pedalflow.llm.text import Words, blocks, mix, split_words, word_hashes
from pedalflow.session import work_dir

STATES = 6
CLASSES = 4096
END = CLASSES           # the class of the end mark
END_HASH = 0            # the word hash that stands for the end mark
STEPS = 4
STRETCH = 256
FREQUENT_WORDS = 65_536
BLOCK = 4 << 20


@dataclass
class HiddenMarkovModel:
    """State probabilities: at the start, from state to state, and each class's ratio to its average frequency."""

    start: np.ndarray
    move: np.ndarray
    ratio: np.ndarray


def word_classes(words: Words) -> np.ndarray:
    """The spelling class of each word: its two first and two last bytes, and its length up to 12."""
    last = np.uint64(1) * words.buf[words.end - 1]
    letters = (words.buf[words.start].astype(np.uint64), words.buf[np.minimum(words.start + 1, words.end - 1)],
               words.buf[np.maximum(words.end - 2, words.start)], last)
    key = np.minimum(words.end - words.start, 12).astype(np.uint64)
    for letter in letters:
        key = key * np.uint64(256) + letter.astype(np.uint64)
    return (mix(key) % np.uint64(CLASSES)).astype(np.int32)


def sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all texts, each with its end mark, and where each text begins, with the end last."""
    first = np.concatenate([[0], np.cumsum(words.count + 1)])
    line = np.full(first[-1], END, np.int32)
    line[np.arange(len(words.doc)) + words.doc] = word_classes(words)
    return line, first


def forward(line: np.ndarray, begin: np.ndarray, size: np.ndarray, model: HiddenMarkovModel,
            keep: bool = False) -> tuple[np.ndarray, list]:
    """log10 likelihood ratio of each sequence; sequences must come from long to short.

    With ``keep``, also the state probabilities, classes and scales of each step.
    """
    logs, steps, state = np.zeros(len(size)), [], None
    active = len(size)
    for t in range(int(size[0]) if len(size) else 0):
        while size[active - 1] <= t:
            active -= 1
        classes = line[begin[:active] + t]
        state = (model.start if state is None else state[:active] @ model.move) * model.ratio[classes]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        logs[:active] += np.log10(scale)
        if keep:
            steps.append((state, classes, scale))
    return logs, steps


def expected_counts(line: np.ndarray, begin: np.ndarray, size: np.ndarray, model: HiddenMarkovModel) -> np.ndarray:
    """Baum-Welch counts of one block: starts, moves and classes by state, in one row."""
    _, steps = forward(line, begin, size, model, keep=True)
    states = len(model.start)
    moves, later, seen, classes_seen = np.zeros((states, states)), None, [], []
    for t in range(len(steps) - 1, -1, -1):
        state, classes, scale = steps[t]
        back = np.ones_like(state)
        if later is not None:
            back[:len(later)] = later @ model.move.T
            moves += state[:len(later)].T @ later
        seen.append(state * back)
        classes_seen.append(classes)
        later = back * model.ratio[classes] / scale[:, None]
    start = seen[-1].sum(axis=0)
    weight, at = np.concatenate(seen), np.concatenate(classes_seen)
    by_class = np.stack([np.bincount(at, weight[:, k], CLASSES + 1) for k in range(states)], axis=1)
    return np.concatenate([start, (moves * model.move).ravel(), by_class.ravel()])


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where training sequences of at most ``STRETCH`` tokens begin, and their sizes, from long to short."""
    parts = -(-np.diff(first) // STRETCH)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first[:-1], parts) + number * STRETCH
    size = np.minimum(np.repeat(first[1:], parts) - begin, STRETCH)
    order = np.argsort(-size, kind="stable")
    return begin[order], size[order]


def baum_welch_step(training: DataFrame, model: HiddenMarkovModel, average: np.ndarray) -> HiddenMarkovModel:
    """One step over the ``text`` of all training rows."""
    shared = training.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for block in blocks(batches, limit=BLOCK, each=64):
            line, first = sequences(split_words(block.column(0)))
            total = total + expected_counts(line, *_stretches(first), shared.value)
        if isinstance(total, np.ndarray):
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "n"])

    summed = (training.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "cell int, n double")
              .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    k = len(model.start)
    counts = np.zeros(k + k * k + (CLASSES + 1) * k)
    counts[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    start, moves, seen = counts[:k] + 0.1, counts[k:k + k * k].reshape(k, k) + 0.1, counts[k + k * k:].reshape(-1, k)
    chance = (seen + 10 * average[:, None]) / (seen.sum(axis=0) + 10)
    return HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True),
                             np.where(average[:, None] > 0, chance / np.maximum(average, 1e-300)[:, None], 1.0))


def vocabulary(training: DataFrame) -> DataFrame:
    """Rows (word, class, n) for every token of the training texts; a word is its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, each=64):
            words = split_words(block.column(0))
            found, at, times = np.unique(word_hashes(words), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(found.view(np.int64), END_HASH)),
                pa.array(np.append(word_classes(words)[at], END).astype(np.int32)),
                pa.array(np.append(times, block.num_rows).astype(np.int64))], ["word", "class", "n"])

    return (training.select(F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "word long, class int, n long")
            .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))


def train(training: DataFrame, average: np.ndarray, states: int = STATES, steps: int = STEPS) -> HiddenMarkovModel:
    """Baum-Welch from states that differ at random and are seldom left; ``average`` is each class's frequency."""
    chance = np.random.default_rng(5).gamma(2.0, 0.5, (CLASSES + 1, states))
    chance /= np.maximum((chance * average[:, None]).sum(axis=0), 1e-300)
    move = np.full((states, states), 0.02 / max(states - 1, 1))
    np.fill_diagonal(move, 0.98)
    model = HiddenMarkovModel(np.full(states, 1 / states), move, chance)
    for _ in range(steps):
        model = baum_welch_step(training, model, average)
    return model


def class_scores(docs: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Rows (id, same, n_tokens, ratio): each text's tokens and the log10 ratio of its class sequence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=BLOCK, each=64):
            line, first = sequences(split_words(block.column(2)))
            size = np.diff(first)
            order = np.argsort(-size, kind="stable")
            logs = np.empty(len(size))
            logs[order] = forward(line, first[:-1][order], size[order], shared.value)[0]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(size, pa.int64()),
                                              pa.array(logs)], ["id", "same", "n_tokens", "ratio"])

    return docs.select("id", "same", "text").mapInArrow(run, "id long, same long, n_tokens long, ratio double")


def word_scores(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Rows (id, same, n_known, base): the summed log10 frequency of each text's tokens.

    The counts of the most frequent words go to every task, ``FREQUENT_WORDS``
    at most; all others are joined by word.
    """
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(top["word"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((top["word"].to_numpy()[order], top["n"].to_numpy()[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        for block in blocks(batches, each=64):
            words = split_words(block.column(2))
            hashes = word_hashes(words).view(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            frequent = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            end = times[np.searchsorted(known, END_HASH)] if len(known) else 0
            logs = np.bincount(words.doc[frequent], np.log10(times[at[frequent]] + 0.5), block.num_rows)
            logs += np.log10(end + 0.5)
            seen = np.bincount(words.doc[frequent], minlength=block.num_rows) + (end > 0)
            rare, doc = hashes[~frequent], words.doc[~frequent]
            by = np.lexsort((rare, doc))
            rare, doc = rare[by], doc[by]
            new = np.flatnonzero(np.concatenate([[True], (rare[1:] != rare[:-1]) | (doc[1:] != doc[:-1])])[:len(rare)])
            n = np.diff(np.append(new, len(rare)))
            doc = np.concatenate([np.arange(block.num_rows), doc[new]])
            # A text's frequent words are one row without a word of its own; the text's hash spreads these rows.
            texts, none = block.column(1).to_numpy(), np.zeros(len(new))
            yield pa.RecordBatch.from_arrays([
                block.column(0).take(pa.array(doc)), block.column(1).take(pa.array(doc)),
                pa.array(np.concatenate([texts, rare[new]])), pa.array(np.arange(len(doc)) < block.num_rows),
                pa.array(np.concatenate([seen, n]).astype(np.int64)), pa.array(np.concatenate([logs, none]))],
                ["id", "same", "word", "whole", "n", "logs"])

    found = docs.select("id", "same", "text").mapInArrow(
        run, "id long, same long, word long, whole boolean, n long, logs double")
    counts = words.select(F.col("word").alias("_word"), F.col("n").alias("times"))
    joined = found.join(counts, F.col("word") == F.col("_word"), "left")
    whole = F.col("whole")
    times = F.coalesce("times", F.lit(0))
    return (joined.groupBy("id", "same")
            .agg(F.sum(F.when(whole | (times > 0), F.col("n")).otherwise(0)).alias("n_known"),
                 F.sum(F.when(whole, F.col("logs")).otherwise(F.col("n") * F.log10(times + 0.5))).alias("logs"),
                 F.count(F.when(whole, 1)).alias("rows")))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every ``text`` of ``docs`` by a model of the ``text`` of ``training``.

    Columns: id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (summed log10 frequency) and score (the model's log10
    probability of the whole text).  A null text is empty: a lone end mark.
    Repeated rows give repeated results.
    """
    work_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = (docs.select(F.col("doc_id").cast("long").alias("id"), text.alias("text"))
            .withColumn("same", F.xxhash64("text")))
    words = vocabulary(training).checkpoint()
    classes = words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    tokens, known = (int(np.sum(classes[x].to_numpy())) for x in ("n", "words"))
    total = tokens + 0.5 * (known + 1)
    average = np.zeros(CLASSES + 1)
    average[classes["class"].to_numpy()] = (classes["n"].to_numpy() + 0.5 * classes["words"].to_numpy()) / total
    model = train(training, average)
    by_class, by_word = class_scores(docs, model), word_scores(docs, words)
    base = F.col("logs") / F.col("rows") - F.col("n_tokens") * float(np.log10(total))
    return (by_class.alias("a").join(by_word.alias("b"), F.expr("a.id <=> b.id and a.same = b.same"))
            .select("a.id", "n_tokens", (F.col("n_known") / F.col("rows")).cast("long").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("ratio")).alias("score")))


def run_language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model of those outside fold 1; ``held_out`` marks that fold."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score(documents, documents.where(fold() != 1)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
