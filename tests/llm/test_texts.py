"""Encoding, secrets, scores and mixing against plain versions, on odd documents too."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pedalflow.llm import byte_bpe, hidden_markov, secrets, token_lengths, toxicity
from pedalflow.llm.text import blocks
from pedalflow.session import prepare_session
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_ids_are_those_of_the_public_library(ranks, documents, rows, nothing):
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    both = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).select("row.text", "ids", "decoded").collect()
    assert len(both) == len(rows)
    assert all(r.ids == coder.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode() for r in both)
    own, rng = byte_bpe.BytePairCoder(ranks), random.Random(6)
    for letters in ("a", "ab", "hello", "aA9 ", "éß漢"):
        text = "".join(rng.choices(letters, k=3000))
        assert own.encode(text).tolist() == coder.encode_ordinary(text)
    assert byte_bpe.encode(nothing, ranks).isEmpty()


def test_long_texts_reach_python_in_small_batches(spark):
    prepare_session(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    assert texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5_000_000


def test_length_totals(ranks, documents, rows):
    coder = byte_bpe.BytePairCoder(ranks)
    sizes = np.array([len(coder.encode(r.text or "")) for r in rows])
    found = token_lengths.context_totals(token_lengths.length_histogram(documents, ranks)).collect()
    assert sum(r.documents for r in found) == len(rows)
    for r in found:
        assert (r.longer_documents, r.longer_tokens) == ((sizes >= r.length).sum(), sizes[sizes >= r.length].sum())
        assert r.kept_tokens == np.minimum(sizes, r.length).sum()
        assert math.isclose(r.share_within, (sizes <= r.length).mean())


def test_secrets_are_found_and_blanked(spark, nothing):
    # All credentials here are made up for the test.
    rng = random.Random(7)
    code = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"{prose(k, 30)} {('password=' + code(18)) if k % 2 else 'token = ' + chr(34) + code(40) + chr(34)} {prose(k + 500, 30)}"
             for k in range(60)] + [prose(k, 50) for k in range(100, 160)]
    texts += [None, "", "AKIA" + "A" * 16, "token=short", "PASSWD: 'abcdef'", f"{prose(7, 20)} key {code(22)} {prose(8, 20)}"]
    docs = spark.createDataFrame([(k, x, len(x or ""), "s") for k, x in enumerate(texts)],
                                 "doc_id long, text string, n_chars long, spans string")
    tagger = secrets.train(docs)
    found = {r.doc_id: r for r in secrets.find_secrets(docs, tagger).select("row.doc_id", "text", "spans").collect()}
    for k, text in enumerate(texts):
        base = [(s.start, s.end) for s in found[k].spans if s.kind != "tagged"]
        assert base == [(a, b) for a, b, _ in secrets.pattern_spans(text or "")]
    assert not any(found[k].spans for k in range(60, 120))
    clean = {r.doc_id: r for r in secrets.redact(docs).collect()}
    assert all("password=" not in clean[k].text and clean[k].n_chars == len(clean[k].text) for k in range(60))
    assert all(clean[k].text == texts[k] for k in (*range(60, 122), 123))
    assert secrets.train(nothing) is None and secrets.redact(nothing).isEmpty()


def test_secrets_that_no_pattern_matches_are_found(spark):
    # All credentials here are made up for the test.
    rng = random.Random(17)
    code = lambda n, of="0123456789abcdef": "".join(rng.choices(of, k=n))
    seen = [f"{prose(k, 30)} {'password=' if k % 2 else 'token = '}{code(32)} {prose(k + 500, 30)}" for k in range(120)]
    seen += [f"{prose(k, 40)} write to jo.{k}@mail{k % 9}.example.org or 555-{k + 1000}" for k in range(200, 400)]
    docs = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tagger = secrets.train(docs(seen))
    held = [code(40, "0123456789ABCDEF") if k % 3 == 0 else code(36, "ABCDEFGHJKabcdefghjk23456789") if k % 3 == 1
            else "password = pa$$w0rd!" for k in range(90)]
    assert not any(secrets.pattern_spans(x) for x in held)
    texts = [f"{prose(k + 2000, 30)} {x} {prose(k + 3000, 30)}" for k, x in enumerate(held)]
    plain = [f"{prose(k + 4000, 60)} ask al.{k}@mail3.example.org" for k in range(100)]
    spans = {r.doc_id: r.spans for r in secrets.find_secrets(docs(texts + plain), tagger).select("row.doc_id", "spans").collect()}
    hit = [any(x.split()[-1].strip("!") in text[s.start:s.end] for s in spans[k]) for k, (x, text) in enumerate(zip(held, texts))]
    assert all(np.mean(hit[k::3]) > 0.9 for k in range(3))
    assert sum(bool(spans[k]) for k in range(90, 190)) <= 2


def test_rest_of_a_secret_is_blanked_too(spark, monkeypatch):
    # All credentials here are made up for the test.
    texts = ["my password=hunter22!Xy9#k here", 'my "password":"hunter22", here', "password=hunter22"]
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    emission = np.zeros((secrets.FEATURES, 3), np.float32)
    for text in texts:      # a tagger that marks exactly the words with a name
        tokens = secrets.tokenize(pa.array([text]))
        named = next(k for k, word in enumerate(text.split()) if "password" in word)
        emission[tokens.features[named, 0], secrets.BEGIN] = 9
    tagger = secrets.SecretTagger(emission, np.zeros((3, 3)))
    spans = [[(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in secrets.find_secrets(docs, tagger).collect()]
    assert spans == [[("assign", "password=hunter22"), ("tagged", "!Xy9#k")], [("assign", 'password":"hunter22')],
                     [("assign", "password=hunter22")]]
    monkeypatch.setattr(secrets, "train", lambda docs: tagger)
    assert [r.text for r in secrets.redact(docs).collect()] == ["my [secret] here", 'my "[secret]", here', "[secret]"]


def test_certain_words_do_not_change_the_best_tags():
    rng = np.random.default_rng(8)
    tokens = secrets.tokenize(pa.array([prose(1, 300) + " a=1 9f8e7d6c5b", "", "x", prose(2, 50)]))
    for scale in (0.1, 1.0, 3.0):
        tagger = secrets.SecretTagger(rng.normal(size=(secrets.FEATURES, 3)), rng.normal(size=(3, 3)) * scale)
        scores = tagger.emission[tokens.features].sum(axis=1)
        want = [tag for a, b in zip(tokens.first, tokens.first[1:]) if b > a
                for tag in secrets.viterbi(scores[a:b], tagger.transition)]
        assert secrets.tag_words(tokens, tagger).tolist() == want


def test_tagging_many_texts_takes_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": [prose(k, 2000) for k in range(200)]})
    tagger = secrets.SecretTagger(np.zeros((secrets.FEATURES, 3), np.float32), np.zeros((3, 3)))
    tagger.emission[:, secrets.OUTSIDE] = 1
    tracemalloc.start()
    try:
        for block in blocks(iter([texts])):
            assert not secrets.tag_words(secrets.tokenize(block.column(0)), tagger).any()
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()


def test_language_model_scores(documents, rows, nothing):
    found = hidden_markov.score(documents, documents.where("doc_id % 3 <> 0")).collect()
    assert len(found) == len(rows)
    split = lambda x: [*(x or "").encode().lower().split(), None]
    counts = Counter(w for r in rows if r.doc_id is not None and r.doc_id % 3 for w in split(r.text))
    total = sum(counts.values())
    texts = {r.doc_id: split(r.text) for r in rows}
    for r in found:
        words = texts[r.id]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, want, abs_tol=1e-6) and math.isfinite(r.score)
    assert hidden_markov.score(nothing, nothing).isEmpty()


def test_forward_sums_over_all_state_sequences():
    import itertools
    rng = np.random.default_rng(9)
    model = hidden_markov.HiddenMarkovModel(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]),
                                            rng.random((hidden_markov.CLASSES + 1, 2)))
    line = np.array([3, 9, 4, hidden_markov.END])
    want = 0.0
    for states in itertools.product((0, 1), repeat=4):
        chance = model.start[states[0]]
        for a, b in zip(states, states[1:]):
            chance *= model.move[a, b]
        want += chance * np.prod([model.ratio[c, s] for c, s in zip(line, states)])
    assert math.isclose(hidden_markov.forward(line, np.array([0]), np.array([4]), model)[0][0], math.log10(want))


def sentence(rng: random.Random) -> str:
    """A made-up sentence in which the order of the words matters."""
    who = "the {} {}".format(rng.choice("old young tired happy".split()), rng.choice("farmer miller baker rider".split()))
    what = "a {} {}".format(rng.choice("small heavy broken red".split()), rng.choice("wheel basket horse ladder".split()))
    return f"{who} {rng.choice('sold gave showed lent'.split())} {what} to his {rng.choice('friend sister uncle'.split())} ."


def test_toxicity_on_texts_that_no_model_saw(spark, nothing):
    # Made-up insults stand for toxic words.
    bad = ["grumblewort", "snarkfist", "dreckmaul"]
    rng = random.Random(5)
    texts = [(k, prose(k, 80) + (f" {' '.join(rng.choices(bad, k=4))} {prose(k + 9000, 40)}" if k % 4 == 0 else ""),
              int(k % 4 == 0)) for k in range(800)]
    docs = spark.createDataFrame([(k, x) for k, x, _ in texts] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in texts] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    from pedalflow.llm.frames import fold
    scored = toxicity.score(docs, model).select("row.doc_id", "score")
    held = {r.doc_id: r.score for r in scored.where(fold() == 0).collect()}
    assert np.mean([(held[k] >= 0.5) == bool(y) for k, _, y in texts if k in held]) > 0.95
    assert toxicity.score(docs, toxicity.train(docs, labels.limit(0))).count() == 802
    assert toxicity.score(nothing, model).isEmpty()


def test_short_insults_raise_the_score(spark):
    # Made-up insults of three letters stand for toxic words.
    texts = [(k, prose(k, 60) + (" zug qix vop " + prose(k + 9000, 20) if k % 4 == 0 else ""), int(k % 4 == 0))
             for k in range(800)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found = toxicity.score(docs, toxicity.train(docs.drop("toxic"), docs.drop("text"))).select("row.toxic", "score")
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in found.collect()]) > 0.95


def test_scores_keep_their_meaning_in_a_bounded_sample(spark, monkeypatch):
    # A made-up insult stands for toxic words; quoting it is toxic in one of four cases only.
    texts = [(k, prose(k, 40) + (" grumblewort snarkfist" if k % 10 < 4 else ""), int(k % 10 == 0)) for k in range(4000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 400)
    scored = toxicity.score(docs, toxicity.train(docs.drop("toxic"), docs.drop("text"))).select("row.toxic", "score")
    found = scored.toPandas()
    assert abs(found.score.mean() - found.toxic.mean()) < 0.03


def test_sample_is_what_sorting_all_rows_gives(spark):
    rows = spark.range(20_000).withColumn("order", F.xxhash64("id"))
    want = [r.id for r in rows.orderBy("order").limit(500).collect()]
    assert [r.id for r in secrets.sample(rows, 20_000, 500)] == want
    assert len(secrets.sample(rows, 20_000, 30_000)) == 20_000 and not secrets.sample(rows.limit(0), 0, 5)
