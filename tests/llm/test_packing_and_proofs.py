"""Packed sequences, Merkle proofs and hard negatives against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalflow.llm import hard_negatives, manifest, packing


@pytest.fixture(scope="module")
def definition():
    return packing.read_tokenizer()


@pytest.fixture(scope="module")
def tokenizer(definition):
    own = Tokenizer.from_str(definition)
    own.encode_special_tokens = True
    return own


def test_ids_are_those_of_the_tokenizer(definition, tokenizer):
    texts = ["T̈x T̈", "a\x1cb \x1f c", "ẍ ̈y", "don't can'T 'S !'s it's't '", "<|endoftext|>", " a b\x85c",
             "ΑΣ Σ ΑΣΑ", "漢字 かな" * 20, "", None, " \t\n ", "한국어 텍스트 한", "a" * 3000, "😀 👍🏽x", "İstanbul ŉ",
             "a b　c ", "ﬁ Ⅷ ½ ²3", "\x00\x7f a\x0bz", "ǅ ẞ Ά", "word"]
    rng = random.Random(1)
    texts += ["".join(rng.choices("aB1é'$  ñ漢st́", k=rng.randint(1, 80))) for _ in range(400)]
    flat, at = packing.WordCoder(definition).encode_all(pa.array(texts))
    for k, text in enumerate(texts):
        assert flat[at[k]:at[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text
    assert packing.WordCoder(definition).encode_all(pa.array([None, ""], pa.string()))[1].tolist() == [0, 0, 0]


def test_places_are_those_of_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(200):
        length = rng.choice([16, 37, 64])
        sizes = sorted((rng.randint(1, length) for _ in range(rng.randint(0, 200))), reverse=True)
        rooms: list[int] = []
        for size in sizes:
            tightest = min((k for k, room in enumerate(rooms) if room >= size), key=rooms.__getitem__, default=None)
            if tightest is None:
                rooms.append(length - size)
            else:
                rooms[tightest] -= size
        used: dict[int, list[tuple[int, int]]] = {}
        for p in packing.best_fit_decreasing(Counter(sizes), length):
            for k in range(p.pieces):
                used.setdefault(p.first_sequence + k // p.each, []).append((p.offset + k % p.each * p.length, p.length))
        for parts in used.values():
            parts.sort()
            assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sorted(length - sum(n for _, n in parts) for parts in used.values()) == sorted(rooms)


def test_every_id_lies_in_one_sequence(documents, rows, nothing, definition, tokenizer):
    packed = packing.pack(packing.cut_documents(documents, definition, length=256), 256)
    found = packed.select("row.doc_id", "row.text", *packed.columns[1:]).collect()
    texts: dict[tuple, list] = {}
    for r in found:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length <= 256
        texts.setdefault((r.doc_id, r.text), []).append((r.start, r.ids))
    want = Counter((r.doc_id, r.text) for r in rows)
    assert set(texts) == set(want)
    for (key, text), parts in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert sorted(parts) == sorted([(k, ids[k:k + 256]) for k in range(0, len(ids), 256)] * want[key, text])
    whole = packing.sequences(packed, 256, pad_id=-1).collect()
    inside = Counter(r.sequence_id for r in found)
    assert [r.sequence_id for r in sorted(whole)] == list(range(len(whole)))
    assert all(len(r.ids) == 256 or len(r.ids).bit_count() == 1 for r in whole)
    assert all(len(r.starts) == inside[r.sequence_id] for r in whole)
    by_place = {(r.sequence_id, r.offset): r.ids for r in found}
    assert all(r.ids[at:at + len(by_place[r.sequence_id, at])] == by_place[r.sequence_id, at] for r in whole for at in r.starts)
    assert sum(x == -1 for r in whole for x in r.ids) < 2 * 256
    assert packing.pack(packing.cut_documents(nothing, definition)).isEmpty()


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + arity]) for k in range(0, len(nodes), arity)]
    return nodes[0]


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_lead_to_the_plain_root(spark, documents, rows, nothing, monkeypatch, arity):
    monkeypatch.setattr(manifest, "BLOCK_ROWS", 9)      # so that a few rows need blocks of blocks
    fields = ["doc_id", "text", "lang"]
    digests = documents.withColumn("leaf", manifest.digest_of(*map(F.col, fields)))
    proved = manifest.prove_rows(digests, arity=arity)
    changed = F.sha2(F.concat("row.leaf", F.lit("x")), 256)
    found = proved.select("row.*", "subroot", "root", manifest.fold_proof(F.col("row.leaf"), F.col("steps")).alias("good"),
                          manifest.fold_proof(changed, F.col("steps")).alias("bad")).collect()
    mark = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves: dict[str | None, list] = {}
    for r in rows:
        leaves.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, sha(*(mark(r[x]) for x in fields))))
    subroots = {lang: plain_root([x[-1] for x in sorted(own)], arity) for lang, own in leaves.items()}
    root = plain_root([subroots[x] for x in sorted(leaves, key=lambda x: (x is not None, x or ""))], arity)
    assert sorted(r.leaf for r in found) == sorted(x[-1] for own in leaves.values() for x in own)
    assert all((r.subroot, r.root, r.good) == (subroots[r.lang], root, root) and r.bad != root for r in found)
    assert manifest.prove_rows(nothing.withColumn("leaf", F.lit("x"))).isEmpty()
    alone = manifest.prove_rows(digests.limit(1)).first()
    assert alone.root == alone.subroot == alone.row.leaf and alone.steps == []


def test_bounds_hold_and_narrow():
    rng = np.random.default_rng(3)
    for size in (1, 7, 64, 100):
        vectors = rng.integers(-300, 300, (400, size))
        vectors[0] = 0
        codes = hard_negatives.Codes.of(vectors)
        for anchor in (*vectors[:20], vectors[5] * 10**4):
            low, high = codes.bounds(anchor)
            scores = vectors @ anchor
            assert (low <= scores).all() and (scores <= high).all()
            lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1) * (anchor.astype(float) ** 2).sum())
            assert ((high - low) <= 2.1 * lengths + 1).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 5)
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 4, 400)
    x = (rng.normal(size=(400, 8)) + 2 * np.eye(8)[labels]).round(1)
    x[7] = x[8]
    data = [(k, int(labels[k]), v.tolist()) for k, v in enumerate(x)]
    odd = [(400, 1, None), (401, None, [1.0] * 8), (402, 1, [None] * 8), (403, 1, [math.inf] * 8), (None, 1, [1.0] * 8), data[5]]
    table = spark.createDataFrame(data + odd, "vec_id long, label int, embedding array<double>").withColumn("id", F.lit("clash"))
    whole = np.floor(256 * x).astype(int)
    want = []
    for anchor in range(0, 400, 20):
        scores = whole @ whole[anchor]
        order = [int(k) for k in np.lexsort((np.arange(400), -scores)) if k != anchor]
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            goal = scores[positive]
            fit = [k for k in order if labels[k] != labels[anchor] and 30 * goal <= 100 * scores[k] <= 90 * goal][:10]
            want += [(anchor, positive, rank, k, goal, scores[k]) for rank, k in enumerate(fit, 1)]
    assert sorted(map(tuple, hard_negatives.mine(table, 20).collect())) == sorted(want)
    assert hard_negatives.mine(table.limit(0)).isEmpty()
