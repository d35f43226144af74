"""Near-duplicate groups, fingerprints and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from pedalflow.llm import minhash, simhash, vector_search
from pedalflow.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def least_reachable(values: list[int], near) -> dict[int, int]:
    least = {x: x for x in values}
    while True:
        new = {x: min(least[y] for y in values if near(x, y)) for x in values}
        if new == least:
            return least
        least = new


def test_covering_masks_let_every_near_pair_meet():
    rng = random.Random(1)
    for turn in range(3):
        masks = simhash.covering_masks(3, turn)
        assert len(masks) == 15
        for _ in range(2000):
            change = sum(1 << bit for bit in rng.sample(range(64), 3))
            assert any(mask & change == 0 for mask in masks)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(63) for _ in range(20)}
    for centre in list(values)[:6]:
        values |= {centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4))) for _ in range(12)}
    values = sorted(values)
    table = spark.createDataFrame([(x,) for x in values], "fingerprint long")
    want = least_reachable(values, lambda x, y: (x ^ y).bit_count() <= 3)
    # The small limit makes crowded buckets go through further coverings.
    got = {r.node: r.component for r in connected_components(simhash.links(table, 3, bucket_limit=4)).collect()}
    assert {x: got.get(x, x) for x in values} == want


def test_near_duplicate_groups(documents, rows, nothing):
    found = simhash.near_duplicate_groups(documents).collect()
    assert len(found) == len(rows)
    marks = {r.doc_id: plain_fingerprint(r.text) for r in rows if r.doc_id is not None}
    assert all(r.fingerprint % 2**64 == marks[r.id] for r in found if r.id is not None)
    want = least_reachable(sorted(marks), lambda x, y: (marks[x] ^ marks[y]).bit_count() <= 3)
    assert {r.id: r.component for r in found if r.id is not None} == want
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert simhash.near_duplicate_groups(nothing).isEmpty()


def test_likeness_is_near_the_shingles_similarity():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(3000)]
    texts = []
    for share in (0.0, 0.3, 0.8, 1.0):
        a = rng.choices(words, k=900)
        texts.append((" ".join(a), " ".join(a[:int(900 * share)] + rng.choices(words, k=900 - int(900 * share)))))
    sets = [[{tuple(x.split()[k:k + 5]) for k in range(896)} for x in pair] for pair in texts]
    want = [len(a & b) / len(a | b) for a, b in sets]
    marks = [minhash.fingerprints(pa.array([pair[side] for pair in texts])) for side in (0, 1)]
    assert np.allclose(minhash.likeness(*marks), want, atol=0.1)
    few = minhash.fingerprints(pa.array(["one two", "one two", "", " ", "one three"]))
    assert (few[0] == few[1]).all() and (few[2] == few[3]).all() and (few[0] != few[4]).any()


def test_edits_use_the_next_document(documents, rows, nothing):
    unique = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.id: r for r in minhash.compare_with_edits(unique).collect()}
    texts = [r.text or "" for r in sorted({r.doc_id: r for r in rows if r.doc_id is not None}.values())]
    import hashlib
    for k, text in enumerate(texts):
        changed = minhash.edit(text, texts[(k + 1) % len(texts)])
        assert found[k].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert found[k].n_chars == len(text)
    assert found[0].fingerprint == found[40].fingerprint
    assert minhash.compare_with_edits(documents).count() == len(rows)
    assert minhash.compare_with_edits(nothing).isEmpty()


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 8)).round(1)
    data = [(k, v.tolist()) for k, v in enumerate(x)]
    data += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (None, [1.0] * 8), (5, x[5].tolist())]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5).collect()
    whole = np.floor(256 * x).astype(int)
    want = [(q, rank, int(k), int(whole[k] @ whole[q])) for q in range(0, 300, 50) for rank, k in enumerate(
        [k for k in np.lexsort((np.arange(300), -(whole @ whole[q]))) if k != q][:5], 1)]
    assert sorted(map(tuple, got)) == want
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).isEmpty()
