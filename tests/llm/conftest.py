"""Made-up documents with the odd cases that corpora hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long"
WORDS = "the of and to in a is that it for on was be with as by at are from this river stone cloud tree house".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=words))


@pytest.fixture(scope="session")
def documents(spark):
    """Nulls in every column, empty, long and repeated texts, repeated rows, and columns named like the operators' own."""
    texts = [prose(k) for k in range(40)]
    texts += [texts[0], texts[0] + " end", None, "", " \t\n ", "word", "ÜBER größe ﬁn 😀 " * 5, prose(99, 20_000), "x" * 5000]
    rows = [(k, x, "en" if k % 7 else None, f"s{k % 4}" if k % 5 else None, len(x or ""), "r", -1)
            for k, x in enumerate(texts)]
    rows += [rows[3], (None, texts[5], None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def rows(documents):
    return documents.collect()


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
