"""Rows that the tests of the corpus operators build, and scratch storage for them."""

from __future__ import annotations

import random

import pytest

from grantline.sources.sinks import Materializer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def store(spark):
    made = Materializer(spark, "test")
    yield made
    made.close()


@pytest.fixture
def documents(spark):
    """Builds documents from texts or ``(text, lang, source)``,"""

    def build(rows, first_id=0):
        full = [(r, "en", "a") if r is None or isinstance(r, str) else r for r in rows]
        data = [(first_id + i, t, lang, source, len(t or "")) for i, (t, lang, source) in enumerate(full)]
        return spark.createDataFrame(data, SCHEMA)

    return build


@pytest.fixture
def prose():
    """Makes up sentences of invented words, the same for the same seed."""

    def write(n, seed, letters="abcdefghijklmnopqrst"):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))

    return write
