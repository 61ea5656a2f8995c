"""Documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, row int, slice int"


def made_up_documents() -> list[tuple]:
    """Short documents with copies, shared lines, NULLs, repeated rows and one very long text."""
    rng = random.Random(7)
    words = ["ale", "Bog", "cur", "dún", "ELM", "fen,", "gap", "Ærø", "ivy", "K", "joy."]
    texts: list[str | None] = [None, "", " ", "\n", "a", "A", "É", "é", "one two three", "one\x85two three"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [texts[12].upper(), texts[12], texts[13] + " ", "Shared Line \nown " + texts[14], texts[15]] * 3
    texts += [f"\tshared line\n{i} own\n\nother common" for i in range(12)]
    texts += ["word " * 50_000 + "end"]
    rows = [(i if i != 5 else None, t, ["en", "de", None][i % 3], "src0", len(t or ""), "x", i, 1)
            for i, t in enumerate(texts)]
    return rows + rows[20:23] + [rows[5], rows[0]]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
