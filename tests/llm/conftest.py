"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _words string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Invented texts: random words, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 8))) for _ in range(900)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    found: dict[int, str | None] = {i: " ".join(words(rng.randint(5, 150))) for i in range(40)}
    base, passage = words(120), " ".join(words(60))
    for i in range(40, 60):
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        found[i] = " ".join(near)
    found |= {60: found[1], 61: found[1], 62: f"{found[2]} {passage}", 63: f"x{passage} {found[3]}\n{passage}"}
    found |= {70: None, 71: "", 72: " \n\t", 73: "one", 74: "one", 75: "ab " * 3000, 76: "a" * 5000, 77: "\0é" * 300, 78: "a b\na b\n#$%\nb a\n"}
    return found


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 9 == 0 else f"s{i % 4}", None, 1.0, "w") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
