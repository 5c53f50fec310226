"""A small made-up corpus with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, size string, prefixes string, component string"


def made_up_texts(seed: int = 5) -> dict[int, str | None]:
    """Texts of random syllables; none of them is taken from a real document."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tu", "ér", "Za", "ne"]) for _ in range(rng.randint(1, 4)))
    fresh = lambda n: [word() for _ in range(n)]
    passage = fresh(70)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "ONE", 6: "a b c d", 7: "a b c d", 8: "!!! ???"}
    for i in range(10, 40):
        texts[i] = " ".join(fresh(rng.randint(3, 300)))
    for i in range(40, 50):
        near = texts[i - 20].split()
        near[len(near) // 2] = "changed"
        texts[i] = "  " + "\n".join(near) + " "
    for i in range(50, 56):
        texts[i] = texts[12]
    for i in range(60, 72):
        texts[i] = " ".join([*fresh(rng.randint(0, 40)), *passage[rng.randint(0, 15) :], *fresh(rng.randint(0, 40))])
    texts[80] = " ".join(["again and"] * 400)
    texts[81] = "x" * 5000 + " " + " ".join(fresh(20_000))
    texts[82] = " ".join(texts[81].split()[9_000:9_400])
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns that are named as operators name their own."""
    rows = [(i, t, ("xx", "yy", None)[i % 3], ("a", "b", None)[i % 3], "r", "s", "p", "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
