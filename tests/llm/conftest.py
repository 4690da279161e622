"""Rows that the tests of the corpus operators share.  All texts are made up."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, source string, lang string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table like ``documents`` from ids and texts, over 3 partitions."""
    def make(rows):
        full = [(i, t, s[0] if s else f"src{(i or 0) % 3}", "en", len(t or "")) for i, t, *s in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Nulls, empty and blank texts, copies, near copies, a very long text and other scripts."""
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "delta", "été", "Öl", "漢字", "x", "the", "of", "a1", "Zed"]

    def prose(n):
        return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))

    base, long = prose(120), prose(30_000)
    texts = [None, "", " \t\n", "one", "one", "one two", "One two three", base, base, base + " ", long]
    for changes in (1, 1, 2, 3, 5, 8, 13):
        copy = base.split()
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = prose(1)
        texts.append(" ".join(copy))
    passage = prose(60)
    texts += [f"{prose(40)}\n{passage}\r\n{prose(30)}" for _ in range(6)]
    texts += [prose(rng.randrange(1, 90)) for _ in range(40)] + [long + " end"]
    return list(enumerate(texts))
