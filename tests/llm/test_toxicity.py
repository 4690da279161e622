"""Sentences and labels below are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.toxicity import score_texts, train_toxicity, without_toxic

INSULTS = ["blockhead", "nitwit", "dimwit", "numbskull"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    syllables = ["ta", "re", "lin", "mo", "sho", "ver", "can", "de", "pru", "gan"]

    def prose(n):
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(n))

    rows = []
    for i in range(600):
        insult = rng.choice(INSULTS) if i % 5 == 0 else ""
        rows.append((i, f"{prose(20)}. {insult} {prose(rng.randrange(30))}", int(i % 5 == 0)))
    return rows


def test_insults_are_found_in_unseen_texts_even_in_disguise(spark, documents, corpus):
    docs = documents([r[:2] for r in corpus])
    labels = spark.createDataFrame([(i, t) for i, _, t in corpus], "doc_id long, toxic int")
    machine = train_toxicity(docs, labels, F.col("doc_id") < 400)
    predicted = {r.doc_id: r.score >= 0.5 for r in score_texts(docs, machine).collect()}
    unseen = [predicted[i] == bool(t) for i, _, t in corpus if i >= 400]
    assert sum(unseen) / len(unseen) > 0.97

    hidden = ["nitwit", "NITWIT!", "n i t w i t", "n.i.t.w.i.t", "nit-wit", "n1twit", "blockxhead", "numbzskull"]
    odd = [(i, f"tare lin {t} vercan") for i, t in enumerate(hidden)] + [(50, None), (51, ""), (52, "tare lin " * 50_000)]
    scores = {r.doc_id: r.score for r in score_texts(documents(odd), machine).collect()}
    assert all(scores[i] >= 0.5 for i in range(len(hidden))), scores
    assert all(0 <= scores[i] < 0.5 for i in (50, 51, 52))
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and 470 <= kept.count() <= 490


def test_without_labels_every_score_is_the_share(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents([(1, "a b c"), (2, None)])
    assert all(r.score < 0.5 for r in score_texts(docs, train_toxicity(docs, none)).collect())
    assert score_texts(documents([]), train_toxicity(documents([]), none)).collect() == []
