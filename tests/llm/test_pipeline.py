"""The preparation pipeline over small tables.  All texts are made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "re", "su", "ta") for b in ("bel", "dor", "fin", "gas", "hum", "jor", "vek")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture
def folder(tmp_path, documents, spark):
    rng = random.Random(4)
    quiz = prose(rng, 40)
    rows = [(i, prose(rng, 60)) for i in range(60)]
    rows += [(i, prose(rng, 30) + " you scrunking blorfwit " + prose(rng, 30)) for i in range(60, 90)]
    rows += [(100, rows[0][1]), (101, rows[1][1] + " end"), (102, prose(rng, 20) + " " + quiz), (103, None), (104, ""), (105, rows[2][1])]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= 60)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, quiz)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns
        kept[name] = {r.doc_id for r in after.select("doc_id").collect()}
        docs = after
    toxic, near, clean, mixed = kept.values()
    assert toxic == {*range(60), *range(100, 106)}
    assert toxic - near == {100, 101, 105} and near - clean == {102}
    assert mixed <= clean and len(mixed) > 20


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_the_whole_pipeline_writes_tokens_also_of_nothing(spark, folder, tmp_path_factory):
    out = corpus_pipeline.run(spark, folder)
    total = out.agg(F.sum("n_tokens")).first()[0]
    last = out.orderBy(F.desc("start")).first()
    assert last.start + last.n_tokens == total > 1000
    empty = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
