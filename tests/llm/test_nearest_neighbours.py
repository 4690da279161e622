import numpy as np
from pyspark.sql import functions as F

from tessera.llm import nearest_neighbours as nn


def exact(ids, vectors, queries, most):
    for q in queries:
        scores = vectors @ vectors[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:most]
        yield q, [int(ids[i]) for i in order]


def table(spark, ids, vectors):
    return spark.createDataFrame([(int(i), [float(x) for x in v], "x") for i, v in zip(ids, vectors, strict=True)],
                                 "vec_id long, embedding array<float>, node string")


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 6)).astype(float)
    vectors[:, 0] = 1
    ids = rng.permutation(300) * 7 - 400
    vectors[5:25] = vectors[5]  # ties
    got = nn.nearest_neighbours(table(spark, ids, vectors), F.col("vec_id") % 20 == 0, 20).collect()
    lists = {}
    for r in sorted(got):
        assert r.rank == len(lists.setdefault(r["query"], [])) + 1
        assert r.score == vectors[ids == r["query"]][0] @ vectors[ids == r.node][0]
        lists[r["query"]].append(r.node)
    assert lists == dict(exact(ids, vectors, [i for i in ids if i % 20 == 0], 20))


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.5, 2.0]), (1, [1.0, None]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [1.0, 1.0, 1.0]), (8, [1.0, 1.0]), (8, [1.0, 1.0]), (None, [1.0, 1.0]), (40, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nn.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20).collect()
    assert sorted((r["query"], r.rank, r.node, r.score) for r in got) == [
        (0, 1, 8, 1.0), (0, 2, 20, 0.5), (20, 1, 8, 2.5), (20, 2, 0, 0.5)]
    for few in (df.filter("false"), df.filter("vec_id = 0")):
        assert nn.nearest_neighbours(few, F.col("vec_id") % 20 == 0).collect() == []


def test_search_over_many_blocks_finds_nine_in_ten(spark, monkeypatch):
    # Blocks far smaller than the table, so that lists must grow over their borders.
    monkeypatch.setattr(nn, "START_BLOCK", 300)
    monkeypatch.setattr(nn, "BLOCK_NUMBERS", 1 << 19)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(3000)
    got = nn.nearest_neighbours(table(spark, ids, vectors), F.col("vec_id") % 20 == 0, 20).collect()
    lists = {}
    for r in got:
        lists.setdefault(r["query"], set()).add(r.node)
    right = [len(lists[q] & set(best)) / 20 for q, best in exact(ids, vectors, range(0, 3000, 20), 20)]
    assert np.mean(right) >= 0.9
