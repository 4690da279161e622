from collections import defaultdict

import pytest

from tessera.llm.shards import assign_shards, write_shards
from tessera.llm.source_mixing import mix, mixed_copies, source_targets


def shared_by_weight(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing again and again what is above a source's limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, rest, open_ = {}, sum(sizes.values()), set(sizes)
    while True:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if rest * weight[s] / total > most * sizes[s]}
        if not above:
            return target | {s: rest * weight[s] / total for s in open_}
        for s in above:
            target[s] = most * sizes[s]
        rest, open_ = sum(sizes.values()) - sum(target.values()), open_ - above


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 500, "c": 3, None: 90, "d": 0},
    {"a": 1, "b": 1, "c": 1000, "d": 5}, {"only": 7}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(shared_by_weight(sizes))


def test_the_mix_takes_each_source_near_its_target(documents):
    rows = [(i, "w " * (i * 37 % 400), ["a", "b", None][i % 7 % 3]) for i in range(3000)]
    got = mixed_copies(documents(rows)).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixed_copies(documents(rows[::-1])).collect())
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    for r in got:
        assert taken[r.source] == pytest.approx(r.target, rel=0.01)


def test_long_documents_do_not_carry_a_source_off_its_target(documents):
    rows = [(i, "w " * (4000 if i % 50 == 0 else 20 + i * 7 % 300), "abc"[i // 50 % 3]) for i in range(600)]
    taken, target = defaultdict(int), {}
    for r in mixed_copies(documents(rows)).collect():
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert dict(taken) == pytest.approx(target, rel=0.01)


def test_mix_repeats_rows_and_keeps_their_columns(documents):
    docs = documents([(1, "a b c", "x"), (2, "a", "y"), (3, None, "y"), (4, "d", None)])
    copies = {r.doc_id: r.copies for r in mixed_copies(docs).collect()}
    out = mix(docs)
    assert out.columns == docs.columns
    ids = [r.doc_id for r in out.collect()]
    assert {i: ids.count(i) for i in copies} == copies
    assert mixed_copies(documents([])).collect() == []


def test_only_oversized_buckets_split(documents, odd_texts):
    odd_texts = odd_texts + [(5, "one two")] * 9  # repeated rows can be parted too
    rows = assign_shards(documents(odd_texts), 2000).collect()
    assert len(rows) == len(odd_texts)
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r["bytes"])
    for r in rows:
        assert (r.shard_bytes, r.shard_docs) == (sum(held[r.shard]), len(held[r.shard]))
        assert r.shard_bytes <= 2000 or r.shard_docs == 1
        above = [b for s, sizes in held.items() if r.shard and s.startswith(r.shard[:-1]) for b in sizes]
        assert not r.shard or sum(above) > 2000
    assert not any(a != b and a.startswith(b) for a in held for b in held)
    assert {r.shard for r in assign_shards(documents(odd_texts)).collect()} == {""}
    assert assign_shards(documents([])).collect() == []


def test_written_shards_hold_all_rows(spark, documents, odd_texts, tmp_path):
    shards = write_shards(documents(odd_texts), str(tmp_path / "shards"), 5000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r.doc_id, r.text or "") for r in back.collect()) == [(i, t or "") for i, t in odd_texts]
    assert {(r.doc_id, r.shard[1:]) for r in back.collect()} == {(r.doc_id, r.shard) for r in shards.collect()}
