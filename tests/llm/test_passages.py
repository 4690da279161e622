import re
from collections import defaultdict

import pytest

from tessera.llm.benchmark_overlap import contamination, without_benchmark
from tessera.llm.repeated_passages import MOST, dealt_runs, without_repeats


def windows(words, size=13):
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


@pytest.mark.parametrize("most", [MOST, 30, 0])
def test_repeats_match_a_scan_in_order_of_id(documents, odd_texts, most):
    seen, expected = set(), {}
    for i, text in odd_texts:
        words = re.findall("[^ \t-\r]+", text or "")
        own = windows(words)
        removed = {at + k for at, w in enumerate(own) if w in seen for k in range(13)}
        seen |= set(own)
        kept = " ".join(w for k, w in enumerate(words) if k not in removed)
        expected[i] = (len(words), len(removed), kept)
    assert sum(n for _, n, _ in expected.values()) > 30_000
    got = without_repeats(documents(odd_texts), most=most).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_a_frequent_word_group_does_not_fill_a_bucket(documents):
    # For many windows the smallest hash is that of "of the same", which every text has.
    texts = [(i, " ".join(f"of the same {i}x{k}" for k in range(60))) for i in range(20)]
    held = defaultdict(set)
    for r in dealt_runs(documents(texts), most=50).collect():
        words = dict(texts)[r.doc_id].split()
        n = 1 if r.words[:1] in (b"", b" ") else len(r.words.split()) - 12
        held[r.bucket] |= {tuple(words[r.start + k:r.start + k + 13]) for k in range(n)}
    assert sum(map(len, held.values())) > 1000 and max(map(len, held.values())) <= 50


def test_repeats_without_rows_or_ids(documents):
    text = "a b c d e f g h i j k l m n"
    assert without_repeats(documents([])).collect() == []
    assert [r.n_removed for r in without_repeats(documents([(None, text), (None, text)])).collect()] == [0, 0]


def overlap(docs, items):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    known = {}
    for item, text in items:
        words = split(text)
        for w in windows(words, min(13, len(words))) if words else []:
            known.setdefault(w, set()).add(str(item))
    expected = {}
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in known}:
            for at, w in enumerate(windows(words, size)):
                if w in known:
                    hit |= {*range(at, at + size)}
                    found |= known[w]
        expected[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return expected


def test_overlap_matches_looking_for_every_window(spark, documents, odd_texts):
    base = odd_texts[7][1].split()
    items = [(1, " ".join(base[10:40]).upper().replace(" ", ", ")), (2, "ONE"), (3, "beta"), (4, None), (5, "-"),
             (6, " ".join(base[35:60])), (10, "  ".join(base[10:40])), (7, " ".join(odd_texts[10][1].split()[-13:])),
             (8, "one two"), (9, "漢字1 no such words in any text at all")]
    docs = odd_texts + [(900, ("pad " * 700) + " ".join(base[10:24])), (901, "x " + " ".join(base[11:23]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = overlap(docs, items)
    assert len({tuple(v[2]) for v in expected.values()}) > 4
    got = contamination(documents(docs), table).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    kept = without_benchmark(documents(docs), table)
    assert {r.doc_id for r in kept.collect()} == {i for i, v in expected.items() if not v[3]}


def test_overlap_of_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(documents([]), none).collect() == []
    assert [tuple(r) for r in contamination(documents([(1, "a b")]), none).collect()] == [(1, 2, 0, [], False)]
