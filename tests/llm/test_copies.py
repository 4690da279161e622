import hashlib
import random
import re

import pandas as pd

from tessera.llm import near_copies as near
from tessera.llm.components import connected_components
from tessera.llm.exact_copies import exact_copies
from tessera.llm.near_copies import _head, _links_of_lists, near_copies, shingle_sets


def test_exact_copies_match_grouping_by_hand(documents, odd_texts):
    groups = {}
    for i, text in odd_texts:
        text = text or ""
        groups.setdefault(re.sub("[ \t-\r]", "", text), []).append((-len(text), i))
    expected = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            expected[i] = (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    for share in (0.001, 0.04):  # all texts frequent, and some of them
        got = exact_copies(documents(odd_texts), share).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected and len(got) == len(odd_texts)


def test_exact_copies_of_an_empty_table(documents):
    assert exact_copies(documents([])).collect() == []


def shingles(text, width):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def linked(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts}
    component = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_near_copies_match_all_pairs(documents, odd_texts):
    for width, percent in ((3, 85), (5, 80)):
        got = near_copies(documents(odd_texts), width, percent).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == linked(odd_texts, width, percent)


def test_pairs_just_below_the_limit_are_not_listed(documents):
    """Long texts that each miss the similarity by little: many estimates pass, no link holds."""
    rng = random.Random(3)
    common = [f"c{i}" for i in range(2000)]
    family = [(i, " ".join(common + [f"own{i}x{k}" for k in range(205)])) for i in range(60)]
    family.append((60, family[7][1] + " end"))
    rng.shuffle(family)
    got = near_copies(documents(family), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 7 if i == 60 else i for i in range(61)}

    sets = [next(shingle_sets([text.encode()], 3)) for _, text in sorted(family)]
    rows = pd.DataFrame({"value": 1, "blocks": 0, "doc": range(61), "size": [len(s) for s in sets],
                         "part": range(61), "set": [s.tobytes() for s in sets]})
    found = pd.concat(_links_of_lists(85, full=True)(iter([rows[:30], rows[30:]])))
    assert found.to_numpy().tolist() == [[7, 60]]
    rows["set"] = [_head(s).tobytes() for s in sets]
    assert len(pd.concat(_links_of_lists(85, full=False)(iter([rows])))) <= 60


def test_pages_with_one_frame_are_not_all_compared(monkeypatch):
    """Half of each text is the same in all; every page has one near copy."""
    frame = " ".join(f"f{i}" for i in range(200))
    texts = [f"{frame} " + " ".join(f"own{i // 2}x{k}" for k in range(200)) + f" end{i}" for i in range(400)]
    sets = list(shingle_sets([text.encode() for text in texts], 3))
    rows = pd.DataFrame({"value": 1, "blocks": 0, "doc": range(400), "size": [len(s) for s in sets], "part": range(400)})
    compared, overlap = [], near._Heads.overlap
    monkeypatch.setattr(near._Heads, "overlap", lambda self, i, others: compared.append(len(others)) or overlap(self, i, others))
    for full in (False, True):
        compared.clear()
        rows["set"] = [(s if full else _head(s)).tobytes() for s in sets]
        found = pd.concat(_links_of_lists(85, full)(iter([rows])))
        assert found.to_numpy().tolist() == [[i, i + 1] for i in range(0, 400, 2)]
        assert sum(compared) < 4000  # all pairs are 79,800


def test_near_copies_of_an_empty_table(documents):
    assert near_copies(documents([])).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (50, 40)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect())
    assert got == ({i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)} | {40: 40, 50: 40})
