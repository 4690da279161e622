import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.periodic_runs import periodic_runs, runs_of


def plain_runs(words):
    """Every period in turn: all stretches that it fits and no smaller one does."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((a, b - a, q) for (a, b), q in found.items())


def found_runs(*texts):
    first = np.cumsum([0, *map(len, texts)])
    ids = np.array([w + 1 for t in texts for w in t], np.uint64)
    start, stop, period = runs_of(ids, first)
    of = np.searchsorted(first, start, "right") - 1
    return [[(s - first[i], e - s, q) for s, e, q, o in zip(start, stop, period, of, strict=True) if o == i]
            for i in range(len(texts))]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 9)),
                         max_size=6), min_size=1, max_size=3))
def test_runs_match_a_look_at_every_period(texts):
    texts = [[w for part, times in t for w in part * times] for t in texts]
    assert found_runs(*texts) == [plain_runs(t) for t in texts]


def test_runs_of_structured_words():
    fibonacci, thue_morse, rng = [0, 1], [0], random.Random(3)
    while len(fibonacci) < 900:
        fibonacci += fibonacci[:len(fibonacci) * 21 // 34]
    while len(thue_morse) < 1024:
        thue_morse += [1 - w for w in thue_morse]
    line = [rng.randrange(50) for _ in range(20)]
    lines = [w for _ in range(40) for w in line + [rng.randrange(9)]]
    texts = [fibonacci, thue_morse, [5] * 1000, lines, [rng.randrange(2) for _ in range(1500)], []]
    assert found_runs(*texts) == [plain_runs(t) for t in texts]


def collapsed(text):
    words = (text or "").split()
    runs = plain_runs(words)
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_texts_lose_all_but_the_first_period(documents, odd_texts):
    loop = "the same old song "  # made up
    texts = [(i, t) for i, t in odd_texts if len(t or "") < 9000]
    texts += [(900, "x " + loop * 9 + "\n y"), (901, loop * 9), (901, loop * 9), (902, "ha  " * 40), (None, "a " * 12)]
    got = periodic_runs(documents(texts)).collect()
    assert len(got) == len(texts)
    expected = {i: collapsed(" ".join(w for w in (t or "").replace(" ", "_").split())) for i, t in texts}
    for r in got:
        assert ([tuple(x) for x in r.runs], r.text.replace(" ", "_")) == expected[r.doc_id]
    assert periodic_runs(documents([])).collect() == []
