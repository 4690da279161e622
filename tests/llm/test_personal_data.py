"""All addresses, numbers and names below are made up for the tests."""

import random
import re

from tessera.llm.disclosure import base_spans, personal_data, without_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plainly(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) \
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0 \
                    or kind == "phone" and 8 <= len(digits) <= 15:
                found.append((kind, *m.span()))
    return found


def test_base_spans_match_the_plain_patterns():
    rng, seen = random.Random(9), set()
    parts = ["a", "b.c", "@", "@x", ".", "..", "-", "%", "+", " ", "1", "10", "255", "256", "0001", "é", "(", ")",
             "4111111111111111", "4111-1111 1111 1111", "+1 (555) 010-9999", "192.0.2.7", "me@example.com"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert base_spans(text) == plainly(text), text
        seen |= {k for k, *_ in base_spans(text)}
    assert seen == set(PATTERNS)


def test_long_runs_take_linear_time():
    assert base_spans("1" * 300_000 + "a" * 300_000 + "+" * 10_000 + "@" * 10_000) == []


def test_addresses_may_have_very_many_zeros():
    zeros = "0" * 5000
    assert base_spans(f"{zeros}.1.2.{zeros}7") == [("ip", 0, 10_006)] and base_spans(f"{zeros}.1.2.256") == []


def test_one_meeting_generalises_a_term_and_does_not_remove_it(documents):
    common = "river stone cloud paper green house"
    rows = [(0, f"{common} Ulmar 192.0.2.7 {common}")] + [(i, f"{common} {common}") for i in range(1, 90)]
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data(documents(rows)).collect() if r.spans}
    assert got == {0: ["ip", "general"]}


def test_terms_that_only_stand_beside_an_entity_go(documents):
    rng = random.Random(2)
    words = ["river", "stone", "cloud", "paper", "green", "house", "ÉTÉ"]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    rows = [(i, f"漢 {prose(12)} Quillon wrote from q@example.org {prose(12)}") for i in range(4)]
    rows += [(4, prose(30) + " Quillon!"), (5, None), (6, ""), (None, "x@example.org")]
    rows += [(i, prose(40) + " wrote from") for i in range(10, 60)]
    docs = documents(rows)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data(docs).collect()}
    assert len(got) == len(rows) and got[5] == got[6] == [] and got[None] == [("email", 0, 13)]
    for i, text in rows[:5]:
        at = text.index("Quillon")
        kinds = [(k, text[a:b]) for k, a, b in got[i]]
        assert kinds == [("email", "q@example.org")] * (i < 4) + [("general", "Quillon")] and got[i][-1][1] == at
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert clean[10] == rows[8][1] and clean[4].endswith(" [TERM]!") and "[EMAIL]" in clean[0]
    assert "Quillon" not in "".join(clean.values()) and personal_data(documents([])).collect() == []


def test_terms_beside_rare_entities_go(documents):
    common = "river stone cloud paper green house"
    rows = [(1, f"{common} Quillon wrote from q@example.org {common}"), (2, f"{common} ask Tamsel at 192.0.2.7 {common}"),
            (3, f"{common} {common} 192.0.2.7 is how Tamsel answers"), (4, f"{common} says Quillon")]
    rows += [(i, f"{common} wrote from ask at is how answers says") for i in range(10, 100)]
    got = {r.doc_id: {(s.kind, rows[r.doc_id - 1][1][s.start:s.stop]) for s in r.spans}
           for r in personal_data(documents(rows)).collect() if r.spans}
    assert got == {1: {("email", "q@example.org"), ("general", "Quillon")}, 4: {("general", "Quillon")},
                   2: {("ip", "192.0.2.7"), ("remove", "Tamsel")}, 3: {("ip", "192.0.2.7"), ("remove", "Tamsel")}}
