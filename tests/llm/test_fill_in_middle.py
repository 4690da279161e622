import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import Lines, fill_in_middle, restored


@pytest.mark.parametrize("text", ["", "\n", "a", "a\n", "\n\n\n", "é\n漢字\n\n🙂", "x" * 7 + "\n" + "\u008aਊ\n" * 20, "12345678\n" * 9])
def test_line_ends_match_a_split(text):
    units, lines = re.findall(r"[^\n]*\n|[^\n]+", text), Lines(text.encode())
    assert lines.count == len(units)
    for k in range(len(units) + 1):
        head = "".join(units[:k])
        assert lines.end(k) == len(head.encode())
        assert lines.characters(lines.end(k)) == len(head)


def plain(doc_id, text, percent):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 60])
def test_middles_match_cuts_by_hand_and_come_back(documents, odd_texts, percent):
    texts = odd_texts + [(i, "\n".join(f"liné {k} <S <<P" for k in range(i % 7)) + "\n" * (i % 3)) for i in range(200, 260)]
    texts += [(300, "a\n<M>\nb"), (300, "a\nb\n"), (None, "x\ny\nz"), (-5, "\r\n\r\n")]
    got = fill_in_middle(documents(texts), percent=percent).withColumn("back", restored(F.col("form"), F.col("output")))
    rows = sorted((repr(tuple(r)) for r in got.collect()))
    assert rows == sorted(repr((i, *plain(i, t, percent), t or "")) for i, t in texts)
    assert {r.form for r in got.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents([])).collect() == []
