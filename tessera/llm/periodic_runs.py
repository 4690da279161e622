"""Periodic runs: stretches of words that repeat themselves, such as looped or pasted text.

A text is first compressed to a grammar by *Re-Pair*: frequent pairs of neighbouring symbols are
replaced by a new symbol until no pair repeats, and what is left is paired up evenly.  Every
symbol then stands for two parts, and every run lies across the border of the two parts of one
symbol.  Runs across a border are looked for once for each symbol, however often it occurs, and
are then carried over to all its places.  A part of a longer run is merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.tables import text_of
from tessera.llm.word_hashes import Words, chunks, mixed, shingled

#: Words that a run has at least.  Half of them, less the period, always holds a group of three
#: equal words on one side of a border, from which runs are found.
LEAST = 12
#: Pairs of equal word groups that are compared in one go.
STEP = 1 << 20

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The symbol of two symbols side by side."""
    return mixed(left * _SPREAD + right)


class Grammar:
    """The symbols that stand for two others: ``name``, and where their parts begin and end.

    Equal names stand for equal words with equal parts.  ``first`` has the position of each
    text's first word, and the number of all words at its end.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray):
        self.symbol, self.start = words, np.arange(len(words))
        self.stop = self.start + 1
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        # Whether a symbol and the next may be a pair that repeats.
        self.open = np.append(self.text[1:] == self.text[:-1], False)[:len(words)]
        self.made: list[tuple[np.ndarray, ...]] = []
        while self._replace(self._frequent()):
            pass
        while self._replace(self._every_other()):
            pass
        columns = zip(*self.made, strict=True) if self.made else [(words[:0],)] + [(self.start[:0],)] * 3
        self.name, self.begin, self.middle, self.end = (np.concatenate(c) for c in columns)

    def _frequent(self) -> np.ndarray:
        """Pairs that repeat in their text and that no more frequent pair overlaps.

        Re-Pair takes one pair at a time; this takes all at once that would not disturb each other.
        """
        at = np.flatnonzero(self.open)
        pairs, which, counts = np.unique(
            mixed(_named(self.symbol[at], self.symbol[at + 1]) + self.text[at].astype(np.uint64) * _SPREAD),
            return_inverse=True, return_counts=True)
        repeated = counts[which] > 1
        # A pair that occurs once stays alone, whatever is replaced around it.
        self.open[at[~repeated]] = False
        place = np.empty(len(pairs), np.int64)
        place[np.lexsort((pairs, np.frexp(counts)[1]))] = np.arange(len(pairs))
        rank = np.full(len(self.symbol) + 2, -1)
        rank[at[repeated] + 1] = place[which[repeated]]
        before, rank, after = rank[:-2], rank[1:-1], rank[2:]
        # In a row of equal symbols every other pair counts.
        index = np.arange(len(rank))
        row = np.maximum.accumulate(np.where(before == rank, 0, index))
        return np.flatnonzero((rank >= 0) & (before <= rank) & (after <= rank) & ((index - row) % 2 == 0))

    def _every_other(self) -> np.ndarray:
        begins = np.concatenate(([True], self.text[1:] != self.text[:-1]))[:len(self.text)]
        index = np.arange(len(self.text))
        even = (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0
        return np.flatnonzero(even[:-1] & ~begins[1:])

    def _replace(self, at: np.ndarray) -> bool:
        if not len(at):
            return False
        name = _named(self.symbol[at], self.symbol[at + 1])
        self.made.append((name, self.start[at], self.start[at + 1], self.stop[at + 1]))
        self.symbol = self.symbol.copy()
        self.symbol[at], self.stop[at], self.open[at] = name, self.stop[at + 1], self.open[at + 1]
        rest = np.ones(len(self.symbol), bool)
        rest[at + 1] = False
        for column in ("symbol", "start", "stop", "text", "open"):
            setattr(self, column, getattr(self, column)[rest])
        return True


class _Stretches:
    """How far two places of the words agree, by hashes of 1, 2, 4, ... words from each place."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def agree(self, one: np.ndarray, other: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """Equal words from both places on (``step`` 1) or just before them (-1), ``room`` at most."""
        same = np.zeros(len(one), np.int64)
        top = int(room.max(initial=0)).bit_length()
        while len(self.levels) < top:
            last, size = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(_named(last[:-size], last[size:]))
        for k in range(top - 1, -1, -1):
            size = 1 << k
            fits = np.flatnonzero(same + size <= room)
            back = -size if step < 0 else 0
            a, b = (x[fits] + step * same[fits] + back for x in (one, other))
            same[fits[self.levels[k][a] == self.levels[k][b]]] += size
        return same


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which group each of ``sum(counts)`` items belongs to, and its place there."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _shortest_periods(*runs: np.ndarray) -> np.ndarray:
    """Positions of the runs with the least period (the last column) among those of one place."""
    order = np.lexsort(runs[::-1])
    differs = np.zeros(max(len(order) - 1, 0), bool)
    for column in runs[:-1]:
        differs |= column[order][1:] != column[order][:-1]
    return order[np.concatenate(([True], differs))[:len(order)]]


def _border_runs(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray,
                 order: np.ndarray, placed: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbol, start, stop and period of the runs inside symbols that reach across their middle.

    ``order`` has all places by the three words that begin there, ``group`` numbers equal ones,
    and ``placed`` is both in one ascending number.
    """
    n, stretches, found = len(words), _Stretches(words), []
    symbol = np.tile(np.arange(len(begin)), 2)
    anchor = np.concatenate((middle, middle - 3))
    fits = (anchor >= begin[symbol]) & (anchor + 3 <= end[symbol])
    symbol, anchor = symbol[fits], anchor[fits]
    low = np.searchsorted(placed, group[anchor] * n + begin[symbol])
    counts = np.searchsorted(placed, group[anchor] * n + end[symbol] - 3, "right") - low
    parts = np.append(np.flatnonzero(np.diff(np.cumsum(counts) // STEP, prepend=-1)), len(counts))
    for a, b in zip(parts[:-1], parts[1:], strict=True):
        which, k = _spread(counts[a:b])
        own, other = anchor[a:b][which], order[low[a:b][which] + k]
        x, i, q = symbol[a:b][which], np.minimum(own, other), np.abs(own - other)
        some = (q > 0) & (2 * q <= end[x] - begin[x])
        x, i, q = x[some], i[some], q[some]
        # Most pairs agree in a few more words only.
        right = stretches.agree(i + 3, i + 3 + q, np.minimum(7, end[x] - i - 3 - q), 1)
        left = stretches.agree(i, i + q, np.minimum(7, i - begin[x]), -1)
        some = (right == 7) | (left == 7) | (right + left + 3 >= np.maximum(LEAST - q, q))
        x, i, q = x[some], i[some], q[some]
        start = i - stretches.agree(i, i + q, i - begin[x], -1)
        stop = i + 3 + q + stretches.agree(i + 3, i + 3 + q, end[x] - i - 3 - q, 1)
        long = stop - start >= np.maximum(LEAST, 2 * q)
        found.append(tuple(c[long] for c in (x, start, stop, q)))
    runs = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [order[:0]] * 4
    best = _shortest_periods(*runs)
    return tuple(c[best] for c in runs)


def runs_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and period of all runs of several texts, by start and period.

    ``words`` has a hash for each word, and ``first`` where each text begins (see :class:`Grammar`).
    """
    none = np.zeros(0, np.int64)
    if len(words) < LEAST:
        return none, none, none
    grammar = Grammar(words, first)
    large = grammar.end - grammar.begin >= LEAST
    name, begin, middle, end = (c[large] for c in (grammar.name, grammar.begin, grammar.middle, grammar.end))

    triples = shingled(words, 3)
    order = np.argsort(triples, kind="stable")
    group = np.empty(len(order), np.int64)
    numbers = np.cumsum(np.concatenate(([0], triples[order][1:] != triples[order][:-1])))
    group[order] = numbers
    # The places before and after each one that have the same three words.
    alike = numbers[1:] == numbers[:-1]
    earlier, later = np.full(len(words) + 3, -1), np.full(len(words) + 3, len(words) + 3)
    earlier[order[1:][alike]], later[order[:-1][alike]] = order[:-1][alike], order[1:][alike]
    again = np.zeros(len(begin), bool)
    for anchor in (middle, middle - 3):
        again |= (anchor >= begin) & ((earlier[anchor] >= begin) | (later[anchor] + 3 <= end))
    name, begin, middle, end = name[again], begin[again], middle[again], end[again]

    _, sample, symbol = np.unique(name, return_index=True, return_inverse=True)
    x, start, stop, q = _border_runs(words, begin[sample], middle[sample], end[sample],
                                     order, numbers * len(words) + order, group)
    # To all places of each symbol.
    counts = np.bincount(x, minlength=len(sample))
    place, k = _spread(counts[symbol])
    run = (np.cumsum(counts) - counts)[symbol[place]] + k
    moved = begin[place] - begin[sample][x[run]]
    start, stop, q = start[run] + moved, stop[run] + moved, q[run]

    # Stretches of one period that share at least a period are one run.
    order = np.lexsort((start, q))
    start, stop, q = start[order], stop[order], q[order]
    # Periods one after another on one line, so that those of different periods lie apart.
    shift = q * (2 * len(words) + 1)
    reach = np.maximum.accumulate(stop - q + shift)
    begins = np.flatnonzero(np.concatenate(([True], (start + shift)[1:] > reach[:-1]))[:len(q)])
    if not len(begins):
        return none, none, none
    start, q, stop = start[begins], q[begins], np.maximum.reduceat(stop, begins)
    best = _shortest_periods(start, stop, q)
    start, stop, q = start[best], stop[best], q[best]
    order = np.lexsort((q, start))
    return start[order], stop[order], q[order]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        for a, b in chunks(texts):
            words = Words(texts[a:b])
            start, stop, period = runs_of(words.hashes, words.first)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, stop, -1)
            kept = np.cumsum(change[:-1]) == 0
            own = np.searchsorted(start, words.first)
            left = [text.split() if i == j else compress(text.split(), kept[f:g].tolist()) for text, i, j, f, g in zip(
                texts[a:b], own, own[1:], words.first, words.first[1:], strict=False)]
            begins = np.repeat(words.first[:-1], np.diff(own))
            runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (
                start - begins, stop - start, period)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(a, b - a), pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs),
                pa.array([b" ".join(w).decode() for w in left], pa.string())], ["doc_id", "runs", "text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text, and the text with each run cut down to its first period.

    Reads ``doc_id`` and ``text``.  A run is a stretch of at least 12 words and of two periods in
    which words one period apart are equal, and which no neighbouring word extends; its period is
    the smallest one.  Returns every row as ``doc_id``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and period) and ``text`` (the other words, joined by blanks).
    Null texts have no words.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(
        _found, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, text string")
