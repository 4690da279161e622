"""Toxicity scores by a string kernel that sees through gaps and inserted characters.

Two strings are alike if they share subsequences of three letters, the more the closer these
letters stand.  So ``i d i o t``, ``id-iot`` and ``idixot`` stay near ``idiot``.  A support
vector machine over this kernel is trained on labelled documents.  A label speaks of a whole
text, of which mostly one term is to blame, so training alternates between choosing the term
to blame in each toxic document and fitting the machine (multiple-instance learning).

The kernel is replaced by its Nystroem approximation over landmark terms.  Decision values are
then linear in the subsequences, and the machine becomes one table of weights that all tasks
share: scoring a text is a few look-ups for each letter, however long it is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import text_of
from tessera.llm.word_hashes import chunks

#: Labelled documents of each class that the machine is trained on, at most.
SAMPLE = 3000
#: Terms that span the approximated kernel.
LANDMARKS = 240
#: Weight of a subsequence for each letter that it spans, and the letters it may span.
DECAY, SPAN = 0.85, 6
#: Strength of the machine's regularisation, and rounds of choosing terms and fitting.
PENALTY, ROUNDS = 0.05, 5
#: Share of the toxic texts in which a term must be to blame to be learned in disguise.
OFTEN = 0.02

# Letters as numbers from 1; 0 is skipped.  Digits and signs that stand in for letters count as
# these.  Bytes of other scripts share the numbers above the letters.
_LETTER = np.zeros(256, np.int32)
for _i in range(26):
    _LETTER[[65 + _i, 97 + _i]] = _i + 1
for _sign, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _LETTER[_sign] = _letter - 96
_LETTER[128:] = 27 + np.arange(128) % 37
_CODES = 1 << 18
_OFFSETS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


class Terms:
    """The terms of several texts: words without signs; single letters in a row are one term.

    ``letters`` has those of all terms in order, term ``i`` from ``start[i]`` on for
    ``length[i]``; ``text`` is the index of its text.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        letters = _LETTER[data]
        word = np.cumsum(data <= 32)
        at = np.flatnonzero(letters)
        self.letters, word = letters[at], word[at]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        size = np.diff(first, append=len(at))
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), at[first], "right")
        # A single letter right after another single letter goes on with its term.
        goes_on = np.zeros(len(first), bool)
        goes_on[1:] = (size[1:] == 1) & (size[:-1] == 1) & (np.diff(owner) == 0) & (np.diff(word[first]) == 1)
        self.start, self.text = first[~goes_on], owner[~goes_on]
        self.length = np.diff(self.start, append=len(at))

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each shape of subsequence: where it starts, its code, and its weight."""
        term = np.repeat(np.arange(len(self.start)), self.length)
        high, middle = self.letters << 12, self.letters << 6
        for a, b in _OFFSETS:
            at = np.flatnonzero(term[b:] == term[:-b]) if len(term) > b else np.zeros(0, int)
            yield at, high[at] | middle[at + a] | self.letters[at + b], DECAY ** (b + 1)

    def norms(self) -> np.ndarray:
        """Length of each term's feature vector if no subsequence repeats."""
        return np.sqrt(sum(np.maximum(self.length - b, 0) * DECAY ** (2 * b + 2) for _, b in _OFFSETS) + 1e-9)

    def decide(self, weights: np.ndarray) -> np.ndarray:
        """The decision value of each term, without the machine's constant."""
        total = np.zeros(len(self.letters), np.float32)
        for at, code, weight in self.subsequences():
            total[at] += weight * weights[code]
        return np.add.reduceat(total, self.start) / self.norms() if len(self.start) else total

    def strings(self) -> list[bytes]:
        raw = self.letters.astype(np.uint8).tobytes()
        return [raw[a:a + n] for a, n in zip(self.start.tolist(), self.length.tolist(), strict=True)]


@dataclass(frozen=True)
class Machine:
    """Weights of subsequences, and the scale that turns a text's highest value into a chance."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        highest = np.full(len(texts), -1.0)
        for start, stop in chunks(texts):
            terms = Terms(texts[start:stop])
            np.maximum.at(highest, terms.text + start, terms.decide(self.weights))
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.offset, -30, 30)))


def _features(strings: Sequence[bytes], known: np.ndarray) -> np.ndarray:
    """Normalised feature vectors over the ``known`` subsequence codes, one row a term."""
    terms = Terms([])
    terms.letters = np.frombuffer(b"".join(strings), np.uint8).astype(np.int32)
    terms.length = np.array([len(s) for s in strings])
    terms.start = np.cumsum(terms.length) - terms.length
    rows = np.zeros((len(strings), len(known)), np.float32)
    owner = np.repeat(np.arange(len(strings)), terms.length)
    for at, code, weight in terms.subsequences():
        place = np.minimum(np.searchsorted(known, code), len(known) - 1)
        hit = known[place] == code
        np.add.at(rows, (owner[at[hit]], place[hit]), weight)
    return rows / terms.norms()[:, None].astype(np.float32)


def _disguised(term: bytes) -> list[bytes]:
    """The term with one letter inserted at each inner place, another one each time."""
    return [term[:i] + bytes([1 + (term[i] * 7 + i * 5) % 26]) + term[i:] for i in range(1, len(term))]


def _fitted(x: np.ndarray, rows: np.ndarray, more: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, fitted to ``rows`` of ``x`` and to ``more``.

    The last column of both is 1.  Few rows are copied at a time, since a sample has many terms.
    """
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * PENALTY
    ridge[-1, -1] = 1e-6
    pieces, at = [], 0
    for table, own in ((x, rows), (more, np.arange(len(more)))):
        for piece in np.array_split(own, len(own) // 20_000 + 1):
            pieces.append((table, piece, slice(at, at + len(piece))))
            at += len(piece)
    for _ in range(30):
        products, side = ridge.copy(), np.zeros(x.shape[1])
        for table, piece, place in pieces:
            active = table[piece]
            inside = y[place] * (active @ w) < 1
            active, weight = active[inside], cost[place][inside].astype(np.float32)
            products += (active * weight[:, None]).T @ active
            side += (weight * y[place][inside]) @ active
        new = np.linalg.solve(products, side)
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(texts: Sequence[bytes], toxic: np.ndarray, share: float) -> Machine:
    """A machine from labelled texts; ``share`` of all documents are toxic.

    Without texts of both classes every score is ``share``.
    """
    nothing = Machine(np.zeros(_CODES, np.float32), 0.0, float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))))
    if not toxic.any() or toxic.all():
        return nothing
    number: dict[bytes, int] = {}
    bags = []
    for start, stop in chunks(texts):
        terms = Terms(texts[start:stop])
        own = np.array([number.setdefault(s, len(number)) for s in terms.strings()], np.int32)
        own[terms.length < 3] = -1  # they have no subsequence
        for i in range(stop - start):
            bag = np.unique(own[slice(*np.searchsorted(terms.text, [i, i + 1]))])
            bags.append(bag[bag >= 0])
    # Terms with a subsequence, the commonest first, numbered anew.
    seen = np.bincount(np.concatenate([*bags, np.zeros(0, np.int32)]), minlength=len(number))
    strings = list(number)
    fitted = sorted(np.flatnonzero(seen).tolist(), key=lambda i: (-seen[i], zlib.crc32(strings[i]), strings[i]))
    if not fitted:
        return nothing
    anew = np.full(len(number), -1, np.int32)
    anew[fitted] = np.arange(len(fitted))
    bags = [np.sort(anew[bag][anew[bag] >= 0]) for bag in bags]
    strings = [strings[i] for i in fitted]
    del number, anew
    counts = np.array([np.bincount(np.concatenate([b for b, t in zip(bags, toxic, strict=True) if t == c] or [[]])
                                   .astype(int), minlength=len(strings)) for c in (0, 1)])
    rate = (counts + [[0.5], [0.5]]) / np.array([[np.sum(toxic == 0) + 1], [np.sum(toxic == 1) + 1]])
    contrast = (rate[1] - rate[0]) / np.sqrt(rate.sum(axis=0))

    # Landmarks: terms that tell the classes apart most, either way, and the commonest ones.
    by_contrast, common = np.argsort(-contrast, kind="stable"), np.argsort(-counts.sum(axis=0), kind="stable")
    third = LANDMARKS // 3
    chosen = sorted({*by_contrast[:third], *by_contrast[-third:], *common[:third]})
    marks = [strings[i] for i in chosen]
    bare = Terms([])
    bare.letters = np.frombuffer(b"".join(marks), np.uint8).astype(np.int32)
    bare.length = np.array([len(s) for s in marks])
    bare.start = np.cumsum(bare.length) - bare.length
    known = np.unique(np.concatenate([code for _, code, _ in bare.subsequences()]))
    if not len(known):
        return nothing
    landmark = _features(marks, known).astype(float)
    values, vectors = np.linalg.eigh(landmark @ landmark.T)
    root = vectors * np.where(values > 1e-6, 1 / np.sqrt(np.maximum(values, 1e-6)), 0) @ vectors.T
    to_features = (landmark.T @ root).astype(np.float32)
    x = np.ones((len(strings), len(marks) + 1), np.float32)
    for a in range(0, len(strings), 500):
        x[a:a + 500, :-1] = _features(strings[a:a + 500], known) @ to_features

    # In a toxic text the terms of high value are to blame, one at least; in clean texts none is.
    value, clean = contrast, np.flatnonzero(counts[0])
    for _ in range(ROUNDS):
        blamed = [b[value[b] >= value[b].max() / (2 if value[b].max() > 0 else 1)]
                  for b, t in zip(bags, toxic, strict=True) if t and len(b)]
        bad, times = np.unique(np.concatenate([*blamed, []]).astype(int), return_counts=True)
        # Terms blamed again and again are learned in disguise as well.
        often = [(strings[i], n) for i, n in zip(bad, times, strict=True) if n >= max(3, OFTEN * np.sum(toxic))]
        hidden = [(d, n / len(term)) for term, n in often for d in _disguised(term)]
        rows = np.concatenate([bad, clean])
        y = np.concatenate([np.ones(len(bad)), -np.ones(len(clean)), np.ones(len(hidden))])
        cost = np.concatenate([times, counts[0][clean], [n for _, n in hidden]]).astype(float)
        features = np.ones((len(hidden), x.shape[1]), np.float32)
        if hidden:
            features[:, :-1] = _features([d for d, _ in hidden], known) @ to_features
        w = _fitted(x, rows, features, y, cost)
        value = x @ w
    weights = np.zeros(_CODES, np.float32)
    weights[known] = to_features @ w[:-1]

    # Chance of a toxic text by its highest value, at the share that toxic texts really have.
    machine = Machine(weights, 1.0, 0.0)
    p = machine.scores(texts)
    highest = np.log(p / (1 - p))
    cost = np.where(toxic == 1, share / np.mean(toxic), (1 - share) / np.mean(toxic == 0))
    z, c = np.stack([highest, np.ones(len(texts))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ c, -30, 30)))
        hessian = (z * (cost * p * (1 - p))[:, None]).T @ z + np.eye(2) * 1e-3
        c = c + np.clip(np.linalg.solve(hessian, z.T @ (cost * (toxic - p)) - 1e-3 * c), -5, 5)
    return Machine(weights, float(max(c[0], 0)), float(c[1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   sample: int = SAMPLE) -> Machine:
    """Train on at most ``sample`` labelled documents of each class, chosen by a hash.

    Reads ``doc_id`` and ``text`` of the documents, ``doc_id`` and ``toxic`` (0 or 1) of the
    labels.  ``usable`` is a condition on ``doc_id`` that training documents must meet.  A document
    with several labels is toxic if one says so.
    """
    wanted = labels.select("doc_id", "toxic").filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    wanted = wanted if usable is None else wanted.filter(usable)
    counted = {r.toxic: r["count"] for r in wanted.groupBy("toxic").count().collect()}
    chosen = [wanted.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    share = counted.get(1, 0) / max(1, sum(counted.values()))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic, order = [], [], []
        for batch in batches:
            texts += [t.encode() for t in batch["text"]]
            toxic += batch["toxic"].tolist()
            order += batch["place"].tolist()
        order = np.argsort(order, kind="stable")
        machine = train([texts[i] for i in order], np.array(toxic, int)[order], share)
        yield pd.DataFrame({"weights": [machine.weights.tobytes()], "slope": [machine.slope],
                            "offset": [machine.offset]})

    # The sample is bounded, so one task holds it; the driver gets the table of weights only.
    rows = (docs.select("doc_id", text_of().alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("text", "toxic", F.xxhash64("doc_id").alias("place")))
    fitted = rows.repartition(1).mapInPandas(fit, "weights binary, slope double, offset double").first()
    if fitted is None:
        return train([], np.zeros(0, int), share)
    return Machine(np.frombuffer(fitted.weights, np.float32), fitted.slope, fitted.offset)


def score_texts(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text alone."""
    # Plain values: executors need not have this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast((machine.weights, machine.slope, machine.offset))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": Machine(*shared.value).scores([t.encode() for t in batch["text"]])})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of().alias("text")).mapInPandas(run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents whose score is below ``limit``, with all their columns."""
    bad = score_texts(docs, train_toxicity(docs, labels)).filter(F.col("score") >= limit)
    return docs.join(bad.select("doc_id").distinct(), "doc_id", "left_anti")
