"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles; the *sketch* of a document is the k smallest of its
set.  Two documents whose sets overlap by at least ``similarity`` share, but for a chance of
about one in a million, a known number of sketch values.  So each document enters only the
inverted lists of its rarest values: any such pair still meets in one of them, while values
of common passages generate nothing.  Inside a list, the sketches of a union estimate the
overlap, and links are confirmed on the full sets.  A long list, as of pages with one frame,
is first divided in the same way by the rarest values of longer sketches, so that its pages
are compared only with those that may be similar.

In a family of thousands of near copies nearly all pairs are similar.  Lists therefore give
a spanning forest of their links, which is linear in their length.  The first pass goes by
estimates, and its links are confirmed afterwards.  Where it left documents of one list in
different components, a second pass compares their full sets inside the list, so that pairs
just below the limit are refuted where they meet and never written.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.components import connected_components
from tessera.llm.tables import maybe_among, stored, text_of
from tessera.llm.word_hashes import Words, chunks, shingled

#: Values of a sketch that generate candidates.
SKETCH = 32
#: Values of a sketch that estimate an overlap; smaller sets are compared whole.
ESTIMATE = 1024
#: Chance of missing a pair just at the similarity, in candidates and in estimates.
MISS = 1e-6
#: Rows of an inverted list compared in one go; longer lists are cut into blocks of this
#: size and every two blocks meet.
BLOCK = 4096
#: Shingles of a block whose full sets are compared (32 MB).
BLOCK_SHINGLES = 1 << 22
#: Documents that one is compared with directly; of more, those without a rare value in common
#: are left out first.
FEW = 32


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text of fewer than ``width`` words has one shingle, its words; one without words none.
    """
    for start, stop in chunks(texts):
        words = Words(texts[start:stop], lower=True)
        for i in range(stop - start):
            own = words.hashes[words.first[i]:words.first[i + 1]]
            yield np.unique(shingled(own, min(width, len(own)))) if len(own) else own


def least_shared(sketch: int, similarity: float) -> int:
    """Values that two sketches of this size share unless a chance of ``MISS`` strikes."""
    below, shared = 0.0, 0
    while shared < sketch:
        below += math.comb(sketch, shared) * similarity ** shared * (1 - similarity) ** (sketch - shared)
        if below > MISS:
            break
        shared += 1
    return shared


def _sketches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets([t.encode() for t in batch["text"]], width))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "same": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "sketch": [s[:SKETCH].view(np.int64) for s in sets]})
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets([t.encode() for t in batch["text"]], width))
            yield pd.DataFrame({
                "doc": batch["doc_id"], "size": [len(s) for s in sets],
                "full": [s.tobytes() for s in sets],
                "head": [_head(s).tobytes() for s in sets]})
    return run


def _head(shingles: np.ndarray) -> np.ndarray:
    """The sketch that estimates overlaps; half of each hash is enough for that."""
    return (shingles[:ESTIMATE] >> np.uint64(32)).astype(np.uint32)


class _Heads:
    """Sketches of the documents of one list, as rows of a table filled up at the end.

    Each document shares at least ``needed`` values with any similar one.
    """

    def __init__(self, heads: list[np.ndarray], sizes: np.ndarray, needed: np.ndarray):
        self.heads, self.sizes, self.needed = heads, sizes, needed
        self.lengths = np.array([len(h) for h in heads])
        self.table = np.zeros((len(heads), self.lengths.max()), np.uint32)
        self.filled = np.arange(self.table.shape[1]) < self.lengths[:, None]
        self.table[self.filled] = np.concatenate(heads)

    @cached_property
    def rarest(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The rarest values of each document, numbered, and the documents that have each number.

        Similar documents share so many values that one of these is among them.
        """
        values, held = np.unique(np.concatenate(self.heads), return_counts=True)
        own = []
        # One value more, since two shingles of a document may have the same half hash.
        for head, first in zip(self.heads, self.lengths - self.needed + 2, strict=True):
            at = np.searchsorted(values, head)
            at = at[np.argsort(held[at], kind="stable")[:first]]
            own.append(at[held[at] > 1])
        numbers, at = np.unique(np.concatenate(own), return_inverse=True)
        owners = np.repeat(np.arange(len(own)), [len(o) for o in own])[np.argsort(at, kind="stable")]
        ends = np.cumsum(np.bincount(at, minlength=len(numbers)))
        return np.split(at, np.cumsum([len(o) for o in own])[:-1]), np.split(owners, ends[:-1])

    def maybe_similar(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that have one of their rarest values in common with a document."""
        own, owners = self.rarest
        met = np.zeros(len(self.heads), bool)
        for value in own[i]:
            met[owners[value]] = True
        return others[met[others]]

    def overlap(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated Jaccard similarity of one document and others, and whether it is exact.

        Of incomplete sketches only the part up to the smaller last value counts: of that
        part of the union both sketches have seen everything.
        """
        one, table = self.heads[i], self.table[others]
        seen, exact = self.filled[others], np.maximum(self.sizes[others], self.sizes[i]) <= ESTIMATE
        held = np.full(len(others), len(one))
        if not exact.all():
            ends = [np.where(self.sizes[k] <= ESTIMATE, np.iinfo(np.uint32).max, last) for k, last in (
                (i, one[-1]), (others, table[np.arange(len(others)), self.lengths[others] - 1]))]
            bound = np.minimum(*ends).astype(np.uint32)
            seen, held = seen & (table <= bound[:, None]), np.searchsorted(one, bound, "right")
        at = np.minimum(np.searchsorted(one, table), len(one) - 1)
        shared = ((one[at] == table) & seen).sum(axis=1)
        return shared / np.maximum(held + seen.sum(axis=1) - shared, 1), exact


class _FullSets:
    """Full sets of the documents of one list, their shingles numbered from 0."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets

    @cached_property
    def numbered(self) -> list[np.ndarray]:
        shingles, numbers = np.unique(np.concatenate(self.sets), return_inverse=True)
        self.marked = np.zeros(len(shingles), bool)
        return np.split(numbers.astype(np.int32), np.cumsum([len(s) for s in self.sets])[:-1])

    def linked(self, i: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` that share at least ``percent`` % of the union with one document."""
        one = self.numbered[i]
        self.marked[one] = True
        both = np.array([np.count_nonzero(self.marked[self.numbered[j]]) for j in others], np.int64)
        self.marked[one] = False
        union = np.array([len(self.sets[j]) for j in others], np.int64) + len(one) - both
        return others[100 * both >= percent * union]


def _list_links(ids: np.ndarray, sizes: np.ndarray, sets: np.ndarray, parts: np.ndarray,
                percent: int, least: int, full: bool) -> list[tuple]:
    """A forest of links between the documents of one inverted list that lie in different parts.

    ``sets`` holds the heads of their sets, which give likely links, or the ``full`` sets,
    which give true ones.  Heads of similar large sets share at least ``least`` values.
    """
    ids, first = np.unique(ids, return_index=True)
    sizes, parts, found, similarity = sizes[first], parts[first].copy(), [], percent / 100
    if len(ids) < 2 or (parts == parts[0]).all():
        return found
    if full:
        whole = _FullSets([np.frombuffer(sets[i], np.uint64) for i in first])
        heads = [_head(s) for s in whole.sets]
    else:
        heads = [np.frombuffer(sets[i], np.uint32) for i in first]
    sketches = _Heads(heads, sizes, np.minimum(least, -(-percent * sizes // 100)))
    noise = 4.8 * math.sqrt(similarity * (1 - similarity) / ESTIMATE)
    for i in range(len(ids)):
        # The smallest document first: in a family it links most others at once.
        others = (parts != parts[i]) & (sizes >= similarity * sizes[i]) & (sizes * similarity <= sizes[i])
        others = np.flatnonzero(others)
        if i and len(others) > FEW:
            others = sketches.maybe_similar(i, others)
        if not len(others):
            continue
        overlap, exact = sketches.overlap(i, others)
        likely = np.flatnonzero(overlap >= np.where(exact, similarity - 1e-9, similarity - noise))
        likely = others[likely[np.argsort(-overlap[likely], kind="stable")]]
        for j in whole.linked(i, likely, percent) if full and len(likely) else likely:
            if parts[j] != parts[i]:
                found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                parts[parts == parts[j]] = parts[i]
    return found


def _links_of_lists(percent: int, full: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, least = None, least_shared(ESTIMATE, percent / 100)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if held is None:
                return
            value, blocks = held["value"].to_numpy(), held["blocks"].to_numpy()
            starts = np.flatnonzero((value[1:] != value[:-1]) | (blocks[1:] != blocks[:-1])) + 1
            ends = [*starts.tolist()] if batch is not None else [*starts.tolist(), len(held)]
            columns, found = [held[c].to_numpy() for c in ("doc", "size", "set", "part")], []
            for a, b in zip([0, *ends], ends, strict=False):
                found += _list_links(*[c[a:b] for c in columns], percent, least, full)
            held = held[ends[-1]:] if ends else held
            # A pair often meets in several lists.
            yield pd.DataFrame(sorted(set(found)), columns=["a", "b"])
    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]
    return run


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Reads ``doc_id`` and ``text``.  Two documents are linked if their sets of ``width``-word
    shingles share at least ``percent`` % of their union.  Returns every row as ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether it is that document).  Texts without words and rows without an id are
    linked with nothing.
    """
    similarity = percent / 100
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_of().alias("text"))
    sketched = stored(texts.mapInPandas(
        _sketches(width), f"doc_id {kind}, n_shingles long, same binary, sketch array<long>"), "sketches")

    # Equal sets are one class, which its smallest document stands for.
    linkable = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(linkable.groupBy("same").agg(F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch"),
                                                  F.first("n_shingles").alias("size")), "equal-sets")

    # Each class enters the lists of its rarest values.  Values of one class only are rarest
    # of all; they count in its order, but make no list.
    values = classes.select("doc", "size", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    rarest_first = Window.partitionBy("doc").orderBy("n", "value")
    needed = F.least(F.lit(least_shared(SKETCH, similarity)), F.ceil(F.col("size") * percent / 100))
    entries = stored(
        values.join(shared, "value")
        .withColumn("rank", F.row_number().over(rarest_first) + F.col("held")
                    - F.count("*").over(Window.partitionBy("doc")))
        .filter(F.col("rank") <= F.col("held") - needed + 1).select("value", "n", "doc", "size"), "inverted-lists")

    # Near copies meet in many lists.  Of those with the same documents one is enough.
    members = [F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc")).alias("x"),
               F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y")]
    different = (entries.groupBy("value").agg(*members).filter("members > 1")
                 .groupBy("members", "x", "y").agg(F.min("value").alias("value")))
    lists = stored(entries.join(different.select("value"), "value"), "different-lists")

    listed = lists.select(F.xxhash64("doc").alias("h")).distinct()
    sets = stored(texts.filter(maybe_among(listed, F.xxhash64("doc_id")))
                  .join(lists.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .mapInPandas(_full_sets(width), f"doc {kind}, size long, full binary, head binary"),
                  "shingle-sets")

    def links_of(rows: DataFrame, full: bool) -> DataFrame:
        """Links found in lists of ``value``, ``doc``, ``part`` and ``count`` (of blocks)."""
        rows = rows.join(sets.select("doc", "size", F.col("full" if full else "head").alias("set")), "doc")
        own = F.pmod(F.xxhash64("doc"), F.col("count")).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda other: (
            F.least(own, other).cast("long") * (1 << 32) + F.greatest(own, other)))
        dealt = rows.select("value", F.explode(blocks).alias("blocks"), "doc", "size", "set", "part")
        return (dealt.repartition("value", "blocks").sortWithinPartitions("value", "blocks")
                .mapInPandas(_links_of_lists(percent, full), f"a {kind}, b {kind}").distinct())

    # At first each class is a part of its own.
    likely = links_of(lists.drop("size").withColumn("part", F.xxhash64("doc"))
                      .withColumn("count", F.ceil(F.col("n") / BLOCK).cast("int")), full=False)
    ends = [sets.select(F.col("doc").alias(k), F.col("full").alias(v)) for k, v in (("a", "x"), ("b", "y"))]
    links = stored(likely.join(ends[0], "a").join(ends[1], "b")
                   .mapInPandas(_confirmed(percent), f"a {kind}, b {kind}"), "confirmed-links")
    parts = connected_components(links)

    known = parts.select(F.col("node").alias("doc"), F.xxhash64("component").alias("known"))
    rows = lists.join(known, "doc", "left").withColumn("part", F.coalesce("known", F.xxhash64("doc")))
    several = rows.groupBy("value").agg(
        F.min("part").alias("p"), F.max("part").alias("q"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("count"))
    more = stored(links_of(rows.drop("size").join(several.filter("p != q").select("value", "count"), "value"),
                           full=True), "further-links")
    if not more.isEmpty():
        parts = connected_components(links.unionByName(more))

    components = classes.select("same", "doc").join(parts.withColumnRenamed("node", "doc"), "doc", "left") \
        .select("same", F.coalesce("component", "doc").alias("component"))
    joined = sketched.drop("sketch").join(
        components, (sketched["same"] == components["same"]) & (sketched["n_shingles"] > 0)
        & sketched["doc_id"].isNotNull(), "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
