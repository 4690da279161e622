"""Removal of passages that an earlier document already has.

A window is a run of consecutive words.  Every window has a *minimiser*, the smallest hash of
the short word groups in it, and neighbours mostly share theirs.  Such a run of windows
travels as one packed string to the bucket of its minimiser, so equal windows of all
documents meet there.  Only minimisers that several documents have are sent at all.

The bucket of a frequent minimiser would grow with the corpus.  Its windows travel one by one
instead, as digests, each to a bucket of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import has_bit, key_bitmap, split_words, stored, text_of
from tessera.llm.word_hashes import Words, chunks, shingled

#: Words of a window.
WINDOW = 13
#: Words of the groups whose smallest hash is the minimiser.
GROUP = 3
#: Bits of the bitmap of minimisers that several documents have (8 MB), and of the frequent ones.
SHARED_BITS = 26
#: Windows that may meet in the bucket of a minimiser; a task keeps them in memory.
MOST = 20_000
#: Single windows that are compared before they are sent.
AT_ONCE = 100_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def minimiser_runs(texts: list[bytes], window: int):
    """For each text that has a window: its index, its words with the place of the first, and
    of every run of windows the minimiser, the first and the last window."""
    for start, stop in chunks(texts):
        words = Words(texts[start:stop])
        for i in range(stop - start):
            first, last = words.first[i], words.first[i + 1]
            if last - first < window:
                continue
            least = _smallest(shingled(words.hashes[first:last], GROUP), window - GROUP + 1)
            cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
            begin = np.concatenate(([0], cuts))
            yield start + i, words, first, least[begin].view(np.int64), begin, np.append(cuts, len(least)) - 1


def _minimisers(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = batch["doc_id"].to_numpy(), []
            for i, _, _, least, begin, end in minimiser_runs([t.encode() for t in batch["text"]], window):
                own, at = np.unique(least, return_inverse=True)
                found.append((ids[i], own, np.bincount(at, end - begin + 1).astype(np.int64)))
            if found:
                yield pd.DataFrame({"minimiser": np.concatenate([m for _, m, _ in found]),
                                    "doc_id": np.repeat([i for i, _, _ in found], [len(m) for _, m, _ in found]),
                                    "windows": np.concatenate([n for _, _, n in found])})
    return run


def _digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _single(windows: list[tuple]) -> Iterator[tuple]:
    """Rows of single windows, given as digest, document and place.

    Half of the digest is the bucket, the rest follows a blank, with which packed words never
    start.  Where an earlier document of the list has the window, it is known to be a repeat:
    its row has no words and may go anywhere.  So a window of very many documents is not sent
    to its bucket by each of them.
    """
    owners = {}
    for digest, doc, _ in windows:
        owners[digest] = min(owners.get(digest, doc), doc)
    for n, (digest, doc, start) in enumerate(windows):
        if owners[digest] == doc:
            yield int.from_bytes(digest[:8], "little", signed=True), doc, start, b" " + digest[8:]
        else:
            yield n, doc, start, b""


def _packed_runs(window: int, bitmaps: Broadcast):
    columns = ["bucket", "doc_id", "start", "words"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, frequent = np.split(bitmaps.value, 2)
        for batch in batches:
            ids, rows, windows = batch["doc_id"].to_numpy(), [], []
            for i, words, first, least, begin, end in minimiser_runs([t.encode() for t in batch["text"]], window):
                sent = np.flatnonzero(has_bit(shared, least))
                least, begin, end = least[sent], begin[sent], end[sent]
                stops = words.end[first + end + window - 1].tolist()
                for m, x, a, b, single in zip(least.tolist(), begin.tolist(), words.begin[first + begin].tolist(),
                                              stops, has_bit(frequent, least).tolist(), strict=True):
                    run_words = words.data[a:b].split()
                    if single:
                        windows += [(_digest(run_words[k:k + window]), ids[i], x + k)
                                    for k in range(len(run_words) - window + 1)]
                    else:
                        rows.append((m, ids[i], x, b" ".join(run_words)))
                if len(windows) >= AT_ONCE:
                    yield pd.DataFrame(_single(windows), columns=columns)
                    windows = []
            yield pd.DataFrame([*rows, *_single(windows)], columns=columns)
    return run


def _repeats(window: int):
    """Spans of windows that a document with a smaller id has.  Rows come in order of
    bucket and document, so the first document with a window is its owner."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, owners, runs = None, {}, {}
        for batch in batches:
            found = []
            for b, doc, start, packed in zip(*(batch[c].tolist() for c in batch), strict=True):
                if b != bucket:
                    bucket, owners, runs = b, {}, {}
                if packed[:1] in (b"", b" "):  # a single window
                    if not packed or runs.setdefault(packed, doc) != doc:
                        found.append((doc, start, start + window))
                    continue
                words = packed.split(b" ")
                last = len(words) - window
                if runs.setdefault(packed, doc) != doc:  # all its windows are known
                    found.append((doc, start, start + len(words)))
                    continue
                for i in range(last + 1):
                    if owners.setdefault(b" ".join(words[i:i + window]), doc) != doc:
                        found.append((doc, start + i, start + i + window))
            yield pd.DataFrame(found, columns=["doc_id", "start", "stop"])
    return run


def _kept_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies between the removed spans, as start and length in words."""
    for batch in batches:
        kept = []
        for starts, stops in zip(batch["starts"], batch["stops"], strict=True):
            order = np.argsort(starts, kind="stable")
            starts, reached = starts[order], np.maximum.accumulate(stops[order])
            begin = np.concatenate(([0], reached))
            length = np.append(starts, np.iinfo(np.int32).max) - begin
            kept.append([{"start": a, "length": n} for a, n in zip(begin.tolist(), length.tolist(), strict=True)
                         if n > 0])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "kept": kept})


def dealt_runs(texts: DataFrame, window: int = WINDOW, most: int = MOST) -> DataFrame:
    """The windows that may be repeats, as rows of ``bucket``, ``doc_id``, ``start`` and ``words``.

    Equal windows have the same bucket.  No bucket has more than ``most`` different ones.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    place, size = F.pmod("minimiser", F.lit(1 << SHARED_BITS)), 1 << SHARED_BITS
    # One bitmap in two halves, so that the texts are read once for both.
    shared = (texts.mapInPandas(_minimisers(window), f"minimiser long, doc_id {kind}, windows long")
              .groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                        F.sum("windows").alias("windows"))
              .filter("a < b").select(F.explode(F.when(F.col("windows") > most, F.array(place, place + size))
                                                .otherwise(F.array(place)))))
    bitmaps = texts.sparkSession.sparkContext.broadcast(key_bitmap(shared, SHARED_BITS + 1))
    return texts.mapInPandas(_packed_runs(window, bitmaps), f"bucket long, doc_id {kind}, start int, words binary")


def without_repeats(docs: DataFrame, window: int = WINDOW, most: int = MOST) -> DataFrame:
    """Remove every word that lies in a window which a document with a smaller id also has.

    Reads ``doc_id`` and ``text``.  Windows are judged on the texts as they are given, not on
    what is left of them.  Returns every row as ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the kept words joined by one blank.  Texts shorter than a window, and rows
    without an id, stay whole.  A task keeps up to ``most`` windows in memory.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", text_of().alias("text"))
    spans = (dealt_runs(texts, window, most).repartition("bucket").sortWithinPartitions("bucket", "doc_id")
             .mapInPandas(_repeats(window), f"doc_id {kind}, start int, stop int"))
    kept = stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("s"))
                  .select("doc_id", F.col("s.start").alias("starts"), F.col("s.stop").alias("stops"))
                  .mapInPandas(_kept_spans, f"doc_id {kind}, kept array<struct<start:int,length:int>>"), "kept-spans")
    rest = F.filter(F.transform("kept", lambda k: F.array_join(F.slice("words", k["start"] + 1, k["length"]), " ")),
                    lambda t: t != "")
    text = F.when(F.col("kept").isNull(), F.array_join("words", " ")).otherwise(F.array_join(rest, " "))
    n_words = F.size("words").cast("long")
    n_kept = F.aggregate("kept", F.lit(0), lambda n, k: n + F.greatest(
        F.lit(0), F.least(k["length"], F.size("words") - k["start"])))
    return (docs.select("doc_id", text_of().alias("text")).join(kept, "doc_id", "left")
            .select("doc_id", "kept", split_words(F.col("text")).alias("words"))
            .select("doc_id", n_words.alias("n_words"),
                    F.coalesce(n_words - n_kept, F.lit(0)).cast("long").alias("n_removed"), text.alias("text")))
