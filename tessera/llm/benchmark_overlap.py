"""Benchmark passages inside a training corpus, found by a prefix-filtered set join.

A benchmark item is cut into windows of words, and each window is a set of short shingles.  A
document that contains a window contains all its shingles, so it is enough to look for one:
the shingle that is rarest in the corpus.  Where a document has it, the window can start at
one place only; there the words are compared.  Shingles of common phrases are never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import LOWER, UPPER, maybe_among, split_words, stored, text_of

#: Words of a window; an item of fewer words is one window.
WINDOW = 13
#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 4
#: A document is contaminated if at least one word in so many lies in benchmark windows.
WORDS_PER_HIT = 20

#: ASCII characters that part words, in lower-cased text; all others are in words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Words of digits, ASCII letters (lower-cased) and all characters beyond ASCII."""
    return split_words(F.translate(text, UPPER, LOWER), SEPARATORS)


def _hash(words: str, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), at + i) for i in range(length)])


def _positions(words: str, length: int | Column) -> Column:
    """Every position at which ``length`` of the words start."""
    last = F.size(words) - length
    return F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))


def item_windows(items: DataFrame) -> DataFrame:
    """Distinct ``item_id`` and window of its words: ``window`` (joined by blanks), ``length``."""
    length = F.least(F.size("words"), F.lit(WINDOW))
    return (items.select("item_id", benchmark_words(text_of()).alias("words")).filter(F.size("words") > 0)
            .withColumn("length", length).withColumn("at", _positions("words", F.col("length")))
            .select("item_id", "length", F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ")
                    .alias("window")).distinct())


def benchmark_occurrences(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where windows of benchmark items occur in documents.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the items.
    Returns the occurrences (``doc_id``, ``start`` counted in words, ``length``, ``window``)
    and the windows of each item (``item_id``, ``length``, ``window``).
    """
    of_items = stored(item_windows(items), "benchmark-windows")
    windows = (of_items.select("window", "length").distinct()
               .withColumn("words", F.split("window", " ")))
    words = docs.select("doc_id", benchmark_words(text_of()).alias("words"))
    # One length of shingle, and those of windows that are shorter.
    lengths = [r[0] for r in of_items.select(F.least("length", F.lit(SHINGLE))).distinct().collect()]

    found = []
    for n in sorted(lengths):
        fits = F.col("length") >= SHINGLE if n == SHINGLE else F.col("length") == n
        shingles = stored(windows.filter(fits).withColumn("offset", _positions("words", n))
                          .select("window", "length", "offset", _hash("words", F.col("offset"), n).alias("shingle")),
                          "benchmark-shingles")
        placed = words.withColumn("at", _positions("words", n)).withColumn("shingle", _hash("words", F.col("at"), n))
        common = (placed.filter(maybe_among(shingles.select("shingle"), F.col("shingle")))
                  .groupBy("shingle").agg(F.count("*").alias("n")))
        rarest = stored(shingles.join(common, "shingle", "left").groupBy("window", "length")
                        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("r"))
                        .filter("r.n > 0").select("window", "length", "r.shingle", "r.offset"), "rarest-shingles")
        # Around the shingle, all words that a window with it can have.
        before = F.least(F.col("at"), F.lit(WINDOW - n))
        near = (placed.filter(maybe_among(rarest.select("shingle"), F.col("shingle")))
                .select("doc_id", "shingle", "at", before.alias("before"),
                        F.slice("words", F.col("at") - before + 1, before + WINDOW).alias("near")))
        start = F.col("before") - F.col("offset")
        found.append(near.join(rarest, "shingle")
                     .filter((start >= 0) & (start + F.col("length") <= F.size("near")))
                     .filter(F.array_join(F.slice("near", start + 1, F.col("length")), " ") == F.col("window"))
                     .select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "length", "window"))
    none = docs.select("doc_id").limit(0).join(
        of_items.limit(0).select(F.lit(0).alias("start"), "length", "window"))
    for more in found:
        none = none.unionByName(more)
    return none, of_items


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document lies in benchmark windows.

    Returns every row as ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``items`` (ids of the items with occurring windows, sorted as strings) and
    ``contaminated``.  Texts without words have no hits.
    """
    occurrences, of_items = benchmark_occurrences(docs, items)
    occurrences = stored(occurrences.distinct(), "benchmark-occurrences")
    # Words covered: of the sorted windows, what each adds beyond the furthest end so far.
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop"))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("stop"), F.lit(0).alias("words")),
        lambda seen, s: F.struct(
            F.greatest(seen["stop"], s["stop"]).alias("stop"),
            (seen["words"] + F.greatest(F.lit(0), s["stop"] - F.greatest(seen["stop"], s["start"]))).alias("words")),
        lambda seen: seen["words"])
    hits = occurrences.groupBy("doc_id").agg(spans.alias("spans")).select("doc_id", covered.alias("n_hit"))
    named = (occurrences.select("doc_id", "window").distinct().join(of_items, "window")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    sizes = docs.select("doc_id", F.regexp_count(text_of(), F.lit(_ANY_CASE_WORD)).cast("long").alias("n_words"))
    d, h = sizes.alias("d"), hits.join(named, "doc_id", "left").alias("h")
    n_hit = F.coalesce("h.n_hit", F.lit(0)).cast("long")
    return d.join(h, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, items).filter("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")
