"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the corpus by its weight.  Its documents are then laid out on a
line, each as long as its expected number of copies; marks at every whole number, shifted by
one random offset, say which documents the mix takes and how often.

Long documents are laid out first.  What chance takes of them above or below their share is
made up by the expected copies of the shorter ones, so that in the end the words taken miss
the target by a part of one short document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import NOT_WHITE_SPACE, stored, text_of

#: Weights of the sources in code-point order of their names (null last), repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most so many times.
MAX_REPEATS = 3.0
#: Parts into which documents of one source and size class are dealt, so that no source has
#: to be ordered by one task.
SLOTS = 64
#: Documents longer than so many times the mean of their source are laid out first, then those
#: above the next multiple, then all others.
LONGER_THAN = (2.0, 0.5)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources share the total
    by weight.  None gets more than ``max_repeats`` times its size; what is above is shared
    again by weight, until no source is above.  That leaves every source at
    ``min(max_repeats * size, level * weight)`` for one common level, found by visiting the
    sources in the order in which a rising level fills them.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"),
                                              F.struct("fills_at", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
                    .alias("target")))


def _copies(position: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers crossed by a document's stretch of the line."""
    part = rate - F.floor(rate)
    crossed = F.floor(position * part + offset) - F.floor((position - 1) * part + offset)
    return F.floor(rate) + F.least(crossed, F.lit(1))


def mixed_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                 max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``.  Returns every row as ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (words for the source) and ``copies``, a
    whole number of at most ``max_repeats``.  The same rows and seed give the same mix.
    A source without words has target 0 and is not taken.
    """
    rows = stored(docs.select(
        "doc_id", "source", F.regexp_count(text_of(), F.lit(f"{NOT_WHITE_SPACE}+"))
        .cast("long").alias("size"))
        .withColumn("tie", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("size_class", F.ceil(F.log2(F.col("size") + 1)))
        .withColumn("slot", F.pmod("tie", F.lit(SLOTS))), "document-sizes")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
    targets = source_targets(sizes.drop("mean"), weights, max_repeats)
    s, t = sizes.alias("s"), targets.alias("t")
    sources = stored(s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
                     .select("s.source", "s.source_size", "mean", "target"), "source-targets")
    tier = F.lit(len(LONGER_THAN))
    for i, times in reversed(list(enumerate(LONGER_THAN))):
        tier = F.when(F.col("size") > F.col("mean") * times, i).otherwise(tier)
    tiered = _with_source(rows, sources).withColumn("tier", tier)

    # A document's position in its tier: the rows of earlier parts, then its rank in its own.
    part = ["source", "tier", "size_class", "slot"]
    earlier = (Window.partitionBy("source", "tier").orderBy("size_class", "slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    parts = (tiered.groupBy(*part).agg(F.count("*").alias("n"))
             .select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")))
    ranked = tiered.withColumn("rank", F.row_number().over(
        Window.partitionBy(*part).orderBy("size", "tie", "doc_id")))
    p, r = parts.alias("p"), ranked.alias("r")
    placed = stored(
        r.join(p, [F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}")) for c in part])
        .select("doc_id", "r.source", "size", "source_size", "target", "r.tier",
                (F.col("rank") + F.col("earlier")).cast("double").alias("position")),
        "document-positions")

    # Tier by tier, what is still to be taken sets the expected copies of the documents left.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 40)) / float(1 << 40)
    copies = _copies(F.col("position"), F.element_at("rates", F.col("tier") + 1), offset)
    tiers = range(len(LONGER_THAN) + 1)
    state = placed.groupBy("source").agg(
        F.first("target").alias("open"), F.array().cast("array<double>").alias("rates"),
        F.array(*[F.sum(F.when(F.col("tier") >= i, F.col("size")).otherwise(0)) for i in tiers]).alias("left"))
    for i in tiers:
        left = F.element_at("left", i + 1)
        rate = F.when(left > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), F.col("open") / left)))
        state = stored(state.withColumn("rates", F.concat("rates", F.array(F.coalesce(rate, F.lit(0.0))))),
                       "source-rates")
        if i < tiers[-1]:
            taken = (_with_source(placed.filter(F.col("tier") == i), state.select("source", "rates"))
                     .groupBy("source").agg(F.sum(F.col("size") * copies).alias("taken")))
            state = _with_source(state, taken, "left").withColumn(
                "open", F.col("open") - F.coalesce("taken", F.lit(0))).drop("taken")
    return (_with_source(placed, state.select("source", "rates"))
            .select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies")))


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of their source, which may be null."""
    r, s = rows.alias("r"), sources.alias("s")
    return (r.join(s, F.col("r.source").eqNullSafe(F.col("s.source")), how)
            .select("r.*", *[f"s.{c}" for c in sources.columns if c != "source"]))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents themselves, each repeated as often as :func:`mixed_copies` says.

    Rows that share a ``doc_id`` are all taken as often as the one taken most.
    """
    copies = (mixed_copies(docs, **settings).filter("copies > 0")
              .groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max("copies").alias("_copies")))
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_taken_id")))
    return (repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
