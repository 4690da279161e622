"""Exact de-duplication that keeps very frequent texts out of the shuffle.

A corpus holds a few texts (error pages, licences, empty pages) that repeat millions of
times.  Shuffling by digest would send each of them to one task.  Here a Misra-Gries
summary finds every digest above a share of the rows, one exact aggregation verifies them
and picks the row that stays, and this small table is broadcast, so their rows are settled
where they are read.  All other digests are shuffled as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import WHITE_SPACE, stored, text_of

#: Share of all rows above which a digest counts as frequent.  It bounds the broadcast
#: table to 1 / FREQUENT_SHARE rows of about 100 bytes.
FREQUENT_SHARE = 0.001


def normalised_digest(text: Column) -> Column:
    """SHA-256 of the text without its ASCII white space."""
    return F.sha2(F.regexp_replace(text, f"{WHITE_SPACE}+", ""), 256)


def exact_copies(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Group documents whose texts are equal but for white space, and pick one of each.

    Reads ``doc_id`` and ``text``.  Returns every row as ``doc_id``, ``keep_id`` (the
    longest text of the group, then the smallest ``doc_id``, nulls last), ``group_size``
    (rows), ``kept`` and ``text_sha256``.
    """
    rows = stored(docs.select(
        "doc_id", normalised_digest(text_of()).alias("text_sha256"),
        F.char_length(text_of()).alias("length")), "text-digests")
    best = F.min(F.struct((-F.col("length")).alias("l"), F.col("doc_id").isNull().alias("n"),
                          F.col("doc_id").alias("keep_id")))

    candidates = (rows.stat.freqItems(["text_sha256"], frequent_share)
                  .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    frequent = stored(
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size")),
        "frequent-texts")

    settled = rows.join(F.broadcast(frequent), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    shuffled = (rows.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
                .select("*", best.over(same_text).alias("best"),
                        F.count("*").over(same_text).alias("group_size")))
    return settled.unionByName(shuffled).select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.keep_id")).alias("kept"), "text_sha256")
