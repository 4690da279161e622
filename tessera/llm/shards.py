"""Size-bounded shards by extendible hashing.

The directory is indexed by the leading bits of a document's hash.  A bucket that holds more
bytes than a shard may have is split on its next bit, all others stay whole, until every
shard fits.  Where a corpus grows, only full shards are split and all other documents stay
in theirs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored, text_of

#: Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20
#: Bits of a document's address: 64 of its id, then 64 that tell repeated ids apart.
ADDRESS_BITS = 128
#: Bits looked at in one pass beyond those that an even spread needs.
SPARE_BITS = 3


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``bytes`` (of the UTF-8 text),
    ``shard`` (the bits that lead to it; empty if one shard holds everything),
    ``shard_bytes`` and ``shard_docs``.  Only a shard of one document can exceed the limit,
    when that document does.
    """
    def bits(*cols):
        return F.lpad(F.bin(F.xxhash64(*cols)), 64, "0")

    pending = rows = stored(
        docs.select("doc_id", F.octet_length(text_of()).cast("long").alias("bytes"),
                    F.monotonically_increasing_id().alias("row"))
        .select("doc_id", "bytes", F.concat(bits("doc_id"), bits("row", "doc_id")).alias("address")),
        "shard-addresses")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    step = max(1, math.ceil(math.log2(max(1, total / shard_bytes)))) + SPARE_BITS
    depth, done = 0, []
    while True:
        # Buckets at the deepest level of this pass, and the totals of all buckets above them.
        deepest = min(depth + step, ADDRESS_BITS)
        cells = (pending.groupBy(F.substring("address", 1, deepest).alias("cell"))
                 .agg(F.sum("bytes").alias("cell_bytes"), F.count("*").alias("cell_docs")))
        paths = cells.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(deepest)))) \
            .withColumn("shard", F.expr("substring(cell, 1, bits)"))
        buckets = paths.groupBy("shard").agg(F.sum("cell_bytes").alias("shard_bytes"),
                                             F.sum("cell_docs").alias("shard_docs"))
        fitting = buckets.filter((F.col("shard_bytes") <= shard_bytes) | (F.col("shard_docs") == 1)
                                 | (F.length("shard") == ADDRESS_BITS))
        directory = stored(
            paths.join(fitting, "shard").groupBy("cell")
            .agg(F.min(F.struct("bits", "shard", "shard_bytes", "shard_docs")).alias("found")),
            "shard-directory")
        addressed = pending.withColumn("cell", F.substring("address", 1, deepest))
        done.append(addressed.join(directory, "cell").select("doc_id", "bytes", "found.*").drop("bits"))
        if deepest == ADDRESS_BITS:
            break
        pending = addressed.join(directory, "cell", "left_anti").select("doc_id", "bytes", "address")
        if pending.isEmpty():
            break
        pending, depth, step = stored(pending, "shard-overflow"), deepest, 1 + SPARE_BITS
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write the documents as one Parquet folder per shard and return the assignment.

    ``path`` must not exist yet.  Each shard is written by one task, which holds one row at
    a time.
    """
    shards = stored(assign_shards(docs, shard_bytes), "shard-assignment")
    ids = shards.select(F.col("doc_id").alias("_id"), F.col("shard").alias("_shard")).distinct()
    tasks = max(1, shards.select("shard").distinct().count())
    (docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
     .withColumn("shard", F.concat(F.lit("b"), F.col("_shard"))).drop("_shard")
     .repartition(tasks, "shard").write.partitionBy("shard").parquet(path))
    return shards
