"""Gapless numbering over a total order without funnelling all rows through one task.

A window ``row_number() OVER (ORDER BY ...)`` with no partition runs in a single task.
Instead, rows are range-partitioned and sorted by the whole order, so that many rows with one
timestamp still spread over all tasks.  A row's number is its place in its partition plus the
number of rows in all earlier partitions, a running sum over one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir

# monotonically_increasing_id() holds the partition above these bits and the place below.
_PLACE_BITS = 33


def gapless_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... over ``order``.

    The placed rows are stored in the shared checkpoint folder: range borders are sampled, so a
    second computation could cut the partitions elsewhere.  As a columnar table they take a
    fraction of the space of checkpointed rows.
    """
    path = new_work_dir(df.sparkSession, "numbered")
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_id", F.monotonically_increasing_id()))
    numbered.write.parquet(path)
    placed = (df.sparkSession.read.schema(numbered.schema).parquet(path)
              .withColumn("_part", F.shiftright("_id", _PLACE_BITS)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    place = F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    # One row per partition, so the broadcast side is bounded by the partition count.
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + place + 1)
            .drop("_id", "_part", "_offset"))
