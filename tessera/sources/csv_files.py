"""Records of large comma-separated files.

A quoted field may hold line breaks, so a line is not always a record, and a file cannot
simply be cut into pieces.  Here every block of a file is still read by a task of its own: a
line lies inside a quoted field exactly if the number of quotes before it is odd.  Whether the
blocks before hold an odd number is known from one count per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: How fields are read: ``""`` inside quotes is one quote, a field in quotes is text even if
#: empty, and one that is empty without quotes is NULL.
FIELD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
                 "nullValue": "\0", "emptyValue": ""}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a file, or of each file of a folder, as text without the header line.

    Returns one column ``record``.  Line breaks in quoted fields stay as they are.  Blocks
    without such fields are passed on without a shuffle; blank lines between records are
    left out.
    """
    lines = (spark.read.text(path, lineSep="\n")
             .select("value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"))
             # A line with an odd number of quotes opens or closes a field that goes on.
             .withColumn("turns", (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2))

    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block")
              .agg(F.sum("turns").alias("all_turns"), F.min("line").alias("first_line"),
                   F.max(F.when(F.col("turns") == 1, F.col("line"))).alias("last_turn"))
              .select("file", "block", "all_turns",
                      F.first("first_line").over(in_file).alias("header"),
                      (F.coalesce(F.sum("all_turns").over(earlier), F.lit(0)) % 2).alias("open"),
                      F.last("last_turn", ignorenulls=True).over(earlier).alias("opened_by")))
    placed = lines.join(blocks, ["file", "block"]).filter("line != header")
    plain = placed.filter("all_turns = 0 AND open = 0").select("value")

    # Elsewhere a record is named after its first line, which may lie in an earlier block.
    in_block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("turns").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    mixed = (placed.filter("all_turns > 0 OR open = 1")
             .withColumn("inside", (F.col("open") + before) % 2)
             .withColumn("start", F.coalesce(
                 F.last(F.when(F.col("inside") == 0, F.col("line")), ignorenulls=True).over(in_block),
                 "opened_by")))
    whole = mixed.filter("inside = 0 AND turns = 0").select("value")
    joined = (mixed.filter("inside = 1 OR turns = 1").groupBy("start")
              .agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
              .select(F.array_join("parts.value", "\n").alias("value")))
    return (plain.unionByName(whole).unionByName(joined)
            .select(F.regexp_replace("value", "\r$", "").alias("record")).filter("record != ''"))
