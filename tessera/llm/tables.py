"""Reading, intermediate tables and word splitting shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    It cuts the lineage: a lost executor costs a re-read of the file, not a recomputation,
    and a plan that uses the rows twice computes them once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """The maximal runs of characters outside ``separator``, in order."""
    return F.array_remove(F.split(text, f"{separator}+"), "")


#: Size of the bitmaps of :func:`maybe_among`: 2 ** 22 bits are 512 KB.
FILTER_BITS = 22


def maybe_among(keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> Column:
    """A filter that passes every ``key`` in the only column of ``keys``, and few others.

    Both are 64-bit hashes.  The keys set bits in a bitmap of fixed size, which a scalar
    subquery hands to all tasks, so rows without a partner are dropped before a shuffle
    however many keys there are.  A join after the filter removes the false hits.
    """
    def bit(value: Column) -> Column:
        return F.pmod(value, F.lit(1 << bits))

    name = keys.columns[0]
    words = (keys.select(bit(F.col(name)).alias("b"))
             .groupBy(F.shiftright("b", 6).alias("id"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(b & 63 as int))")).alias("word")))
    every = keys.sparkSession.range(1 << (bits - 6)).join(words, "id", "left")
    bitmap = (every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0))
                                                             .alias("word")))).alias("w"))
              .select(F.transform("w", lambda x: x["word"])).scalar())
    position = bit(key)
    return F.getbit(F.get(bitmap, F.shiftright(position, 6).cast("int")),
                    position.bitwiseAND(F.lit(63)).cast("int")) == 1


def key_bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """The bitmap of :func:`maybe_among` for functions in Python: 2 ** ``bits`` bits.

    Its size is fixed, so the driver can hold and broadcast it for any number of keys.
    """
    position = F.pmod(F.col(keys.columns[0]), F.lit(1 << bits)) + 1
    blocks = keys.select(F.bitmap_bucket_number(position).alias("b"), F.bitmap_bit_position(position).alias("p")) \
        .groupBy("b").agg(F.bitmap_construct_agg("p").alias("block")).collect()
    bitmap = np.zeros(max(1 << bits, 1 << 15) // 8, np.uint8)
    for row in blocks:
        bitmap[(row.b - 1) * 4096:row.b * 4096] = np.frombuffer(row.block, np.uint8)
    return bitmap


def has_bit(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those of the bitmap."""
    position = keys & (len(bitmap) * 8 - 1)
    return (bitmap[position >> 3] >> (position & 7).astype(np.uint8)) & 1 == 1
