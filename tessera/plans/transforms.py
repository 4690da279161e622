"""Table transforms of the order service: numbering, derived fields, surrogate ids,
mart-id clashes, and the snapshot re-emitted as change messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.decode import encode_value
from tessera.functions.keys import mart_id
from tessera.model import SourceTable
from tessera.operators.changes import NONE
from tessera.operators.numbering import gapless_rank


def order_number_assign(orders: DataFrame, width: int = 8) -> DataFrame:
    """Number all orders 1, 2, ... by order time, then user, order key and id (binary
    string order, NULLs last) as ``ORD-`` and the zero-padded rank, widened, never cut."""
    order = [F.col(c).asc_nulls_last()
             for c in ["order_date", "user_external_id", "order_external_id", "order_id"]]
    ranked = gapless_rank(orders.select("order_id", "order_date", "user_external_id",
                                        "order_external_id"), order)
    digits = F.col("rank").cast("string")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return ranked.select("order_id", "rank", F.concat(F.lit("ORD-"), padded).alias("new_order_number"))


def order_total_check(orders: DataFrame, delivery_days: int = 3) -> DataFrame:
    """Orders whose stored total or expected delivery date disagrees with the derived one
    (total = subtotal + tax + shipping - discount; delivery = order date + 3 days)."""
    total = F.round(F.col("subtotal") + F.col("tax_amount") + F.col("shipping_cost")
                    - F.col("discount_amount"), 2).cast("decimal(18,2)")
    expected = F.date_add(F.to_date("order_date"), delivery_days)
    d = orders.select("order_id", "total_amount", total.alias("derived_total"),
                      "expected_delivery_date", expected.alias("derived_expected_delivery"))
    return d.filter(~F.col("total_amount").eqNullSafe(F.col("derived_total"))
                    | ~F.col("expected_delivery_date").eqNullSafe(F.col("derived_expected_delivery")))


def surrogate_id_assign(orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Serial ids for orders first seen in the change stream, continuing after the largest
    snapshot id, in order of first load time and then key.

    ``order_changes`` are accepted order changes (``parse_changes`` output for the orders
    table).  The largest existing id is one scalar read before numbering.
    """
    new = (order_changes.filter(F.col("action") != NONE)
           .groupBy(F.col("business_key").alias("order_external_id"))
           .agg(F.min("load_date").alias("first_load_date"))
           .join(orders.select("order_external_id"), "order_external_id", "left_anti"))
    start = orders.agg(F.max("order_id")).first()[0] or 0
    ranked = gapless_rank(new, [F.col("first_load_date").asc_nulls_last(),
                                F.col("order_external_id")])
    return ranked.select("order_external_id",
                         (F.lit(start) + F.col("rank")).cast("long").alias("order_id"),
                         "first_load_date")


UNKNOWN_KEY = "UNKNOWN"


def mart_id_clashes(spark: SparkSession, keys: dict[str, list[DataFrame]]) -> DataFrame:
    """Distinct natural keys sharing one numeric mart id with another key of their kind.

    ``keys`` maps a kind (product, brand, warehouse) to single-column DataFrames of keys;
    the fallback key ``UNKNOWN`` is added to every kind.
    """
    parts = []
    for kind, frames in keys.items():
        for f in frames:
            parts.append(f.select(F.lit(kind).alias("kind"),
                                  F.col(f.columns[0]).alias("natural_key")))
    fallback = spark.createDataFrame([(k, UNKNOWN_KEY) for k in keys], "kind string, natural_key string")
    distinct = (reduce(DataFrame.unionByName, parts).unionByName(fallback)
                .filter(F.col("natural_key").isNotNull()).distinct()
                .withColumn("mart_id", mart_id(F.col("natural_key"))))
    shared = (distinct.groupBy("kind", "mart_id").agg(F.count("*").alias("_n"))
              .filter(F.col("_n") > 1).drop("_n"))
    return distinct.join(shared, ["kind", "mart_id"]).select("kind", "natural_key", "mart_id")


def snapshot_change_events(snapshot: DataFrame, table: SourceTable, snapshot_time: str) -> DataFrame:
    """Each snapshot row as a read (``r``) change message in the stream's flat shape.

    Times become epoch microseconds, dates days since 1970, decimals base64 two's-complement
    unscaled integers; NULLs are kept as JSON null.  ``__source_ts_ms`` is the snapshot
    time, so the loader orders these ahead of live changes.
    """
    ts = F.lit(snapshot_time).cast("timestamp_ntz")
    millis = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    fields = [encode_value(F.col(f.name), f.dataType).alias(f.name) for f in table.schema.fields]
    payload = F.struct(*fields, F.lit("r").alias("__op"), millis.alias("__source_ts_ms"),
                       F.lit("false").alias("__deleted"))
    return snapshot.select(
        F.lit(table.topic).alias("topic"),
        F.col(table.row_id).cast("long").alias("row_id"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))
