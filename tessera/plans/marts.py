"""Presentation marts computed from the vault: purchases and warehouse deliveries.

Both read current state as the open satellite versions and follow the refresh SQL's
semantics exactly (documented quirks included: brand stands in for supplier, the warehouse
handling time is averaged over joined rows).  ``vault`` is anything with a
``table(name) -> DataFrame`` method: a computed vault or a stored one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import mart_id
from tessera.operators.vault import current

PURCHASE_KEY = ["purchase_date", "product_sku"]
WAREHOUSE_KEY = ["shipment_date", "warehouse_code", "warehouse_name"]


def on_days(rows: DataFrame, column: str, days: DataFrame | None) -> DataFrame:
    """``rows`` whose date is in ``days`` (one column; NULL is a day too), or all without it."""
    if days is None:
        return rows
    return rows.join(days.toDF("_day"), F.col(column).eqNullSafe(F.col("_day")), "left_semi")


def purchase_lines(vault) -> DataFrame:
    """Current order lines with the day they count for: the first known of order date, line
    creation time and line load time."""
    items = current(vault.table("sat_order_item_details")).withColumnRenamed("load_date", "item_load_date")
    orders = current(vault.table("sat_order_details")).select("hub_order_key", "order_date")
    return (vault.table("link_order_item").select("link_order_item_key", "hub_order_key", "hub_product_key")
            .join(items, "link_order_item_key").join(orders, "hub_order_key", "left")
            .withColumn("purchase_date", F.to_date(F.coalesce("order_date", "created_at", "item_load_date"))))


def purchase_analytics(vault, days: DataFrame | None = None) -> DataFrame:
    """Quantity, amount and mean unit price per purchase day and SKU, for ``days`` if given.

    Lines are order-item links with a current item version and a product hub; current
    product and order details are attached when present.  The purchase day is the first
    known of order date, line creation time and line load time.
    """
    lines = (
        on_days(purchase_lines(vault).filter(F.col("purchase_date").isNotNull()), "purchase_date", days)
        .join(vault.table("hub_product").select("hub_product_key", "product_sku"), "hub_product_key")
        .join(current(vault.table("sat_product_details"))
              .select("hub_product_key", "product_name", "category", "brand"),
              "hub_product_key", "left")
    )
    g = (lines
         .groupBy("purchase_date", "product_sku").agg(
             F.max(F.coalesce("product_name", "product_name_snapshot", "product_sku"))
             .alias("product_name"),
             F.max(F.coalesce("category", "product_category_snapshot", F.lit("Unknown")))
             .alias("category"),
             F.max("brand").alias("_brand"),
             F.max("product_brand_snapshot").alias("_brand_snapshot"),
             F.max(F.coalesce("brand", "product_brand_snapshot", F.lit("Unknown")))
             .alias("supplier_name"),
             F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("purchase_qty"),
             F.sum(F.coalesce("total_price", F.lit(0))).cast("decimal(25,2)")
             .alias("total_purchase_amount"),
             F.sum(F.coalesce("unit_price", F.lit(0))).alias("_price_sum"),
             F.count("*").alias("_lines"),
         ))
    mean = F.round(F.col("_price_sum").cast("decimal(25,2)")
                   / F.col("_lines").cast("decimal(20,0)"), 6).cast("decimal(19,6)")
    return g.select(
        "purchase_date", "product_sku",
        mart_id(F.col("product_sku")).alias("product_id"),
        "product_name", "category",
        mart_id(F.coalesce("_brand", "_brand_snapshot", F.lit("UNKNOWN"))).alias("supplier_id"),
        "supplier_name", "purchase_qty", "total_purchase_amount",
        mean.alias("avg_unit_price"),
    )


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def warehouse_delivery(vault, weighted: bool = True, days: DataFrame | None = None) -> DataFrame:
    """Orders, units, handling minutes, late shipments and customers per shipment day and
    warehouse.

    The refresh SQL joins shipments to warehouse, order, item and user links and averages
    handling time over every joined row.  Instead of materialising that fan-out, each
    order is reduced to (item rows, quantity) and (user rows) first; a shipment's weight in
    the mean is then the number of rows the join would have produced for it, and its units
    are counted once per user row, exactly as the join counts them.  With ``weighted``
    false, each shipment counts once in the mean.  With ``days`` (one date column), only these
    shipment days are computed.
    """
    details = on_days(current(vault.table("sat_shipment_details"))
                      .withColumn("shipment_date", F.to_date("created_date")), "shipment_date", days)
    ship = (vault.table("hub_shipment").select("hub_shipment_key")
            .join(details.select(
                "hub_shipment_key", "created_date", "dispatched_date",
                "estimated_delivery_date", "actual_delivery_date"), "hub_shipment_key"))
    warehouses = (vault.table("link_shipment_warehouse")
                  .select("hub_shipment_key", "hub_warehouse_key")
                  .join(vault.table("hub_warehouse").select("hub_warehouse_key", "warehouse_code"),
                        "hub_warehouse_key", "left")
                  .join(current(vault.table("sat_warehouse_details"))
                        .select("hub_warehouse_key", "warehouse_name"),
                        "hub_warehouse_key", "left")
                  .drop("hub_warehouse_key"))
    rows = (ship.join(warehouses, "hub_shipment_key", "left")
            .withColumn("shipment_date", F.to_date("created_date")))
    group = ["shipment_date", "warehouse_code", "warehouse_name"]

    ship_orders = vault.table("link_shipment_order").select("hub_shipment_key", "hub_order_key")
    order_items = (vault.table("link_order_item").select("hub_order_key", "link_order_item_key")
                   .join(current(vault.table("sat_order_item_details"))
                         .select("link_order_item_key", "quantity"),
                         "link_order_item_key", "left")
                   .groupBy("hub_order_key")
                   .agg(F.count("*").alias("item_rows"), F.sum("quantity").alias("qty")))
    order_users = vault.table("link_order_user").select("hub_order_key", "hub_user_key")
    user_rows = order_users.groupBy("hub_order_key").agg(F.count("*").alias("user_rows"))
    per_ship = (ship_orders.join(order_items, "hub_order_key", "left")
                .join(user_rows, "hub_order_key", "left")
                .select("hub_shipment_key",
                        (F.coalesce("item_rows", F.lit(1)) * F.coalesce("user_rows", F.lit(1)))
                        .alias("join_rows"),
                        (F.col("qty") * F.coalesce("user_rows", F.lit(1))).alias("units"))
                .groupBy("hub_shipment_key")
                .agg(F.sum("join_rows").alias("join_rows"), F.sum("units").alias("units")))

    # Exact sums (microseconds times row weights, as decimals) and one division at the end
    # keep the mean independent of summation order and free of overflow.
    micros = _micros(F.col("created_date"), F.col("dispatched_date")).cast("decimal(38,0)")
    weight = F.coalesce("join_rows", F.lit(1)) if weighted else F.lit(1)
    timed = F.when(micros.isNotNull(), weight).cast("decimal(38,0)")
    # A shipment occurs once per warehouse key in ``rows``, and a code maps to one key, so
    # a plain count of late rows counts distinct shipments within a group.
    late = F.col("actual_delivery_date") > F.col("estimated_delivery_date")
    base = (rows.join(per_ship, "hub_shipment_key", "left")
            .groupBy(*group).agg(
                F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_shipment_qty"),
                (F.sum(micros * timed).cast("double") / F.sum(timed).cast("double")
                 / F.lit(60_000_000.0)).alias("avg_processing_time_min"),
                F.count(F.when(late, F.col("hub_shipment_key"))).alias("delayed_orders_count"),
            ))
    with_orders = rows.select("hub_shipment_key", *group).join(ship_orders, "hub_shipment_key")
    orders = with_orders.groupBy(*group).agg(
        F.countDistinct("hub_order_key").alias("order_count"))
    customers = (with_orders.join(order_users, "hub_order_key").groupBy(*group)
                 .agg(F.countDistinct("hub_user_key").alias("unique_customers_count")))

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
        cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in group]
        joined = left.join(r, cond, "left")
        return joined.drop(*[f"_r_{c}" for c in group]).select(
            *left.columns, *[F.col(f"_r_{c}").alias(c) for c in right.columns if c not in group])

    out = attach(attach(base, orders), customers)
    return out.select(
        "shipment_date", "warehouse_code",
        mart_id(F.coalesce("warehouse_code", F.lit("UNKNOWN"))).alias("warehouse_id"),
        F.coalesce("warehouse_name", "warehouse_code", F.lit("Unknown Warehouse"))
        .alias("warehouse_name"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        "total_shipment_qty",
        F.col("avg_processing_time_min").cast("double").alias("avg_processing_time_min"),
        F.col("delayed_orders_count").cast("long").alias("delayed_orders_count"),
        F.coalesce("unique_customers_count", F.lit(0)).cast("long")
        .alias("unique_customers_count"),
    )
