"""Service constraints as data-quality jobs over snapshot extracts.

The source databases enforce NOT NULL, CHECK, UNIQUE and type rules on write; parquet
extracts do not.  Each check returns one row per violation, computed in a single pass per
table (violations are gathered into an array and exploded), and the ingest job splits each
table into valid rows and a quarantine carrying every rule a row breaks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import SNAPSHOT_TABLES, SourceTable

def _range_checks() -> dict[str, dict[str, Column]]:
    """Service range checks per table: column -> predicate that must hold (NULL passes)."""
    return {
        "order_items": {"quantity": F.col("quantity") > 0,
                        "unit_price": F.col("unit_price") >= 0,
                        "total_price": F.col("total_price") >= 0},
        "shipments": {"weight_grams": F.col("weight_grams") > 0,
                      "volume_cubic_cm": F.col("volume_cubic_cm") > 0,
                      "package_count": F.col("package_count") > 0},
        "warehouses": {"max_capacity_cubic_meters": F.col("max_capacity_cubic_meters") > 0},
        "pickup_points": {"max_capacity_packages": F.col("max_capacity_packages") > 0},
    }


def destination_ok() -> Column:
    """Shipment destination rule: a pickup point needs a point code and no address, an
    address needs an address and no point code; other types pass."""
    point = F.col("destination_pickup_point_code")
    addr = F.col("destination_address_external_id")
    t = F.col("destination_type")
    return (F.when(t == "pickup_point", point.isNotNull() & addr.isNull())
            .when(t == "address", addr.isNotNull() & point.isNull())
            .otherwise(F.lit(True)))


def _exploded(df: DataFrame, table: SourceTable, rules: list[Column]) -> DataFrame:
    """One row per (row, failed rule): ``rules`` are string columns, NULL when passing."""
    return (df.select(F.col(table.row_id).cast("long").alias("row_id"),
                      F.explode(F.array_compact(F.array(*rules))).alias("rule"))
            .select(F.lit(table.snapshot_file).alias("table_name"), "row_id", "rule"))


def required_rules(table: SourceTable) -> list[Column]:
    return [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in table.required]


def range_rules(table: SourceTable) -> list[Column]:
    checks = _range_checks().get(table.name, {})
    return [F.when(~F.coalesce(pred, F.lit(True)), F.lit(f"range:{c}"))
            for c, pred in checks.items()]


def destination_rules(table: SourceTable) -> list[Column]:
    if table.name != "shipments":
        return []
    return [F.when(~destination_ok(), F.lit("destination"))]


def _per_table(snapshots: dict[str, DataFrame], make) -> DataFrame:
    parts = []
    for t in SNAPSHOT_TABLES:
        rules = make(t)
        if rules and t.name in snapshots:
            parts.append(_exploded(snapshots[t.name], t, rules))
    return reduce(DataFrame.unionByName, parts)


def required_column_check(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Every NULL in a column the service declares required."""
    return _per_table(snapshots, required_rules)


def range_check(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the service's range checks."""
    return _per_table(snapshots, range_rules)


def destination_rule_check(shipments: DataFrame) -> DataFrame:
    """Shipments whose destination fields contradict their destination type."""
    return shipments.filter(~destination_ok()).select("shipment_id", "destination_type")


def ingest_rules(table: SourceTable) -> list[Column]:
    return required_rules(table) + range_rules(table) + destination_rules(table)


def quarantine(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Every (row, rule) that keeps a snapshot row out of its typed table."""
    return _per_table(snapshots, ingest_rules)


def ingest_snapshots(spark: SparkSession, snapshots: dict[str, DataFrame], root: str,
                     parallelism: int = 8) -> DataFrame:
    """Write each table's valid rows to ``<root>/typed/<table>`` and the others whole to
    ``<root>/quarantine``, as JSON with the rules they break.  Returns a row for each rule that a
    row breaks.  Bad rows never fail the job.

    Each table is read once: its rows are flagged and written partitioned by validity,
    and both outputs are read back from that one write.  Tables are independent and are
    ingested as concurrent Spark jobs.
    """
    def ingest(t: SourceTable) -> DataFrame:
        flagged = snapshots[t.name].withColumn(
            "_rules", F.array_compact(F.array(*ingest_rules(t))))
        stage = f"{root}/staged/{t.snapshot_file}"
        (flagged.withColumn("_valid", F.when(F.size("_rules") == 0, 1).otherwise(0))
         .write.mode("overwrite").partitionBy("_valid").parquet(stage))
        staged = spark.read.parquet(stage)
        (staged.filter(F.col("_valid") == 1).drop("_rules", "_valid")
         .write.mode("overwrite").parquet(f"{root}/typed/{t.snapshot_file}"))
        return staged.filter(F.col("_valid") == 0).select(
            F.lit(t.snapshot_file).alias("table_name"), F.col(t.row_id).cast("long").alias("row_id"),
            F.to_json(F.struct(*t.columns)).alias("record"), F.col("_rules").alias("rules"))

    tables = [t for t in SNAPSHOT_TABLES if t.name in snapshots]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        bad_parts = list(pool.map(ingest, tables))
    reduce(DataFrame.unionByName, bad_parts).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("table_name", "row_id", F.explode("rules").alias("rule"))


# ----------------------------------------------------------------------------- keys


# Business and natural keys that must be unique: (snapshot table, key columns).
UNIQUE_KEYS = [
    ("users", ["user_external_id"]),
    ("user_addresses", ["address_external_id"]),
    ("products", ["product_sku"]),
    ("shop_orders", ["order_external_id"]),
    ("shop_orders", ["order_number"]),
    ("shipments", ["shipment_external_id"]),
    ("shipments", ["tracking_number"]),
    ("warehouses", ["warehouse_code"]),
    ("pickup_points", ["pickup_point_code"]),
    ("order_items", ["order_external_id", "product_sku"]),
    ("order_status_history", ["order_external_id", "changed_at"]),
    ("shipment_movements", ["shipment_external_id", "movement_datetime"]),
    ("shipment_status_history", ["shipment_external_id", "changed_at"]),
]


def key_uniqueness_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring in two or more rows (rows with a NULL key part ignored).

    ``tables`` is keyed by snapshot table name (``shop_orders`` for orders).
    """
    parts = []
    for table, cols in UNIQUE_KEYS:
        name = f"{table}.{cols[0]}" if len(cols) == 1 else f"{table}.({','.join(cols)})"
        df = tables[table].filter(reduce(lambda a, b: a & b,
                                         [F.col(c).isNotNull() for c in cols]))
        parts.append(df.groupBy(*cols).count().filter(F.col("count") > 1).select(
            F.lit(name).alias("key_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
            F.col("count").alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)


# Logical references between service tables: (child, column, parent, column).
REFERENCES = [
    ("user_addresses", "user_external_id", "users", "user_external_id"),
    ("shop_orders", "user_external_id", "users", "user_external_id"),
    ("shop_orders", "delivery_address_external_id", "user_addresses", "address_external_id"),
    ("shipments", "destination_address_external_id", "user_addresses", "address_external_id"),
    ("order_items", "order_external_id", "shop_orders", "order_external_id"),
    ("order_status_history", "order_external_id", "shop_orders", "order_external_id"),
    ("shipments", "order_external_id", "shop_orders", "order_external_id"),
    ("order_items", "product_sku", "products", "product_sku"),
    ("shipments", "origin_warehouse_code", "warehouses", "warehouse_code"),
    ("shipments", "destination_pickup_point_code", "pickup_points", "pickup_point_code"),
    ("shipment_movements", "shipment_external_id", "shipments", "shipment_external_id"),
    ("shipment_status_history", "shipment_external_id", "shipments", "shipment_external_id"),
]


def orphan_reference_check(tables: dict[str, DataFrame], row_ids: dict[str, str]) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (exact comparison).

    Anti joins against the distinct parent keys; the join builds on the parent side, so a
    hot child value (a bestseller SKU, a busy warehouse) does not unbalance the probe.
    """
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        keys = tables[parent].select(F.col(pcol).alias("_k")).distinct()
        rows = tables[child].filter(F.col(ccol).isNotNull())
        orphans = rows.join(keys, rows[ccol] == keys["_k"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.col(row_ids[child]).cast("long").alias("row_id"),
                                    F.lit(ccol).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
CURRENCY_TEXT = r"^[A-Z]{3}\z"
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_TEXT = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"
_H = r"[0-9a-fA-F]{1,4}"
_V4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
IPV6_TEXT = (
    "^("
    rf"({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:((:{_H}){{1,7}}|:)"
    rf"|({_H}:){{6}}{_V4}"
    rf"|::((ffff|FFFF)(:0{{1,4}})?:)?{_V4}"
    rf"|({_H}:){{1,5}}:{_V4}"
    rf"|({_H}:){{1,4}}(:{_H}){{1}}:{_V4}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,2}}:{_V4}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,3}}:{_V4}"
    rf"|{_H}:(:{_H}){{1,4}}:{_V4}"
    rf"|:(:{_H}){{1,5}}:{_V4}"
    r")\z"
)

# Declared column types with a textual form: (snapshot table, column, pattern).
TYPE_RULES = (
    [(t, c, UUID_TEXT) for t, c in [
        ("user_addresses", "address_external_id"), ("user_addresses", "user_external_id"),
        ("shop_orders", "order_external_id"), ("shop_orders", "user_external_id"),
        ("shop_orders", "delivery_address_external_id"),
        ("order_items", "order_external_id"), ("order_status_history", "order_external_id"),
        ("shipments", "shipment_external_id"), ("shipments", "order_external_id"),
        ("shipments", "destination_address_external_id")]]
    + [("shop_orders", "currency", CURRENCY_TEXT), ("products", "currency", CURRENCY_TEXT)]
)


def type_conformance_check(tables: dict[str, DataFrame], row_ids: dict[str, str]) -> DataFrame:
    """Values not of their declared textual type: UUIDs, currency codes, IP addresses."""
    by_table: dict[str, list[Column]] = {}
    for table, col, pattern in TYPE_RULES:
        by_table.setdefault(table, []).append(
            F.when(F.col(col).isNotNull() & ~F.col(col).rlike(pattern), F.lit(col)))
    ip = F.col("ip_address")
    by_table.setdefault("order_status_history", []).append(
        F.when(ip.isNotNull() & ~ip.rlike(IPV4_TEXT) & ~ip.rlike(IPV6_TEXT), F.lit("ip_address")))
    parts = []
    for table, rules in by_table.items():
        parts.append(tables[table].select(
            F.lit(table).alias("table_name"),
            F.col(row_ids[table]).cast("long").alias("row_id"),
            F.explode(F.array_compact(F.array(*rules))).alias("rule")))
    return reduce(DataFrame.unionByName, parts)
