"""Constraint checks on small made-up rows, and the ingest split on real extracts."""

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tessera import jobs
from tessera.model import SNAPSHOT_TABLES, TABLES
from tessera.plans import quality
from tessera.sources.tables import conform


def _shipments(spark, rows):
    ddl = ("shipment_id bigint, shipment_external_id string, destination_type string, "
           "destination_pickup_point_code string, destination_address_external_id string, "
           "weight_grams int, package_count int")
    return conform(spark.createDataFrame(rows, ddl), TABLES["shipments"])


def test_destination_and_range_rules(spark):
    ships = _shipments(spark, [
        (1, "s1", "pickup_point", "PP-1", None, 10, 1),     # fine
        (2, "s2", "pickup_point", None, None, 10, 1),       # point missing
        (3, "s3", "address", "PP-1", "a-1", 10, 1),         # both set
        (4, "s4", "courier", None, None, None, 0),          # courier passes; package count 0
        (5, "s5", "Address", None, None, -5, 1),            # other spelling passes; weight <= 0
    ])
    assert sorted(r.shipment_id for r in quality.destination_rule_check(ships).collect()) == [2, 3]
    got = sorted((r.row_id, r.rule) for r in quality.range_check({"shipments": ships}).collect())
    assert got == [(4, "range:package_count"), (5, "range:weight_grams")]


def test_type_conformance(spark):
    hist = conform(spark.createDataFrame(
        [(1, "0d4a2f0e-1b2c-4d5e-8f90-a1b2c3d4e5f6", "192.0.2.7"),
         (2, "0D4A2F0E-1B2C-4D5E-8F90-A1B2C3D4E5F6", "2001:db8::15"),
         (3, "not-a-uuid", "unknown"), (4, None, "256.1.1.1"), (5, None, "::ffff:192.0.2.1")],
        "history_id bigint, order_external_id string, ip_address string"),
        TABLES["order_status_history"])
    orders = conform(spark.createDataFrame([(1, "USD"), (2, "usd"), (3, "EURO")],
                                           "order_id bigint, currency string"), TABLES["orders"])
    products = conform(spark.createDataFrame([(1, "EUR")], "product_id bigint, currency string"),
                       TABLES["products"])
    tables = {"order_status_history": hist, "shop_orders": orders, "products": products}
    empty = {t.snapshot_file: conform(spark.createDataFrame([], "x string"), t) for t in SNAPSHOT_TABLES}
    empty.update(tables)
    got = sorted((r.table_name, r.row_id, r.rule) for r in quality.type_conformance_check(
        empty, {t.snapshot_file: t.row_id for t in SNAPSHOT_TABLES}).collect())
    assert got == [("order_status_history", 2, "order_external_id"),
                   ("order_status_history", 3, "ip_address"),
                   ("order_status_history", 3, "order_external_id"),
                   ("order_status_history", 4, "ip_address"),
                   ("shop_orders", 2, "currency"), ("shop_orders", 3, "currency")]


def test_ingest_splits_every_row(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    snaps = {t.name: jobs.read_snapshot(spark, folder, t) for t in SNAPSHOT_TABLES}
    root = tempfile.mkdtemp(prefix="tessera-ingest-")
    quarantined = quality.ingest_snapshots(spark, snaps, root)
    expected = (quality.required_column_check(snaps).unionByName(quality.range_check(snaps))
                .unionByName(quality.destination_rule_check(snaps["shipments"]).select(
                    F.lit("shipments").alias("table_name"),
                    F.col("shipment_id").alias("row_id"), F.lit("destination").alias("rule"))))
    assert sorted(quarantined.collect()) == sorted(expected.collect())
    kept = spark.read.parquet(f"{root}/quarantine")
    assert kept.count() == quarantined.select("table_name", "row_id").distinct().count()
    assert all(json.loads(r.record)["order_id"] == r.row_id for r in kept.filter("table_name = 'shop_orders'").collect())
    for t in SNAPSHOT_TABLES:
        valid = spark.read.parquet(f"{root}/typed/{t.snapshot_file}")
        bad = quarantined.filter(F.col("table_name") == t.snapshot_file).select("row_id").distinct().count()
        assert valid.count() + bad == snaps[t.name].count(), t.name


def test_required_columns_against_brute_force(spark, data_dir):
    import pandas as pd
    folder = os.path.join(data_dir, "odd")
    snaps = {t.name: jobs.read_snapshot(spark, folder, t) for t in SNAPSHOT_TABLES}
    got = sorted(tuple(r) for r in quality.required_column_check(snaps).collect())
    expected = []
    for t in SNAPSHOT_TABLES:
        frame = pd.read_parquet(os.path.join(folder, f"{t.snapshot_file}.parquet"))
        for col in t.required:
            for rid in frame.loc[frame[col].isna(), t.row_id]:
                expected.append((t.snapshot_file, int(rid), f"required:{col}"))
    assert got == sorted(expected)
    assert "effective_to" not in TABLES["users"].required and "phone" not in TABLES["users"].required
