"""Copies of service tables after changes.  All rows and messages are made up for the test."""

import json
import os
import random
import tempfile
from datetime import datetime, timezone

from tessera import jobs
from tessera.model import TABLES
from tessera.plans.mirror import mirror_tables
from tessera.sources.tables import CHANGE_EVENT_SCHEMA, conform, read_change_events

SINCE = "2025-04-01 00:00:00"
START = 1743465600000  # that time in milliseconds


def mirrored(spark, products, items, messages):
    snapshots = {n: conform(spark.createDataFrame(rows, ddl), TABLES[n]) for n, rows, ddl in (
        ("products", products, "product_id long, product_sku string, product_name string, currency string"),
        ("order_items", items, "order_item_id long, order_external_id string, product_sku string, quantity int"))}
    arrival = datetime(2025, 4, 2, tzinfo=timezone.utc)
    events = spark.createDataFrame([
        (f"postgres-master-order.public.{table}", 0, offset, arrival,
         json.dumps(body | {"__op": op, "__source_ts_ms": START + at, "__source_lsn": lsn}))
        for table, offset, at, lsn, op, body in messages], CHANGE_EVENT_SCHEMA)
    root = tempfile.mkdtemp(prefix="tessera-mirror-") + "/m"
    touched = sorted(tuple(r)[:3] for r in mirror_tables(spark, snapshots, events, SINCE, root).collect())
    tables = {n: sorted((tuple(r) for r in spark.read.parquet(f"{root}/{n}").select(*c).collect()), key=repr) for n, c in (
        ("products", ["product_id", "product_sku", "product_name", "price", "currency", "is_active"]),
        ("order_items", ["order_item_id", "order_external_id", "quantity"]))}
    assert {n for n in os.listdir(root) if n[0] != "_"} == set(TABLES)
    return touched, tables


def test_changes_fold_into_rows_in_source_order(spark):
    products = [(1, "kept", "Kettle", "EUR"), (2, "twice", "Old", "EUR"), (3, "twice", "Newer", "EUR"), (4, "gone", "Gone", "EUR"),
                (5, "back", "Before", "EUR"), (6, "same", "Same", "EUR"), (7, "early", "Early", "EUR")]
    items = [(10, "o1", "kept", 1), (11, "o1", "kept", 2)]
    messages = [
        ("products", 1, 5, 1, "u", {"product_sku": "twice", "price": 12}),
        ("products", 2, 9, 1, "u", {"product_sku": "twice", "currency": None}),
        ("products", 3, 5, 2, "u", {"product_sku": "twice", "price": 13}),  # later in the log
        ("products", 4, 5, 1, "d", {"product_sku": "gone"}),
        ("products", 5, 4, 1, "u", {"product_sku": "gone", "product_name": "Never seen"}),
        ("products", 6, 1, 1, "d", {"product_sku": "back"}),
        ("products", 7, 2, 1, "c", {"product_sku": "back", "product_id": 8, "price": 1.5}),
        ("products", 8, 3, 1, "c", {"product_sku": "brief"}),
        ("products", 9, 4, 1, "d", {"product_sku": "brief"}),
        ("products", 10, 0, None, "u", {"product_sku": "same"}),
        ("products", 11, -1, 1, "u", {"product_sku": "early", "product_name": "Before the snapshot"}),
        ("order_items", 1, 1, 1, "u", {"order_item_id": 11, "order_external_id": "o1", "quantity": 5}),
        ("order_items", 2, 2, 1, "c", {"order_item_id": 12, "order_external_id": "o2", "quantity": 1}),
        ("order_items", 3, 2, 1, "c", {"order_external_id": "o3", "quantity": 1}),  # without its id
    ]
    first = mirrored(spark, products, items, messages)
    touched, tables = first
    assert touched == [("order_items", "11", "updated"), ("order_items", "12", "inserted"), ("products", "back", "updated"),
                       ("products", "gone", "deleted"), ("products", "same", "updated"), ("products", "twice", "updated")]
    assert [tuple(str(v) for v in r) for r in tables["products"]] == [
        ("1", "kept", "Kettle", "None", "EUR", "None"), ("3", "twice", "Newer", "13.00", "None", "None"),
        ("6", "same", "Same", "None", "EUR", "None"), ("7", "early", "Early", "None", "EUR", "None"),
        ("8", "back", "None", "1.50", "USD", "True")]
    assert tables["order_items"] == [(10, "o1", 1), (11, "o1", 5), (12, "o2", 1)]
    random.Random(1).shuffle(messages)
    assert mirrored(spark, products, items, messages) == first


def test_mirror_without_changes_is_the_snapshot(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    snapshots, root = jobs._snapshots(spark, folder), tempfile.mkdtemp(prefix="tessera-mirror-") + "/m"
    assert mirror_tables(spark, snapshots, read_change_events(spark, folder).limit(0), SINCE, root).isEmpty()
    for name in ("users", "order_items"):
        copy = spark.read.parquet(f"{root}/{name}")
        assert copy.exceptAll(snapshots[name]).isEmpty() and copy.count() == snapshots[name].count()
