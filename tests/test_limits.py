"""Values beyond their declared columns.  All rows and messages are made up for the test."""

import json
import tempfile
from datetime import datetime, timezone

from tessera.model import TABLES
from tessera.operators.changes import parse_changes
from tessera.plans.limits import declared_limit_check
from tessera.sources.tables import CHANGE_EVENT_SCHEMA, conform


def test_each_reason_is_found_in_extracts_and_messages(spark):
    orders = [{"status": "x" * 50}, {"status": "é" * 51}, {"currency": "EURO"}, {"total_amount": "BBo="}, {"total_amount": 12},
              {"total_amount": 9999999999999.99}, {"total_amount": 10000000000000}, {"total_amount": "AQAAAAAAAAAA"},
              {"total_amount": "not a number"}, {"order_date": "soon"}, {"order_date": 1743465600000000}, {"expected_delivery_date": "2025"},
              {"expected_delivery_date": "later"}, {"status": None, "no_such_column": "x" * 999}, {"status": " " * 60, "__op": "d"}]
    messages = [("postgres-master-order.public.orders", i, {"order_external_id": "o"} | o) for i, o in enumerate(orders)]
    messages += [("postgres-master-order.public.products", 0, {"product_sku": "p", "weight_grams": 3_000_000_000}),
                 ("postgres-master-order.public.products", 1, {"product_sku": "p", "weight_grams": "heavy"}),
                 ("postgres-master-order.public.products", 2, {"product_sku": "p", "weight_grams": -5})]
    events = spark.createDataFrame([(t, 0, o, datetime(2025, 4, 2, tzinfo=timezone.utc), json.dumps(v)) for t, o, v in messages],
                                   CHANGE_EVENT_SCHEMA)
    users = conform(spark.createDataFrame([(1, "u" * 900, "e" * 256), (2, "u", "e" * 255), (3, None, None)],
                                          "user_id long, user_external_id string, email string"), TABLES["users"])
    path = tempfile.mkdtemp(prefix="tessera-limits-") + "/q"
    found = declared_limit_check(spark, {"users": users}, parse_changes(events), path).collect()
    order, product = "postgres-master-order.public.orders|0|", "postgres-master-order.public.products|0|"
    assert sorted(map(tuple, found)) == sorted([
        ("users", "1", "email", "too_long"), ("orders", f"{order}1", "status", "too_long"), ("orders", f"{order}2", "currency", "too_long"),
        ("orders", f"{order}6", "total_amount", "too_large"), ("orders", f"{order}7", "total_amount", "too_large"),
        ("orders", f"{order}8", "total_amount", "undecodable"), ("orders", f"{order}9", "order_date", "undecodable"),
        ("orders", f"{order}12", "expected_delivery_date", "undecodable"), ("products", f"{product}0", "weight_grams", "too_large"),
        ("products", f"{product}1", "weight_grams", "undecodable")])
    kept = {r.record_id: r.record for r in spark.read.parquet(path).collect()}
    assert json.loads(kept[f"{order}2"])["currency"] == "EURO" and json.loads(kept["1"])["email"] == "e" * 256
