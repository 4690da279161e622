"""Normalisation of raw change messages.  Every message below is made up for the test."""

import json
from datetime import datetime, timezone

from tessera.operators import changes as ch
from tessera.sources.tables import CHANGE_EVENT_SCHEMA

ARRIVAL = datetime(2025, 4, 2, 12, 0, tzinfo=timezone.utc)
ORDERS = "postgres-master-order.public.orders"
PRODUCTS = "postgres-master-order.public.products"


def _events(spark, rows):
    return spark.createDataFrame(
        [(t, p, o, ARRIVAL, v if v is None or isinstance(v, str) else json.dumps(v))
         for t, p, o, v in rows], CHANGE_EVENT_SCHEMA)


MESSAGES = [
    # flat create with source time and log position
    (ORDERS, 0, 1, {"order_external_id": "o-1", "status": "paid", "__op": "c",
                    "__source_ts_ms": 1743465600000, "__source_lsn": 7, "__deleted": "false"}),
    # the same message delivered again
    (ORDERS, 0, 1, {"order_external_id": "o-1", "status": "paid", "__op": "c",
                    "__source_ts_ms": 1743465600000, "__source_lsn": 7, "__deleted": "false"}),
    # envelope update from another database's connector
    (PRODUCTS, 1, 2, {"op": "u", "before": None,
                      "after": {"product_sku": "SKU-1", "price": "BBo="},
                      "source": {"db": "order_service_db", "table": "products",
                                 "ts_ms": 1743465660000, "lsn": 9}}),
    # envelope with keys only: both images -> u
    (ORDERS, 0, 3, {"before": {"order_external_id": "o-2"}, "after": {"order_external_id": "o-2"}}),
    # empty key in the row, recovered from the before image
    (ORDERS, 0, 4, {"before": {"order_external_id": "o-3"}, "after": {"order_external_id": ""},
                    "op": "u"}),
    # no operation at all, no times: arrival time is the load time
    (ORDERS, 0, 5, {"order_external_id": "o-4"}),
    # unknown operation code inserts
    (ORDERS, 0, 6, {"order_external_id": "o-5", "__op": "t"}),
    # delete
    (ORDERS, 0, 7, {"order_external_id": "o-1", "__op": "d"}),
    (ORDERS, 0, 8, None),                                   # tombstone
    (ORDERS, 0, 9, '{"order_external_id": "o-9", "stat'),  # truncated JSON
    (ORDERS, 0, 10, "{}"),                                   # empty object
    ("postgres-master-order.public.promo_codes", 0, 0, {"code": "X", "__op": "c"}),
    ("postgres-master-order.orders", 0, 0, {"order_external_id": "o-6", "__op": "c"}),
    (ORDERS, 0, 11, {"order_external_id": "", "__op": "u"}),  # empty business key
    (ORDERS, 0, 12, {"order_external_id": None, "status": None}),  # only nulls
    (ORDERS, 0, 13, "[1, 2]"),                                # not an object
]


def test_normalise_and_rejects_partition_every_message(spark):
    events = _events(spark, MESSAGES)
    accepted = {(r.topic, r.offset): r for r in ch.normalise(events).collect()}
    rejected = {(r.topic, r.offset): r.reason for r in ch.rejects(events).collect()}
    distinct = {(t, o) for t, _, o, _ in MESSAGES}
    assert set(accepted) | set(rejected) == distinct
    assert not set(accepted) & set(rejected)
    assert rejected == {
        (ORDERS, 8): "tombstone", (ORDERS, 9): "bad_json", (ORDERS, 10): "empty_object",
        ("postgres-master-order.public.promo_codes", 0): "unknown_table",
        ("postgres-master-order.orders", 0): "unknown_table",
        (ORDERS, 11): "missing_key", (ORDERS, 12): "missing_key", (ORDERS, 13): "bad_json",
    }
    first = accepted[(ORDERS, 1)]
    assert (first.op, first.action, first.source_system_id, first.business_key,
            first.load_date, first.source_lsn) == (
        "c", "insert", "order_service", "o-1", datetime(2025, 4, 1), 7)
    env = accepted[(PRODUCTS, 2)]
    assert (env.table_name, env.op, env.action, env.load_date, env.source_lsn) == (
        "products", "u", "version", datetime(2025, 4, 1, 0, 1), 9)
    assert accepted[(ORDERS, 3)].op == "u"
    assert accepted[(ORDERS, 4)].business_key == "o-3"
    assert (accepted[(ORDERS, 5)].op, accepted[(ORDERS, 5)].load_date) == (
        "c", datetime(2025, 4, 2, 12, 0))
    assert accepted[(ORDERS, 6)].action == "insert"
    assert accepted[(ORDERS, 7)].action == "none"


def test_captured_filter_keeps_tombstones_once(spark):
    events = _events(spark, MESSAGES)
    kept = ch.captured(events).collect()
    topics = {r.topic for r in kept}
    assert "postgres-master-order.public.promo_codes" not in topics
    assert "postgres-master-order.orders" not in topics
    assert sum(1 for r in kept if r.topic == ORDERS and r.offset == 1) == 1
    assert any(r.value is None for r in kept)


def test_product_defaults_only_for_absent_keys(spark):
    events = _events(spark, [
        (PRODUCTS, 0, 1, {"product_sku": "A", "price": "BBo=", "__op": "u"}),
        (PRODUCTS, 0, 2, {"product_sku": "B", "currency": None, "is_active": None, "__op": "u"}),
        (PRODUCTS, 0, 3, {"product_sku": "C", "price": "12.5", "currency": "EUR",
                          "is_active": False, "__op": "c"}),
        (PRODUCTS, 0, 4, {"product_sku": "D", "__op": "d"}),
    ])
    rows = {r.product_sku: r for r in ch.product_changes_with_defaults(events).collect()}
    assert set(rows) == {"A", "B", "C"}
    assert (rows["A"].currency, rows["A"].is_active, rows["A"].is_current) == ("USD", True, True)
    assert (rows["B"].currency, rows["B"].is_active, rows["B"].is_current) == (None, None, True)
    assert (str(rows["C"].price), rows["C"].currency, rows["C"].is_active) == ("12.50", "EUR", False)


def test_order_changes_count_undecodable_fields(spark):
    events = _events(spark, [
        (ORDERS, 0, 1, {"order_external_id": "o-1", "total_amount": "not-a-number",
                        "order_date": "2024-03-07T14:13:49.356664Z", "subtotal": "BBo=",
                        "expected_delivery_date": 20179, "__op": "u"}),
        (ORDERS, 0, 2, {"order_external_id": "o-2", "order_date": "soon", "__op": "d"}),
    ])
    rows = {r.order_external_id: r for r in ch.order_changes_typed(events).collect()}
    assert rows["o-1"].bad_fields == 1 and rows["o-1"].total_amount is None
    assert str(rows["o-1"].subtotal) == "10.50"
    assert rows["o-1"].order_date == datetime(2024, 3, 7, 14, 13, 49, 356664)
    assert str(rows["o-1"].expected_delivery_date) == "2025-04-01"
    assert rows["o-2"].bad_fields == 1 and rows["o-2"].op == "d"


def test_only_whole_json_objects_and_real_times_count(spark):
    topic, at = "postgres-master-order.public.orders", datetime(2024, 1, 15, 14, tzinfo=timezone.utc)
    values = ["{'order_external_id': 'o'}", '{"order_external_id": "o"} more', '{"order_external_id": "o"}}',
              '{"order_external_id": "o", "__source_ts_ms": 9223372036854775807}']
    events = spark.createDataFrame([(topic, 0, i, at, v) for i, v in enumerate(values)], CHANGE_EVENT_SCHEMA)
    rows = sorted(ch.parse_changes(events).select("offset", "reason", "load_date").collect())
    assert [r.reason for r in rows] == ["bad_json"] * 3 + [None]
    assert rows[3].load_date == datetime(2024, 1, 15, 14)


def test_bare_numbers_are_amounts_and_quoted_text_is_base64(spark):
    topic = "postgres-master-order.public.orders"
    amounts = ["0", "5", "12", "100", "10000", "-7", "12.5", "1e3", "1234567890123", '"BBo="', '"/w=="', '"AAAA"', "null"]
    values = [f'{{"order_external_id": "o", "notes": "\\"subtotal\\": 3", "subtotal": {a} ,"total_amount":{a}}}' for a in amounts]
    values += [f'{{"op": "u", "before": null, "after": {v}}}' for v in values]
    rows = ch.order_changes_typed(_events(spark, [(topic, 0, i, v) for i, v in enumerate(values)])).orderBy("offset").collect()
    expected = [0, 5, 12, 100, 10000, -7, 12.5, 1000, 1234567890123, 10.5, -0.01, 0, None] * 2
    assert [None if r.subtotal is None else float(r.subtotal) for r in rows] == expected
    assert [r.total_amount for r in rows] == [r.subtotal for r in rows]
