"""Satellite history, batch splitting, replay and streaming restart.  Messages are made up
for the test."""

import json
import os
import tempfile
from datetime import datetime, timezone

from tessera.model import EVENT_SATELLITES, LINKS, VERSIONED_SATELLITES
from tessera.operators import vault as V
from tessera.operators.changes import parse_changes
from tessera.operators.staging import ChangeInputs
from tessera.plans import history
from tessera.sources.tables import CHANGE_EVENT_SCHEMA

ORDERS = "postgres-master-order.public.orders"
SNAP = "2024-01-01 00:00:00"


def _ms(hour):
    return int(datetime(2024, 1, 15, hour, tzinfo=timezone.utc).timestamp() * 1000)


def _msg(offset, op, hour, lsn, status=None):
    body = {"order_external_id": "o-1", "__op": op, "__source_ts_ms": _ms(hour),
            "__source_lsn": lsn}
    if status:
        body["status"] = status
    return (ORDERS, 0, offset, datetime(2024, 1, 15, 14, offset, tzinfo=timezone.utc),
            json.dumps(body))


# Arrival order: create, a late update (11:00) after the 12:00 one, a redelivery, a second
# same-time version with a higher log position, then a delete.
HISTORY = [_msg(0, "c", 10, 1, "new"), _msg(1, "u", 12, 3, "paid"), _msg(2, "u", 11, 2, "held"),
           _msg(1, "u", 12, 3, "paid"), _msg(3, "u", 12, 4, "sent"), _msg(4, "d", 13, 5)]
EXPECTED = [(datetime(2024, 1, 15, 10), datetime(2024, 1, 15, 11), "new"),
            (datetime(2024, 1, 15, 11), datetime(2024, 1, 15, 12), "held"),
            (datetime(2024, 1, 15, 12), None, "sent")]


def _details(df):
    return sorted((r.load_date, r.load_end_date, r.status)
                  for r in df.select("load_date", "load_end_date", "status").collect())


def test_versions_close_by_successor(spark):
    events = spark.createDataFrame(HISTORY, CHANGE_EVENT_SCHEMA)
    inputs = ChangeInputs({}, parse_changes(events, dedupe=False), SNAP)
    sat = V.versioned_satellite(inputs, VERSIONED_SATELLITES["sat_order_details"])
    assert _details(sat) == EXPECTED


def _snapshot(spark):
    orders = spark.createDataFrame(
        [(1, "o-0", "u-0", "ORD-1", datetime(2023, 12, 1), "paid")],
        "order_id bigint, order_external_id string, user_external_id string, "
        "order_number string, order_date timestamp_ntz, status string")
    from tessera.model import TABLES
    from tessera.sources.tables import conform
    return {"orders": conform(orders, TABLES["orders"])}


EVENTS = {
    "sat_order_status_history": ("postgres-master-order.public.order_status_history",
                                 {"order_external_id": "o-1", "new_status": "paid"}, "changed_at", "change_reason"),
    "sat_shipment_status_history": ("postgres-master-logistics.public.shipment_status_history",
                                    {"shipment_external_id": "s-1", "new_status": "sent"}, "changed_at", "change_reason"),
    "sat_shipment_movement": ("postgres-master-logistics.public.shipment_movements",
                              {"shipment_external_id": "s-1"}, "movement_datetime", "operator_name"),
    "sat_user_status_history": ("postgres-master.public.user_status_history",
                                {"user_external_id": "u-1", "new_status": "active"}, "changed_at", "change_reason"),
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_for_a_bucketed_table_are_shuffled_once(spark):
    orders = spark.createDataFrame([_msg(0, "c", 10, 1, "new")], CHANGE_EVENT_SCHEMA)
    inputs = ChangeInputs({}, parse_changes(orders, dedupe=False), SNAP)
    links = V.link_rows(inputs, LINKS["link_order_user"], buckets=4)
    events = V.event_candidates(inputs, EVENT_SATELLITES["sat_order_status_history"], buckets=4)
    for rows in (links, events):
        assert _plan(rows).count("Exchange hashpartitioning") == 1
        assert "REPARTITION_BY_NUM" in _plan(rows)


def test_keys_of_a_satellite_are_read_without_its_attributes(spark):
    sat = VERSIONED_SATELLITES["sat_user_details"]
    path = tempfile.mkdtemp(prefix="tessera-log-") + "/log"
    V.version_candidates(ChangeInputs({}, None, SNAP), sat).write.parquet(path)
    keys = V.close_versions(spark.read.parquet(path), sat).select("hub_user_key", "load_end_date")
    assert "email" not in _plan(keys)
