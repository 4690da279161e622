"""Key spellings, versions that changed nothing, and fields the model lacks.  All rows and messages
are made up for the tests."""

import json
import os
from datetime import datetime, timezone
from itertools import groupby

from tessera import jobs
from tessera.model import HUBS, LINKS, VERSIONED_SATELLITES
from tessera.operators.changes import unmodelled_fields
from tessera.plans.history import changed_versions
from tessera.plans.spellings import key_spellings, with_master_keys
from tessera.sources.tables import CHANGE_EVENT_SCHEMA


class Tables:
    """A vault of given rows; tables without any are empty."""

    def __init__(self, spark, rows):
        self.spark, self.rows = spark, rows

    def table(self, name):
        if name in HUBS:
            ddl = f"{HUBS[name].key} string, {HUBS[name].business_key} string"
        elif name in LINKS:
            ddl = ", ".join(f"{HUBS[h].key} string" for h in (LINKS[name].left[0], LINKS[name].right[0]))
        else:
            ddl = f"{VERSIONED_SATELLITES[name].parent}_key string"
        return self.spark.createDataFrame(self.rows.get(name, []), ddl)


def test_alike_keys_share_a_master(spark):
    vault = Tables(spark, {
        "hub_warehouse": [("1", "WH-1"), ("2", "wh-1 "), ("3", "\tWh-1\r\n"), ("4", "WH-2"), ("5", "Ä"), ("6", "ä")],
        "hub_pickup_point": [("1", "wh-1"), ("2", "B b"), ("3", "b b"), ("4", "b  b"), ("5", " b b")],
        "sat_warehouse_details": [("2",), ("2",), ("4",)],
        "link_shipment_warehouse": [("s1", "1"), ("s2", "1"), ("s3", "2"), ("s4", "4")],
        "link_shipment_pickup_point": [("s1", "3")]})
    spellings = key_spellings(vault)
    assert sorted(map(tuple, spellings.collect())) == [
        ("hub_pickup_point", "B b", "B b", 0), ("hub_pickup_point", "b b", "B b", 1),
        ("hub_warehouse", "\tWh-1\r\n", "wh-1 ", 0), ("hub_warehouse", "WH-1", "wh-1 ", 2),
        ("hub_warehouse", "wh-1 ", "wh-1 ", 1)]
    rows = spark.createDataFrame([("WH-1", 1), ("WH-2", 2), (None, 3), ("b b", 4)], "code string, n int")
    assert sorted(with_master_keys(rows, spellings, "hub_warehouse", "code").collect(), key=lambda r: r.n) == [
        ("wh-1 ", 1), ("WH-2", 2), (None, 3), ("b b", 4)]


def test_versions_that_changed_nothing_are_merged(spark, data_dir):
    vault = jobs.computed_vault(spark, os.path.join(data_dir, "odd"))
    for name in ("sat_product_price", "sat_order_details"):
        sat = VERSIONED_SATELLITES[name]
        stored = [r.asDict() for r in vault.table(name).collect()]
        stored.sort(key=lambda r: (r[f"{sat.parent}_key"], r["load_date"]))
        expected = []
        for (key, state), run in groupby(stored, lambda r: (r[f"{sat.parent}_key"], tuple(r[a] for a in sat.attributes))):
            run = list(run)
            expected.append((key, run[0]["load_date"], run[-1]["load_end_date"], len(run), *state))
        assert sorted(map(repr, map(tuple, changed_versions(vault, name).collect()))) == sorted(map(repr, expected))


def test_fields_and_tables_the_model_lacks_are_listed(spark):
    def at(day):
        return datetime(2025, 4, day, tzinfo=timezone.utc)

    users, new = "postgres-master-user.public.users", "postgres-master-user.public.coupons"
    rows = [
        (users, 0, 1, at(1), {"user_external_id": "u", "__op": "c", "nick": "a", "Email": None}),
        (users, 0, 1, at(1), {"user_external_id": "u", "__op": "c", "nick": "a", "Email": None}),
        (users, 0, 2, at(3), {"op": "u", "ts_ms": 1, "before": None, "after": {"nick": None, "email": "e"}}),
        (users, 0, 3, at(4), {"op": "d", "before": {"nick": "b"}, "after": None}),
        (new, 0, 1, at(2), {"code": "X", "__op": "c", "email": 1}), ("short", 0, 1, at(2), {"code": "X"})]
    events = [(*r[:4], json.dumps(r[4])) for r in rows]
    events += [(users, 0, 9, at(9), None), (users, 0, 10, at(9), "[1]"), (users, 0, 11, at(9), "{}")]
    got = unmodelled_fields(spark.createDataFrame(events, CHANGE_EVENT_SCHEMA))
    assert sorted((*r[:4], r[4].day, r[5].day) for r in got.collect()) == [
        ("coupons", "code", 1, 1, 2, 2), ("coupons", "email", 1, 1, 2, 2),
        ("users", "Email", 1, 0, 1, 1), ("users", "nick", 2, 1, 1, 3)]
