"""The history check finds every kind of planted fault.  The faults are made up for the test."""

import os

from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans.history import history_violations


class Broken:
    """A vault in which some tables have rows that break a law."""

    def __init__(self, vault, changes):
        self.vault, self.changes = vault, changes

    def table(self, name):
        rows = self.vault.table(name)
        return self.changes[name](rows) if name in self.changes else rows


def test_each_law_is_checked(spark, data_dir):
    vault = jobs.loaded_vault(spark, os.path.join(data_dir, "odd"))

    def smallest(name, key):
        return vault.table(name).agg(F.min(key)).first()[0]

    product, user, link = (smallest(n, k) for n, k in (
        ("hub_product", "hub_product_key"), ("sat_user_details", "hub_user_key"), ("link_order_user", "link_order_user_key")))
    point = smallest("sat_pickup_point_details", "hub_pickup_point_key")
    never = F.lit("2000-01-01").cast("timestamp_ntz")

    def again(key, value):
        return lambda rows: rows.unionByName(rows.filter(F.col(key) == value).limit(1))

    def stray(key):
        return lambda rows: rows.unionByName(rows.limit(1).withColumn(key, F.lit("stray")))

    found = history_violations(Broken(vault, {
        "hub_product": again("hub_product_key", product),
        "link_order_user": again("link_order_user_key", link),
        # closed before it began, so it has no open version either
        "sat_user_details": lambda rows: rows.withColumn(
            "load_end_date", F.when(F.col("hub_user_key") == user, never).otherwise(F.col("load_end_date"))),
        "sat_pickup_point_details": again("hub_pickup_point_key", point),
        "sat_order_status_history": stray("hub_order_key"),
        "link_user_address": stray("hub_user_key"),
    })).collect()
    assert {(r.table_name, r.rule, r.parent_key) for r in found} >= {
        ("hub_product", "duplicate", product), ("link_order_user", "duplicate", link), ("sat_user_details", "interval", user),
        ("sat_user_details", "open_count", user), ("sat_pickup_point_details", "duplicate", point),
        ("sat_order_status_history", "orphan", "stray"), ("link_user_address", "orphan", "stray")}
    assert {r.table_name for r in found} == {"hub_product", "link_order_user", "sat_user_details", "sat_pickup_point_details",
                                             "sat_order_status_history", "link_user_address"}


def test_findings_are_read_from_storage(spark, data_dir):
    vault = jobs.computed_vault(spark, os.path.join(data_dir, "odd"))
    plan = history_violations(vault)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan  # else one job holds the steps of all tables
