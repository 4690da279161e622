"""Differences planted in one of two equal vaults are found, and nothing else."""

import os

from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans.comparison import table_differences


class Altered:
    """A vault of which one table has one row less, one more and one changed."""

    def __init__(self, vault, name, key, column):
        self.vault, self.name, rows = vault, name, vault.table(name)
        if "load_end_date" in rows.columns:
            rows = rows.filter("load_end_date IS NULL")
        lost, changed = [r[0] for r in rows.select(key).distinct().orderBy(key).limit(2).collect()]
        self.keys = (lost, changed)
        new = rows.filter(F.col(key) == changed).limit(1).withColumn(key, F.lit("new"))
        value = F.when(F.col(key) == changed, F.lit(None)).otherwise(F.col(column))
        self.rows = rows.filter(F.col(key) != lost).withColumn(column, value).unionByName(new)

    def table(self, name):
        return self.rows if name == self.name else self.vault.table(name)


def test_planted_differences_are_found(spark, data_dir):
    vault = jobs.computed_vault(spark, os.path.join(data_dir, "odd"))
    for name, key, column in (("hub_product", "hub_product_key", "product_sku"), ("link_order_user", "link_order_user_key", "hub_user_key"),
                              ("sat_user_details", "hub_user_key", "email"), ("sat_order_status_history", "hub_order_key", "new_status")):
        assert table_differences(vault, vault, name).isEmpty()
        other = Altered(vault, name, key, column)
        found = {(r.row_key, r.column_name, r.kind) for r in table_differences(vault, other, name).collect()}
        lost, changed = other.keys
        assert found == {(lost, None, "missing"), (changed, column, "changed"), ("new", None, "extra")}


def test_order_lines_are_shuffled_once(spark, data_dir):
    lines = jobs.computed_vault(spark, os.path.join(data_dir, "sf0.001"), changes=False).table("sat_order_item_details")
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
