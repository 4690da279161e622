"""Keeping both published marts up to date with a stored vault, day by day.

A batch of changes touches few business days.  The vault keys that it added are traced to the
days on which they count, before and after the batch; only these days are computed again, and
only those whose rows differ are published.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.model import HUBS, SOURCE_SYSTEM_HUB
from tessera.operators.vault import current
from tessera.plans import marts
from tessera.plans.vault_load import VaultStore
from tessera.sources.publish import publish_days, publish_full

#: Relative difference up to which two means count as equal: their sums may run in another order.
SAME_MEAN = 1e-9


@dataclass(frozen=True)
class Mart:
    """A mart: how to compute it, its key (day first), and the columns that a change report shows."""

    name: str
    build: Callable[..., DataFrame]
    key: list[str]
    code: str
    label: str | None
    quantity: str


PURCHASES = Mart("purchase_analytics", marts.purchase_analytics, marts.PURCHASE_KEY, "product_sku", None, "purchase_qty")
DELIVERIES = Mart("warehouse_delivery", marts.warehouse_delivery, marts.WAREHOUSE_KEY, "warehouse_code",
                  "warehouse_name", "total_shipment_qty")


class _Earlier:
    """The vault as it was before a batch."""

    def __init__(self, store: VaultStore, batch_id: int):
        self.store, self.batch_id = store, batch_id

    def table(self, name: str) -> DataFrame:
        return self.store.table(name, before=self.batch_id)


def unknown_source_systems(vault) -> DataFrame:
    """Hub rows whose source system the vault does not know."""
    known = vault.table(SOURCE_SYSTEM_HUB).select("hub_source_system_key")
    return reduce(DataFrame.unionByName, [
        vault.table(name).join(known, "hub_source_system_key", "left_anti")
        .select(F.lit(name).alias("table_name"), F.col(hub.key).alias("hub_key"), "source_system_id")
        for name, hub in HUBS.items()])


def publish_marts(store: VaultStore, root: str, prefix: str) -> dict[str, str]:
    """Build both marts from the stored vault and publish them; their views by mart name."""
    views = {}
    for mart in (PURCHASES, DELIVERIES):
        views[mart.name] = f"{prefix}_{mart.name}"
        publish_full(store.spark, mart.build(store), views[mart.name], root, key=mart.key, day=mart.key[0])
    return views


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts).distinct()


def purchase_days(store: VaultStore, batch_id: int) -> DataFrame:
    """Days with purchases of which the batch changed the line, the order or the product."""
    links = store.table("link_order_item")
    touched = _union([
        store.changed("link_order_item", batch_id, "link_order_item_key"),
        store.changed("sat_order_item_details", batch_id, "link_order_item_key"),
        links.join(store.changed("sat_order_details", batch_id, "hub_order_key"), "hub_order_key", "left_semi")
        .select("link_order_item_key"),
        links.join(store.changed("sat_product_details", batch_id, "hub_product_key"), "hub_product_key", "left_semi")
        .select("link_order_item_key")])
    return _union([marts.purchase_lines(v).join(touched, "link_order_item_key", "left_semi").select("purchase_date")
                   for v in (_Earlier(store, batch_id), store)]).filter("purchase_date IS NOT NULL")


def delivery_days(store: VaultStore, batch_id: int) -> DataFrame:
    """Days with shipments of which the batch changed the shipment, its warehouse or its orders."""
    orders = _union([
        store.changed("link_order_item", batch_id, "hub_order_key"),
        store.changed("link_order_user", batch_id, "hub_order_key"),
        store.table("link_order_item").join(
            store.changed("sat_order_item_details", batch_id, "link_order_item_key"), "link_order_item_key", "left_semi")
        .select("hub_order_key")])
    key = "hub_shipment_key"
    touched = _union([
        *[store.changed(t, batch_id, key) for t in ("hub_shipment", "sat_shipment_details", "link_shipment_warehouse",
                                                    "link_shipment_order")],
        store.table("link_shipment_order").join(orders, "hub_order_key", "left_semi").select(key),
        store.table("link_shipment_warehouse").join(
            store.changed("sat_warehouse_details", batch_id, "hub_warehouse_key"), "hub_warehouse_key", "left_semi")
        .select(key)])
    return _union([current(v.table("sat_shipment_details")).join(touched, key, "left_semi")
                   .select(F.to_date("created_date").alias("shipment_date")) for v in (_Earlier(store, batch_id), store)])


def differences(mart: Mart, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of a mart that were added, removed or changed, each once."""
    values = [c for c in before.columns if c not in mart.key]
    both = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    rows = both.groupBy(*mart.key).agg(*[F.max(F.when(F.col("_new") == new, F.struct(*values))).alias(side)
                                         for side, new in (("old", False), ("new", True))])

    def same(column: str):
        a, b = F.col(f"old.{column}"), F.col(f"new.{column}")
        if before.schema[column].dataType.typeName() != "double":
            return a.eqNullSafe(b)
        return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= SAME_MEAN * F.greatest(F.abs(a), F.abs(b)), F.lit(False))

    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~reduce(lambda a, b: a & b, [same(c) for c in values]), "changed"))
    label = F.col(mart.label) if mart.label else F.lit(None).cast("string")
    return rows.withColumn("change", change).filter("change IS NOT NULL").select(
        F.lit(mart.name).alias("mart"), F.col(mart.key[0]).alias("day"), F.col(mart.code).alias("code"),
        label.alias("name"), "change", F.col(f"old.{mart.quantity}").alias("qty_before"),
        F.col(f"new.{mart.quantity}").alias("qty_after"))


def update_marts(store: VaultStore, views: dict[str, str], batch_id: int) -> DataFrame:
    """Bring both published marts up to date with a batch of the vault, and report what changed.

    ``views`` is what :func:`publish_marts` returned.  Days whose rows stay equal are not written.
    """
    unknown = unknown_source_systems(store).limit(5).collect()
    if unknown:
        raise ValueError(f"hub rows of unknown source systems: {[tuple(r) for r in unknown]}")
    reports = []
    for mart, touched in ((PURCHASES, purchase_days), (DELIVERIES, delivery_days)):
        day, view = mart.key[0], views[mart.name]
        days = touched(store, batch_id).checkpoint()
        rows = mart.build(store, days=days).checkpoint()
        report = differences(mart, marts.on_days(store.spark.table(view), day, days), rows).checkpoint()
        changed = report.select("day").distinct()
        if not report.isEmpty():
            publish_days(store.spark, marts.on_days(rows, day, changed), view, changed, key=mart.key)
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)
