"""Reading the vault's history: current state, state as of a moment, status runs,
reconciliation with a source snapshot, and the history laws a correct load keeps."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.model import (
    EVENT_SATELLITES, HUBS, LINKS, VERSIONED_SATELLITES, parent_key_column,
)
from tessera.operators.vault import as_of, current
from tessera.session import new_work_dir


def current_order_state(vault) -> DataFrame:
    """Every order hub with a details version, with its open (latest) version."""
    return (vault.table("hub_order").select("hub_order_key", "order_external_id")
            .join(current(vault.table("sat_order_details")), "hub_order_key")
            .select("hub_order_key", "order_external_id", "status", "order_date",
                    "payment_status", "load_date"))


def order_status_as_of(vault, moment: str) -> DataFrame:
    """Each order's details version valid at ``moment`` (a wall time)."""
    t = F.lit(moment).cast("timestamp_ntz")
    return as_of(vault.table("sat_order_details"), t).select(
        "hub_order_key", "status", "payment_status",
        F.col("load_date").alias("version_load_date"))


def order_status_runs(vault) -> DataFrame:
    """Order-details history collapsed into runs of unchanged status and payment status."""
    sat = vault.table("sat_order_details").select(
        "hub_order_key", "load_date", "load_end_date", "status", "payment_status")
    w = Window.partitionBy("hub_order_key").orderBy("load_date")
    same = (F.lag("status").over(w).eqNullSafe(F.col("status"))
            & F.lag("payment_status").over(w).eqNullSafe(F.col("payment_status"))
            & F.lag("load_date").over(w).isNotNull())
    marked = sat.withColumn("_new", F.when(same, 0).otherwise(1))
    numbered = marked.withColumn("_run", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("hub_order_key", "_run").agg(
        F.min("load_date").alias("run_start"),
        F.max_by("load_end_date", "load_date").alias("run_end"),
        F.min_by("status", "load_date").alias("status"),
        F.min_by("payment_status", "load_date").alias("payment_status"),
        F.count("*").alias("versions"),
    ).select("hub_order_key", "run_start", "run_end",
             F.col("status"), F.col("payment_status"), "versions")


def changed_versions(vault, name: str) -> DataFrame:
    """A versioned satellite without the versions that changed nothing.

    Consecutive versions of a key that are equal in every attribute (NULL equals NULL) become one,
    from ``version_start`` to ``version_end`` (NULL while it is open), with its attributes and the
    number of ``versions`` in it.  A state that returns after another one counts again.
    """
    sat = VERSIONED_SATELLITES[name]
    key = parent_key_column(sat.parent)
    by_time = Window.partitionBy(key).orderBy("load_date")
    rows = vault.table(name).select(key, "load_date", "load_end_date", F.struct(*sat.attributes).alias("_state"))
    marked = rows.withColumn("_new", (~F.lag("_state").over(by_time).eqNullSafe(F.col("_state"))).cast("int"))
    numbered = marked.withColumn("_run", F.sum("_new").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(key, "_run").agg(
        F.min("load_date").alias("version_start"), F.max_by("load_end_date", "load_date").alias("version_end"),
        F.count("*").alias("versions"), F.first("_state").alias("_state"),
    ).select(key, "version_start", "version_end", "versions", "_state.*")


def satellite_change_only_versions(vault) -> DataFrame:
    """The merged versions of all versioned satellites (see :func:`changed_versions`)."""
    parts = [changed_versions(vault, name).select(
        F.lit(name).alias("satellite"), F.col(parent_key_column(sat.parent)).alias("parent_key"),
        "version_start", "version_end", "versions") for name, sat in VERSIONED_SATELLITES.items()]
    return reduce(DataFrame.unionByName, parts)


RECONCILED = ["status", "payment_status", "order_date", "actual_delivery_date"]


def source_vault_reconciliation(source_orders: DataFrame, vault) -> DataFrame:
    """Orders missing from the vault, extra in it, or whose current state differs from the
    source snapshot (NULLs compare equal)."""
    src = (source_orders.select("order_external_id", *RECONCILED)
           .dropDuplicates(["order_external_id"])
           .select("order_external_id", *[F.col(c).alias(f"s_{c}") for c in RECONCILED],
                   F.lit(True).alias("_in_source")))
    vlt = (vault.table("hub_order").select("hub_order_key", "order_external_id")
           .join(current(vault.table("sat_order_details")), "hub_order_key", "left")
           .select("order_external_id", *[F.col(c).alias(f"v_{c}") for c in RECONCILED],
                   F.lit(True).alias("_in_vault")))
    both = src.join(vlt, "order_external_id", "full_outer")
    differs = reduce(lambda a, b: a | b,
                     [~F.col(f"s_{c}").eqNullSafe(F.col(f"v_{c}")) for c in RECONCILED])
    kind = (F.when(F.col("_in_vault").isNull(), "missing")
            .when(F.col("_in_source").isNull(), "extra")
            .when(differs, "changed"))
    return both.select("order_external_id", kind.alias("kind"),
                       F.col("s_status").alias("source_status"),
                       F.col("v_status").alias("vault_status")).filter(F.col("kind").isNotNull())


def _broken(rows: DataFrame, table: str, rule: Column | str, key: str, load_date: str | None = None) -> DataFrame:
    time = F.col(load_date) if load_date else F.lit(None)
    return rows.select(F.lit(table).alias("table_name"), (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
                       F.col(key).alias("parent_key"), time.cast("timestamp_ntz").alias("load_date"))


def _parentless(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` no parent has.  Both sides are merged where they lie: each table is
    joined to few hubs, which would pass through the driver again for each if broadcast."""
    return rows.join(parents.select(key).hint("merge"), key, "left_anti")


def table_violations(vault, name: str) -> DataFrame:
    """Rows of one hub, link or satellite that break a law (see :func:`history_violations`)."""
    rows = vault.table(name)
    if name in HUBS:
        key = HUBS[name].key
        return _broken(rows.groupBy(key).count().filter("count > 1"), name, "duplicate", key)
    if name in LINKS:
        link = LINKS[name]
        out = [_broken(rows.groupBy(link.key).count().filter("count > 1"), name, "duplicate", link.key)]
        for hub_name, _ in (link.left, link.right):
            key = HUBS[hub_name].key
            out.append(_broken(_parentless(rows, vault.table(hub_name), key), name, "orphan", key))
        return reduce(DataFrame.unionByName, out).distinct()
    sat = (VERSIONED_SATELLITES | EVENT_SATELLITES)[name]
    key = parent_key_column(sat.parent)
    orphans = _broken(_parentless(rows, vault.table(sat.parent), key), name, "orphan", key, "load_date")
    if name in EVENT_SATELLITES:
        repeated = rows.groupBy(key, sat.event_time).count().filter("count > 1")
        return orphans.unionByName(_broken(repeated, name, "duplicate", key)).distinct()
    repeated = _broken(rows.groupBy(key, "load_date").count().filter("count > 1"), name, "duplicate", key, "load_date")
    opens = rows.groupBy(key).agg(F.count(F.when(F.col("load_end_date").isNull(), 1)).alias("n"))
    following = F.lead("load_date").over(Window.partitionBy(key).orderBy("load_date"))
    bad = rows.withColumn("_next", following).filter(~F.col("load_end_date").eqNullSafe(F.col("_next"))
                                                     | (F.col("load_end_date") <= F.col("load_date")))
    return reduce(DataFrame.unionByName, [
        orphans, repeated, _broken(opens.filter("n != 1"), name, "open_count", key),
        _broken(bad, name, "interval", key, "load_date")]).distinct()


def history_violations(vault, path: str | None = None, parallelism: int = 8) -> DataFrame:
    """Rows breaking the vault's laws; a correct load gives none.

    ``open_count``: a versioned key without exactly one open version.  ``interval``: an end
    date that is not the key's next load date, or not after its own.  ``orphan``: a
    satellite or link key without its parent.  ``duplicate``: a repeated table key.

    Each table is checked by a job of its own, whose findings are written under ``path`` (by
    default a new folder): in one job for all, every task would report on the steps of all tables.
    """
    path = path or new_work_dir(SparkSession.active(), "history-check")

    def check(name: str) -> DataFrame:
        found = table_violations(vault, name)
        found.write.parquet(f"{path}/{name}")
        return found

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(check, [*HUBS, *LINKS, *VERSIONED_SATELLITES, *EVENT_SATELLITES]))
    return found[0].sparkSession.read.schema(found[0].schema).parquet(f"{path}/*")
