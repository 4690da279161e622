"""Current copies of the service tables: the snapshot with the captured changes applied.

Changes carry some columns of a row, and a delete ends it.  Instead of replaying them one by one,
each column takes its value from the last change that carried it, found in one aggregation; what
lies before the row's last delete does not count.  So the order of arrival has no effect, and a
row with very many changes is reduced before it is shuffled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.decode import decode_value
from tessera.model import DEFAULTS, HUBS, NOW, TABLES, SourceTable
from tessera.operators.changes import parse_changes


def row_key(table: SourceTable) -> str:
    """The column that identifies a row: its own external id, code or SKU, else its serial id."""
    own = {hub.sources[0] for hub in HUBS.values()}
    return table.business_key if (table.name, table.business_key) in own else table.row_id


def latest_values(changes: DataFrame, table: SourceTable) -> DataFrame:
    """For each row that changes touched: ``_key``, its last ``_delete`` and last ``_write``, and
    for each column the last change that carried it, as ``at`` and ``text``."""
    key = row_key(table)
    value = (F.col("business_key") if key == table.business_key
             else F.coalesce(F.col("body")[key], F.col("before")[key]))
    at = F.struct("load_date", F.coalesce("source_lsn", F.lit(-2**63)).alias("lsn"), "offset", "partition", "topic")
    deleted = F.col("op") == "d"
    rows = changes.withColumns({"_key": value, "_at": at}).filter("_key IS NOT NULL AND _key != ''")
    carried = [F.max(F.when(~deleted & F.map_contains_key("body", F.lit(c)),
                            F.struct(F.col("_at").alias("at"), F.col("body")[c].alias("text")))).alias(c)
               for c in table.columns]
    return rows.groupBy("_key").agg(F.max(F.when(deleted, F.col("_at"))).alias("_delete"),
                                    F.max(F.when(~deleted, F.col("_at"))).alias("_write"),
                                    F.min(F.when(~deleted, F.col("load_date"))).alias("_first"), *carried)


def touched_rows(snapshot: DataFrame, changes: DataFrame, table: SourceTable) -> DataFrame:
    """Every row that the changes touched: ``_key``, ``_before`` and ``_now`` (whether it existed and
    exists), and its columns.  Of snapshot rows with one key the highest serial id counts."""
    latest = latest_values(changes, table)
    key = row_key(table)
    old = (snapshot.withColumn("_key", F.col(key).cast("string")).join(latest.select("_key"), "_key", "left_semi")
           .groupBy("_key").agg(F.max_by(F.struct(*table.columns), F.col(table.row_id)).alias("_old")))
    ended = F.col("_delete").isNotNull()

    def column(name: str) -> Column:
        dtype = table.dtype(name)
        if name == key:
            return F.col("_key").cast(dtype).alias(name)
        default = DEFAULTS.get(name)
        now = F.when(ended, F.col("_write.load_date")).otherwise(F.col("_first"))
        fresh = (now if default == NOW else F.expr(default) if default else F.lit(None)).cast(dtype)
        carried = F.col(name).isNotNull() & (~ended | (F.col(f"{name}.at") > F.col("_delete")))
        return (F.when(carried, decode_value(f"`{name}`.text", dtype, table.decimals))
                .when(F.col("_old").isNotNull() & ~ended, F.col(f"_old.{name}")).otherwise(fresh).alias(name))

    exists = F.col("_write").isNotNull() & (~ended | (F.col("_write") > F.col("_delete")))
    return latest.join(old, "_key", "left").select(
        "_key", F.col("_old").isNotNull().alias("_before"), exists.alias("_now"), *[column(c) for c in table.columns])


def mirror_tables(spark: SparkSession, snapshots: dict[str, DataFrame], events: DataFrame, since: str,
                  root: str, parallelism: int = 4) -> DataFrame:
    """Write current copies of all service tables under ``root`` (one folder each).

    ``events`` are raw change messages; accepted ones from ``since`` on are applied in the order of
    source time, log position and offset.  Snapshot rows that none touches are copied as they are.
    Returns the touched rows: ``table_name``, ``row_key``, ``change`` (``inserted``, ``updated`` or
    ``deleted``) and the row's current ``status``, if the table has one.
    """
    changes = f"{root}/_changes"
    staged = (
        parse_changes(events, dedupe=False)
        .filter(F.col("reason").isNull() & (F.col("load_date") >= F.lit(since).cast("timestamp_ntz")))
        .select("table_name", "op", "business_key", "load_date", "source_lsn", "offset", "partition", "topic",
                "body", "before"))
    staged.write.partitionBy("table_name").parquet(changes)
    parsed = spark.read.schema(staged.schema).parquet(changes)

    def write(table: SourceTable) -> DataFrame:
        snapshot = snapshots.get(table.name)
        if snapshot is None:
            snapshot = spark.createDataFrame([], table.schema)
        touched = touched_rows(snapshot, parsed.filter(F.col("table_name") == table.name), table)
        path = f"{root}/_touched/{table.name}"
        touched.write.parquet(path)
        touched = spark.read.parquet(path)
        rest = snapshot.join(touched.select("_key"), F.col(row_key(table)).cast("string") == F.col("_key"), "left_anti")
        (rest.select(*table.columns).unionByName(touched.filter("_now").select(*table.columns))
         .write.parquet(f"{root}/{table.name}"))
        change = (F.when(F.col("_before") & F.col("_now"), "updated").when(F.col("_now"), "inserted")
                  .when(F.col("_before"), "deleted"))
        status = F.when(F.col("_now"), F.col("status")) if "status" in table.columns else F.lit(None).cast("string")
        return touched.select(F.lit(table.name).alias("table_name"), F.col("_key").alias("row_key"),
                              change.alias("change"), status.alias("status")).filter("change IS NOT NULL")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(write, TABLES.values()))
