"""Hubs, links and satellites as DataFrame transformations of typed change rows.

Each builder returns the rows its table gains from a set of changes.  All of them are
aggregations that are insensitive to exact copies (``min``, ``max_by``, ``min_by``), so
redelivered messages need no separate de-duplication shuffle, and every key is a
deterministic hash, so hubs, links and satellites can be built independently and in
parallel: no lookup of a generated id is ever needed.

Versioned satellites are kept as an append-only version log; end dates are derived on read
with ``lead`` over the parent key, so late-arriving versions never require rewriting
earlier rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import hash_key, non_empty
from tessera.model import (
    EVENT_SATELLITES, HUBS, LINKS, SOURCE_SYSTEM_NAMES, TABLES, VERSIONED_SATELLITES,
    EventSatellite, Hub, Link, VersionedSatellite,
)
from tessera.operators.changes import NONE
from tessera.operators.staging import ChangeInputs

DEFAULT_RECORD_SOURCE = "cdc_vault_loader"
SEED_RECORD_SOURCE = "system_init"
VERSION_ORDER = ["_rank", "_lsn", "_offset", "_partition", "_topic"]


def _union(parts: list[DataFrame]) -> DataFrame | None:
    return reduce(DataFrame.unionByName, parts) if parts else None


def _hub_key(value: Column, hub: Hub) -> Column:
    return hash_key(value, F.lit(hub.system))


# ----------------------------------------------------------------------------- hubs


def source_system_hub(spark: SparkSession, load_time: str) -> DataFrame:
    """The three seeded source systems, keyed by the MD5 of their id."""
    systems = F.create_map(*[F.lit(x) for system in SOURCE_SYSTEM_NAMES.items() for x in system])
    df = spark.range(0, 1, 1, 1).select(F.explode(systems).alias("source_system_id", "source_system_name"))
    return df.select(
        F.md5("source_system_id").alias("hub_source_system_key"),
        "source_system_id", "source_system_name",
        F.lit(load_time).cast("timestamp_ntz").alias("load_date"),
        F.lit(SEED_RECORD_SOURCE).alias("record_source"),
    )


def hub_rows(inputs: ChangeInputs, hub: Hub,
             record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    """One row per distinct business key seen in the inputs, at its earliest load time.

    Keys come from the hub's own table and from every column referencing it, in snapshot
    rows and non-delete changes.  NULL and empty keys are skipped.
    """
    parts = []
    for table, column in hub.sources:
        rows = inputs.rows(table, [column])
        parts.append(rows.filter(F.col("_action") != NONE)
                     .select(F.col(column).alias(hub.business_key), F.col("_load_date")))
    keys = (_union(parts)
            .filter(non_empty(F.col(hub.business_key)).isNotNull())
            .groupBy(hub.business_key).agg(F.min("_load_date").alias("load_date")))
    return keys.select(
        _hub_key(F.col(hub.business_key), hub).alias(hub.key),
        hub.business_key,
        F.lit(hub.system).alias("source_system_id"),
        F.md5(F.lit(hub.system)).alias("hub_source_system_key"),
        "load_date",
        F.lit(record_source).alias("record_source"),
    )


# ----------------------------------------------------------------------------- links


def link_rows(inputs: ChangeInputs, link: Link,
              record_source: str = DEFAULT_RECORD_SOURCE, buckets: int | None = None) -> DataFrame:
    """One row per distinct pair of hub keys, at the pair's earliest load time.

    Each end is hashed with its owning system, so pairs from different services meet.  With
    ``buckets`` the rows are partitioned by the link key.
    """
    (lhub_name, lcol), (rhub_name, rcol) = link.left, link.right
    lhub, rhub = HUBS[lhub_name], HUBS[rhub_name]
    rows = inputs.rows(link.source, [lcol, rcol])
    pairs = rows.filter(
        (F.col("_action") != NONE)
        & non_empty(F.col(lcol)).isNotNull() & non_empty(F.col(rcol)).isNotNull()
    ).select(
        _hub_key(F.col(lcol), lhub).alias(lhub.key),
        _hub_key(F.col(rcol), rhub).alias(rhub.key),
        "_load_date",
    )
    same, key = [lhub.key, rhub.key], hash_key(lhub.key, rhub.key)
    if buckets:
        # Grouping by the link key too keeps its partitioning.
        pairs = pairs.withColumn(link.key, key).repartition(buckets, link.key)
        same, key = [link.key, *same], F.col(link.key)
    grouped = pairs.groupBy(*same).agg(F.min("_load_date").alias("load_date"))
    return grouped.select(
        key.alias(link.key),
        lhub.key, rhub.key, "load_date",
        F.lit(record_source).alias("record_source"),
    )


# ----------------------------------------------------------------------------- satellites


def _partitioned(rows: DataFrame, buckets: int, *key: str) -> DataFrame:
    """``rows`` partitioned by ``key`` into ``buckets``, or into as many partitions as suit their size (0)."""
    return rows.repartition(buckets, *key) if buckets else rows.repartition(*key)


def parent_key(sat: VersionedSatellite | EventSatellite) -> tuple[str, Column, list[str]]:
    """(key column name, key expression, source columns it needs) of a satellite's parent.

    The expression is NULL when a needed business key is NULL or empty.
    """
    if sat.parent in HUBS:
        hub = HUBS[sat.parent]
        bk = TABLES[sat.source].business_key
        return hub.key, F.when(non_empty(F.col(bk)).isNotNull(), _hub_key(F.col(bk), hub)), [bk]
    link = LINKS[sat.parent]
    (lh, lcol), (rh, rcol) = link.left, link.right
    ok = non_empty(F.col(lcol)).isNotNull() & non_empty(F.col(rcol)).isNotNull()
    expr = hash_key(_hub_key(F.col(lcol), HUBS[lh]), _hub_key(F.col(rcol), HUBS[rh]))
    return link.key, F.when(ok, expr), [lcol, rcol]


def _merge_snapshot_lines(rows: DataFrame, same: list[str]) -> DataFrame:
    """Merge snapshot order lines that are the ``same`` (of one order and SKU): quantity and
    total_price summed, every other column from the line with the highest order_item_id."""
    snap = rows.filter(F.col("_rank") == 0)
    rest = [c for c in rows.columns if c not in (*same, "quantity", "total_price")]
    merged = snap.groupBy(*same).agg(
        F.sum("quantity").cast("int").alias("quantity"),
        F.sum("total_price").cast("decimal(15,2)").alias("total_price"),
        F.max_by(F.struct(*rest), F.col("order_item_id")).alias("_r"),
    ).select(*same, "quantity", "total_price", "_r.*")
    return merged.unionByName(rows.filter(F.col("_rank") != 0))


def version_candidates(inputs: ChangeInputs, sat: VersionedSatellite,
                       record_source: str = DEFAULT_RECORD_SOURCE, buckets: int | None = None) -> DataFrame:
    """Candidate versions: one per snapshot row or insert/update change, keyed by parent
    and load time, with the ordering metadata kept.

    ``_has_attrs`` marks candidates with at least one non-null attribute; it leads the
    winner ordering, so an all-null change never displaces a real version and a load time
    with only all-null candidates is dropped when versions are closed.  With ``buckets`` the rows
    are partitioned by the parent key (0: into as many partitions as suit their size).
    """
    key_name, key_expr, key_cols = parent_key(sat)
    extra = ["order_item_id"] if sat.source == "order_items" else []
    cols = list(dict.fromkeys(key_cols + list(sat.attributes) + extra))
    rows = inputs.rows(sat.source, cols)
    rows = rows.filter(F.col("_action") != NONE)
    same = ["order_external_id", "product_sku"]
    if buckets is not None:
        rows = _partitioned(rows.withColumn(key_name, key_expr).filter(F.col(key_name).isNotNull()), buckets, key_name)
        same, key_expr = [key_name, *same], F.col(key_name)
    if sat.source == "order_items":
        rows = _merge_snapshot_lines(rows, same)
    flags = [F.col(c).isNotNull() for c in sat.attributes]
    has_attrs = F.greatest(*flags) if len(flags) > 1 else flags[0]
    return rows.select(
        key_expr.alias(key_name),
        F.col("_load_date").alias("load_date"),
        F.lit(record_source).alias("record_source"),
        *sat.attributes,
        has_attrs.alias("_has_attrs"),
        *VERSION_ORDER,
    ).filter(F.col(key_name).isNotNull())


def close_versions(log: DataFrame, sat: VersionedSatellite, clustered: bool = False) -> DataFrame:
    """Resolve a version log into the satellite: one version per parent and load time
    (a candidate with attributes first, then highest rank, log position and offset), each
    closed by the next load time.

    The log is hash-partitioned once by the parent key and sorted once: in order of load time and
    rank, a candidate wins if the next one has another load time, which is also its end date.  A
    log already ``clustered`` by the parent key (a table bucketed on it) needs no shuffle.
    """
    key_name, _, _ = parent_key(sat)
    by_key = (log if clustered else log.repartition(key_name)).filter(F.col("_has_attrs"))
    # As a struct, since a next candidate may have no load time.
    following = F.lead(F.struct("load_date")).over(Window.partitionBy(key_name).orderBy("load_date", *VERSION_ORDER))
    return (by_key.withColumn("_next", following)
            .filter(F.col("_next").isNull() | ~F.col("_next.load_date").eqNullSafe(F.col("load_date")))
            .select(key_name, "load_date", F.col("_next.load_date").alias("load_end_date"), "record_source",
                    *sat.attributes))


def versioned_satellite(inputs: ChangeInputs, sat: VersionedSatellite,
                        record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    return close_versions(version_candidates(inputs, sat, record_source, 0), sat, clustered=True)


def event_candidates(inputs: ChangeInputs, sat: EventSatellite,
                     record_source: str = DEFAULT_RECORD_SOURCE, buckets: int | None = None) -> DataFrame:
    """The first record of each event among the inputs, with what orders it among others:
    ``_first`` has its load time, source row id, offset and partition.  With ``buckets`` the rows
    are partitioned by the parent key, else by the event time too."""
    key_name, key_expr, key_cols = parent_key(sat)
    cols = list(dict.fromkeys(key_cols + [sat.event_time, sat.tiebreak] + list(sat.attributes)))
    rows = inputs.rows(sat.source, cols)
    rows = rows.filter((F.col("_action") != NONE) & F.col(sat.event_time).isNotNull())
    keyed = rows.select(key_expr.alias(key_name), sat.event_time, "_load_date", sat.tiebreak,
                        "_offset", "_partition", *sat.attributes)
    keyed = keyed.filter(F.col(key_name).isNotNull())
    # Few events repeat, so they are not grouped before the shuffle, where the group's columns would weigh more.
    keyed = _partitioned(keyed, buckets, key_name) if buckets else _partitioned(keyed, 0, key_name, sat.event_time)
    return first_events(keyed.select(
        key_name, sat.event_time, F.col("_load_date").alias("load_date"),
        F.lit(record_source).alias("record_source"), *sat.attributes,
        F.struct("_load_date", F.col(sat.tiebreak).alias("_tiebreak"), "_offset", "_partition").alias("_first")), sat)


def first_events(candidates: DataFrame, sat: EventSatellite) -> DataFrame:
    """Of several records of one event, the first written: earliest load time, then smallest
    source row id, then smallest offset.  Batches may arrive in any order."""
    key = [parent_key(sat)[0], sat.event_time]
    rest = [c for c in candidates.columns if c not in key]
    return (candidates.groupBy(*key).agg(F.min_by(F.struct(*rest), F.col("_first")).alias("_w"))
            .select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest]))


def event_rows(inputs: ChangeInputs, sat: EventSatellite,
               record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    """One event per parent and event time (see :func:`first_events`)."""
    return event_candidates(inputs, sat, record_source).drop("_first")


# ----------------------------------------------------------------------------- whole vault


class ComputedVault:
    """The vault as a pure function of its inputs: every table is its own query over the
    snapshot and the changes together (what the batch loader's tables equal)."""

    def __init__(self, spark: SparkSession, inputs: ChangeInputs,
                 record_source: str = DEFAULT_RECORD_SOURCE):
        self.spark = spark
        self.inputs = inputs
        self.record_source = record_source
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table's DataFrame; one plan per table, so a report that reads a table in
        several branches lets Spark reuse its shuffles instead of recomputing them."""
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def _build(self, name: str) -> DataFrame:
        if name == "source_system_hub":
            return source_system_hub(self.spark, self.inputs.snapshot_time)
        if name in HUBS:
            return hub_rows(self.inputs, HUBS[name], self.record_source)
        if name in LINKS:
            return link_rows(self.inputs, LINKS[name], self.record_source)
        if name in VERSIONED_SATELLITES:
            return versioned_satellite(self.inputs, VERSIONED_SATELLITES[name],
                                       self.record_source)
        if name in EVENT_SATELLITES:
            return event_rows(self.inputs, EVENT_SATELLITES[name], self.record_source)
        raise KeyError(name)


def current(sat: DataFrame) -> DataFrame:
    """Open versions of a versioned satellite (``load_end_date`` is NULL)."""
    return sat.filter(F.col("load_end_date").isNull())


def as_of(sat: DataFrame, moment: Column) -> DataFrame:
    """Versions valid at ``moment``: ``load_date <= t`` and not ended by ``t``."""
    return sat.filter((F.col("load_date") <= moment)
                      & (F.col("load_end_date").isNull() | (F.col("load_end_date") > moment)))
