"""Named jobs: each reads a folder of service extracts and returns one result DataFrame.

Every job takes ``(spark, folder)``; ``folder`` holds one parquet file per table
(``users.parquet``, ``shop_orders.parquet``, ..., ``change_events.parquet``).  Parameters
that a deployment would set (snapshot time, report window, business day) have defaults
here and can be passed by keyword.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.model import SNAPSHOT_TABLES, TABLES
from tessera.operators import changes as ch
from tessera.operators.staging import STAGED_CHANGE_COLUMNS, ChangeInputs
from tessera.operators.vault import DEFAULT_RECORD_SOURCE, ComputedVault
from tessera.plans import (
    cohort, comparison, history, limits, mart_updates, marts, mirror, quality, spellings, timelines, transforms,
)
from tessera.plans.vault_load import VaultStore, apply_changes, initial_load
from tessera.session import apply_job_settings, new_work_dir
from tessera.sources.publish import publish_days, publish_full
from tessera.sources.tables import read_change_events, read_snapshot
from tessera.streaming.vault_stream import file_changes, start_vault_stream

# Wall time at which the service snapshot extracts were taken; their rows load at it.
SNAPSHOT_TIME = "2025-04-01 00:00:00"
# Default one-year report window of the cohort report.
COHORT_START, COHORT_END = "2024-01-01", "2025-01-01"
class _LazySnapshots(Mapping):
    """Snapshot tables of a folder, each read only when a job first asks for it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder, self._read = spark, folder, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._read:
            if name not in _SNAPSHOT_NAMES:
                raise KeyError(name)
            self._read[name] = read_snapshot(self._spark, self._folder, name)
        return self._read[name]

    def __iter__(self):
        return iter(_SNAPSHOT_NAMES)

    def __len__(self) -> int:
        return len(_SNAPSHOT_NAMES)


_SNAPSHOT_NAMES = [t.name for t in SNAPSHOT_TABLES]


def stage_parsed_changes(spark: SparkSession, events: DataFrame) -> DataFrame:
    """Parse change messages once and write the accepted ones to a table in the shared
    checkpoint folder, partitioned by source table; return that table.

    Every vault table of a job then reads parsed payloads of just its source tables
    (partition pruning) instead of re-parsing JSON.  Redeliveries are not removed here:
    every vault aggregation is insensitive to exact copies.
    """
    path = new_work_dir(spark, "parsed-changes")
    (ch.parse_changes(events, dedupe=False).filter(F.col("reason").isNull())
     .select(*STAGED_CHANGE_COLUMNS)
     .write.partitionBy("table_name").parquet(path))
    return spark.read.parquet(path)


def change_inputs(spark: SparkSession, folder: str, snapshot: bool = True,
                  changes: bool = True, snapshot_time: str = SNAPSHOT_TIME) -> ChangeInputs:
    """Snapshot tables and staged change messages of a folder, ready for vault builders."""
    apply_job_settings(spark)
    snaps = _LazySnapshots(spark, folder) if snapshot else {}
    parsed = stage_parsed_changes(spark, read_change_events(spark, folder)) if changes else None
    return ChangeInputs(snaps, parsed, snapshot_time)


def computed_vault(spark: SparkSession, folder: str,
                   record_source: str = DEFAULT_RECORD_SOURCE, **kw) -> ComputedVault:
    return ComputedVault(spark, change_inputs(spark, folder, **kw), record_source)


def service_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_snapshot(spark, folder, "orders")


# ----------------------------------------------------------------------------- cohorts


def first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.first_order_cohorts(service_orders(spark, folder))


def cohort_activity(spark, folder, start=COHORT_START, end=COHORT_END) -> DataFrame:
    return cohort.cohort_activity(service_orders(spark, folder), start, end)


def cohort_monthly_revenue(spark, folder, start=COHORT_START, end=COHORT_END) -> DataFrame:
    return cohort.cohort_monthly_revenue(service_orders(spark, folder), start, end)


def cohort_own_revenue(spark, folder, start=COHORT_START, end=COHORT_END) -> DataFrame:
    return cohort.cohort_own_revenue(service_orders(spark, folder), start, end)


def cohort_retention_report(spark, folder, start=COHORT_START, end=COHORT_END) -> DataFrame:
    """The report, which the session can also query as the view ``cohort_retention_report``."""
    report = cohort.cohort_retention_report(service_orders(spark, folder), start, end)
    report.createOrReplaceTempView("cohort_retention_report")
    return report


def cohort_report_by_status(spark, folder, status: str = "completed",
                            start=COHORT_START, end=COHORT_END) -> DataFrame:
    """The cohort report as if only orders of one status existed, so that cancelled and
    returned orders are no purchases."""
    orders = service_orders(spark, folder).filter(F.col("status") == status)
    return cohort.cohort_retention_report(orders, start, end)


def user_month_spine(spark, folder, end_month: str = "2025-03-01") -> DataFrame:
    return cohort.user_month_spine(service_orders(spark, folder), end_month)


# ----------------------------------------------------------------------------- changes


def captured_table_filter(spark, folder) -> DataFrame:
    return ch.captured(read_change_events(spark, folder))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a table of its own in the shared folder, and read back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def change_normalise(spark, folder) -> DataFrame:
    """Accepted changes, stored for all who load them."""
    return _stored(ch.normalise(read_change_events(spark, folder)), "changes")


def change_rejects(spark, folder) -> DataFrame:
    """Messages that are not accepted, stored as a quarantine with their reasons."""
    return _stored(ch.rejects(read_change_events(spark, folder)), "change-rejects")


def order_changes_typed(spark, folder) -> DataFrame:
    return ch.order_changes_typed(read_change_events(spark, folder))


def product_changes_with_defaults(spark, folder) -> DataFrame:
    return ch.product_changes_with_defaults(read_change_events(spark, folder))


# ----------------------------------------------------------------------------- vault tables


def vault_table(spark: SparkSession, folder: str, name: str,
                record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
    """One vault table as its own query over the snapshot and the changes together."""
    return computed_vault(spark, folder, record_source).table(name)


def _vault_job(name: str):
    def job(spark: SparkSession, folder: str,
            record_source: str = DEFAULT_RECORD_SOURCE) -> DataFrame:
        return vault_table(spark, folder, name, record_source)
    job.__name__ = f"{name}_load"
    job.__doc__ = f"The ``{name}`` table loaded from the snapshot and the change stream."
    return job


hub_user_load = _vault_job("hub_user")
hub_address_load = _vault_job("hub_address")
hub_order_load = _vault_job("hub_order")
hub_product_load = _vault_job("hub_product")
hub_shipment_load = _vault_job("hub_shipment")
hub_warehouse_load = _vault_job("hub_warehouse")
hub_pickup_point_load = _vault_job("hub_pickup_point")
link_user_address_load = _vault_job("link_user_address")
link_order_user_load = _vault_job("link_order_user")
link_order_address_load = _vault_job("link_order_address")
link_order_item_load = _vault_job("link_order_item")
link_shipment_order_load = _vault_job("link_shipment_order")
link_shipment_warehouse_load = _vault_job("link_shipment_warehouse")
link_shipment_pickup_point_load = _vault_job("link_shipment_pickup_point")
link_shipment_address_load = _vault_job("link_shipment_address")
sat_user_details_load = _vault_job("sat_user_details")
sat_user_address_details_load = _vault_job("sat_user_address_details")
sat_order_details_load = _vault_job("sat_order_details")
sat_order_financial_load = _vault_job("sat_order_financial")
sat_product_details_load = _vault_job("sat_product_details")
sat_product_price_load = _vault_job("sat_product_price")
sat_order_item_details_load = _vault_job("sat_order_item_details")
sat_warehouse_details_load = _vault_job("sat_warehouse_details")
sat_pickup_point_details_load = _vault_job("sat_pickup_point_details")
sat_shipment_details_load = _vault_job("sat_shipment_details")
sat_user_status_history_load = _vault_job("sat_user_status_history")
sat_order_status_history_load = _vault_job("sat_order_status_history")
sat_shipment_movement_load = _vault_job("sat_shipment_movement")
sat_shipment_status_history_load = _vault_job("sat_shipment_status_history")


# ----------------------------------------------------------------------------- snapshot


def _snapshots(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t.name: read_snapshot(spark, folder, t) for t in SNAPSHOT_TABLES}


def _by_file(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t.snapshot_file: read_snapshot(spark, folder, t) for t in SNAPSHOT_TABLES}


_ROW_IDS = {t.snapshot_file: t.row_id for t in SNAPSHOT_TABLES}


def snapshot_change_events(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Every snapshot row as a read change message, so one loader serves both."""
    parts = [transforms.snapshot_change_events(read_snapshot(spark, folder, t), t, snapshot_time)
             for t in SNAPSHOT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def snapshot_ingest(spark, folder) -> DataFrame:
    """Typed snapshot tables of valid rows, and the quarantine of rows breaking a rule."""
    root = new_work_dir(spark, "ingest")
    return quality.ingest_snapshots(spark, _snapshots(spark, folder), root)


def required_column_check(spark, folder) -> DataFrame:
    return quality.required_column_check(_snapshots(spark, folder))


def range_check(spark, folder) -> DataFrame:
    return quality.range_check(_snapshots(spark, folder))


def destination_rule_check(spark, folder) -> DataFrame:
    return quality.destination_rule_check(read_snapshot(spark, folder, "shipments"))


def key_uniqueness_check(spark, folder) -> DataFrame:
    return quality.key_uniqueness_check(_by_file(spark, folder))


def orphan_reference_check(spark, folder) -> DataFrame:
    return quality.orphan_reference_check(_by_file(spark, folder), _ROW_IDS)


def type_conformance_check(spark, folder) -> DataFrame:
    return quality.type_conformance_check(_by_file(spark, folder), _ROW_IDS)


# ----------------------------------------------------------------------------- stored vault


def new_store(spark: SparkSession, label: str = "vault",
              record_source: str = DEFAULT_RECORD_SOURCE) -> VaultStore:
    root = new_work_dir(spark, label)
    database = f"{label}_{root.rsplit('-', 1)[-1]}"
    return VaultStore(spark, database, root, record_source)


def vault_initial_load(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Build the whole vault from the snapshot tables; one row count per vault table."""
    store = new_store(spark)
    initial_load(store, _snapshots(spark, folder), snapshot_time)
    return store.row_counts()


def loaded_vault(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> VaultStore:
    """A stored vault after the snapshot load and the whole change stream as one batch."""
    store = new_store(spark)
    initial_load(store, _snapshots(spark, folder), snapshot_time)
    apply_changes(store, read_change_events(spark, folder), 1, snapshot_time)
    return store


def vault_incremental_load(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Apply the change stream to the snapshot vault; one row count per vault table."""
    return loaded_vault(spark, folder, snapshot_time).row_counts()


def vault_stream_load(spark, folder, snapshot_time: str = SNAPSHOT_TIME,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the change stream continuously (until the files present are consumed) into
    the snapshot vault; one row count per vault table."""
    store = new_store(spark, "vault_stream")
    initial_load(store, _snapshots(spark, folder), snapshot_time)
    query = start_vault_stream(
        store, file_changes(spark, folder, max_files_per_trigger=max_files_per_trigger),
        f"{store.location}/_stream_checkpoint", snapshot_time, available_now=True)
    query.awaitTermination()
    return store.row_counts()


def vault_history_check(spark, folder) -> DataFrame:
    """History-law violations of the vault after the incremental load (none when correct)."""
    return history.history_violations(loaded_vault(spark, folder))


# ----------------------------------------------------------------------------- reading the vault


def current_order_state(spark, folder) -> DataFrame:
    return history.current_order_state(computed_vault(spark, folder))


def order_status_as_of(spark, folder, moment: str = "2025-04-08 00:00:00") -> DataFrame:
    return history.order_status_as_of(computed_vault(spark, folder), moment)


def order_status_runs(spark, folder) -> DataFrame:
    return history.order_status_runs(computed_vault(spark, folder))


def satellite_change_only_versions(spark, folder) -> DataFrame:
    """Versions of all versioned satellites, those that changed nothing merged into the one before."""
    return history.satellite_change_only_versions(computed_vault(spark, folder))


def source_vault_reconciliation(spark, folder) -> DataFrame:
    return history.source_vault_reconciliation(service_orders(spark, folder),
                                               computed_vault(spark, folder))


def order_line_timeline(spark, folder) -> DataFrame:
    return timelines.order_line_timeline(computed_vault(spark, folder))


def status_duration_report(spark, folder) -> DataFrame:
    return timelines.status_duration_report(computed_vault(spark, folder))


def service_vault_comparison(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Differences between the services' current tables and the vault, for every table and attribute."""
    root = new_work_dir(spark, "comparison")
    mirror.mirror_tables(spark, _snapshots(spark, folder), read_change_events(spark, folder), snapshot_time, root)
    services = {n: spark.read.schema(t.schema).parquet(f"{root}/{n}") for n, t in TABLES.items()}
    expected = ComputedVault(spark, ChangeInputs(services, None, snapshot_time))
    return comparison.vault_differences(expected, computed_vault(spark, folder), f"{root}/_differences")


def declared_limit_check(spark, folder) -> DataFrame:
    """Values too long, too large or unreadable for their column; their records go to a quarantine."""
    changes = ch.parse_changes(read_change_events(spark, folder)).checkpoint()
    return limits.declared_limit_check(spark, _snapshots(spark, folder), changes, new_work_dir(spark, "over-limits"))


def hub_key_spellings(spark, folder) -> DataFrame:
    """Business keys of the stored vault that differ only in case or outer white space, each with
    the master key to count it under; the map is kept beside the vault."""
    return spellings.store_spellings(loaded_vault(spark, folder))


def unmodelled_fields_report(spark, folder) -> DataFrame:
    """Tables and fields that arrive in the change stream but that the model does not know."""
    return ch.unmodelled_fields(read_change_events(spark, folder))


# ----------------------------------------------------------------------------- marts


def mart_view(folder: str, mart: str) -> str:
    """Default name of the view that publishes a mart: one for each folder of extracts."""
    return f"{mart}_{hashlib.md5(folder.encode()).hexdigest()[:8]}"


def purchase_analytics_refresh(spark, folder, view: str | None = None) -> DataFrame:
    """Rebuild the purchase mart from the vault, check its key and publish it as ``view``."""
    mart = marts.purchase_analytics(computed_vault(spark, folder))
    return publish_full(spark, mart, view or mart_view(folder, "purchase_analytics"), new_work_dir(spark, "marts"),
                        key=marts.PURCHASE_KEY, day="purchase_date")


def warehouse_delivery_refresh(spark, folder, view: str | None = None) -> DataFrame:
    """Rebuild the warehouse delivery mart from the vault, check its key and publish it as ``view``."""
    mart = marts.warehouse_delivery(computed_vault(spark, folder))
    return publish_full(spark, mart, view or mart_view(folder, "warehouse_delivery"), new_work_dir(spark, "marts"),
                        key=marts.WAREHOUSE_KEY, day="shipment_date")


def warehouse_delivery_unweighted(spark, folder) -> DataFrame:
    return marts.warehouse_delivery(computed_vault(spark, folder), weighted=False)


def warehouse_delivery_day_refresh(spark, folder, day: str = "2025-03-27", view: str | None = None) -> DataFrame:
    """Replace one business day of the published warehouse mart and return that day's rows.

    Only ``day`` is computed, and only its rows are replaced (removed when the day has none), so
    reruns add no duplicates.  Without a published mart the day becomes its first.
    """
    view = view or mart_view(folder, "warehouse_delivery")
    days = spark.sql("SELECT CAST(:day AS DATE) AS day", {"day": day})
    rows = marts.warehouse_delivery(computed_vault(spark, folder), days=days)
    if spark.catalog.tableExists(view):
        mart = publish_days(spark, rows, view, days, key=marts.WAREHOUSE_KEY)
    else:
        mart = publish_full(spark, rows, view, new_work_dir(spark, "marts"), key=marts.WAREHOUSE_KEY, day="shipment_date")
    return mart.filter(F.col("shipment_date") == F.lit(day).cast("date"))


def marts_incremental_update(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Load the change stream into the stored vault, bring both marts up to date from it, and
    return every mart row that changed."""
    store = new_store(spark)
    initial_load(store, _snapshots(spark, folder), snapshot_time)
    published = mart_updates.publish_marts(store, f"{store.location}/marts", store.database)
    apply_changes(store, read_change_events(spark, folder), 1, snapshot_time)
    return mart_updates.update_marts(store, published, 1)


# ----------------------------------------------------------------------------- upkeep


def vault_compaction(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Merge the batches of every stored vault table; its rows and a sum of their keys afterwards.

    The change stream is loaded as two batches first.
    """
    store = new_store(spark)
    initial_load(store, _snapshots(spark, folder), snapshot_time)
    events = read_change_events(spark, folder)
    for batch in (1, 2):
        apply_changes(store, events.filter(F.col("offset") % 2 == batch - 1), batch, snapshot_time)
    store.compact()
    return store.key_sums()


def service_tables_mirror(spark, folder, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Write current copies of all service tables, and return the rows that the stream touched."""
    return mirror.mirror_tables(spark, _snapshots(spark, folder), read_change_events(spark, folder),
                                snapshot_time, new_work_dir(spark, "mirror"))


# ----------------------------------------------------------------------------- transforms


def order_number_assign(spark, folder) -> DataFrame:
    return transforms.order_number_assign(service_orders(spark, folder))


def order_total_check(spark, folder) -> DataFrame:
    return transforms.order_total_check(service_orders(spark, folder))


def surrogate_id_assign(spark, folder) -> DataFrame:
    parsed = ch.parse_changes(read_change_events(spark, folder), dedupe=False)
    accepted = parsed.filter(F.col("reason").isNull() & (F.col("table_name") == "orders"))
    return transforms.surrogate_id_assign(service_orders(spark, folder), accepted)


def mart_id_clashes(spark, folder) -> DataFrame:
    products = read_snapshot(spark, folder, "products")
    items = read_snapshot(spark, folder, "order_items")
    keys = {
        "product": [products.select("product_sku"), items.select("product_sku")],
        "brand": [products.select("brand"), items.select("product_brand_snapshot")],
        "warehouse": [read_snapshot(spark, folder, "warehouses").select("warehouse_code"),
                      read_snapshot(spark, folder, "shipments").select("origin_warehouse_code")],
    }
    return transforms.mart_id_clashes(spark, keys)
