"""First fill of the service tables from comma-separated exports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.model import SNAPSHOT_TABLES, SourceTable
from tessera.sources.tables import read_service_csv, read_snapshot, with_serial_ids


def load_service_tables(spark: SparkSession, exports: str, target: str,
                        tables: Iterable[SourceTable] = tuple(SNAPSHOT_TABLES)) -> DataFrame:
    """Load ``<exports>/<table>.csv`` into typed tables ``<target>/<table>.parquet``.

    Columns are taken by position and every row gets a new serial id.  ``target`` is a new
    folder; a table that exists there is an error, as a first fill must not repeat rows.
    Returns what was loaded, read back from the tables: ``table_name``, ``row_count``,
    ``null_values`` and ``text_chars`` (characters of all texts), the last two without the
    serial id.
    """
    tables = list(tables)
    for t in tables:
        rows = with_serial_ids(read_service_csv(spark, f"{exports}/{t.snapshot_file}.csv", t), t)
        rows.write.parquet(f"{target}/{t.snapshot_file}.parquet")
    return reduce(DataFrame.unionByName, [_contents(read_snapshot(spark, target, t), t) for t in tables])


def _contents(rows: DataFrame, table: SourceTable) -> DataFrame:
    fields = table.schema.fields[1:]
    nulls = sum((F.col(f.name).isNull().cast("long") for f in fields), F.lit(0))
    chars = sum((F.coalesce(F.length(f.name), F.lit(0)) for f in fields
                 if isinstance(f.dataType, T.StringType)), F.lit(0).cast("long"))
    return rows.agg(F.count("*").alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_values"),
                    F.coalesce(F.sum(chars), F.lit(0)).alias("text_chars")).select(
        F.lit(table.snapshot_file).alias("table_name"), "*")
