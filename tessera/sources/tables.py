"""Readers for the service snapshot extracts and the raw change stream.

Snapshot tables are read with their declared schemas: columns are selected by name and
cast to the declared type, so a scan reads only what the job projects and an extract with
a wider or narrower physical type still lands in the model's types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.model import TABLES, SourceTable
from tessera.sources.csv_files import FIELD_OPTIONS, csv_records

CHANGE_EVENT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def conform(df: DataFrame, table: SourceTable) -> DataFrame:
    """Select the table's declared columns in order, cast to the declared types.

    Columns missing from ``df`` come out as typed NULLs.
    """
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in table.schema.fields
    ])


def read_snapshot(spark: SparkSession, folder: str, table: str | SourceTable) -> DataFrame:
    """Read one service table's snapshot extract (``<folder>/<file>.parquet``) with its
    declared schema: no schema inference from file footers, and a column the extract
    lacks reads as NULL."""
    t = TABLES[table] if isinstance(table, str) else table
    if t.snapshot_file is None:
        raise ValueError(f"{t.name} has no snapshot extract")
    return spark.read.schema(t.schema).parquet(os.path.join(folder, f"{t.snapshot_file}.parquet"))


def read_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captured change messages as a batch (topic, partition, offset, timestamp, value)."""
    df = spark.read.parquet(os.path.join(folder, "change_events.parquet"))
    return df.select([F.col(f.name).cast(f.dataType) for f in CHANGE_EVENT_SCHEMA.fields])


def read_service_csv(spark: SparkSession, path: str, table: str | SourceTable) -> DataFrame:
    """Read a service table exported as CSV: a header row, comma separated, the columns
    in declared order without the leading serial id, an empty field meaning NULL and ``""``
    empty text.  ``path`` is a file or a folder of files; a large file is read by many tasks.

    Fields are read as text and converted with ``try_cast`` to the declared types, so a
    value that does not conform (an unparsable date, a non-numeric amount) becomes NULL
    and is then reported by the type and required-column checks instead of failing the
    load; booleans accept ``t``/``f`` as well as ``true``/``false``.  The serial id is
    left NULL; :func:`with_serial_ids` assigns it.
    """
    t = TABLES[table] if isinstance(table, str) else table
    text = ", ".join(f"`{c}` string" for c in t.columns[1:])
    raw = csv_records(spark, path).select(F.from_csv("record", text, FIELD_OPTIONS).alias("r")).select("r.*")
    return raw.select(
        F.lit(None).cast(t.dtype(t.row_id)).alias(t.row_id),
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in t.schema.fields[1:]])


def with_serial_ids(df: DataFrame, table: str | SourceTable, start: int = 0) -> DataFrame:
    """Fill the table's serial id with start + 1, start + 2, ... in creation order (then
    business key, then every other column), continuing after the largest id issued."""
    from tessera.operators.numbering import gapless_rank

    t = TABLES[table] if isinstance(table, str) else table
    created = "created_at" if "created_at" in t.columns else "changed_at"
    rest = [c for c in t.columns[1:] if c not in (created, t.business_key)]
    order = [F.col(c).asc_nulls_last() for c in [created, t.business_key, *rest]]
    ranked = gapless_rank(df.drop(t.row_id), order)
    return ranked.select((F.lit(start) + F.col("rank")).cast("long").alias(t.row_id),
                         *t.columns[1:])
