"""Values that their declared warehouse column cannot hold, in extracts and change messages alike.

One set of rules follows from the declared columns: most characters of texts, most digits of
numbers, and whether a message's text can be decoded at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.decode import BASE64, NUMBER, NUMBER_TEXT, value_sql
from tessera.model import EVENT_SATELLITES, TABLES, VERSIONED_SATELLITES, SourceTable
from tessera.operators.changes import NONE

TOO_LONG, TOO_LARGE, UNDECODABLE = "too_long", "too_large", "undecodable"

# Most characters of text columns; other texts have OTHER_TEXT, and long notes have no limit.
OTHER_TEXT = 255
TEXT_LIMITS = {
    3: ["currency"],
    20: ["postal_code"],
    50: ["phone", "contact_phone", "apartment", "address_type", "delivery_type", "destination_type", "movement_type",
         "location_type", "payment_method", "payment_status", "status", "old_status", "new_status"],
    100: ["country", "region", "city", "warehouse_type", "pickup_point_type"],
}
UNLIMITED = ["notes", "delivery_notes", "user_agent", "ip_address"]
_BASE64_TEXT = "^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{4}|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)$"
_LIMIT_OF = {c: n for n, columns in TEXT_LIMITS.items() for c in columns}


def kept_columns(table: SourceTable) -> list[str]:
    """The columns of a service table that its satellites hold."""
    kept = {c for s in VERSIONED_SATELLITES.values() if s.source == table.name for c in s.attributes}
    kept |= {c for s in EVENT_SATELLITES.values() if s.source == table.name for c in (s.event_time, *s.attributes)}
    return [c for c in table.columns if c in kept]


def _faults(table: SourceTable, texts: bool) -> Column:
    """The failing columns of a row with their reasons; ``texts`` if the row is a message's ``body``."""
    def fault(name: str) -> Column | None:
        dtype = table.dtype(name)
        source = f"body['{name}']" if texts else f"`{name}`"
        if isinstance(dtype, T.StringType):
            reason = None if name in UNLIMITED else (
                f"CASE WHEN char_length({source}) > {_LIMIT_OF.get(name, OTHER_TEXT)} THEN '{TOO_LONG}' END")
        elif not texts or isinstance(dtype, T.BooleanType):
            reason = None  # typed extracts hold no other numbers and times
        else:
            reason = f"'{UNDECODABLE}'"
            if isinstance(dtype, T.DecimalType):
                # Loose text can pass for base64 of a huge number; only well-formed base64 counts as one.
                large = (f"{source} RLIKE '{NUMBER_TEXT}' AND ({table.decimals == NUMBER} OR {source} RLIKE '[-.]') "
                         f"OR {table.decimals == BASE64} AND {source} RLIKE '{_BASE64_TEXT}'")
                reason = f"IF({large}, '{TOO_LARGE}', {reason})"
            elif isinstance(dtype, T.IntegerType):
                reason = f"IF({source} RLIKE '^[+-]?[0-9]+$', '{TOO_LARGE}', {reason})"
            reason = f"CASE WHEN {source} IS NOT NULL AND ({value_sql(source, dtype, table.decimals)}) IS NULL THEN {reason} END"
        return None if reason is None else F.struct(F.lit(name).alias("column_name"), F.expr(reason).alias("reason"))

    found = [f for f in map(fault, kept_columns(table)) if f is not None]
    return F.filter(F.array(*found), lambda f: f["reason"].isNotNull())


def declared_limit_check(spark: SparkSession, snapshots: dict[str, DataFrame], changes: DataFrame, path: str) -> DataFrame:
    """Every value of extracts and accepted changes that its declared column cannot hold.

    ``changes`` is the output of ``parse_changes``.  The failing records are written whole to
    ``path``, one row each: ``table_name``, ``record_id``, the ``record`` as JSON and its
    ``faults``.  Returns one row for each fault.  NULL passes; white space counts.
    """
    parts = []
    for name, table in TABLES.items():
        if name in snapshots:
            parts.append(snapshots[name].select(
                F.lit(name).alias("table_name"), F.col(table.row_id).cast("string").alias("record_id"),
                F.to_json(F.struct("*")).alias("record"), _faults(table, texts=False).alias("faults")))
        rows = changes.filter(F.col("reason").isNull() & (F.col("table_name") == name) & (F.col("action") != NONE))
        parts.append(rows.select("table_name", F.concat_ws("|", "topic", "partition", "offset").alias("record_id"),
                                 F.col("value").alias("record"), _faults(table, texts=True).alias("faults")))
    failing = reduce(DataFrame.unionByName, parts).filter(F.size("faults") > 0)
    failing.write.parquet(path)
    return spark.read.schema(failing.schema).parquet(path).select("table_name", "record_id", F.inline("faults"))
