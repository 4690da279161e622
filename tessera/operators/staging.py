"""Typed change rows per service table, from the snapshot and the change stream alike.

Every vault load reads one shape: the table's declared columns plus ordering metadata.

==============  ==========================================================================
``_rank``       0 for snapshot rows, 1 for captured changes (changes win a tie)
``_load_date``  snapshot time, or the change's normalised source time
``_lsn``        source log position of a change (NULL for snapshot rows)
``_offset``     stream offset (NULL for snapshot rows); with ``_partition`` and ``_topic``
                it breaks the remaining ties deterministically
``_op``         operation code (``r`` for snapshot rows)
``_action``     ``insert``, ``version`` or ``none`` (deletes)
==============  ==========================================================================
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.model import TABLES
from tessera.operators.changes import INSERT, decoded_columns

# Columns of parsed changes that typed rows are built from.
STAGED_CHANGE_COLUMNS = ["topic", "partition", "offset", "table_name", "op", "action",
                         "business_key", "load_date", "source_lsn", "body", "reason"]

_META_FIELDS = [
    T.StructField("_rank", T.IntegerType()), T.StructField("_load_date", T.TimestampNTZType()),
    T.StructField("_lsn", T.LongType()), T.StructField("_offset", T.LongType()),
    T.StructField("_partition", T.IntegerType()), T.StructField("_topic", T.StringType()),
    T.StructField("_op", T.StringType()), T.StructField("_action", T.StringType()),
]


@dataclass
class ChangeInputs:
    """Snapshot tables and parsed change messages feeding one load.

    ``snapshots`` maps source-table names to conformed snapshot DataFrames (absent tables
    contribute nothing).  ``changes`` is the output of ``parse_changes`` (rejected rows are
    ignored) or None.  ``snapshot_time`` is the wall time, ``YYYY-MM-DD hh:mm:ss``, at
    which the snapshot was taken; its rows load at that time.
    """

    snapshots: Mapping[str, DataFrame] = field(default_factory=dict)
    changes: DataFrame | None = None
    snapshot_time: str = "1970-01-01 00:00:00"

    def rows(self, table: str, columns: list[str] | None = None) -> DataFrame:
        """Typed rows of ``table`` with metadata (empty when nothing feeds it)."""
        t = TABLES[table]
        cols = columns or t.columns
        parts = []
        snap = self.snapshots[table] if table in self.snapshots else None
        if snap is not None:
            parts.append(snap.selectExpr(
                *[f"`{c}`" for c in cols],
                "0 AS _rank",
                f"TIMESTAMP_NTZ'{self.snapshot_time}' AS _load_date",
                "CAST(NULL AS BIGINT) AS _lsn", "CAST(NULL AS BIGINT) AS _offset",
                "CAST(NULL AS INT) AS _partition", f"'{t.topic}' AS _topic", "'r' AS _op",
                f"'{INSERT}' AS _action"))
        if self.changes is not None:
            ch = self.changes.filter(f"reason IS NULL AND table_name = '{table}'")
            parts.append(ch.select(
                *decoded_columns(t, cols),
                F.expr("1 AS _rank"), F.expr("load_date AS _load_date"),
                F.expr("source_lsn AS _lsn"), F.expr("offset AS _offset"),
                F.expr("partition AS _partition"), F.expr("topic AS _topic"),
                F.expr("op AS _op"), F.expr("action AS _action")))
        if not parts:
            empty = T.StructType([t.schema[c] for c in cols] + _META_FIELDS)
            return SparkSession.active().createDataFrame([], empty)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
