"""Comparison of two vaults, table by table and attribute by attribute.

Rows are matched by the columns that their tables are partitioned by once they are computed, so equal
data is not shuffled again, however many differences there are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.model import (
    EVENT_SATELLITES, HUBS, LINKS, SOURCE_SYSTEM_HUB, VAULT_TABLES, VERSIONED_SATELLITES, parent_key_column,
)
from tessera.operators.vault import current

# How a row was loaded says nothing about its content.
_LOADING = {"load_date", "load_end_date", "record_source"}


def _rows(vault, name: str) -> tuple[DataFrame, list[str]]:
    """Current rows of a table by ``row_key`` and ``event_time``, and its other columns."""
    table = vault.table(name)
    if name in VERSIONED_SATELLITES:
        table = current(table)
    if name == SOURCE_SYSTEM_HUB:
        key = "hub_source_system_key"
    elif name in HUBS or name in LINKS:
        key = f"{name}_key"
    else:
        key = parent_key_column((VERSIONED_SATELLITES | EVENT_SATELLITES)[name].parent)
    event = EVENT_SATELLITES[name].event_time if name in EVENT_SATELLITES else None
    values = [c for c in table.columns if c not in _LOADING | {key, event}]
    time = F.col(event) if event else F.lit(None).cast("timestamp_ntz")
    return table.select(F.col(key).alias("row_key"), time.alias("event_time"), *values), values


def table_differences(expected, actual, name: str) -> DataFrame:
    """Differences of one vault table: ``table_name``, ``row_key``, ``event_time``, ``column_name`` and
    ``kind``.

    ``missing`` rows are in ``expected`` only, ``extra`` ones in ``actual`` only; ``changed`` gives a row
    for each column that differs.  NULL equals NULL, and texts are compared exactly.
    """
    (left, values), (right, _) = _rows(expected, name), _rows(actual, name)

    # Hubs and links are grouped by the columns that their keys are made of.
    parts = ([HUBS[name].business_key] if name in HUBS else [HUBS[h].key for h, _ in (LINKS[name].left, LINKS[name].right)]
             if name in LINKS else ["row_key", "event_time"] if name in EVENT_SATELLITES else ["row_key"])

    def side(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"{alias}_{i}") for i, c in enumerate(parts)],
                           F.struct("row_key", "event_time", *values).alias(alias))

    same_row = [F.col(f"old_{i}") == F.col(f"new_{i}") for i in range(len(parts))]
    if "row_key" not in parts:
        # As a range, since an equation would make Spark partition the rows by this column too.
        same_row.append(F.col("old.row_key").between(F.col("new.row_key"), F.col("new.row_key")))
    both = (side(left, "old").join(side(right, "new"), reduce(Column.__and__, same_row), "full_outer")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.coalesce("old.row_key", "new.row_key").alias("row_key"),
                    F.coalesce("old.event_time", "new.event_time").alias("event_time"), "old", "new"))
    if "row_key" not in parts:
        # What is left may still be one row whose other columns differ.
        both = both.groupBy("row_key", "event_time").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values]))
    whole = F.array(F.lit(None).cast("string"))
    kind = F.when(F.col("new").isNull(), "missing").when(F.col("old").isNull(), "extra").otherwise("changed")
    return both.select(F.lit(name).alias("table_name"), "row_key", "event_time",
                       F.explode(F.when(kind == "changed", changed).otherwise(whole)).alias("column_name"),
                       kind.alias("kind"))


def vault_differences(expected, actual, path: str, parallelism: int = 8) -> DataFrame:
    """:func:`table_differences` of all vault tables, written under ``path``."""
    def write(name: str) -> DataFrame:
        found = table_differences(expected, actual, name)
        found.write.parquet(f"{path}/{name}")
        return found.sparkSession.read.schema(found.schema).parquet(f"{path}/{name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(write, VAULT_TABLES))
