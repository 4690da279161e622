"""Business keys that differ only in case or outer white space.

Hubs keep keys as they arrive, so ``WH-1`` and ``wh-1 `` are two entities to every report.  A map
from each such key to one master key lets reports count them once, and leaves the vault as it is.
"""

from __future__ import annotations

import uuid
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.model import HUBS, LINKS, VERSIONED_SATELLITES

DETAILS = {s.parent: n for n, s in VERSIONED_SATELLITES.items() if n.endswith("_details") and s.parent in HUBS}


def spelling(key: Column) -> Column:
    """What alike keys have in common: no outer spaces, tabs or line breaks, and A-Z as a-z."""
    return F.translate(F.btrim(key, F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def key_spellings(vault) -> DataFrame:
    """One row for each hub key that another one is alike to: ``hub``, ``business_key``,
    ``master_key`` and the number of its ``links``.

    The master is the alike key with details of its own, the smallest if there are several, or
    else the smallest of all.  It has a row too.
    """
    keys = _union([vault.table(n).select(F.lit(n).alias("hub"), F.col(h.key).alias("hub_key"),
                                         F.col(h.business_key).alias("business_key"))
                   for n, h in HUBS.items()]).withColumn("_alike", spelling(F.col("business_key")))
    # Few keys are alike, so details and links are looked up for those alone.
    several = keys.groupBy("hub", "_alike").count().filter("count > 1").select("hub", "_alike")
    alike = keys.join(several, ["hub", "_alike"]).checkpoint()
    described = _union([vault.table(sat).select(F.lit(hub).alias("hub"), F.col(HUBS[hub].key).alias("hub_key"))
                        for hub, sat in DETAILS.items()])
    described = alike.join(described, ["hub", "hub_key"], "left_semi").withColumn("_described", F.lit(True))
    masters = (alike.join(described.select("hub", "hub_key", "_described"), ["hub", "hub_key"], "left")
               .groupBy("hub", "_alike")
               .agg(F.coalesce(F.min(F.when(F.col("_described"), F.col("business_key"))),
                               F.min("business_key")).alias("master_key")))
    ends = _union([vault.table(n).select(F.lit(hub).alias("hub"), F.col(HUBS[hub].key).alias("hub_key"))
                   for n, link in LINKS.items() for hub in (link.left[0], link.right[0])])
    links = (ends.join(alike.select("hub", "hub_key"), ["hub", "hub_key"])
             .groupBy("hub", "hub_key").agg(F.count("*").alias("links")))
    return (alike.join(masters, ["hub", "_alike"]).join(links, ["hub", "hub_key"], "left")
            .select("hub", "business_key", "master_key", F.coalesce("links", F.lit(0)).alias("links")))


def store_spellings(store) -> DataFrame:
    """Write the map to a new folder beside the stored vault, and return it from there."""
    path = f"{store.location}/_key_spellings/{uuid.uuid4().hex[:12]}"
    key_spellings(store).write.parquet(path)
    return store.spark.read.parquet(path)


def with_master_keys(rows: DataFrame, spellings: DataFrame, hub: str, column: str) -> DataFrame:
    """``rows`` with the business keys of ``hub`` in ``column`` replaced by their master keys."""
    masters = spellings.filter(F.col("hub") == hub).select(
        F.col("business_key").alias("_key"), F.col("master_key").alias("_master"))
    return (rows.join(masters, F.col(column) == F.col("_key"), "left")
            .withColumn(column, F.coalesce("_master", column)).drop("_key", "_master"))
