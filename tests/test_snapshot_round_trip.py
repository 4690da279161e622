"""Snapshot rows re-emitted as read messages decode back to the same typed rows."""

import os

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.model import SNAPSHOT_TABLES
from tessera.operators.changes import decoded_columns, parse_changes
from tessera.sources.tables import CHANGE_EVENT_SCHEMA, read_snapshot


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_snapshot_messages_round_trip(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    messages = jobs.snapshot_change_events(spark, folder)
    events = messages.select(
        "topic", F.lit(0).alias("partition"), F.col("row_id").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "value")
    events = spark.createDataFrame(events.rdd, CHANGE_EVENT_SCHEMA)
    parsed = parse_changes(events, dedupe=False)
    for t in SNAPSHOT_TABLES:
        snap = read_snapshot(spark, folder, t)
        ok = (F.col("reason").isNull() & (F.col("table_name") == t.name))
        back = parsed.filter(ok).select(*decoded_columns(t))
        rejected = parsed.filter(F.col("reason").isNotNull() & (F.col("topic") == t.topic))
        assert rejected.filter(F.col("reason") != "missing_key").count() == 0
        keep = snap.filter((F.col(t.business_key).isNotNull()) & (F.col(t.business_key) != ""))
        assert back.exceptAll(keep).count() == 0, t.name
        assert keep.exceptAll(back).count() == 0, t.name
        actions = parsed.filter(ok).select("op", "action", "load_date").distinct().collect()
        assert {(r.op, r.action, str(r.load_date)) for r in actions} <= {
            ("r", "insert", "2025-04-01 00:00:00")}
