"""Worked cases of numbering, surrogate ids and derived totals.  Rows are made up for the test."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators.changes import NONE
from tessera.operators.numbering import gapless_rank
from tessera.plans import transforms

SALE = datetime(2024, 11, 29, 9)


def test_rows_of_one_moment_are_numbered_gaplessly_over_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1000).select((999 - F.col("id")).alias("id"), F.lit(SALE).alias("at"))
        got = gapless_rank(rows.repartition(7), [F.col("at"), F.col("id")]).withColumn("task", F.spark_partition_id())
        got = got.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r["rank"], r["id"]) for r in got) == [(i + 1, i) for i in range(1000)]
    assert len({r.task for r in got}) > 1


def test_numbered_rows_are_stored_as_a_columnar_table(spark):
    assert gapless_rank(spark.range(9).toDF("id"), [F.col("id")]).inputFiles()


def test_order_numbers_follow_time_user_and_key(spark):
    orders = spark.createDataFrame(
        [(1, None, "a", "k1"), (2, SALE, "b", "k2"), (3, SALE, "a", "k4"), (4, SALE, "a", "k3"),
         (5, datetime(2024, 1, 1), "z", "k5"), (6, SALE, None, "k6")],
        "order_id long, order_date timestamp_ntz, user_external_id string, order_external_id string")
    got = sorted(transforms.order_number_assign(orders).collect(), key=lambda r: r["rank"])
    assert [r.order_id for r in got] == [5, 4, 3, 2, 6, 1]
    assert [r.new_order_number for r in got][:2] == ["ORD-00000001", "ORD-00000002"]


def test_new_orders_get_ids_after_the_largest(spark):
    orders = spark.createDataFrame([(7, "old"), (3, "older")], "order_id long, order_external_id string")
    changes = spark.createDataFrame(
        [("insert", "b", SALE), ("insert", "a", SALE), ("update", "b", datetime(2024, 1, 1)),
         ("update", "old", SALE), (NONE, "ignored", SALE)],
        "action string, business_key string, load_date timestamp_ntz")
    got = {r.order_external_id: (r.order_id, r.first_load_date)
           for r in transforms.surrogate_id_assign(orders, changes).collect()}
    assert got == {"b": (8, datetime(2024, 1, 1)), "a": (9, SALE)}


def test_orders_with_a_wrong_total_or_delivery_date_are_reported(spark):
    def order(i, total, expected):
        amounts = [Decimal(x) for x in ("10.00", "2.00", "3.00", "1.00")]
        return (i, SALE, *amounts, total and Decimal(total), expected)

    orders = spark.createDataFrame(
        [order(1, "14.00", date(2024, 12, 2)), order(2, "14.01", date(2024, 12, 2)),
         order(3, "14.00", date(2024, 12, 3)), order(4, None, None)],
        "order_id long, order_date timestamp_ntz, subtotal decimal(15,2), tax_amount decimal(15,2), "
        "shipping_cost decimal(15,2), discount_amount decimal(15,2), total_amount decimal(15,2), "
        "expected_delivery_date date")
    got = transforms.order_total_check(orders).collect()
    assert sorted(r.order_id for r in got) == [2, 3, 4]
    assert {r.derived_total for r in got} == {Decimal("14.00")}
