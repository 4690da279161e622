import hashlib
from decimal import Decimal
from datetime import date, datetime

from pyspark.sql import functions as F

from tessera.functions.decode import decode_date, decode_decimal, decode_timestamp, encode_decimal
from tessera.functions.keys import hash_key, mart_id


def test_source_system_keys(spark):
    df = spark.createDataFrame([("user_service",), ("order_service",), ("logistics_service",)], "s string")
    got = [r[0] for r in df.select(F.md5("s")).collect()]
    assert got == ["260a87a10ddd9dc9e7f04f05d746a532", "d2f7bf73182f6e9653b397817e06a8f7",
                   "dfe1ca761cf1e749738c700c2c7002f6"]


def test_hash_key_skips_nulls(spark):
    df = spark.createDataFrame([("K-0001", None, "user_service")], "a string, b string, c string")
    row = df.select(hash_key("a", "c").alias("k1"), hash_key("a", "b", "c").alias("k2")).first()
    assert row.k1 == row.k2 == hashlib.md5(b"K-0001|user_service").hexdigest()
    sku = spark.createDataFrame([("SKU-1",)], "s string").select(hash_key("s", F.lit("order_service"))).first()[0]
    assert sku == "889959f78c47ce9cb3c6dc3aa0d2f7e1"


def test_mart_ids(spark):
    keys = ["UNKNOWN", "SKU-1", "SKU-2", "Acme", "WH-1"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.i for r in df.select("k", mart_id("k").alias("i")).collect()}
    assert got == {"UNKNOWN": 1768620816, "SKU-1": 831406485, "SKU-2": 985870636,
                   "Acme": 2044236882, "WH-1": 1970556206}


def test_decoders(spark):
    df = spark.createDataFrame([("BBo=", "1705314600123456", "7305"),
                                ("/w==", "2024-03-07T14:13:49.5Z", "-1"),
                                ("AIA=", "2025-04-01 09:29:38", "x"),
                                ("10.50", "2025-04-01", None),
                                ("not-a-number", "yesterday", "")], "d string, t string, n string")
    rows = df.select(decode_decimal("d", 15, 2).alias("d"), decode_timestamp("t").alias("t"),
                     decode_date("n").alias("n")).collect()
    assert [r.d for r in rows] == [Decimal("10.50"), Decimal("-0.01"), Decimal("1.28"),
                                   Decimal("10.50"), None]
    assert [r.t for r in rows] == [datetime(2024, 1, 15, 10, 30, 0, 123456),
                                   datetime(2024, 3, 7, 14, 13, 49, 500000),
                                   datetime(2025, 4, 1, 9, 29, 38), datetime(2025, 4, 1), None]
    assert [r.n for r in rows] == [date(1990, 1, 1), date(1969, 12, 31), None, None, None]


def test_decimal_round_trip(spark):
    values = ["10.50", "-0.01", "1.28", "-1.28", "0.00", "-327.69", "123456789012.34", "0.01"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.col("v").cast("decimal(15,2)").alias("v"))
    out = df.select("v", encode_decimal(F.col("v"), 2).alias("b"))
    back = out.select("v", "b", decode_decimal("b", 15, 2).alias("w")).collect()
    assert all(r.v == r.w for r in back)
    assert {r.b for r in back if r.v == Decimal("10.50")} == {"BBo="}


def test_decimals_follow_the_declared_encoding(spark):
    texts = ["100", "25", "1234", "1000000", "7", "-3.5"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    numbers = [r[0] for r in df.select(decode_decimal("d", 15, 2, "number")).collect()]
    assert numbers == [Decimal(t) for t in texts]
    wide = spark.createDataFrame([("AAAAAAAAAAAEGg==",), ("//////////////8=",), ("BBo=",)], "d string")
    assert [r[0] for r in wide.select(decode_decimal("d", 15, 2)).collect()] == [
        Decimal("10.50"), Decimal("-0.01"), Decimal("10.50")]
