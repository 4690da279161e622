"""Records of CSV files cut into very small blocks (all rows made up for the test)."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.sources.csv_files import FIELD_OPTIONS, csv_records

FIELDS = [None, "", "plain", " blanks ", 'say "so"', '"', '""', "a,b", "two\nlines", "\n", "\n\n\"\n", "back\\slash",
          "\\", "carriage\r\nreturn", "été 漢字 🙂", "#no comment", "'", "x" * 300, "long\n" * 60]


def as_field(value):
    if value is None:
        return ""
    quoted = value == "" or any(c in value for c in ',"\r\n')
    return '"' + value.replace('"', '""') + '"' if quoted else value


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("block", [64, 1000, 1 << 20])
def test_all_fields_survive_any_cut(spark, tmp_path, block, line_end):
    rng = random.Random(block)
    rows = [(str(i), rng.choice(FIELDS), rng.choice(FIELDS)) for i in range(150)] + [("1", None, "")] * 3
    for part, some in enumerate((rows[:100], rows[100:], [])):
        text = "".join(",".join(map(as_field, r)) + line_end for r in [("id", "one", "two"), *some])
        (tmp_path / f"part-{part}.csv").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        got = (csv_records(spark, str(tmp_path))
               .select(F.from_csv("record", "id string, one string, two string", FIELD_OPTIONS).alias("r"))
               .select("r.*").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, rows))


def test_no_records_in_an_empty_file(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert csv_records(spark, str(tmp_path / "empty.csv")).collect() == []
