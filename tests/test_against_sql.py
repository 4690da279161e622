"""Each job with reference SQL beside its code gives the same rows as that SQL run by
DuckDB over the same parquet tables (sf0.01, and the small copy with nulls, repeated rows
and repeated keys)."""

import math
import os
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from tessera import jobs

SQL_FILES = sorted(Path(jobs.__file__).parent.glob("**/*.sql"))


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    """Rows normalised and sorted on their exact (non-float) values."""
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: repr(tuple(None if isinstance(v, float) else v for v in r)))


def _same(a, b):
    """Equal rows, doubles compared to a relative tolerance (summation order differs)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_reference_sql(spark, duck, folder, sql_file):
    cur = duck.execute(sql_file.read_text())
    expected_cols = [d[0] for d in cur.description]
    expected = _rows(cur.fetchall())
    df = getattr(jobs, sql_file.stem)(spark, folder)
    assert df.columns == expected_cols
    got = _rows(df.collect())
    assert len(got) == len(expected)
    assert _same(got, expected), next((g, e) for g, e in zip(got, expected) if not _same([g], [e]))
