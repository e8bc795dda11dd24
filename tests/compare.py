"""Compare a Spark result with rows from DuckDB as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("receipt_lines", "summary_extract", "mission_history", "category_map")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.{float_digits}g}"))
    if isinstance(v, decimal.Decimal):
        return (4, v.normalize())
    if isinstance(v, int):
        return (4, decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        return (5, v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x, float_digits) for x in v))
    return (7, v)


def normalise(rows, float_digits: int = 9) -> list[tuple]:
    return sorted(tuple(_norm(v, float_digits) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, sql: str, float_digits: int = 9, columns=None) -> int:
    """Assert the Spark DataFrame equals the SQL result (same columns, same rows)."""
    cols, expected = duck_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ:\n spark {got_cols}\n sql   {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got, float_digits), normalise(expected, float_digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_sql = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}\n only spark: {only_spark}\n only sql: {only_sql}"
        )
    return len(a)
