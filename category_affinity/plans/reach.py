"""Distinct buyers of any range of days, from stored daily bitmaps.

Distinct counts of single days do not add up, but sets of buyers do.  Every
customer has a number, and each day is stored as a bitmap of the customers who
bought on it, in pages of 32,768 customers.  A range's buyers are the bits set in
any of its days.  New days, and late lines of old ones, are appended as further
bitmaps; nothing stored is read or rebuilt for that but the customers' numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.operators import summary as S
from category_affinity.operators.ranking import value_ranks
from category_affinity.plans.common import FIRST_DAY, LAST_DAY, receipt_lines
from category_affinity.sources.tables import path_exists
from category_affinity.sources.workspace import work_dir

Range = tuple[dt.date, dt.date]


def _number_customers(spark: SparkSession, seen: DataFrame, path: str) -> DataFrame:
    """All customers' numbers, after giving those of ``seen`` without one the next free numbers."""
    taken = 0
    if path_exists(spark, path):
        known = spark.read.parquet(path)
        seen = seen.join(known, "customer_id", "left_anti")
        taken = known.agg(F.max("number")).first()[0] or 0
    new = value_ranks(seen, "customer_id").select("customer_id", (F.col("rank") + taken).alias("number"))
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def store_buyers(lines: DataFrame, root: str) -> None:
    """Add the buyers of ``lines`` to the days stored under ``root``.  Adding lines again changes no answer."""
    spark = lines.sparkSession
    bought = S.known_customers(lines).select("customer_id", "transaction_date").distinct()
    numbers = _number_customers(spark, bought.select("customer_id").distinct(), f"{root}/customers")
    pages = bought.join(numbers, "customer_id").groupBy(
        F.col("transaction_date").alias("day"), F.bitmap_bucket_number("number").alias("page")
    )
    buyers = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("buyers")
    pages.agg(buyers).write.mode("append").parquet(f"{root}/days")


def count_buyers(spark: SparkSession, root: str, ranges: Iterable[Range]) -> DataFrame:
    """``from_date, to_date, buyers`` of each range, both ends included, from the stored days alone.

    A task handles one page at a time: at most one bitmap of 4 KB for each day
    stored and each time it was added to.
    """
    ranges = sorted(set(ranges))
    if not ranges:
        return spark.createDataFrame([], "from_date date, to_date date, buyers long")
    first, last = min(r[0] for r in ranges), max(r[1] for r in ranges)
    # Between two neighbours of these days, each range holds either every day or none.
    edges = sorted({r[0] for r in ranges} | {r[1] + dt.timedelta(days=1) for r in ranges})
    place = {edge: i for i, edge in enumerate(edges)}
    spans = [(place[a], place[b + dt.timedelta(days=1)]) for a, b in ranges]

    def count(page: pd.DataFrame) -> pd.DataFrame:
        parts = np.zeros((len(edges) - 1, 4096), np.uint8)
        days = page["day"].to_numpy("datetime64[D]")
        slots = np.searchsorted(np.array(edges, "datetime64[D]"), days, "right") - 1
        for at, buyers in zip(slots, page["buyers"]):
            parts[at] |= np.frombuffer(buyers, np.uint8)
        found, start, reached = [], None, None
        for number, (a, b) in enumerate(spans):
            if a != start:
                start, reached = a, np.bitwise_count(np.bitwise_or.accumulate(parts[a:])).sum(axis=1, dtype=np.int64)
            found.append((number, reached[b - a - 1] if b > a else 0))
        return pd.DataFrame(found, columns=["number", "buyers"])

    days = spark.read.parquet(f"{root}/days").where(F.col("day").between(F.lit(first), F.lit(last)))
    by_page = days.groupBy("page").applyInPandas(count, "number int, buyers long")
    counted = by_page.groupBy("number").agg(F.sum("buyers").alias("buyers"))
    asked = spark.createDataFrame([(i, *r) for i, r in enumerate(ranges)], "number int, from_date date, to_date date")
    return asked.join(counted, "number", "left").select("from_date", "to_date", F.coalesce("buyers", F.lit(0)).alias("buyers"))


def month_ranges(first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> Sequence[Range]:
    """From the first day of every month to the last day of the same or any later one."""
    starts = [m.date() for m in pd.date_range(first, last, freq="MS")]
    ends = [m.date() for m in pd.date_range(first, last, freq="ME")]
    return [(a, b) for a in starts for b in ends if a < b]


def buyers_in_any_range(spark: SparkSession, data_dir: str, ranges: Sequence[Range] | None = None) -> DataFrame:
    """Distinct buyers of each range of months, from the days stored for them."""
    root = work_dir(spark, "buyers_by_day")
    store_buyers(receipt_lines(spark, data_dir), root)
    return count_buyers(spark, root, month_ranges() if ranges is None else ranges)


# Reference result in plain SQL (DuckDB dialect), used by the tests.

BUYERS_IN_ANY_RANGE_SQL = """
WITH m AS (SELECT CAST(range AS DATE) AS f FROM range(DATE '2021-04-01', DATE '2025-04-01', INTERVAL 1 MONTH))
, r AS (SELECT a.f AS from_date, last_day(b.f) AS to_date FROM m a JOIN m b ON a.f <= b.f)
SELECT from_date, to_date, COUNT(DISTINCT customer_id) AS buyers
FROM r LEFT JOIN receipt_lines ON transaction_date BETWEEN from_date AND to_date GROUP BY ALL
"""
