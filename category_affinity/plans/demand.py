"""Demand of each category over time: seasonal forecasts, and days on which its level changed."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.operators import summary as S
from category_affinity.plans.common import FIRST_DAY, LAST_DAY, receipt_lines
from category_affinity.plans.sql_fragments import LINES_CTE, with_ctes

# Weeks run from Monday to Sunday, from the first Monday of the sales on.
FIRST_MONDAY = dt.date(2021, 4, 5)
SEASON = 52
KNOWN_WEEKS = 3 * SEASON

SHORTEST_STRETCH = 28


def receipt_series(lines: DataFrame, first: dt.date, length: int, days: int = 1) -> DataFrame:
    """``grouped_category, first_slot, receipts``: each category's distinct receipts in every slot of ``days`` days.

    ``receipts`` has one number for each of the ``length`` slots from ``first``
    on, 0 where nothing was sold, and ``first_slot`` is the first slot, from 1,
    with any line.
    """
    sold = S.date_range(lines, first, first + dt.timedelta(days=length * days - 1))
    slot = F.floor(F.datediff("transaction_date", F.lit(first)) / days).cast("int") + 1
    counts = (
        S.with_category(sold).groupBy("grouped_category", slot.alias("slot")).agg(F.count_distinct("receipt_number").alias("n"))
    )
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "n")))
    every = F.sequence(F.lit(1), F.lit(length))
    return (
        counts.groupBy("grouped_category")
        .agg(F.min("slot").alias("first_slot"), by_slot.alias("by_slot"))
        .select(
            "grouped_category",
            "first_slot",
            F.transform(every, lambda i: F.coalesce(F.try_element_at("by_slot", i), F.lit(0))).alias("receipts"),
        )
    )


def smoothed(values: Column, season: int, level_weight: float = 0.1, season_weight: float = 0.3) -> Column:
    """Level and season of a series after its last value (additive exponential smoothing).

    The first season sets the level to its mean and the season to the differences
    from it.  Returns a struct (level, season); the latter holds the newest value
    of each slot of the season, that of the next slot first.
    """
    first = F.slice(values, 1, season)
    mean = F.aggregate(first, F.lit(0.0), lambda total, v: total + v) / season
    start = F.struct(mean.alias("level"), F.transform(first, lambda v: v - mean).alias("season"))

    def step(state: Column, value: Column) -> Column:
        old = state["season"][0]
        level = level_weight * (value - old) + (1 - level_weight) * state["level"]
        newest = season_weight * (value - level) + (1 - season_weight) * old
        return F.struct(
            level.alias("level"), F.concat(F.slice(state["season"], 2, season - 1), F.array(newest)).alias("season")
        )

    return F.aggregate(F.slice(values, season + 1, F.size(values) - season), start, step)


def forecast_weeks(lines: DataFrame, known_weeks: int = KNOWN_WEEKS, season: int = SEASON) -> DataFrame:
    """Expected receipts of each category in the season after ``known_weeks``, beside those then counted."""
    series = receipt_series(lines, FIRST_MONDAY, known_weeks + season, days=7).where(F.col("first_slot") <= known_weeks)
    known = F.transform(F.slice("receipts", 1, known_weeks), lambda n: n.cast("double"))
    weeks = series.select(
        "grouped_category", "receipts", smoothed(known, season).alias("state")
    ).select("grouped_category", "receipts", "state.level", F.posexplode("state.season").alias("i", "offset"))
    return weeks.select(
        "grouped_category",
        F.date_add(F.lit(FIRST_MONDAY), 7 * (F.col("i") + known_weeks)).alias("week_start"),
        F.greatest(F.round(F.col("level") + F.col("offset"), 6), F.lit(0.0)).alias("expected_receipts"),
        F.col("receipts")[F.col("i") + known_weeks].alias("actual_receipts"),
    )


def category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly demand of each category in the last fiscal year, forecast from the three before."""
    return forecast_weeks(receipt_lines(spark, data_dir))


def best_cuts(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to cut a series so that squared distances to each stretch's mean, plus ``penalty`` a cut, are least.

    Every stretch has at least ``shortest`` values.  The best cuts before each
    place follow from those before earlier places, so all sets of cuts are
    covered in time that grows with the square of the series' length.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    cost, cuts, previous = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        starts = np.concatenate([[0], np.arange(shortest, end - shortest + 1)])
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + spread + penalty
        # Sums that differ by rounding only are equal; then fewer cuts win.
        least = total.min()
        equal = np.flatnonzero(total <= least + 1e-9 * (1 + abs(least)))
        best = equal[np.argmin(cuts[starts[equal]])]
        cost[end], previous[end] = total[best], starts[best]
        cuts[end] = cuts[starts[best]] + 1
    found, at = [], previous[n]
    while at:
        found.append(int(at))
        at = previous[at]
    return found[::-1]


def level_shifts(series: pd.Series) -> pd.Series:
    """For each daily series, the places where its level changes, with the means before and after."""

    def shifts(values: np.ndarray) -> list[dict]:
        values = np.asarray(values, float)
        noise = np.mean(np.diff(values) ** 2) / 2
        cuts = best_cuts(values, SHORTEST_STRETCH, 3 * math.log(len(values)) * noise)
        means = [part.mean() for part in np.split(values, cuts)]
        return [{"at": at, "before": a, "after": b} for at, a, b in zip(cuts, means, means[1:])]

    return series.map(shifts)


def sales_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category's daily receipts settled at another level."""
    series = receipt_series(receipt_lines(spark, data_dir), FIRST_DAY, (LAST_DAY - FIRST_DAY).days + 1)
    find = F.pandas_udf(level_shifts, "array<struct<at int, before double, after double>>")
    # A stated number of partitions keeps the few, costly rows from being joined into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shifts = series.repartition(tasks, "grouped_category").select("grouped_category", F.inline(find("receipts")))
    return shifts.select(
        "grouped_category",
        F.date_add(F.lit(FIRST_DAY), F.col("at")).alias("shift_date"),
        F.col("before").alias("level_before"),
        F.col("after").alias("level_after"),
    )


# Reference result in plain SQL (DuckDB dialect), used by the tests.

CATEGORY_FORECAST_SQL = with_ctes(LINES_CTE).replace("WITH", "WITH RECURSIVE", 1) + """
, w AS (SELECT grouped_category AS c, CAST((transaction_date - DATE '2021-04-05') // 7 + 1 AS INTEGER) AS t,
               COUNT(DISTINCT receipt_number) AS n
        FROM lines WHERE transaction_date BETWEEN DATE '2021-04-05' AND DATE '2025-03-30' GROUP BY ALL)
, y AS (SELECT k.c, CAST(i AS INTEGER) AS t, COALESCE(n, 0) AS n
        FROM (SELECT DISTINCT c FROM w WHERE t <= 156) k CROSS JOIN range(1, 209) r(i)
        LEFT JOIN w ON w.t = i AND w.c IS NOT DISTINCT FROM k.c)
, m AS (SELECT c, AVG(n) AS mean FROM y WHERE t <= 52 GROUP BY c)
, h AS (SELECT y.c, 52 AS t, ANY_VALUE(mean) AS lvl, list(n - mean ORDER BY t) AS season
        FROM y JOIN m ON m.c IS NOT DISTINCT FROM y.c WHERE t <= 52 GROUP BY y.c
        UNION ALL
        SELECT c, t, lvl, list_append(season[2:], 0.3 * (n - lvl) + 0.7 * season[1])
        FROM (SELECT h.c, y.t, y.n, season, 0.1 * (n - season[1]) + 0.9 * lvl AS lvl
              FROM h JOIN y ON y.t = h.t + 1 AND y.t <= 156 AND y.c IS NOT DISTINCT FROM h.c))
SELECT y.c AS grouped_category, CAST(DATE '2021-04-05' + 7 * (y.t - 1) AS DATE) AS week_start,
       greatest(round(lvl + season[y.t - 156], 6), 0) AS expected_receipts, n AS actual_receipts
FROM y JOIN h ON h.t = 156 AND h.c IS NOT DISTINCT FROM y.c WHERE y.t > 156
"""
