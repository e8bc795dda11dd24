"""Forecasts against last year's sales, and level shifts against trying every set of cuts."""

import itertools
import os
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from category_affinity.plans import demand
from tests.compare import data_root


def test_forecast_beats_the_same_week_of_last_year(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = demand.category_forecast(spark, data_dir).where("actual_receipts > 0").toPandas()
    series = demand.receipt_series(demand.receipt_lines(spark, data_dir), demand.FIRST_MONDAY, 208, days=7).toPandas()
    last_year = {(r.grouped_category, i): r.receipts[104 + i] for r in series.itertuples() for i in range(52)}
    week = (pd.to_datetime(rows.week_start) - pd.Timestamp(demand.FIRST_MONDAY)).dt.days // 7 - 156
    naive = pd.Series([last_year[key] for key in zip(rows.grouped_category, week)], index=rows.index)
    assert (rows.expected_receipts - rows.actual_receipts).abs().sum() < (naive - rows.actual_receipts).abs().sum()


def cost(values, cuts):
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts))


def test_cuts_equal_trying_every_set():
    rng = random.Random(2)
    for _ in range(150):
        values = np.array([rng.randrange(4) + 5 * (i > 6) for i in range(rng.randrange(1, 14))], float)
        shortest, penalty = rng.choice([1, 2, 3]), rng.choice([0.0, 0.5, 3.0])
        sets = [
            cuts
            for k in range(len(values))
            for cuts in itertools.combinations(range(1, len(values)), k)
            if all(b - a >= shortest for a, b in itertools.pairwise([0, *cuts, len(values)]))
        ] or [()]
        least = min(cost(values, c) + penalty * len(c) for c in sets)
        fewest = min(len(c) for c in sets if cost(values, c) + penalty * len(c) < least + 1e-7)
        found = demand.best_cuts(values, shortest, penalty)
        assert tuple(found) in sets and len(found) == fewest
        assert abs(cost(values, found) + penalty * len(found) - least) < 1e-7


def test_planted_shifts_are_found():
    rng = np.random.default_rng(5)
    level = np.repeat([20.0, 35.0, 20.0], [400, 90, 500])
    (shifts,) = demand.level_shifts(pd.Series([level + rng.normal(0, 3, len(level))]))
    assert [abs(s["at"] - at) <= 2 for s, at in zip(shifts, (400, 490))] == [True, True] and len(shifts) == 2
    assert demand.level_shifts(pd.Series([np.full(1461, 7)]))[0] == []


def test_shifts_of_sales_cover_whole_days(spark):
    rows = demand.sales_shifts(spark, os.path.join(data_root(), "sf0.01"))
    assert rows.dtypes == [("grouped_category", "string"), ("shift_date", "date"), ("level_before", "double"), ("level_after", "double")]
    assert rows.where(F.col("level_before") == F.col("level_after")).count() == 0
