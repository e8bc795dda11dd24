"""Properties of the jobs whose results are not a single exact SQL answer."""

import math
import os

import pytest
from pyspark.sql import functions as F

from category_affinity.functions.fiscal import fiscal_period, fiscal_year_bounds
from category_affinity.operators.ranking import quantile_scores
from category_affinity.plans import approx, history, missions
from category_affinity.plans.common import mission_history
from category_affinity.sources.workspace import work_dir
from tests.compare import data_root, duck_rows, normalise


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize(
    "job,sql,tolerance,exact_up_to",
    [
        (approx.approx_customer_receipts, approx.APPROX_CUSTOMER_RECEIPTS_EXACT_SQL, 0.05, 100),
        (approx.approx_category_summary, approx.APPROX_CATEGORY_SUMMARY_EXACT_SQL, 0.05, 0),
        (approx.approx_category_penetration, approx.APPROX_CATEGORY_PENETRATION_EXACT_SQL, 0.03, 0),
    ],
)
def test_sketched_counts_stay_within_bounds(spark, sf, job, sql, tolerance, exact_up_to):
    got = {tuple(r[:2]): tuple(r[2:]) for r in job(spark, sf).collect()}
    _, rows = duck_rows(sf, sql)
    expected = {tuple(r[:2]): tuple(r[2:]) for r in rows}
    assert got.keys() == expected.keys()
    for key, exp in expected.items():
        assert got[key][:-1] == exp[:-1]
        true, est = exp[-1], got[key][-1]
        if true <= exact_up_to:
            assert est == true, key
        assert abs(est - true) <= tolerance * max(true, 1), (key, true, est)


def test_revenue_quantiles_are_within_one_percent_of_rank(spark, sf):
    got = {r.grouped_category: r for r in approx.revenue_quantiles_by_category(spark, sf).collect()}
    _, rows = duck_rows(sf, approx.REVENUE_VALUES_SQL)
    values = {}
    for cat, rev in rows:
        values.setdefault(cat, []).append(rev)
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[cat]
        assert row.customers == n and row.max_revenue == vals[-1]
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (cat, q)


def test_stratified_sample_is_reproducible_and_proportional(spark, sf):
    first = missions.stratified_customer_sample(spark, sf, seed=11)
    again = missions.stratified_customer_sample(spark, sf, seed=11)
    assert normalise(first.collect()) == normalise(again.collect())
    population = missions.compute_missions_by_period(missions.receipt_lines(spark, sf)).where("Period = 2024")
    sizes = {r[0]: r[1] for r in population.groupBy("shopping_mission").count().collect()}
    drawn = {r[0]: r[1] for r in first.groupBy("shopping_mission").count().collect()}
    assert first.select("customer").distinct().count() == first.count()
    for mission, n in sizes.items():
        assert abs(drawn.get(mission, 0) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1


def test_quintiles_follow_ntile_with_ties_sharing_the_first_bucket(spark):
    values = [5, 1, 3, 3, 3, 9, 2, 2, 8, 7, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.q for r in quantile_scores(df, "v", "q", groups=5).collect()}
    ordered = sorted(range(len(values)), key=lambda i: values[i])
    n, buckets = len(values), {}
    q, r = divmod(n, 5)
    for pos, i in enumerate(ordered):
        bucket = pos // (q + 1) + 1 if pos < r * (q + 1) else r + (pos - r * (q + 1)) // q + 1
        buckets.setdefault(values[i], bucket)
    assert got == {i: buckets[v] for i, v in enumerate(values)}


def test_fiscal_period_and_bounds(spark):
    df = spark.createDataFrame([("2023-03-31",), ("2023-04-01",), ("2024-03-31",), ("2024-04-01",)], "d string")
    got = [r[0] for r in df.select(fiscal_period(F.col("d").cast("date"))).collect()]
    assert got == [2023, 2024, 2024, 2025]
    assert [str(x) for x in fiscal_year_bounds(2024)] == ["2023-04-01", "2024-03-31"]


def test_history_merges_are_idempotent_and_rewrite_only_touched_periods(spark, sf):
    table = work_dir(spark, "test_history")
    mission_history(spark, sf).write.partitionBy("Period").parquet(table)
    new = missions.compute_missions_by_period(missions.receipt_lines(spark, sf)).where("Period = 2023")
    untouched = normalise(history.read_history_table(spark, table).where("Period <> 2023").collect())
    history.upsert_missions(spark, table, new)
    once = normalise(history.read_history_table(spark, table).collect())
    history.upsert_missions(spark, table, new)
    twice = normalise(history.read_history_table(spark, table).collect())
    assert once == twice
    assert normalise(history.read_history_table(spark, table).where("Period <> 2023").collect()) == untouched
    history.overwrite_mission_periods(spark, table, new)
    replaced = history.read_history_table(spark, table).where("Period = 2023")
    assert replaced.count() == new.count()
