"""Hand-derived results on a small, deliberately awkward set of sales lines.

The customers, receipts and amounts below are made up for the test; each row
exercises one rule (date bounds, repeats, NULLs, ties, refunds, zero totals).
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from category_affinity.operators import scoring as R
from category_affinity.operators import summary as S
from category_affinity.plans.missions import compute_missions_by_period
from category_affinity.sources.schemas import RECEIPT_LINES

D = dt.date
LINES = [
    # line_id, receipt, customer, date, sub_category, amount
    (1, "r01", "a", D(2023, 4, 1), "DAIRY", "10.00"),
    (1, "r01", "a", D(2023, 4, 1), "DAIRY", "10.00"),
    (2, "r01", "a", D(2023, 4, 1), "MEAT", "60.00"),
    (3, "r02", "a", D(2024, 3, 31), "DAIRY", "20.00"),
    (4, "r03", "a", D(2023, 3, 31), "MEAT", "999.00"),
    (5, "r04", "a", D(2024, 4, 1), "MEAT", "999.00"),
    (6, "r05", None, D(2023, 6, 1), "SNACKS", "5.00"),
    (7, "r06", "b", D(2023, 6, 1), "BAKERY", "5.00"),
    (8, "r07", "b", D(2023, 6, 2), "BAKERY", "10.00"),
    (9, "r08", "b", D(2024, 2, 29), "BAKERY", "10.00"),
    (10, "r09", "b", D(2023, 6, 4), "SEAFOOD", "75.00"),
    (11, "r10", "c", D(2023, 7, 1), "PETS", "10.00"),
    (12, "r11", "c", D(2023, 7, 2), "BABY", "10.00"),
    (13, "r12", "d", D(2023, 8, 1), "TOYS", "5.00"),
    (14, "r12", "d", D(2023, 8, 1), "dairy", "5.00"),
    (15, "r13", "d", D(2023, 8, 2), None, "30.00"),
    (16, "r14", "e", D(2023, 9, 1), "FROZEN", "10.00"),
    (17, "r15", "e", D(2023, 9, 2), "CANNED", "-10.00"),
    (18, "r16", "f", D(2023, 10, 1), "HEALTH", "10.00"),
    (19, "r17", "f", D(2023, 10, 2), "BEAUTY", "-30.00"),
    (20, "r18", "g", D(2023, 11, 1), "SPICES", None),
    (21, None, "h", D(2023, 12, 1), "GRAINS", "8.00"),
]

# customer, category, revenue, purchases, metric, winner
EXPECTED = [
    ("a", "DAIRY PRODUCTS", "40.00", 2, 26.666667, True),
    ("a", "FRESH MEAT", "60.00", 1, 20.0, False),
    ("b", "FRESH SEAFOOD", "75.00", 1, 18.75, True),
    ("b", "BAKED GOODS", "25.00", 3, 18.75, False),
    ("c", "BABY PRODUCTS", "10.00", 1, 25.0, True),
    ("c", "PET SUPPLIES", "10.00", 1, 25.0, False),
    ("d", None, "30.00", 1, 25.0, True),
    ("d", "TOYS OTHERS", "5.00", 1, 4.166667, False),
    ("d", "dairy OTHERS", "5.00", 1, 4.166667, False),
    ("e", "FROZEN FOODS", "10.00", 1, None, True),
    ("e", "CANNED GOODS", "-10.00", 1, None, False),
    ("f", "PERSONAL CARE", "-30.00", 1, 75.0, True),
    ("f", "HEALTH AND WELLNESS", "10.00", 1, -25.0, False),
    ("g", "SPICES AND HERBS", None, 1, None, True),
    ("h", "GRAINS AND PASTAS", "8.00", 0, None, True),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (i, r, c, d, s, Decimal(a) if a is not None else None, dt.datetime(2024, 5, 1))
        for i, r, c, d, s, a in LINES
    ]
    return spark.createDataFrame(rows, RECEIPT_LINES)


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_summary_scores_and_winners(lines):
    summary = S.category_summary_for_year(lines, 2024)
    got = {(r.customer_id, r.grouped_category): r for r in summary.collect()}
    assert len(got) == len(EXPECTED)
    for cust, cat, rev, pur, _, _ in EXPECTED:
        row = got[(cust, cat)]
        assert row.revenue_in_category == (Decimal(rev) if rev else None)
        assert row.purchases_in_category == pur
    scored = R.score_categories(summary, ("customer_id",), "revenue_in_category", "purchases_in_category")
    metrics = {(r.customer_id, r.grouped_category): r.metric for r in scored.collect()}
    for cust, cat, _, _, metric, _ in EXPECTED:
        assert _close(metrics[(cust, cat)], metric), (cust, cat, metrics[(cust, cat)])
    winners = R.select_shopping_mission(scored, ("customer_id",), "grouped_category", "metric",
                                        "revenue_in_category", "purchases_in_category")
    got_winners = {r.customer: r.shopping_mission for r in winners.collect()}
    assert got_winners == {c: cat for c, cat, *_, win in EXPECTED if win}


def test_customer_totals_separate_the_two_purchase_counts(lines):
    scoped = S.fiscal_year_scope(lines, 2024)
    totals = {r.customer_id: r for r in S.customer_totals(scoped).collect()}
    summed = {
        r.customer_id: r.s
        for r in S.category_summary(scoped).groupBy("customer_id").agg(F.sum("purchases_in_category").alias("s")).collect()
    }
    assert totals["a"].total_purchases == 2 and summed["a"] == 3
    assert totals["d"].total_purchases == 2 and summed["d"] == 3
    assert totals["e"].total_revenue == Decimal("0.00")
    assert totals["g"].total_revenue is None and totals["h"].total_purchases == 0


def test_several_periods_score_each_period_separately(lines):
    got = {(r.customer, r.Period): r.shopping_mission for r in compute_missions_by_period(lines).collect()}
    assert got[("a", 2023)] == "FRESH MEAT"
    assert got[("a", 2024)] == "DAIRY PRODUCTS"
    assert got[("a", 2025)] == "FRESH MEAT"


def test_many_to_one_map_counts_a_receipt_once(lines):
    food = {"DAIRY": "FOOD", "MEAT": "FOOD"}
    summary = S.category_summary(S.fiscal_year_scope(lines, 2024).where("customer_id = 'a'"), mapping=food)
    (row,) = summary.collect()
    assert row.revenue_in_category == Decimal("100.00") and row.purchases_in_category == 2


def test_rounding_order_decides_the_winner(spark):
    df = spark.createDataFrame(
        [("c", "X", 60.0, 2.0), ("c", "Y", 40.0, 3.0), ("c", "Z", 10.0, 1.0)],
        "customer_id string, grouped_category string, category_revenue double, category_purchases double",
    )
    scored = R.score_categories(df)
    (winner,) = R.select_shopping_mission(scored).collect()
    assert winner.shopping_mission == "Y" and winner.mission_metric == 18.181818181818183


def test_duplicate_rows_are_not_merged(spark):
    df = spark.createDataFrame(
        [("c", "X", 30.0, 1.0), ("c", "X", 30.0, 1.0), ("c", "Y", 40.0, 1.0)],
        "customer_id string, grouped_category string, category_revenue double, category_purchases double",
    )
    (winner,) = R.select_shopping_mission(R.score_categories(df)).collect()
    assert winner.shopping_mission == "Y" and abs(winner.mission_metric - 13.333333) < 1e-6


def test_null_customers_are_dropped_by_scoring_but_kept_by_selection(spark):
    df = spark.createDataFrame(
        [(None, "X", 1.0, 1.0), ("c", "X", 1.0, 1.0)],
        "customer_id string, grouped_category string, category_revenue double, category_purchases double",
    )
    assert R.score_categories(df).where("customer_id IS NULL").count() == 0
    plain = df.withColumn("metric", F.lit(1.0))
    assert R.select_shopping_mission(plain).where("customer IS NULL").count() == 1


def test_timestamp_dates_keep_the_whole_last_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 10, 0),)], "t timestamp")
    assert S.date_range(df, D(2023, 4, 1), D(2024, 3, 31), "t").count() == 1
