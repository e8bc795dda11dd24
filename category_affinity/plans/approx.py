"""Approximate variants for dashboards at full scale.

Exact distinct counts shuffle one row per (group, value); a HyperLogLog
sketch shuffles one small sketch per group and task instead.  Sketches stay
in their exact list/set mode for small groups, so counts up to a few
hundred come out exact, and larger ones carry a relative standard error of
about ``1.04 / sqrt(2 ** lg_k)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.operators import scoring as R
from category_affinity.operators import summary as S
from category_affinity.operators.parts import parts_for
from category_affinity.plans.common import REPORT_YEAR, receipt_lines
from category_affinity.plans.missions import MISSION_COLUMNS, PERIOD_KEYS
from category_affinity.plans.sql_fragments import FY2024_CTE, LINES_CTE, PERIOD_SUMMARY_CTE, with_ctes

# Sketch size for per-customer counts (about 0.8% standard error).
CUSTOMER_LG_K = 14
# Sketch size for per-category reach, where a few rows cover millions of buyers (about 0.4%).
CATEGORY_LG_K = 16
# Rank accuracy of approximate percentiles: rank error at most count / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = CUSTOMER_LG_K) -> Column:
    """Estimated number of distinct non-NULL values (0 when there are none)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_customer_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct receipts per customer and period.

    Customers have few receipts, so counting them exactly is quicker than a
    sketch each and is right for small counts too.
    """
    known = S.with_period(S.known_customers(receipt_lines(spark, data_dir)))
    return known.groupBy("customer_id", "Period").agg(
        F.sum("gross_sales").alias("revenue"),
        F.count_distinct("receipt_number").alias("approx_receipts"),
    )


def approx_summary(lines: DataFrame, keys: tuple[str, ...], purchases_name: str) -> DataFrame:
    """Category summary with exact revenue and sketched distinct receipts, in one shuffle."""
    return (
        S.with_category(lines)
        .groupBy(*keys, "grouped_category")
        .agg(
            F.sum("gross_sales").alias("revenue_in_category"),
            approx_distinct("receipt_number").alias(purchases_name),
        )
    )


def approx_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """FY2024 summary with estimated distinct receipts per customer and category."""
    scoped = S.fiscal_year_scope(receipt_lines(spark, data_dir), REPORT_YEAR)
    return approx_summary(scoped, ("customer_id",), "approx_purchases")


def approx_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missions per customer and period scored from sketched receipt counts."""
    lines = S.with_period(S.known_customers(receipt_lines(spark, data_dir)))
    summary = approx_summary(lines, PERIOD_KEYS, "purchases_in_category").repartition(parts_for(lines), *PERIOD_KEYS)
    scored = R.score_categories(summary, PERIOD_KEYS, "revenue_in_category", "purchases_in_category")
    return R.select_shopping_mission(
        scored, keys=PERIOD_KEYS, revenue_col="revenue_in_category", purchases_col="purchases_in_category"
    ).select(*MISSION_COLUMNS)


def revenue_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer spend per category (FY2024)."""
    summary = S.category_summary_for_year(receipt_lines(spark, data_dir), REPORT_YEAR)
    values = summary.where(F.col("revenue_in_category").isNotNull())
    q = F.percentile_approx("revenue_in_category", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    per = values.groupBy("grouped_category").agg(
        F.count(F.lit(1)).alias("customers"),
        q.alias("__q"),
        F.max("revenue_in_category").alias("max_revenue"),
    )
    return per.select(
        "grouped_category",
        "customers",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
        "max_revenue",
    )


def approx_category_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and estimated distinct buyers per period and category."""
    known = S.with_category(S.with_period(S.known_customers(receipt_lines(spark, data_dir))))
    return known.groupBy("Period", "grouped_category").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("customer_id", CATEGORY_LG_K).alias("approx_buyers"),
    )


# Exact counterparts in plain SQL (DuckDB dialect); the tests compare estimates against them.

APPROX_CUSTOMER_RECEIPTS_EXACT_SQL = with_ctes(LINES_CTE) + """
SELECT customer_id, Period, SUM(gross_sales) AS revenue, COUNT(DISTINCT receipt_number) AS approx_receipts
FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
"""

APPROX_CATEGORY_SUMMARY_EXACT_SQL = with_ctes(LINES_CTE, FY2024_CTE) + """
SELECT customer_id, grouped_category, SUM(gross_sales) AS revenue_in_category,
       COUNT(DISTINCT receipt_number) AS approx_purchases
FROM fy GROUP BY ALL
"""

APPROX_CATEGORY_PENETRATION_EXACT_SQL = with_ctes(LINES_CTE) + """
SELECT Period, grouped_category, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS approx_buyers
FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
"""

REVENUE_VALUES_SQL = with_ctes(LINES_CTE, FY2024_CTE) + """
SELECT grouped_category, revenue FROM (
  SELECT customer_id, grouped_category, SUM(gross_sales) AS revenue FROM fy GROUP BY ALL)
WHERE revenue IS NOT NULL
"""

PERIOD_SUMMARY_SQL = with_ctes(LINES_CTE, PERIOD_SUMMARY_CTE) + "SELECT * FROM psum"
