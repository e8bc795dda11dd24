"""Stage one: raw sales lines -> per-customer category summary.

``category_summary_export`` is the classic yearly export: one fiscal year,
written once as Snappy Parquet under ``fiscal-year=<year>`` and registered in
the catalog for the scoring job.  The other jobs here are variants of the
same aggregation over every period or with customer totals attached.
"""

from __future__ import annotations

import uuid

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.operators import scoring as R
from category_affinity.operators import summary as S
from category_affinity.plans.common import REPORT_YEAR, category_map, receipt_lines
from category_affinity.plans.sql_fragments import FY2024_CTE, LINES_CTE, PERIOD_SUMMARY_CTE, with_ctes
from category_affinity.sources.tables import register_parquet_table
from category_affinity.sources.workspace import work_dir
from category_affinity.sources.writers import export_parquet

SUMMARY_COLUMNS = ["customer_id", "grouped_category", "revenue_in_category", "purchases_in_category"]


def export_category_summary(
    lines: DataFrame,
    output_root: str,
    year: int = REPORT_YEAR,
    table: str | None = None,
) -> str:
    """Write one fiscal year's summary under ``output_root/fiscal-year=<year>``.

    Fails if that folder already holds data.  When ``table`` is given the
    root is registered as a partitioned catalog table, with the
    ``fiscal-year`` partition discovered.
    """
    summary = S.category_summary_for_year(lines, year)
    export_parquet(summary, output_root, f"fiscal-year={year}")
    if table:
        register_parquet_table(lines.sparkSession, table, output_root, partitioned=True)
    return output_root


def category_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """FY2024 summary exported as Parquet and read back through the catalog."""
    root = work_dir(spark, "category_summary_export")
    table = f"category_summary_{uuid.uuid4().hex}"
    export_category_summary(receipt_lines(spark, data_dir), root, REPORT_YEAR, table=table)
    return spark.table(table).select(*SUMMARY_COLUMNS)


def summary_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """FY2024 summary plus each customer's total revenue and true distinct receipts."""
    scoped = S.fiscal_year_scope(receipt_lines(spark, data_dir), REPORT_YEAR)
    return S.summary_with_totals(S.category_summary(scoped), S.customer_totals(scoped))


def category_summary_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary for every fiscal period: customer_id, Period, grouped_category, revenue, purchases."""
    return S.category_summary_by_period(receipt_lines(spark, data_dir))


def export_path(root: str, year: int) -> str:
    """Folder of one yearly export under an export root."""
    return os.path.join(root, f"fiscal-year={year}")


def purchase_count_gap(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """How far summed per-category receipt counts overstate true distinct receipts per customer."""
    scoped = S.fiscal_year_scope(receipt_lines(spark, data_dir), year)
    per_category = S.category_summary(scoped).groupBy("customer_id").agg(
        F.sum("purchases_in_category").alias("summed_category_purchases"),
        F.count(F.lit(1)).alias("categories"),
    )
    distinct = scoped.groupBy("customer_id").agg(F.count_distinct("receipt_number").alias("distinct_receipts"))
    return per_category.join(distinct, "customer_id").select(
        "customer_id",
        "distinct_receipts",
        "summed_category_purchases",
        (F.col("summed_category_purchases") - F.col("distinct_receipts")).alias("gap"),
        "categories",
    )


UNMAPPED_DEPARTMENT = "UNMAPPED"


def with_department(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``department`` from a many-to-one sub-category map; unmatched lines get ``UNMAPPED``."""
    lookup = mapping.select("sub_category", F.col("department").alias("__dept"))
    joined = lines.join(lookup, "sub_category", "left")
    return joined.withColumn("department", F.coalesce("__dept", F.lit(UNMAPPED_DEPARTMENT))).drop("__dept")


def department_summary_frame(lines: DataFrame, mapping: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Revenue and distinct receipts per customer and department in one fiscal year."""
    scoped = with_department(S.fiscal_year_scope(lines, year), mapping)
    return scoped.groupBy("customer_id", "department").agg(
        *S.revenue_and_receipts(revenue_name="revenue", purchases_name="purchases")
    )


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """FY2024 revenue and receipts per customer and department (category_map roll-up)."""
    return department_summary_frame(receipt_lines(spark, data_dir), category_map(spark, data_dir))


def department_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's dominant department in FY2024, scored like shopping missions."""
    summary = department_summary_frame(receipt_lines(spark, data_dir), category_map(spark, data_dir))
    scored = R.score_categories(summary, ("customer_id",), "revenue", "purchases")
    top = R.top_per_group(scored, ["customer_id"], R.winner_order("metric", "revenue", "department"))
    return top.select("customer_id", "department", "revenue", "purchases", "metric")


# Reference results in plain SQL (DuckDB dialect), used by the tests.

CATEGORY_SUMMARY_EXPORT_SQL = with_ctes(LINES_CTE, FY2024_CTE) + """
SELECT customer_id, grouped_category, SUM(gross_sales) AS revenue_in_category,
       COUNT(DISTINCT receipt_number) AS purchases_in_category
FROM fy GROUP BY customer_id, grouped_category
"""

SUMMARY_WITH_TOTALS_SQL = with_ctes(LINES_CTE, FY2024_CTE) + """
, cat AS (SELECT customer_id, grouped_category, SUM(gross_sales) AS revenue_in_category,
                 COUNT(DISTINCT receipt_number) AS purchases_in_category
          FROM fy GROUP BY customer_id, grouped_category)
, tot AS (SELECT customer_id, SUM(gross_sales) AS total_revenue, COUNT(DISTINCT receipt_number) AS total_purchases
          FROM fy GROUP BY customer_id)
SELECT cat.customer_id, grouped_category, revenue_in_category, purchases_in_category, total_revenue, total_purchases
FROM cat JOIN tot ON cat.customer_id = tot.customer_id
"""

CATEGORY_SUMMARY_BY_PERIOD_SQL = with_ctes(LINES_CTE, PERIOD_SUMMARY_CTE) + """
SELECT customer_id, Period, grouped_category, revenue_in_category, purchases_in_category FROM psum
"""

PURCHASE_COUNT_GAP_SQL = with_ctes(LINES_CTE, FY2024_CTE) + """
, c AS (SELECT customer_id, grouped_category, COUNT(DISTINCT receipt_number) AS p FROM fy GROUP BY ALL)
, d AS (SELECT customer_id, COUNT(DISTINCT receipt_number) AS distinct_receipts FROM fy GROUP BY customer_id)
SELECT d.customer_id, distinct_receipts, SUM(p) AS summed_category_purchases, SUM(p) - distinct_receipts AS gap,
       COUNT(*) AS categories
FROM c JOIN d ON c.customer_id = d.customer_id GROUP BY d.customer_id, distinct_receipts
"""

_DEPARTMENT_CTE = """dep AS (SELECT r.*, COALESCE(m.department, 'UNMAPPED') AS department FROM receipt_lines r
   LEFT JOIN category_map m ON r.sub_category = m.sub_category
   WHERE r.customer_id IS NOT NULL AND r.transaction_date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'),
ds AS (SELECT customer_id, department, SUM(gross_sales) AS revenue, COUNT(DISTINCT receipt_number) AS purchases
       FROM dep GROUP BY ALL)"""

DEPARTMENT_SUMMARY_SQL = with_ctes(_DEPARTMENT_CTE) + "SELECT * FROM ds"

DEPARTMENT_MISSIONS_SQL = with_ctes(_DEPARTMENT_CTE) + """
, t AS (SELECT customer_id, SUM(revenue) AS tr, SUM(purchases) AS tp FROM ds GROUP BY customer_id)
, m AS (SELECT ds.*, (CASE WHEN tr <> 0 THEN CAST(revenue AS DOUBLE) / CAST(tr AS DOUBLE) END)
                   * (CASE WHEN tp <> 0 THEN CAST(purchases AS DOUBLE) / tp END) * 100 AS metric
        FROM ds JOIN t ON ds.customer_id = t.customer_id)
SELECT customer_id, department, revenue, purchases, metric FROM m
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY metric DESC NULLS LAST, revenue DESC NULLS LAST,
                           department) = 1
"""
