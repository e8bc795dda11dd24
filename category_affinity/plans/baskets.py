"""Basket (receipt) level reports: the basis for trip and basket-size analysis."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.functions.fiscal import fiscal_year_bounds
from category_affinity.operators import summary as S
from category_affinity.plans.common import REPORT_YEAR, receipt_lines
from category_affinity.plans.sql_fragments import LINES_CTE, with_ctes
from category_affinity.sources.workspace import checkpointed

# Baskets with this many distinct lines or more share the top size bucket.
MAX_BASKET_SIZE = 20


def basket_summary_frame(lines: DataFrame) -> DataFrame:
    """One row per receipt: customer, day, lines, distinct lines, categories, value, refund flag."""
    receipts = S.with_category(lines.where(F.col("receipt_number").isNotNull()))
    cat = F.col("grouped_category")
    return receipts.groupBy("receipt_number").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("transaction_date").alias("transaction_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        (F.count_distinct(cat) + F.max(F.when(cat.isNull(), 1).otherwise(0))).alias("categories"),
        F.sum("gross_sales").alias("basket_value"),
        F.coalesce(F.max(F.col("gross_sales") < 0), F.lit(False)).alias("has_refund"),
    )


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt-level summary over all sales lines."""
    return basket_summary_frame(receipt_lines(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per period by distinct-line count (capped), known versus anonymous shoppers.

    Re-delivered lines are dropped first (rows sharing ``line_id`` are copies),
    so basket values and sizes count each line once.
    """
    lines = receipt_lines(spark, data_dir).where(F.col("receipt_number").isNotNull())
    unique = lines.select("line_id", "receipt_number", "customer_id", "transaction_date", "gross_sales").dropDuplicates(
        ["line_id"]
    )
    baskets = unique.groupBy("receipt_number").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("transaction_date").alias("transaction_date"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("gross_sales").alias("basket_value"),
    )
    shaped = S.with_period(baskets).select(
        "Period",
        F.col("customer_id").isNull().alias("anonymous"),
        F.least(F.col("distinct_lines"), F.lit(MAX_BASKET_SIZE)).cast("int").alias("size"),
        "basket_value",
    )
    return shaped.groupBy("Period", "anonymous", "size").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("basket_value").alias("revenue")
    )


def rules_between_categories(lines: DataFrame, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Rules "receipts with these categories also hold that one", for sets of any size.

    Frequent sets come from parallel FP-growth.  Its support is asked for a
    hair lower and compared again here, so that rounding never loses a rule
    that meets the limit exactly.
    """
    sold = S.with_category(lines.where("receipt_number IS NOT NULL AND sub_category IS NOT NULL"))
    baskets = checkpointed(sold.groupBy("receipt_number").agg(F.collect_set("grouped_category").alias("items")))
    model = FPGrowth(minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(F.col("support") >= min_support).select(
        F.array_join(F.array_sort("antecedent"), " + ").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.size("antecedent").alias("items"),
        F.round(F.col("support") * baskets.count()).cast("long").alias("receipts"),
        "support",
        "confidence",
        "lift",
    )


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category combinations of one fiscal year's receipts, anonymous ones included, that point to one more."""
    return rules_between_categories(S.date_range(receipt_lines(spark, data_dir), *fiscal_year_bounds(REPORT_YEAR)))


# Reference results in plain SQL (DuckDB dialect), used by the tests.

BASKET_SUMMARY_SQL = with_ctes(LINES_CTE) + """
SELECT receipt_number, MAX(customer_id) AS customer_id, MAX(transaction_date) AS transaction_date, COUNT(*) AS lines,
       COUNT(DISTINCT line_id) AS distinct_lines,
       COUNT(DISTINCT grouped_category) + MAX(CASE WHEN grouped_category IS NULL THEN 1 ELSE 0 END) AS categories,
       SUM(gross_sales) AS basket_value, COALESCE(BOOL_OR(gross_sales < 0), false) AS has_refund
FROM lines WHERE receipt_number IS NOT NULL GROUP BY receipt_number
"""

BASKET_SIZE_DISTRIBUTION_SQL = with_ctes(LINES_CTE) + """
, u AS (SELECT DISTINCT line_id, receipt_number, customer_id, Period, gross_sales FROM lines
        WHERE receipt_number IS NOT NULL)
, b AS (SELECT receipt_number, MAX(customer_id) AS customer_id, MAX(Period) AS Period, COUNT(*) AS n,
               SUM(gross_sales) AS v FROM u GROUP BY receipt_number)
SELECT Period, customer_id IS NULL AS anonymous, CAST(LEAST(n, 20) AS INTEGER) AS size, COUNT(*) AS receipts,
       SUM(v) AS revenue
FROM b GROUP BY ALL
"""
