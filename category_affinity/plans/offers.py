"""Judging offers by what was known about a customer when they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.operators.asof import join_latest
from category_affinity.plans.common import mission_history, receipt_lines


def _highest_first(figure: str) -> list[Column]:
    """Numbers from the highest, then NaN, then NULL."""
    col = F.col(figure)
    return [F.desc(~F.isnan(col) & col.isNotNull()), F.desc_nulls_last(col)]


def known_missions(history: DataFrame) -> DataFrame:
    """``customer_id, transaction_date, mission_period, shopping_mission``: what was known from which day.

    A Period's missions are known from the day after its fiscal year ended.  Of
    several stored for one customer and Period the strongest counts.
    """
    best = Window.partitionBy("customer", "Period").orderBy(
        *_highest_first("mission_metric"), *_highest_first("mission_revenue"), F.asc_nulls_last("shopping_mission")
    )
    return (
        history.withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .select(
            F.col("customer").alias("customer_id"),
            F.make_date("Period", F.lit(4), F.lit(1)).alias("transaction_date"),
            F.col("Period").alias("mission_period"),
            "shopping_mission",
        )
    )


def mission_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, the stored mission that was its customer's latest on that day."""
    lines = receipt_lines(spark, data_dir).where("receipt_number IS NOT NULL AND customer_id IS NOT NULL")
    receipts = lines.select("receipt_number", "customer_id", "transaction_date").distinct()
    missions = known_missions(mission_history(spark, data_dir))
    return join_latest(receipts, missions, "customer_id", "transaction_date", ["mission_period", "shopping_mission"])


# Reference result in plain SQL (DuckDB dialect), used by the tests.

MISSION_AT_PURCHASE_SQL = """
WITH r AS (SELECT DISTINCT receipt_number, customer_id, transaction_date FROM receipt_lines
           WHERE receipt_number IS NOT NULL AND customer_id IS NOT NULL)
SELECT r.*, h.Period AS mission_period, h.shopping_mission
FROM r LEFT JOIN mission_history h ON h.customer = r.customer_id AND make_date(h.Period, 4, 1) <= r.transaction_date
QUALIFY row_number() OVER (
  PARTITION BY r.receipt_number, r.customer_id, r.transaction_date
  ORDER BY h.Period DESC, CASE WHEN isnan(mission_metric) THEN '-infinity' ELSE mission_metric END DESC NULLS LAST,
           CASE WHEN isnan(mission_revenue) THEN '-infinity' ELSE mission_revenue END DESC NULLS LAST,
           shopping_mission NULLS LAST) = 1
"""
