"""When customers come back for a category, and which categories follow one another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.operators import summary as S
from category_affinity.operators.parts import parts_for
from category_affinity.operators.sequences import frequent_sequences
from category_affinity.plans.common import FIRST_DAY, LAST_DAY, receipt_lines
from category_affinity.plans.sql_fragments import LINES_CTE, with_ctes
from category_affinity.sources.workspace import checkpointed


def repurchase_spells(lines: DataFrame, last_day: dt.date) -> DataFrame:
    """One row per customer, category and day of purchase: ``grouped_category, days, ended``.

    A spell lasts until the customer's next day in the category.  The last one
    is still open on ``last_day``: it did not end, but it lasted until then.
    """
    days = S.with_category(lines).select("customer_id", "grouped_category", "transaction_date").distinct()
    following = F.lead("transaction_date").over(
        Window.partitionBy("customer_id", "grouped_category").orderBy("transaction_date")
    )
    return days.withColumn("next_day", following).select(
        "grouped_category",
        F.datediff(F.coalesce("next_day", F.lit(last_day)), "transaction_date").alias("days"),
        F.col("next_day").isNotNull().alias("ended"),
    )


def return_chances(spells: DataFrame, group: str = "grouped_category") -> DataFrame:
    """Chance that a spell ends within n days, for every n after which one did (Kaplan-Meier estimate).

    Open spells count among those at risk for as long as they lasted.  Leaving
    them out would make customers look quicker to return than they are.  The
    windows see at most one row per group and length.
    """
    lengths = spells.groupBy(group, "days").agg(
        F.count_if("ended").alias("repurchases"), F.count(F.lit(1)).alias("spells")
    )
    longest_first = Window.partitionBy(group).orderBy(F.desc("days"))
    shortest_first = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(longest_first)).where("repurchases > 0")
    stayed_away = F.product(1 - F.col("repurchases") / F.col("at_risk")).over(shortest_first)
    return at_risk.select(group, "days", "at_risk", "repurchases", (1 - stayed_away).alias("chance"))


def repurchase_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the chance that a customer buys it again within n days."""
    lines = S.date_range(S.known_customers(receipt_lines(spark, data_dir)), FIRST_DAY, LAST_DAY)
    return return_chances(repurchase_spells(lines, LAST_DAY))


def sequences_between_categories(lines: DataFrame, min_percent: int = 2, min_customers: int = 10) -> DataFrame:
    """Sequences of two or more categories that at least ``min_percent`` of the customers follow.

    A customer follows a sequence by buying its categories in this order, each
    on a later day than the one before.  Sequences have any length.
    """
    bought = S.with_category(lines.where("sub_category IS NOT NULL")).select(
        "customer_id", F.unix_date(F.col("transaction_date").cast("date")).alias("day"), F.col("grouped_category").alias("category")
    )
    total = bought.select("customer_id").distinct().count()
    least = max(-(-min_percent * total // 100), min_customers)
    purchases = bought.repartition(parts_for(lines), *bought.columns).distinct()
    found = checkpointed(frequent_sequences(purchases, total, least))
    shorter = found.select(F.col("steps").alias("_steps"), F.col("customers").alias("_before"))
    return (
        found.where(F.size("steps") > 1)
        .join(shorter, F.slice("steps", 1, F.size("steps") - 1) == F.col("_steps"))
        .select(
            F.array_join("steps", " > ").alias("sequence"),
            F.size("steps").alias("length"),
            "customers",
            (F.col("customers") / total).alias("support"),
            (F.col("customers") / F.col("_before")).alias("confidence"),
        )
    )


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that follow one another over customers' shopping days."""
    lines = S.known_customers(receipt_lines(spark, data_dir))
    return sequences_between_categories(S.date_range(lines, FIRST_DAY, LAST_DAY))


# Reference result in plain SQL (DuckDB dialect), used by the tests.

REPURCHASE_CURVES_SQL = with_ctes(LINES_CTE) + """
, d AS (SELECT DISTINCT customer_id, grouped_category, transaction_date AS day FROM lines
        WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2021-04-01' AND DATE '2025-03-31')
, s AS (SELECT d.grouped_category, MIN(n.day) IS NOT NULL AS ended,
               CAST(COALESCE(MIN(n.day), DATE '2025-03-31') - d.day AS INTEGER) AS days
        FROM d LEFT JOIN d n ON n.customer_id = d.customer_id AND n.day > d.day
                            AND n.grouped_category IS NOT DISTINCT FROM d.grouped_category
        GROUP BY d.customer_id, d.grouped_category, d.day)
, e AS (SELECT grouped_category, days, COUNT(*) AS repurchases FROM s WHERE ended GROUP BY ALL)
, r AS (SELECT e.grouped_category, e.days, COUNT(*) AS at_risk, ANY_VALUE(repurchases) AS repurchases
        FROM e JOIN s ON s.days >= e.days AND s.grouped_category IS NOT DISTINCT FROM e.grouped_category GROUP BY ALL)
SELECT *, 1 - product(1 - repurchases / at_risk) OVER (PARTITION BY grouped_category ORDER BY days) AS chance FROM r
"""
