"""Customer-level reports: period totals, growth, tenure, activity and RFM scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.functions.fiscal import fiscal_year_bounds
from category_affinity.operators import summary as S
from category_affinity.operators.ranking import quantile_scores
from category_affinity.plans.categories import growth
from category_affinity.plans.common import REPORT_YEAR, receipt_lines
from category_affinity.plans.sql_fragments import LINES_CTE, with_ctes
from category_affinity.sources.workspace import checkpointed

CUSTOMER, PERIOD = "customer_id", "Period"


def period_totals_per_customer(lines: DataFrame) -> DataFrame:
    """Per known customer and period: revenue, receipts, active days, lines, sub-categories, refunds."""
    known = S.with_period(S.known_customers(lines))
    amount = F.col("gross_sales")
    per = S.totals_and_distincts(
        known,
        [CUSTOMER, PERIOD],
        totals={
            "revenue": F.sum(amount),
            "lines": F.count(F.lit(1)),
            "refund_revenue": F.sum(F.when(amount < 0, amount)),
        },
        distincts={"receipts": "receipt_number", "active_days": "transaction_date", "categories": "sub_category"},
        many_groups=True,
    )
    return per.select(
        CUSTOMER,
        PERIOD,
        "revenue",
        "receipts",
        "active_days",
        "lines",
        "categories",
        F.coalesce("refund_revenue", F.lit(0)).cast("decimal(28,2)").alias("refund_revenue"),
    )


def customer_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per customer and fiscal period."""
    return period_totals_per_customer(receipt_lines(spark, data_dir))


def customer_yoy_growth(
    spark: SparkSession,
    data_dir: str,
    first_period: int = 2023,
    last_period: int = 2025,
) -> DataFrame:
    """Each customer's revenue and receipts against the previous period: new, lost or retained."""
    known = S.with_period(S.known_customers(receipt_lines(spark, data_dir)))
    per = known.groupBy(CUSTOMER, PERIOD).agg(
        F.sum("gross_sales").alias("revenue"), F.count_distinct("receipt_number").alias("receipts")
    )
    cur = per.where(F.col(PERIOD).between(first_period, last_period)).withColumn("__cur", F.lit(True))
    prev = (
        per.where(F.col(PERIOD).between(first_period - 1, last_period - 1))
        .select(
            CUSTOMER,
            (F.col(PERIOD) + 1).alias(PERIOD),
            F.col("revenue").alias("prev_revenue"),
            F.col("receipts").alias("prev_receipts"),
        )
        .withColumn("__prev", F.lit(True))
    )
    both = cur.join(prev, [CUSTOMER, PERIOD], "full_outer")
    status = (
        F.when(F.col("__prev").isNull(), F.lit("new"))
        .when(F.col("__cur").isNull(), F.lit("lost"))
        .otherwise(F.lit("retained"))
    )
    return both.select(
        CUSTOMER,
        PERIOD,
        "revenue",
        "prev_revenue",
        F.coalesce("receipts", F.lit(0)).alias("receipts"),
        F.coalesce("prev_receipts", F.lit(0)).alias("prev_receipts"),
        growth("revenue", "prev_revenue").alias("revenue_growth"),
        status.alias("status"),
    )


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, active periods and lifetime value of every known customer."""
    known = S.with_period(S.known_customers(receipt_lines(spark, data_dir)))
    return known.groupBy(CUSTOMER).agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.min(PERIOD).alias("first_period"),
        F.count_distinct(PERIOD).alias("active_periods"),
        F.sum("gross_sales").alias("lifetime_revenue"),
        F.count_distinct("receipt_number").alias("lifetime_receipts"),
    ).select(
        CUSTOMER,
        "first_date",
        "last_date",
        "first_period",
        "active_periods",
        "lifetime_revenue",
        "lifetime_receipts",
    )


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: active customers split into new, returning and reactivated."""
    known = S.with_period(S.known_customers(receipt_lines(spark, data_dir)))
    active = known.groupBy(CUSTOMER, PERIOD).agg(F.sum("gross_sales").alias("revenue"))
    # One row per customer and active period: the partition is bounded by the periods.
    last_active = F.lag(PERIOD).over(Window.partitionBy(CUSTOMER).orderBy(PERIOD))
    kinds = active.withColumn("__last", last_active)
    is_new = F.col("__last").isNull()
    return kinds.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(is_new, F.lit(1))).alias("new"),
        F.count(F.when(F.col("__last") == F.col(PERIOD) - 1, F.lit(1))).alias("returning"),
        F.count(F.when(F.col("__last") < F.col(PERIOD) - 1, F.lit(1))).alias("reactivated"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("revenue_new"),
    )


def rfm_scores(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer at the end of a fiscal year.

    Quintiles are computed with a distributed rank (see
    :mod:`category_affinity.operators.ranking`), never by sorting all
    customers in one task.
    """
    first, last = fiscal_year_bounds(year)
    scoped = S.known_customers(S.date_range(receipt_lines(spark, data_dir), first, last))
    per = scoped.groupBy(CUSTOMER).agg(
        F.datediff(F.lit(last), F.max("transaction_date")).alias("recency_days"),
        F.count_distinct("receipt_number").alias("frequency"),
        F.coalesce(F.sum("gross_sales"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    )
    per = checkpointed(per)
    scored = quantile_scores(per, "recency_days", "r_score", descending=True)
    scored = quantile_scores(scored, "frequency", "f_score")
    scored = quantile_scores(scored, "monetary", "m_score")
    return scored.select(CUSTOMER, "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def house_card_detection(spark: SparkSession, data_dir: str, min_line_share: float = 0.01) -> DataFrame:
    """Loyalty ids carrying more than ``min_line_share`` of a period's lines, like a shared card.

    Candidates are found from line counts alone; at most ``1 / min_line_share``
    ids per period can pass, so the detailed distinct counts run only on the
    candidates' lines, selected through a broadcast of that bounded list.
    """
    lines = S.with_period(receipt_lines(spark, data_dir))
    period = lines.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("__period_lines"), F.sum("gross_sales").alias("__period_revenue")
    )
    counts = S.known_customers(lines).groupBy(CUSTOMER, PERIOD).agg(F.count(F.lit(1)).alias("lines"))
    candidates = counts.join(period, PERIOD).where(
        F.col("lines") > F.col("__period_lines") * F.lit(min_line_share)
    )
    keys = candidates.select(CUSTOMER, PERIOD)
    detail = (
        lines.join(F.broadcast(keys), [CUSTOMER, PERIOD], "left_semi")
        .groupBy(CUSTOMER, PERIOD)
        .agg(
            F.count_distinct("receipt_number").alias("receipts"),
            F.count_distinct("transaction_date").alias("__days"),
            F.sum("gross_sales").alias("__revenue"),
        )
    )
    out = candidates.join(detail, [CUSTOMER, PERIOD])
    return out.select(
        CUSTOMER,
        PERIOD,
        "lines",
        (F.col("lines").cast("double") / F.col("__period_lines").cast("double")).alias("line_share"),
        "receipts",
        (F.col("receipts").cast("double") / F.col("__days").cast("double")).alias("receipts_per_day"),
        F.try_divide(F.col("__revenue").cast("double"), F.col("__period_revenue").cast("double")).alias(
            "revenue_share"
        ),
    )


# Reference results in plain SQL (DuckDB dialect), used by the tests.

CUSTOMER_PERIOD_TOTALS_SQL = with_ctes(LINES_CTE) + """
SELECT customer_id, Period, SUM(gross_sales) AS revenue, COUNT(DISTINCT receipt_number) AS receipts,
       COUNT(DISTINCT transaction_date) AS active_days, COUNT(*) AS lines, COUNT(DISTINCT sub_category) AS categories,
       CAST(COALESCE(SUM(gross_sales) FILTER (WHERE gross_sales < 0), 0) AS DECIMAL(28,2)) AS refund_revenue
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, Period
"""

CUSTOMER_YOY_GROWTH_SQL = with_ctes(LINES_CTE) + """
, t AS (SELECT customer_id, Period, SUM(gross_sales) AS revenue, COUNT(DISTINCT receipt_number) AS receipts
        FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL)
, keys AS (SELECT customer_id, Period FROM t WHERE Period BETWEEN 2023 AND 2025
           UNION SELECT customer_id, Period + 1 FROM t WHERE Period + 1 BETWEEN 2023 AND 2025)
SELECT k.customer_id, k.Period, c.revenue, p.revenue AS prev_revenue, COALESCE(c.receipts, 0) AS receipts,
       COALESCE(p.receipts, 0) AS prev_receipts,
       CASE WHEN p.revenue <> 0 THEN CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END
         AS revenue_growth,
       CASE WHEN p.customer_id IS NULL THEN 'new' WHEN c.customer_id IS NULL THEN 'lost' ELSE 'retained' END AS status
FROM keys k LEFT JOIN t c ON c.customer_id = k.customer_id AND c.Period = k.Period
LEFT JOIN t p ON p.customer_id = k.customer_id AND p.Period = k.Period - 1
"""

CUSTOMER_TENURE_SQL = with_ctes(LINES_CTE) + """
SELECT customer_id, MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date,
       MIN(Period) AS first_period, COUNT(DISTINCT Period) AS active_periods, SUM(gross_sales) AS lifetime_revenue,
       COUNT(DISTINCT receipt_number) AS lifetime_receipts
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = with_ctes(LINES_CTE) + """
, a AS (SELECT customer_id, Period, SUM(gross_sales) AS revenue FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL)
, f AS (SELECT customer_id, MIN(Period) AS first_period FROM a GROUP BY customer_id)
SELECT a.Period, COUNT(*) AS active,
       COUNT(*) FILTER (WHERE a.Period = f.first_period) AS new,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM a p WHERE p.customer_id = a.customer_id AND p.Period = a.Period - 1))
         AS returning,
       COUNT(*) FILTER (WHERE a.Period > f.first_period AND NOT EXISTS
         (SELECT 1 FROM a p WHERE p.customer_id = a.customer_id AND p.Period = a.Period - 1)) AS reactivated,
       CAST(COALESCE(SUM(a.revenue) FILTER (WHERE a.Period = f.first_period), 0) AS DECIMAL(28,2)) AS revenue_new
FROM a JOIN f ON a.customer_id = f.customer_id GROUP BY a.Period
"""

RFM_SCORES_SQL = """
WITH c AS (SELECT customer_id, CAST(DATE '2024-03-31' - MAX(transaction_date) AS INTEGER) AS recency_days,
                  COUNT(DISTINCT receipt_number) AS frequency,
                  CAST(COALESCE(SUM(gross_sales), 0) AS DECIMAL(28,2)) AS monetary
           FROM receipt_lines
           WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'
           GROUP BY customer_id)
, t AS (SELECT *, ntile(5) OVER (ORDER BY recency_days DESC) AS r0, ntile(5) OVER (ORDER BY frequency) AS f0,
               ntile(5) OVER (ORDER BY monetary) AS m0 FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(MIN(r0) OVER (PARTITION BY recency_days) AS INTEGER) AS r_score,
       CAST(MIN(f0) OVER (PARTITION BY frequency) AS INTEGER) AS f_score,
       CAST(MIN(m0) OVER (PARTITION BY monetary) AS INTEGER) AS m_score
FROM t
"""

HOUSE_CARD_DETECTION_SQL = with_ctes(LINES_CTE) + """
, p AS (SELECT Period, COUNT(*) AS n, SUM(gross_sales) AS revenue FROM lines GROUP BY Period)
, c AS (SELECT customer_id, Period, COUNT(*) AS lines, COUNT(DISTINCT receipt_number) AS receipts,
               COUNT(DISTINCT transaction_date) AS days, SUM(gross_sales) AS revenue
        FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, c.Period, lines, CAST(lines AS DOUBLE) / p.n AS line_share, receipts,
       CAST(receipts AS DOUBLE) / days AS receipts_per_day,
       CASE WHEN p.revenue <> 0 THEN CAST(c.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS revenue_share
FROM c JOIN p ON c.Period = p.Period WHERE lines > 0.01 * p.n
"""
