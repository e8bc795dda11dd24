"""Both stages as one plan: each customer's shopping mission in every fiscal period.

The job is one scan of the sales lines, one exact aggregation per
(customer, Period, category) and one window per (customer, Period) that
serves both the totals and the ranking.  Money stays exact decimal and
counts stay integers until the shares are computed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.operators import scoring as R
from category_affinity.operators import summary as S
from category_affinity.operators.parts import parts_for
from category_affinity.plans.common import read_back, receipt_lines
from category_affinity.plans.sql_fragments import (
    LINES_CTE,
    category_case,
    MISSIONS_CTE,
    PERIOD_SCORES_CTE,
    PERIOD_SUMMARY_CTE,
    with_ctes,
)
from category_affinity.sources.workspace import work_dir
from category_affinity.sources.writers import overwrite_partitions

MISSION_COLUMNS = [
    "customer",
    "Period",
    "shopping_mission",
    "mission_revenue",
    "mission_purchases",
    "total_revenue",
    "revenue_percentage",
    "total_purchases",
    "purchase_percentage",
    "mission_metric",
]

PERIOD_KEYS = ("customer_id", "Period")


def period_scores(lines: DataFrame, start_month: int = 4, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Every (customer, Period, category) row with its totals, shares and metric."""
    summary = S.category_summary_by_period(lines, start_month, mapping)
    return R.score_categories(
        summary,
        keys=PERIOD_KEYS,
        revenue_col="revenue_in_category",
        purchases_col="purchases_in_category",
    )


def compute_missions_by_period(
    lines: DataFrame,
    start_month: int = 4,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per (customer, Period): the winning category and its scores."""
    return missions_of_summary(S.category_summary_by_period(lines, start_month, mapping))


def missions_of_summary(summary: DataFrame) -> DataFrame:
    """The winning category of each (customer, Period) in a category summary."""
    scored = R.score_categories(summary, PERIOD_KEYS, "revenue_in_category", "purchases_in_category")
    return R.select_shopping_mission(
        scored, keys=PERIOD_KEYS, revenue_col="revenue_in_category", purchases_col="purchases_in_category"
    ).select(*MISSION_COLUMNS)


def missions_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missions per customer and fiscal period, stored as Parquet partitioned by Period."""
    path = work_dir(spark, "missions_by_period")
    overwrite_partitions(compute_missions_by_period(receipt_lines(spark, data_dir)), path, "Period")
    return read_back(spark, path, MISSION_COLUMNS)


def _missions(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_missions_by_period(receipt_lines(spark, data_dir))


def mission_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per mission and period, with their share of customers and mission revenue."""
    per = _missions(spark, data_dir).groupBy("Period", "shopping_mission").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("mission_revenue").alias("mission_revenue"),
        F.avg("mission_metric").alias("avg_metric"),
    )
    # One row per mission within a period: the window partition is bounded by the categories.
    in_period = F.sum("customers").over(Window.partitionBy("Period"))
    return per.select(
        "Period",
        "shopping_mission",
        "customers",
        (F.col("customers") / in_period).alias("customer_share"),
        "mission_revenue",
        "avg_metric",
    )


def _next_period_pairs(missions: DataFrame, how: str) -> DataFrame:
    """Each customer's mission next to their mission of the following period (1:1 join on customer)."""
    cur = missions.select("customer", "Period", F.col("shopping_mission").alias("from_mission"))
    nxt = missions.select(
        "customer",
        (F.col("Period") - 1).alias("Period"),
        F.col("shopping_mission").alias("to_mission"),
        F.lit(True).alias("__returned"),
    )
    return cur.join(nxt, ["customer", "Period"], how)


def mission_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving from one mission to another between consecutive periods."""
    pairs = _next_period_pairs(_missions(spark, data_dir), "inner")
    flows = pairs.groupBy(F.col("Period").alias("from_period"), "from_mission", "to_mission").agg(
        F.count(F.lit(1)).alias("customers")
    )
    paired = F.sum("customers").over(Window.partitionBy("from_period"))
    return flows.select(
        "from_period",
        (F.col("from_period") + 1).alias("to_period"),
        "from_mission",
        "to_mission",
        "customers",
        (F.col("customers") / paired).alias("share"),
    )


def mission_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and mission: customers, how many return next period, and how many keep the mission."""
    lines = receipt_lines(spark, data_dir)
    missions = compute_missions_by_period(lines)
    pairs = _next_period_pairs(missions, "left")
    # The last period present, from one partially aggregated max over the lines.
    last = S.with_period(S.known_customers(lines)).agg(F.max("Period")).first()[0]
    per = pairs.groupBy("Period", F.col("from_mission").alias("shopping_mission")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("__returned").alias("returned"),
        F.count(F.when(F.col("__returned") & F.col("to_mission").eqNullSafe(F.col("from_mission")), 1)).alias(
            "same_mission"
        ),
    )
    return per.where(F.col("Period") < F.lit(last)).select(
        "Period",
        "shopping_mission",
        "customers",
        "returned",
        "same_mission",
        (F.col("returned") / F.col("customers")).alias("retention_rate"),
    )


def mission_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner, runner-up and the metric gap between them per customer and period."""
    scored = period_scores(receipt_lines(spark, data_dir))
    order = R.winner_order("metric", "revenue_in_category", "grouped_category")
    ranked = R.rank_within(scored, list(PERIOD_KEYS), order, "__pos")
    pos = F.col("__pos")
    per = ranked.groupBy(*PERIOD_KEYS).agg(
        F.max(F.when(pos == 1, F.col("grouped_category"))).alias("shopping_mission"),
        F.max(F.when(pos == 1, F.col("metric"))).alias("mission_metric"),
        F.max(F.when(pos == 2, F.col("grouped_category"))).alias("runner_up"),
        F.max(F.when(pos == 2, F.col("metric"))).alias("runner_up_metric"),
        F.count(F.lit(1)).alias("categories"),
    )
    return per.select(
        F.col("customer_id").alias("customer"),
        "Period",
        "shopping_mission",
        "mission_metric",
        "runner_up",
        "runner_up_metric",
        (F.col("mission_metric") - F.col("runner_up_metric")).alias("margin"),
        "categories",
    )


def mission_profile(spark: SparkSession, data_dir: str, period: int = 2024) -> DataFrame:
    """Spend, visits and breadth of the customers of each mission in one fiscal period."""
    lines = S.fiscal_year_scope(receipt_lines(spark, data_dir), period)
    scored = period_scores(lines)
    winners = R.select_shopping_mission(
        scored, keys=PERIOD_KEYS, revenue_col="revenue_in_category", purchases_col="purchases_in_category"
    )
    breadth = scored.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__categories"))
    visits = lines.groupBy("customer_id").agg(F.count_distinct("receipt_number").alias("__receipts"))
    per_customer = winners.join(breadth, winners["customer"] == breadth["customer_id"]).drop("customer_id")
    per_customer = per_customer.join(visits, per_customer["customer"] == visits["customer_id"])
    return per_customer.groupBy("shopping_mission").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_total_revenue"),
        F.avg(F.col("__receipts").cast("double")).alias("avg_receipts"),
        F.avg(F.col("__categories").cast("double")).alias("avg_categories"),
        F.avg("revenue_percentage").alias("avg_mission_share"),
    )


# First and last month end of the rolling-mission report.
ROLLING_FIRST_MONTH_END = dt.date(2022, 3, 31)
ROLLING_LAST_MONTH_END = dt.date(2025, 3, 31)
ROLLING_MONTHS = 12


def _month_index(date_col: str) -> F.Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def rolling_missions(
    lines: DataFrame,
    first_month_end: dt.date = ROLLING_FIRST_MONTH_END,
    last_month_end: dt.date = ROLLING_LAST_MONTH_END,
    months: int = ROLLING_MONTHS,
) -> DataFrame:
    """Each customer's mission over the trailing ``months`` calendar months at every month end.

    A receipt enters a category's window in its month and leaves ``months``
    later, so each gives two changes, whatever the window's length.  Changes are
    added up by month, and their running totals hold for every month end until
    the next change.  A receipt with lines in several months counts once while
    their windows overlap.
    """
    first_idx = first_month_end.year * 12 + first_month_end.month - 1
    last_idx = last_month_end.year * 12 + last_month_end.month - 1
    known = S.with_category(S.known_customers(lines)).withColumn("__month", _month_index("transaction_date"))
    # Keep only months that fall into at least one reported window.
    known = known.where(F.col("__month").between(first_idx - months + 1, last_idx))
    category, month = ["customer_id", "grouped_category"], F.col("__month")
    receipt = [*category, "receipt_number"]
    parts = parts_for(known)
    # One shuffle serves both the totals by month and the look at a receipt's other months.
    per_receipt = known.repartition(parts, *receipt).groupBy(*receipt, "__month").agg(
        F.coalesce(F.sum("gross_sales"), F.lit(0)).alias("__revenue"),
        F.count("gross_sales").alias("__priced"),
        F.count(F.lit(1)).alias("__lines"),
    )
    by_month = Window.partitionBy(*receipt).orderBy("__month")
    gap_before = F.coalesce(month - F.lag("__month").over(by_month) > months, F.lit(True))
    gap_after = F.coalesce(F.lead("__month").over(by_month) - month > months, F.lit(True))
    has_number = F.col("receipt_number").isNotNull()
    amounts = ["__revenue", "__priced", "__lines"]
    enters = F.struct(month.alias("__at"), *amounts, (has_number & gap_before).cast("int").alias("__receipts"))
    leaves = F.struct(
        (month + months).alias("__at"),
        *((-F.col(c)).alias(c) for c in amounts),
        (-(has_number & gap_after).cast("int")).alias("__receipts"),
    )
    both = per_receipt.select(*category, F.array(enters, leaves).alias("__changes"))
    changes = both.select(*category, F.inline("__changes"))
    totals = [*amounts, "__receipts"]
    changes = changes.repartition(parts, *category, "__at").groupBy(*category, "__at")
    # From here on a customer's rows are few, and one shuffle serves all windows.
    changes = changes.agg(*(F.sum(c).alias(c) for c in totals)).repartition(parts, "customer_id")
    # One row a month at most for each customer and category.
    in_order = Window.partitionBy(*category).orderBy("__at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.select(
        *category,
        F.greatest("__at", F.lit(first_idx)).alias("__from"),
        F.least(F.lead("__at").over(in_order) - 1, F.lit(last_idx)).alias("__to"),
        *(F.sum(c).over(so_far).alias(c) for c in totals),
    ).where("__lines > 0 AND __from <= __to")
    summary = states.select(
        *category,
        F.explode(F.sequence("__from", "__to")).alias("__end"),
        F.when(F.col("__priced") > 0, F.col("__revenue")).cast("decimal(28,2)").alias("revenue_in_category"),
        F.col("__receipts").alias("purchases_in_category"),
    )
    keys = ("customer_id", "__end")
    scored = R.score_categories(summary, keys, "revenue_in_category", "purchases_in_category")
    top = R.top_per_group(scored, keys, R.winner_order("metric", "revenue_in_category", "grouped_category"))
    month_end = F.last_day(
        F.make_date((F.col("__end") / 12).cast("int"), (F.col("__end") % 12 + 1).cast("int"), F.lit(1))
    )
    return top.select(
        "customer_id",
        month_end.alias("month_end"),
        F.col("grouped_category").alias("shopping_mission"),
        F.col("revenue_in_category").alias("mission_revenue"),
        F.col("purchases_in_category").alias("mission_purchases"),
        F.col("metric").alias("mission_metric"),
    )


def rolling_12m_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-twelve-month missions at every month end from March 2022 to March 2025."""
    return rolling_missions(receipt_lines(spark, data_dir))


def in_sample(key: str, seed: int, fraction: float) -> F.Column:
    """Deterministic Bernoulli draw per key: the same seed and key always decide alike."""
    buckets = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) < F.lit(int(fraction * buckets))


def stratified_customer_sample(
    spark: SparkSession, data_dir: str, seed: int = 2024, fraction: float = 0.10, period: int = 2024
) -> DataFrame:
    """A reproducible sample of one period's customers, about ``fraction`` of every mission.

    Each customer is drawn independently by a hash of seed and customer id,
    so every mission stratum is sampled at the same rate and reruns agree.
    """
    missions = compute_missions_by_period(S.fiscal_year_scope(receipt_lines(spark, data_dir), period))
    return missions.where(in_sample("customer", seed, fraction)).select(
        "customer", "shopping_mission", "mission_metric"
    )


# Reference results in plain SQL (DuckDB dialect), used by the tests.

MISSIONS_SQL_PREFIX = with_ctes(LINES_CTE, PERIOD_SUMMARY_CTE, PERIOD_SCORES_CTE, MISSIONS_CTE)

MISSIONS_BY_PERIOD_SQL = MISSIONS_SQL_PREFIX + "SELECT * FROM missions"

MISSION_DISTRIBUTION_SQL = MISSIONS_SQL_PREFIX + """
SELECT Period, shopping_mission, COUNT(*) AS customers,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY Period) AS customer_share,
       SUM(mission_revenue) AS mission_revenue, AVG(mission_metric) AS avg_metric
FROM missions GROUP BY Period, shopping_mission
"""

MISSION_TRANSITIONS_SQL = MISSIONS_SQL_PREFIX + """
, f AS (SELECT a.Period AS from_period, a.Period + 1 AS to_period, a.shopping_mission AS from_mission,
               b.shopping_mission AS to_mission, COUNT(*) AS customers
        FROM missions a JOIN missions b ON a.customer = b.customer AND b.Period = a.Period + 1 GROUP BY ALL)
SELECT *, customers / SUM(customers) OVER (PARTITION BY from_period) AS share FROM f
"""

MISSION_RETENTION_SQL = MISSIONS_SQL_PREFIX + """
SELECT a.Period, a.shopping_mission, COUNT(*) AS customers, COUNT(b.customer) AS returned,
       COUNT(*) FILTER (WHERE b.customer IS NOT NULL AND b.shopping_mission IS NOT DISTINCT FROM a.shopping_mission)
         AS same_mission,
       COUNT(b.customer) / COUNT(*) AS retention_rate
FROM missions a LEFT JOIN missions b ON a.customer = b.customer AND b.Period = a.Period + 1
WHERE a.Period < (SELECT MAX(Period) FROM missions)
GROUP BY a.Period, a.shopping_mission
"""

MISSION_STRENGTH_SQL = with_ctes(LINES_CTE, PERIOD_SUMMARY_CTE, PERIOD_SCORES_CTE) + """
SELECT a.customer_id AS customer, a.Period, a.grouped_category AS shopping_mission, a.metric AS mission_metric,
       b.grouped_category AS runner_up, b.metric AS runner_up_metric, a.metric - b.metric AS margin,
       (SELECT COUNT(*) FROM pmetric c WHERE c.customer_id = a.customer_id AND c.Period = a.Period) AS categories
FROM pmetric a LEFT JOIN pmetric b ON a.customer_id = b.customer_id AND a.Period = b.Period AND b.pos = 2
WHERE a.pos = 1
"""

MISSION_PROFILE_SQL = MISSIONS_SQL_PREFIX + """
, r AS (SELECT customer_id, COUNT(DISTINCT receipt_number) AS receipts FROM lines
        WHERE customer_id IS NOT NULL AND Period = 2024 GROUP BY customer_id)
, k AS (SELECT customer_id, COUNT(*) AS cats FROM psum WHERE Period = 2024 GROUP BY customer_id)
SELECT shopping_mission, COUNT(*) AS customers, AVG(CAST(total_revenue AS DOUBLE)) AS avg_total_revenue,
       AVG(CAST(r.receipts AS DOUBLE)) AS avg_receipts, AVG(CAST(k.cats AS DOUBLE)) AS avg_categories,
       AVG(revenue_percentage) AS avg_mission_share
FROM missions m JOIN r ON r.customer_id = m.customer JOIN k ON k.customer_id = m.customer
WHERE m.Period = 2024 GROUP BY shopping_mission
"""

ROLLING_12M_MISSIONS_SQL = """
WITH ends AS (SELECT CAST(last_day(DATE '2022-03-01' + INTERVAL (i) MONTH) AS DATE) AS month_end
              FROM range(0, 37) t(i)),
lines AS (SELECT *, """ + category_case() + """ AS grouped_category FROM receipt_lines WHERE customer_id IS NOT NULL),
s AS (SELECT customer_id, month_end, grouped_category, SUM(gross_sales) AS revenue,
             COUNT(DISTINCT receipt_number) AS purchases
      FROM lines JOIN ends ON transaction_date >= CAST(date_trunc('month', month_end) - INTERVAL 11 MONTH AS DATE)
           AND transaction_date <= month_end
      GROUP BY ALL),
t AS (SELECT customer_id, month_end, SUM(revenue) AS tr, SUM(purchases) AS tp FROM s GROUP BY ALL),
m AS (SELECT s.*, (CASE WHEN tr <> 0 THEN CAST(revenue AS DOUBLE) / CAST(tr AS DOUBLE) END)
                * (CASE WHEN tp <> 0 THEN CAST(purchases AS DOUBLE) / tp END) * 100 AS metric
      FROM s JOIN t USING (customer_id, month_end))
SELECT customer_id, month_end, grouped_category AS shopping_mission, CAST(revenue AS DECIMAL(28,2)) AS mission_revenue,
       purchases AS mission_purchases, metric AS mission_metric
FROM m QUALIFY row_number() OVER (PARTITION BY customer_id, month_end
                                  ORDER BY metric DESC NULLS LAST, revenue DESC NULLS LAST,
                                           grouped_category ASC NULLS LAST) = 1
"""
