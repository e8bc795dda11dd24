"""Category reports: trends, reach, refunds, recency, co-occurrence, map upkeep.

All reports relabel sub-categories with the default map first (unmapped
``v`` -> ``v OTHERS``, NULL a category of its own) and aggregate with
partial (map-side) aggregation, so a hot customer or category is combined
inside each task before anything shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.functions.categories import is_default_map_key, near_map_key
from category_affinity.functions.fiscal import fiscal_year_bounds
from category_affinity.functions.scores import share
from category_affinity.operators import scoring as R
from category_affinity.operators import summary as S
from category_affinity.plans.common import REPORT_YEAR, category_map, receipt_lines
from category_affinity.plans.sql_fragments import FY2024_CTE, LINES_CTE, MAP_KEYS_SQL, period_expr, with_ctes

CUSTOMER, CATEGORY, PERIOD = "customer_id", "grouped_category", "Period"

# Reference date of the recency report: the last day of the data's last fiscal year.
RECENCY_AS_OF = dt.date(2025, 3, 31)


def categorized(lines: DataFrame) -> DataFrame:
    """Lines with ``grouped_category`` and fiscal ``Period`` added."""
    return S.with_period(S.with_category(lines))


def previous_period_value(value: str, keys: list[str], period_col: str = PERIOD) -> Column:
    """Value of the row whose period is exactly one before this row's, within ``keys``.

    A range frame of ``[-1, -1]`` on the integer period reads that single
    row when it exists and gives NULL otherwise, with no self-join.
    """
    w = Window.partitionBy(*keys).orderBy(period_col).rangeBetween(-1, -1)
    return F.sum(value).over(w)


def growth(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous`` as a double; NULL on NULL or a zero base."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return share(cur - prev, prev)


def category_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, buyers and receipts per category and period against the previous period."""
    per = S.totals_and_distincts(
        categorized(receipt_lines(spark, data_dir)),
        [PERIOD, CATEGORY],
        totals={"revenue": F.sum("gross_sales")},
        distincts={"receipts": "receipt_number", "buyers": CUSTOMER},
    )
    with_prev = per.withColumn("prev_revenue", previous_period_value("revenue", [CATEGORY]))
    return with_prev.select(
        PERIOD,
        CATEGORY,
        "revenue",
        F.col("prev_revenue").cast("decimal(28,2)").alias("prev_revenue"),
        "buyers",
        "receipts",
        growth("revenue", "prev_revenue").alias("growth"),
    )


def lapsed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories a customer bought in one period but not in the next, while still shopping."""
    summary = S.category_summary_by_period(receipt_lines(spark, data_dir))
    prev = summary.select(
        CUSTOMER,
        CATEGORY,
        (F.col(PERIOD) + 1).alias("lapsed_period"),
        F.col("revenue_in_category").alias("prev_revenue"),
        F.col("purchases_in_category").alias("prev_purchases"),
    )
    bought = summary.select(CUSTOMER, CATEGORY, PERIOD)
    active = summary.select(CUSTOMER, PERIOD).distinct()
    not_bought = prev.join(
        bought,
        (prev[CUSTOMER] == bought[CUSTOMER])
        & prev[CATEGORY].eqNullSafe(bought[CATEGORY])
        & (prev["lapsed_period"] == bought[PERIOD]),
        "left_anti",
    )
    still_active = not_bought.join(
        active,
        (not_bought[CUSTOMER] == active[CUSTOMER]) & (not_bought["lapsed_period"] == active[PERIOD]),
        "left_semi",
    )
    return still_active.select(CUSTOMER, CATEGORY, "lapsed_period", "prev_revenue", "prev_purchases")


def category_recency(spark: SparkSession, data_dir: str, as_of: dt.date = RECENCY_AS_OF) -> DataFrame:
    """First and last purchase per customer and category, and days since the last one."""
    lines = S.with_category(S.known_customers(receipt_lines(spark, data_dir)))
    return (
        lines.groupBy(CUSTOMER, CATEGORY)
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count_distinct("receipt_number").alias("receipts"),
        )
        .select(
            CUSTOMER,
            CATEGORY,
            "first_date",
            "last_date",
            F.datediff(F.lit(as_of), F.col("last_date")).alias("days_since"),
            "receipts",
        )
    )


def category_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-categories sold but unmapped, and map entries never sold."""
    sales = (
        receipt_lines(spark, data_dir)
        .where(F.col("sub_category").isNotNull())
        .groupBy("sub_category")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_sales").alias("revenue"))
        .withColumn("__in_sales", F.lit(True))
    )
    mapping = category_map(spark, data_dir).withColumn("__in_map", F.lit(True))
    joined = sales.join(mapping, "sub_category", "full_outer")
    return joined.select(
        "sub_category",
        F.coalesce("__in_sales", F.lit(False)).alias("in_sales"),
        F.coalesce("__in_map", F.lit(False)).alias("in_map"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "revenue",
        "department",
    )


def unmapped_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-category values the default map does not know, with volume and a likely intended key."""
    lines = S.known_customers(receipt_lines(spark, data_dir))
    unmapped = lines.where(F.col("sub_category").isNotNull() & ~is_default_map_key("sub_category"))
    return unmapped.groupBy("sub_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("gross_sales").alias("revenue"),
        F.count_distinct(CUSTOMER).alias("customers"),
        F.first(near_map_key("sub_category")).alias("near_key"),
    )


def category_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the period's known customers buying each category, and revenue per buyer."""
    lines = categorized(S.known_customers(receipt_lines(spark, data_dir)))
    per = lines.groupBy(PERIOD, CATEGORY).agg(
        F.count_distinct(CUSTOMER).alias("buyers"),
        F.sum("gross_sales").alias("revenue"),
    )
    shoppers = lines.groupBy(PERIOD).agg(F.count_distinct(CUSTOMER).alias("__shoppers"))
    return per.join(shoppers, PERIOD).select(
        PERIOD,
        CATEGORY,
        "buyers",
        share("buyers", "__shoppers").alias("penetration"),
        "revenue",
        share("revenue", "buyers").alias("revenue_per_buyer"),
    )


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, receipts, buyers and lines per category."""
    lines = S.with_category(receipt_lines(spark, data_dir))
    per = S.totals_and_distincts(
        lines.withColumn("month", F.trunc("transaction_date", "month")),
        ["month", CATEGORY],
        totals={"revenue": F.sum("gross_sales"), "lines": F.count(F.lit(1))},
        distincts={"receipts": "receipt_number", "buyers": CUSTOMER},
    )
    return per.select("month", CATEGORY, "revenue", "receipts", "buyers", "lines")


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and receipts per category with a trailing seven-calendar-day average."""
    daily = (
        S.with_category(receipt_lines(spark, data_dir))
        .groupBy("transaction_date", CATEGORY)
        .agg(F.sum("gross_sales").alias("revenue"), F.count_distinct("receipt_number").alias("receipts"))
    )
    last7 = (
        Window.partitionBy(CATEGORY)
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-6, 0)
    )
    total7 = F.coalesce(F.sum("revenue").over(last7), F.lit(0))
    return daily.select(
        "transaction_date",
        CATEGORY,
        "revenue",
        "receipts",
        (total7.cast("double") / F.lit(7.0)).alias("revenue_7d_avg"),
    )


def anonymous_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per period and category that falls outside customer analytics (anonymous sales)."""
    lines = categorized(receipt_lines(spark, data_dir))
    anonymous = F.col(CUSTOMER).isNull()
    per = lines.groupBy(PERIOD, CATEGORY).agg(
        F.sum("gross_sales").alias("revenue"),
        F.coalesce(F.sum(F.when(anonymous, F.col("gross_sales"))), F.lit(0)).alias("anonymous_revenue"),
        F.count_distinct(F.when(anonymous, F.col("receipt_number"))).alias("anonymous_receipts"),
    )
    return per.select(
        PERIOD,
        CATEGORY,
        "revenue",
        F.col("anonymous_revenue").cast("decimal(28,2)").alias("anonymous_revenue"),
        share("anonymous_revenue", "revenue").alias("anonymous_share"),
        "anonymous_receipts",
    )


def refunds_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund lines and amounts per period and category, and customers net negative there."""
    lines = categorized(S.known_customers(receipt_lines(spark, data_dir)))
    amount = F.col("gross_sales")
    per_customer = lines.groupBy(PERIOD, CATEGORY, CUSTOMER).agg(
        F.count(F.when(amount < 0, F.lit(1))).alias("refund_lines"),
        F.sum(F.when(amount < 0, amount)).alias("refund_amount"),
        F.sum(F.when(amount > 0, amount)).alias("gross_amount"),
        F.sum(amount).alias("net"),
    )
    return per_customer.groupBy(PERIOD, CATEGORY).agg(
        F.sum("refund_lines").alias("refund_lines"),
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("decimal(28,2)").alias("refund_amount"),
        F.coalesce(F.sum("gross_amount"), F.lit(0)).cast("decimal(28,2)").alias("gross_amount"),
        F.count(F.when(F.col("net") < 0, F.lit(1))).alias("net_negative_customers"),
    )


def receipt_category_sets(lines: DataFrame) -> DataFrame:
    """One row per receipt with the sorted set of its categories."""
    return lines.groupBy("receipt_number").agg(F.array_sort(F.collect_set(CATEGORY)).alias("cats"))


def category_pairs(cats: Column) -> Column:
    """All ``(a, b)`` with ``a < b`` from a sorted, distinct category array."""
    return F.flatten(
        F.transform(
            cats,
            lambda a, i: F.transform(
                F.slice(cats, i + 2, F.greatest(F.size(cats) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )


def category_cooccurrence(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """How often two categories share a receipt, with lift, over one fiscal year.

    A receipt's categories are collected into a set (at most the number of
    categories), and the category pairs of that set are counted with partial
    aggregation in the same task, so only one count per pair and task is
    shuffled.
    """
    lines = S.date_range(receipt_lines(spark, data_dir), *fiscal_year_bounds(year))
    lines = lines.where(F.col("receipt_number").isNotNull() & F.col("sub_category").isNotNull())
    sets = receipt_category_sets(S.with_category(lines))
    total = sets.count()
    singles = sets.select(F.explode("cats").alias("category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("receipts")
    )
    pairs = (
        sets.select(F.explode(category_pairs(F.col("cats"))).alias("p"))
        .groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
        .agg(F.count(F.lit(1)).alias("receipts_both"))
    )
    sa = singles.withColumnsRenamed({"category": "category_a", "receipts": "receipts_a"})
    sb = singles.withColumnsRenamed({"category": "category_b", "receipts": "receipts_b"})
    joined = pairs.join(sa, "category_a").join(sb, "category_b")
    return joined.select(
        "category_a",
        "category_b",
        "receipts_both",
        "receipts_a",
        "receipts_b",
        (
            F.col("receipts_both").cast("double")
            * F.lit(float(total))
            / (F.col("receipts_a").cast("double") * F.col("receipts_b").cast("double"))
        ).alias("lift"),
    )


def top_customers_per_category(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers of each category in the report year.

    The rank is compared with a literal, so Spark limits each category to
    ``n`` rows inside every task before the shuffle by category.
    """
    summary = S.category_summary_for_year(receipt_lines(spark, data_dir), REPORT_YEAR)
    ranked = R.rank_within(
        summary.where(F.col("revenue_in_category").isNotNull()),
        [CATEGORY],
        [F.desc("revenue_in_category"), F.desc("purchases_in_category"), F.asc(CUSTOMER)],
        "rank",
    )
    return ranked.where(F.col("rank") <= n).select(
        CATEGORY, "rank", CUSTOMER, "revenue_in_category", "purchases_in_category"
    )


# Reference results in plain SQL (DuckDB dialect), used by the tests.

CATEGORY_GROWTH_YOY_SQL = with_ctes(LINES_CTE) + """
, per AS (SELECT Period, grouped_category, SUM(gross_sales) AS revenue, COUNT(DISTINCT customer_id) AS buyers,
                 COUNT(DISTINCT receipt_number) AS receipts FROM lines GROUP BY Period, grouped_category)
SELECT c.Period, c.grouped_category, c.revenue, p.revenue AS prev_revenue, c.buyers, c.receipts,
       CASE WHEN p.revenue <> 0 THEN CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM per c LEFT JOIN per p ON p.Period = c.Period - 1 AND p.grouped_category IS NOT DISTINCT FROM c.grouped_category
"""

LAPSED_CATEGORIES_SQL = with_ctes(LINES_CTE) + """
, s AS (SELECT customer_id, Period, grouped_category, SUM(gross_sales) AS revenue,
               COUNT(DISTINCT receipt_number) AS purchases
        FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT p.customer_id, p.grouped_category, p.Period + 1 AS lapsed_period, p.revenue AS prev_revenue,
       p.purchases AS prev_purchases
FROM s p
WHERE NOT EXISTS (SELECT 1 FROM s n WHERE n.customer_id = p.customer_id AND n.Period = p.Period + 1
                  AND n.grouped_category IS NOT DISTINCT FROM p.grouped_category)
  AND EXISTS (SELECT 1 FROM s a WHERE a.customer_id = p.customer_id AND a.Period = p.Period + 1)
"""

CATEGORY_RECENCY_SQL = with_ctes(LINES_CTE) + """
SELECT customer_id, grouped_category, MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date,
       CAST(DATE '2025-03-31' - MAX(transaction_date) AS INTEGER) AS days_since,
       COUNT(DISTINCT receipt_number) AS receipts
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, grouped_category
"""

CATEGORY_MAP_COVERAGE_SQL = """
WITH s AS (SELECT sub_category, COUNT(*) AS lines, SUM(gross_sales) AS revenue
           FROM receipt_lines WHERE sub_category IS NOT NULL GROUP BY sub_category)
SELECT COALESCE(s.sub_category, m.sub_category) AS sub_category, s.sub_category IS NOT NULL AS in_sales,
       m.sub_category IS NOT NULL AS in_map, COALESCE(s.lines, 0) AS lines, s.revenue, m.department
FROM s FULL OUTER JOIN category_map m ON s.sub_category = m.sub_category
"""

UNMAPPED_SUBCATEGORIES_SQL = f"""
SELECT sub_category, COUNT(*) AS lines, SUM(gross_sales) AS revenue, COUNT(DISTINCT customer_id) AS customers,
       CASE WHEN upper(regexp_replace(sub_category, '^[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{202f}}\\x{{205f}}\\x{{1680}}\\x{{85}}]+|[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{202f}}\\x{{205f}}\\x{{1680}}\\x{{85}}]+$', '', 'g'))
                 IN {MAP_KEYS_SQL}
            THEN upper(regexp_replace(sub_category, '^[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{202f}}\\x{{205f}}\\x{{1680}}\\x{{85}}]+|[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{202f}}\\x{{205f}}\\x{{1680}}\\x{{85}}]+$', '', 'g')) END AS near_key
FROM receipt_lines
WHERE customer_id IS NOT NULL AND sub_category IS NOT NULL AND sub_category NOT IN {MAP_KEYS_SQL}
GROUP BY sub_category
"""

CATEGORY_PENETRATION_SQL = with_ctes(LINES_CTE) + """
, k AS (SELECT * FROM lines WHERE customer_id IS NOT NULL)
, shoppers AS (SELECT Period, COUNT(DISTINCT customer_id) AS n FROM k GROUP BY Period)
SELECT k.Period, grouped_category, COUNT(DISTINCT customer_id) AS buyers,
       COUNT(DISTINCT customer_id) / ANY_VALUE(shoppers.n) AS penetration, SUM(gross_sales) AS revenue,
       CAST(SUM(gross_sales) AS DOUBLE) / COUNT(DISTINCT customer_id) AS revenue_per_buyer
FROM k JOIN shoppers ON k.Period = shoppers.Period GROUP BY k.Period, grouped_category
"""

CATEGORY_MONTHLY_REVENUE_SQL = with_ctes(LINES_CTE) + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, grouped_category,
       SUM(gross_sales) AS revenue, COUNT(DISTINCT receipt_number) AS receipts,
       COUNT(DISTINCT customer_id) AS buyers, COUNT(*) AS lines
FROM lines GROUP BY ALL
"""

DAILY_CATEGORY_SALES_SQL = with_ctes(LINES_CTE) + """
, d AS (SELECT transaction_date, grouped_category, SUM(gross_sales) AS revenue,
               COUNT(DISTINCT receipt_number) AS receipts FROM lines GROUP BY ALL)
SELECT a.transaction_date, a.grouped_category, ANY_VALUE(a.revenue) AS revenue, ANY_VALUE(a.receipts) AS receipts,
       CAST(COALESCE(SUM(b.revenue), 0) AS DOUBLE) / 7 AS revenue_7d_avg
FROM d a JOIN d b ON b.grouped_category IS NOT DISTINCT FROM a.grouped_category
     AND b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date
GROUP BY a.transaction_date, a.grouped_category
"""

ANONYMOUS_SALES_SHARE_SQL = with_ctes(LINES_CTE) + """
SELECT Period, grouped_category, SUM(gross_sales) AS revenue,
       CAST(COALESCE(SUM(gross_sales) FILTER (WHERE customer_id IS NULL), 0) AS DECIMAL(28,2)) AS anonymous_revenue,
       CASE WHEN SUM(gross_sales) <> 0 THEN
         CAST(COALESCE(SUM(gross_sales) FILTER (WHERE customer_id IS NULL), 0) AS DOUBLE)
         / CAST(SUM(gross_sales) AS DOUBLE) END AS anonymous_share,
       COUNT(DISTINCT receipt_number) FILTER (WHERE customer_id IS NULL) AS anonymous_receipts
FROM lines GROUP BY Period, grouped_category
"""

REFUNDS_BY_CATEGORY_SQL = with_ctes(LINES_CTE) + """
, k AS (SELECT * FROM lines WHERE customer_id IS NOT NULL)
, net AS (SELECT Period, grouped_category, customer_id, SUM(gross_sales) AS net FROM k GROUP BY ALL)
SELECT k.Period, k.grouped_category, COUNT(*) FILTER (WHERE gross_sales < 0) AS refund_lines,
       CAST(COALESCE(SUM(gross_sales) FILTER (WHERE gross_sales < 0), 0) AS DECIMAL(28,2)) AS refund_amount,
       CAST(COALESCE(SUM(gross_sales) FILTER (WHERE gross_sales > 0), 0) AS DECIMAL(28,2)) AS gross_amount,
       ANY_VALUE((SELECT COUNT(*) FROM net WHERE net.Period = k.Period
                  AND net.grouped_category IS NOT DISTINCT FROM k.grouped_category AND net.net < 0))
         AS net_negative_customers
FROM k GROUP BY k.Period, k.grouped_category
"""

CATEGORY_COOCCURRENCE_SQL = with_ctes(LINES_CTE, FY2024_CTE.replace(" AND customer_id IS NOT NULL", "")) + """
, rc AS (SELECT DISTINCT receipt_number, grouped_category FROM fy
         WHERE receipt_number IS NOT NULL AND sub_category IS NOT NULL)
, tot AS (SELECT COUNT(DISTINCT receipt_number) AS n FROM rc)
, single AS (SELECT grouped_category, COUNT(*) AS receipts FROM rc GROUP BY grouped_category)
, pairs AS (SELECT a.grouped_category AS category_a, b.grouped_category AS category_b, COUNT(*) AS receipts_both
            FROM rc a JOIN rc b ON a.receipt_number = b.receipt_number AND a.grouped_category < b.grouped_category
            GROUP BY ALL)
SELECT category_a, category_b, receipts_both, sa.receipts AS receipts_a, sb.receipts AS receipts_b,
       CAST(receipts_both AS DOUBLE) * (SELECT n FROM tot) / (CAST(sa.receipts AS DOUBLE) * sb.receipts) AS lift
FROM pairs JOIN single sa ON sa.grouped_category = category_a JOIN single sb ON sb.grouped_category = category_b
"""

TOP_CUSTOMERS_PER_CATEGORY_SQL = with_ctes(LINES_CTE, FY2024_CTE) + """
, s AS (SELECT customer_id, grouped_category, SUM(gross_sales) AS revenue_in_category,
               COUNT(DISTINCT receipt_number) AS purchases_in_category FROM fy GROUP BY ALL)
SELECT grouped_category, CAST(rank AS INTEGER) AS rank, customer_id, revenue_in_category, purchases_in_category
FROM (SELECT *, row_number() OVER (PARTITION BY grouped_category ORDER BY revenue_in_category DESC,
                                   purchases_in_category DESC, customer_id) AS rank
      FROM s WHERE revenue_in_category IS NOT NULL)
WHERE rank <= 10
"""
