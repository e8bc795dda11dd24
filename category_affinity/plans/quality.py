"""Loading and data-quality jobs for raw till lines.

``ingest_receipt_lines`` is the loader: a declared schema, a quarantine for
unusable lines, de-duplication of re-delivered lines and storage by fiscal
year.  The reports profile the raw data per fiscal period: quality issues,
late loading, headline totals, and the summary as it stood at an ingestion
cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.functions.categories import is_default_map_key, is_nonstandard_text
from category_affinity.functions.fiscal import fiscal_period, utc_date
from category_affinity.operators import summary as S
from category_affinity.plans.common import read_back, receipt_lines
from category_affinity.plans.sql_fragments import LINES_CTE, MAP_KEYS_SQL, PERIOD_SUMMARY_CTE, with_ctes
from category_affinity.sources.schemas import RECEIPT_LINES
from category_affinity.sources.workspace import work_dir
from category_affinity.sources.writers import overwrite_partitions

# Earliest business day a till line may carry; older dates come from tills whose clock was reset.
EARLIEST_VALID_DATE = dt.date(2000, 1, 1)

# Default ingestion cutoff for the as-of summary: one month after FY2024 closed.
DEFAULT_CUTOFF = dt.datetime(2024, 4, 30)

LINE_COLUMNS = [f.name for f in RECEIPT_LINES.fields]


def unusable_reasons(lines: DataFrame) -> F.Column:
    """Array of the reasons a line cannot be used (empty when it is usable)."""
    checks = [
        ("missing_receipt", F.col("receipt_number").isNull()),
        ("missing_amount", F.col("gross_sales").isNull()),
        ("date_before_2000", F.col("transaction_date") < F.lit(EARLIEST_VALID_DATE)),
        ("date_after_ingestion", F.col("transaction_date") > utc_date("ingested_at")),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(reasons, lambda r: r.isNotNull())


def ingest_lines(lines: DataFrame, clean_path: str, quarantine_path: str) -> tuple[str, str]:
    """Split lines into clean (one per ``line_id``) and quarantined, stored by fiscal year.

    Both tables are written with dynamic partition overwrite, so rerunning on
    the same input leaves them unchanged.  De-duplication shuffles on
    ``line_id`` only, which spreads evenly whatever the customer skew.
    """
    tagged = lines.withColumn("__reasons", unusable_reasons(lines)).withColumn(
        "fiscal_year", fiscal_period("transaction_date")
    )
    clean = tagged.where(F.size("__reasons") == 0).drop("__reasons").dropDuplicates(["line_id"])
    quarantine = tagged.where(F.size("__reasons") > 0).withColumnRenamed("__reasons", "reasons")
    overwrite_partitions(clean, clean_path, "fiscal_year")
    overwrite_partitions(quarantine, quarantine_path, "fiscal_year")
    return clean_path, quarantine_path


def ingest_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw lines with the declared schema; return the stored clean lines."""
    root = work_dir(spark, "ingest_receipt_lines")
    clean, _ = ingest_lines(receipt_lines(spark, data_dir), f"{root}/clean", f"{root}/quarantine")
    return read_back(spark, clean, [*LINE_COLUMNS, "fiscal_year"])


def receipt_lines_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal period: missing fields, repeats, refunds, odd categories, placeholder-free counts."""
    lines = S.with_period(receipt_lines(spark, data_dir))
    amount, sub = F.col("gross_sales"), F.col("sub_category")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return lines.groupBy("Period").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.count_distinct("line_id")).alias("repeated_lines"),
        count_if(F.col("customer_id").isNull()).alias("null_customer"),
        count_if(F.col("receipt_number").isNull()).alias("null_receipt"),
        count_if(sub.isNull()).alias("null_category"),
        count_if(amount.isNull()).alias("null_amount"),
        count_if(amount < 0).alias("negative_amount"),
        count_if(amount == 0).alias("zero_amount"),
        count_if(sub.isNotNull() & ~is_default_map_key(sub)).alias("offmap_category"),
        count_if(is_nonstandard_text(sub)).alias("nonstandard_text"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal period: lines and revenue loaded after the period closed, and the latest load."""
    lines = S.with_period(receipt_lines(spark, data_dir))
    closes = F.make_timestamp(F.col("Period"), F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.col("ingested_at") >= closes
    return lines.groupBy("Period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.sum(F.when(late, F.col("gross_sales"))).alias("late_revenue"),
        F.max(F.datediff(utc_date("ingested_at"), F.col("transaction_date"))).alias("max_delay_days"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per fiscal period."""
    lines = S.with_period(receipt_lines(spark, data_dir))
    amount = F.col("gross_sales")
    return lines.groupBy("Period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount).alias("revenue"),
        F.count_distinct("receipt_number").alias("receipts"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNotNull(), amount)), F.lit(0))
        .cast("decimal(28,2)")
        .alias("known_revenue"),
        F.coalesce(F.sum(F.when(is_default_map_key("sub_category"), amount)), F.lit(0))
        .cast("decimal(28,2)")
        .alias("mapped_revenue"),
    )


def _moment(cutoff: dt.datetime) -> F.Column:
    """A cutoff as a timestamp; without a zone it means UTC, as the loader's times do."""
    return F.lit(str(cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.UTC))).cast("timestamp")


def loaded_by(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Lines the loader had received before ``cutoff``."""
    return lines.where(F.col("ingested_at") < _moment(cutoff))


def summary_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The per-period category summary as it stood at an ingestion cutoff."""
    return S.category_summary_by_period(loaded_by(receipt_lines(spark, data_dir), cutoff))


def summary_restatement_delta(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Summary figures that changed because lines arrived after the cutoff.

    Both versions come from one aggregation over one scan: the "before"
    figures are conditional aggregates over the lines loaded by the cutoff,
    so no second pass and no join are needed.  Lines are first added up per
    receipt, which turns both distinct counts into plain ones.
    """
    lines = S.with_category(S.with_period(S.known_customers(receipt_lines(spark, data_dir))))
    before = F.col("ingested_at") < _moment(cutoff)
    keys = ["customer_id", "Period", "grouped_category"]
    receipts = lines.groupBy(*keys, "receipt_number").agg(
        F.sum(F.when(before, F.col("gross_sales"))).alias("__before"),
        F.sum("gross_sales").alias("__after"),
        F.max(before).alias("__seen"),
    )
    per = receipts.groupBy(*keys).agg(
        F.sum("__before").cast("decimal(28,2)").alias("revenue_before"),
        F.sum("__after").cast("decimal(28,2)").alias("revenue_after"),
        F.count(F.when(F.col("__seen"), F.col("receipt_number"))).alias("purchases_before"),
        F.count("receipt_number").alias("purchases_after"),
        F.max("__seen").alias("__seen_before"),
    )
    changed = (
        ~F.col("__seen_before")
        | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
        | (F.col("purchases_before") != F.col("purchases_after"))
    )
    return per.where(changed).select(
        "customer_id",
        "Period",
        "grouped_category",
        "revenue_before",
        "revenue_after",
        (F.col("revenue_after") - F.col("revenue_before")).alias("revenue_change"),
        "purchases_before",
        "purchases_after",
        (F.col("purchases_after") - F.col("purchases_before")).alias("purchases_change"),
    )


# Reference results in plain SQL (DuckDB dialect), used by the tests.

INGEST_RECEIPT_LINES_SQL = with_ctes(LINES_CTE) + """
SELECT DISTINCT line_id, receipt_number, customer_id, transaction_date, sub_category, gross_sales, ingested_at,
       Period AS fiscal_year
FROM lines
WHERE receipt_number IS NOT NULL AND gross_sales IS NOT NULL AND transaction_date >= DATE '2000-01-01'
  AND transaction_date <= CAST(ingested_at AS DATE)
"""

RECEIPT_LINES_QUALITY_REPORT_SQL = with_ctes(LINES_CTE) + f"""
SELECT Period, COUNT(*) AS lines, COUNT(*) - COUNT(DISTINCT line_id) AS repeated_lines,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       COUNT(*) FILTER (WHERE receipt_number IS NULL) AS null_receipt,
       COUNT(*) FILTER (WHERE sub_category IS NULL) AS null_category,
       COUNT(*) FILTER (WHERE gross_sales IS NULL) AS null_amount,
       COUNT(*) FILTER (WHERE gross_sales < 0) AS negative_amount,
       COUNT(*) FILTER (WHERE gross_sales = 0) AS zero_amount,
       COUNT(*) FILTER (WHERE sub_category NOT IN {MAP_KEYS_SQL}) AS offmap_category,
       COUNT(*) FILTER (WHERE sub_category <> upper(regexp_replace(sub_category,
           '^[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{202f}}\\x{{205f}}\\x{{1680}}\\x{{85}}]+|[\\s\\x{{a0}}\\x{{2000}}-\\x{{200a}}\\x{{3000}}\\x{{202f}}\\x{{205f}}\\x{{1680}}\\x{{85}}]+$', '', 'g'))
           OR regexp_matches(sub_category, '[^\\x00-\\x7F]')) AS nonstandard_text
FROM lines GROUP BY Period
"""

LATE_ARRIVAL_REPORT_SQL = with_ctes(LINES_CTE) + """
SELECT Period, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE ingested_at >= make_timestamp(Period, 4, 1, 0, 0, 0)) AS late_lines,
       SUM(gross_sales) FILTER (WHERE ingested_at >= make_timestamp(Period, 4, 1, 0, 0, 0)) AS late_revenue,
       CAST(MAX(CAST(ingested_at AS DATE) - transaction_date) AS INTEGER) AS max_delay_days,
       MAX(ingested_at) AS last_ingested_at
FROM lines GROUP BY Period
"""

PERIOD_TOTALS_SQL = with_ctes(LINES_CTE) + f"""
SELECT Period, COUNT(*) AS lines, SUM(gross_sales) AS revenue, COUNT(DISTINCT receipt_number) AS receipts,
       COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(gross_sales) FILTER (WHERE customer_id IS NOT NULL), 0) AS DECIMAL(28,2)) AS known_revenue,
       CAST(COALESCE(SUM(gross_sales) FILTER (WHERE sub_category IN {MAP_KEYS_SQL}), 0) AS DECIMAL(28,2))
         AS mapped_revenue
FROM lines GROUP BY Period
"""

SUMMARY_AS_OF_SQL = (
    with_ctes(LINES_CTE.replace("FROM receipt_lines)", "FROM receipt_lines WHERE ingested_at < TIMESTAMP '2024-04-30 00:00:00')"), PERIOD_SUMMARY_CTE)
    + "SELECT customer_id, Period, grouped_category, revenue_in_category, purchases_in_category FROM psum"
)

SUMMARY_RESTATEMENT_DELTA_SQL = with_ctes(LINES_CTE, PERIOD_SUMMARY_CTE) + """
, b AS (SELECT customer_id, Period, grouped_category, SUM(gross_sales) AS revenue,
               COUNT(DISTINCT receipt_number) AS purchases
        FROM lines WHERE customer_id IS NOT NULL AND ingested_at < TIMESTAMP '2024-04-30 00:00:00' GROUP BY ALL)
SELECT a.customer_id, a.Period, a.grouped_category, b.revenue AS revenue_before, a.revenue_in_category AS revenue_after,
       a.revenue_in_category - b.revenue AS revenue_change, COALESCE(b.purchases, 0) AS purchases_before,
       a.purchases_in_category AS purchases_after, a.purchases_in_category - COALESCE(b.purchases, 0) AS purchases_change
FROM psum a LEFT JOIN b ON a.customer_id = b.customer_id AND a.Period = b.Period
     AND a.grouped_category IS NOT DISTINCT FROM b.grouped_category
WHERE b.customer_id IS NULL OR a.revenue_in_category IS DISTINCT FROM b.revenue
   OR a.purchases_in_category <> b.purchases
"""
