"""Maintaining and reading the stored mission history.

The scoring job appends, so reruns leave copies and restatements leave
conflicting rows.  These jobs repair, merge and overwrite that history by
Period partition, serve each customer's latest mission, and reconcile the
stored figures with figures recomputed from raw lines.

Every write goes through a staging folder first, so a job never overwrites
the partitions it is reading, and every merge is idempotent: rerunning it
with the same new rows leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.functions.scores import null_if_nan
from category_affinity.operators import extract as X
from category_affinity.operators import scoring as R
from category_affinity.operators import summary as S
from category_affinity.plans.common import mission_history, read_back, receipt_lines, summary_extract
from category_affinity.plans.missions import MISSIONS_SQL_PREFIX, compute_missions_by_period
from category_affinity.plans.sql_fragments import LINES_CTE, PERIOD_SUMMARY_CTE, parsed_number, with_ctes
from category_affinity.plans.stage_two import SUMMARY_EXTRACT_CURRENT_SQL
from category_affinity.sources.schemas import MISSION_HISTORY
from category_affinity.sources.tables import path_exists
from category_affinity.sources.workspace import work_dir
from category_affinity.sources.writers import overwrite_partitions

HISTORY_COLUMNS = [f.name for f in MISSION_HISTORY.fields]
KEY = ["customer", "Period"]


def as_history_rows(missions: DataFrame) -> DataFrame:
    """Missions in the stored layout: money and counts as float, other figures as double."""
    return missions.select(
        "customer",
        "shopping_mission",
        F.col("mission_revenue").cast("float").alias("mission_revenue"),
        F.col("mission_purchases").cast("float").alias("mission_purchases"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("revenue_percentage").cast("double").alias("revenue_percentage"),
        F.col("total_purchases").cast("double").alias("total_purchases"),
        F.col("purchase_percentage").cast("double").alias("purchase_percentage"),
        F.col("mission_metric").cast("double").alias("mission_metric"),
        F.col("Period").cast("int").alias("Period"),
    )


def _stage_and_overwrite(spark: SparkSession, rows: DataFrame, table_path: str) -> str:
    staging = work_dir(spark, "history_staging")
    rows.write.parquet(staging)
    overwrite_partitions(spark.read.parquet(staging).select(*HISTORY_COLUMNS), table_path, "Period")
    return table_path


def read_history_table(spark: SparkSession, table_path: str) -> DataFrame:
    """A stored history table (Parquet partitioned by Period) with its declared schema."""
    return spark.read.schema(MISSION_HISTORY).parquet(table_path).select(*HISTORY_COLUMNS)


def upsert_missions(spark: SparkSession, table_path: str, new_rows: DataFrame) -> str:
    """Replace each (customer, Period) of ``new_rows`` in the stored table; keep all other rows.

    Only the Periods that receive new rows are rewritten.
    """
    new_rows = as_history_rows(new_rows)
    if path_exists(spark, table_path):
        stored = read_history_table(spark, table_path)
        touched = new_rows.select("Period").distinct()
        kept = stored.join(touched, "Period", "left_semi").join(new_rows.select(*KEY), KEY, "left_anti")
        merged = new_rows.unionByName(kept)
    else:
        merged = new_rows
    return _stage_and_overwrite(spark, merged, table_path)


def overwrite_mission_periods(spark: SparkSession, table_path: str, new_rows: DataFrame) -> str:
    """Replace whole Period partitions with ``new_rows``; Periods not recomputed stay as they are."""
    return _stage_and_overwrite(spark, as_history_rows(new_rows), table_path)


def _stored_copy(spark: SparkSession, data_dir: str, job: str) -> str:
    """The stored history, copied into a table this job may rewrite."""
    path = work_dir(spark, job)
    overwrite_partitions(mission_history(spark, data_dir), path, "Period")
    return path


def mission_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge freshly computed missions into the stored history, keyed by customer and Period."""
    table = _stored_copy(spark, data_dir, "mission_history_upsert")
    upsert_missions(spark, table, compute_missions_by_period(receipt_lines(spark, data_dir)))
    return read_history_table(spark, table)


def mission_history_overwrite_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun-safe write: recomputed Periods replace their partitions of the stored history."""
    table = _stored_copy(spark, data_dir, "mission_history_overwrite_periods")
    overwrite_mission_periods(spark, table, compute_missions_by_period(receipt_lines(spark, data_dir)))
    return read_history_table(spark, table)


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct history row; ``conflicting`` marks keys with several distinct rows.

    Grouping compares NULL with NULL and NaN with NaN as equal.  The window
    that flags conflicts spans one customer and Period, a handful of rerun
    rows at most.
    """
    distinct = history.select(*HISTORY_COLUMNS).distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return distinct.withColumn("conflicting", versions > 1)


def mission_history_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rerun copies from the history and rewrite it partitioned by Period."""
    path = work_dir(spark, "mission_history_dedupe")
    overwrite_partitions(dedupe_history(mission_history(spark, data_dir)), path, "Period")
    return read_back(spark, path, [*HISTORY_COLUMNS, "conflicting"])


def stored_mission_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missions per Period in the stored history, each customer counted once despite copies."""
    history = mission_history(spark, data_dir)
    rows = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    mission = F.col("shopping_mission")
    # Distinct missions of the customer in the Period, NULL counted as a value.
    per_key = Window.partitionBy(*KEY)
    missions_of_key = F.size(F.collect_set(mission).over(per_key)) + F.max(
        F.when(mission.isNull(), 1).otherwise(0)
    ).over(per_key)
    flagged = rows.withColumn("__missions", missions_of_key)
    return flagged.groupBy("Period", "shopping_mission").agg(
        F.count_distinct("customer").alias("customers"),
        F.sum("__copies").alias("rows"),
        F.count_distinct(F.when(F.col("__missions") > 1, F.col("customer"))).alias("conflicted_customers"),
        F.avg(null_if_nan("mission_metric")).alias("avg_metric"),
    )


def current_mission_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent stored mission and how many Periods they appear in."""
    history = mission_history(spark, data_dir)
    # Rows tied on metric, revenue and mission but differing elsewhere are ordered by the
    # remaining figures (greatest first), so the pick is deterministic.
    rest = ["mission_purchases", "total_revenue", "revenue_percentage", "total_purchases", "purchase_percentage"]
    order = [
        F.desc("Period"),
        *R.winner_order("mission_metric", "mission_revenue", "shopping_mission"),
        *[F.desc_nulls_last(null_if_nan(c)) for c in rest],
    ]
    # A customer's history is one row per Period and rerun: the window stays small.
    periods = F.size(F.collect_set("Period").over(Window.partitionBy("customer")))
    ranked = R.rank_within(history.withColumn("periods", periods.cast("bigint")), ["customer"], order, "__pos")
    return ranked.where(F.col("__pos") == 1).select(*HISTORY_COLUMNS, "periods")


def _common_periods(a: DataFrame, b: DataFrame, period_col: str = "Period") -> DataFrame:
    return a.select(period_col).distinct().join(b.select(period_col).distinct(), period_col, "inner")


def mission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus recomputed missions for the Periods both cover, listing every disagreement."""
    stored_rows = mission_history(spark, data_dir).select("customer", "Period", "shopping_mission").distinct()
    recomputed = compute_missions_by_period(receipt_lines(spark, data_dir)).select(
        "customer", "Period", F.col("shopping_mission").alias("recomputed_mission")
    )
    periods = _common_periods(stored_rows, recomputed)
    stored = (
        stored_rows.join(periods, "Period", "left_semi")
        .groupBy("customer", "Period")
        .agg(
            F.array_sort(F.collect_set("shopping_mission")).alias("stored_missions"),
            F.max(F.col("shopping_mission").isNull()).alias("__stored_null"),
            F.lit(True).alias("__stored"),
        )
    )
    recomputed = recomputed.join(periods, "Period", "left_semi").withColumn("__recomputed", F.lit(True))
    both = stored.join(recomputed, ["customer", "Period"], "full_outer")
    rec = F.col("recomputed_mission")
    agrees = F.when(rec.isNull(), F.col("__stored_null")).otherwise(F.array_contains("stored_missions", rec))
    status = (
        F.when(F.col("__recomputed").isNull(), F.lit("only_stored"))
        .when(F.col("__stored").isNull(), F.lit("only_recomputed"))
        .when(~agrees, F.lit("changed"))
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "customer",
            "Period",
            F.coalesce("stored_missions", F.array().cast("array<string>")).alias("stored_missions"),
            "recomputed_mission",
            "status",
        )
    )


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current crawled summary versus the summary recomputed from raw lines, per key and Period."""
    keys = ["customer_id", "Period", "grouped_category"]
    extract = X.current_state(summary_extract(spark, data_dir)).select(
        *keys,
        F.expr("1").alias("__extract"),
        X.parse_number_text("category_revenue", "decimal(28,2)").alias("extract_revenue"),
        X.parse_number_text("category_purchases", "decimal(38,6)").cast("bigint").alias("extract_purchases"),
    )
    lines = S.category_summary_by_period(receipt_lines(spark, data_dir)).select(
        *keys,
        F.expr("1").alias("__lines"),
        F.col("revenue_in_category").alias("lines_revenue"),
        F.col("purchases_in_category").alias("lines_purchases"),
    )
    periods = _common_periods(extract, lines)
    e = extract.join(periods, "Period", "left_semi").withColumnsRenamed({k: f"e_{k}" for k in keys})
    l = lines.join(periods, "Period", "left_semi").withColumnsRenamed({k: f"l_{k}" for k in keys})
    cond = (
        F.col("e_customer_id").eqNullSafe(F.col("l_customer_id"))
        & (F.col("e_Period") == F.col("l_Period"))
        & F.col("e_grouped_category").eqNullSafe(F.col("l_grouped_category"))
    )
    both = e.join(l, cond, "full_outer")
    differs = (
        F.col("__extract").isNull()
        | F.col("__lines").isNull()
        | ~F.col("extract_revenue").eqNullSafe(F.col("lines_revenue"))
        | ~F.col("extract_purchases").eqNullSafe(F.col("lines_purchases"))
    )
    return both.where(differs).select(
        *[F.coalesce(f"e_{k}", f"l_{k}").alias(k) for k in keys],
        "extract_revenue",
        "lines_revenue",
        "extract_purchases",
        "lines_purchases",
    )


# Reference results in plain SQL (DuckDB dialect), used by the tests.

_HIST = ", ".join(HISTORY_COLUMNS)

MISSION_HISTORY_DEDUPE_SQL = f"""
WITH d AS (SELECT DISTINCT {_HIST} FROM mission_history)
SELECT *, COUNT(*) OVER (PARTITION BY customer, Period) > 1 AS conflicting FROM d
"""

STORED_MISSION_DISTRIBUTION_SQL = f"""
WITH d AS (SELECT DISTINCT {_HIST} FROM mission_history),
k AS (SELECT customer, Period, COUNT(DISTINCT COALESCE(shopping_mission, chr(0))) AS n FROM d GROUP BY ALL),
r AS (SELECT Period, shopping_mission, COUNT(*) AS rows FROM mission_history GROUP BY ALL)
SELECT d.Period, d.shopping_mission, COUNT(DISTINCT d.customer) AS customers, ANY_VALUE(r.rows) AS rows,
       COUNT(DISTINCT d.customer) FILTER (WHERE k.n > 1) AS conflicted_customers,
       AVG(CASE WHEN isnan(mission_metric) THEN NULL ELSE mission_metric END) AS avg_metric
FROM d JOIN k ON d.customer = k.customer AND d.Period = k.Period
JOIN r ON r.Period = d.Period AND r.shopping_mission IS NOT DISTINCT FROM d.shopping_mission
GROUP BY d.Period, d.shopping_mission
"""

CURRENT_MISSION_LOOKUP_SQL = f"""
SELECT {_HIST}, COUNT(DISTINCT Period) OVER (PARTITION BY customer) AS periods
FROM mission_history
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY Period DESC,
          CASE WHEN isnan(mission_metric) THEN NULL ELSE mission_metric END DESC NULLS LAST,
          CASE WHEN isnan(mission_revenue) THEN NULL ELSE mission_revenue END DESC NULLS LAST,
          shopping_mission ASC NULLS LAST,
          CASE WHEN isnan(mission_purchases) THEN NULL ELSE mission_purchases END DESC NULLS LAST,
          CASE WHEN isnan(total_revenue) THEN NULL ELSE total_revenue END DESC NULLS LAST,
          CASE WHEN isnan(revenue_percentage) THEN NULL ELSE revenue_percentage END DESC NULLS LAST,
          CASE WHEN isnan(total_purchases) THEN NULL ELSE total_purchases END DESC NULLS LAST,
          CASE WHEN isnan(purchase_percentage) THEN NULL ELSE purchase_percentage END DESC NULLS LAST) = 1
"""

_NEW_HISTORY_ROWS = """new AS (SELECT customer, shopping_mission, CAST(mission_revenue AS FLOAT) AS mission_revenue,
   CAST(mission_purchases AS FLOAT) AS mission_purchases, CAST(total_revenue AS DOUBLE) AS total_revenue,
   revenue_percentage, CAST(total_purchases AS DOUBLE) AS total_purchases, purchase_percentage, mission_metric,
   Period FROM missions)"""

MISSION_HISTORY_UPSERT_SQL = MISSIONS_SQL_PREFIX + ", " + _NEW_HISTORY_ROWS + f"""
SELECT * FROM new
UNION ALL
SELECT {_HIST} FROM mission_history h
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.customer = h.customer AND n.Period = h.Period)
"""

MISSION_HISTORY_OVERWRITE_PERIODS_SQL = MISSIONS_SQL_PREFIX + ", " + _NEW_HISTORY_ROWS + f"""
SELECT * FROM new
UNION ALL
SELECT {_HIST} FROM mission_history h WHERE h.Period NOT IN (SELECT DISTINCT Period FROM new)
"""

MISSION_RECONCILIATION_SQL = MISSIONS_SQL_PREFIX + """
, p AS (SELECT DISTINCT Period FROM mission_history INTERSECT SELECT DISTINCT Period FROM missions)
, s AS (SELECT customer, Period, list_sort(list_distinct(list(shopping_mission))) AS stored_missions,
               bool_or(shopping_mission IS NULL) AS has_null
        FROM mission_history WHERE Period IN (SELECT Period FROM p) GROUP BY ALL)
, r AS (SELECT customer, Period, shopping_mission FROM missions WHERE Period IN (SELECT Period FROM p))
SELECT COALESCE(s.customer, r.customer) AS customer, COALESCE(s.Period, r.Period) AS Period,
       COALESCE(s.stored_missions, []) AS stored_missions, r.shopping_mission AS recomputed_mission,
       CASE WHEN r.customer IS NULL THEN 'only_stored' WHEN s.customer IS NULL THEN 'only_recomputed'
            ELSE 'changed' END AS status
FROM s FULL OUTER JOIN r ON s.customer = r.customer AND s.Period = r.Period
WHERE r.customer IS NULL OR s.customer IS NULL
   OR (r.shopping_mission IS NULL AND NOT s.has_null)
   OR (r.shopping_mission IS NOT NULL AND NOT list_contains(s.stored_missions, r.shopping_mission))
"""

SUMMARY_RECONCILIATION_SQL = with_ctes(LINES_CTE, PERIOD_SUMMARY_CTE) + f"""
, cur AS ({SUMMARY_EXTRACT_CURRENT_SQL})
, e AS (SELECT customer_id, Period, grouped_category,
               {parsed_number('category_revenue', 'DECIMAL(28,2)')} AS extract_revenue,
               CAST({parsed_number('category_purchases', 'DECIMAL(38,6)')} AS BIGINT) AS extract_purchases FROM cur)
, p AS (SELECT DISTINCT Period FROM e INTERSECT SELECT DISTINCT Period FROM psum)
, l AS (SELECT * FROM psum WHERE Period IN (SELECT Period FROM p))
, e2 AS (SELECT * FROM e WHERE Period IN (SELECT Period FROM p))
SELECT COALESCE(e2.customer_id, l.customer_id) AS customer_id, COALESCE(e2.Period, l.Period) AS Period,
       COALESCE(e2.grouped_category, l.grouped_category) AS grouped_category, extract_revenue,
       l.revenue_in_category AS lines_revenue, extract_purchases, l.purchases_in_category AS lines_purchases
FROM e2 FULL OUTER JOIN l ON e2.customer_id IS NOT DISTINCT FROM l.customer_id AND e2.Period = l.Period
     AND e2.grouped_category IS NOT DISTINCT FROM l.grouped_category
WHERE e2.Period IS NULL OR l.Period IS NULL OR extract_revenue IS DISTINCT FROM l.revenue_in_category
   OR extract_purchases IS DISTINCT FROM l.purchases_in_category
"""
