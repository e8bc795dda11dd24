"""Alerts for customers who have bought nothing for some time.

An alert is due n days after a purchase that no other one followed, without any
new line of that customer.  Lines may arrive years late, and then withdraw alerts
that they disprove.  Event-time timers cannot do this: a watermark that lets
alerts out drops such lines.  So the days of purchase are stored by month, and each
batch asks two questions of the months concerned only: which days have now been
followed by n days, and which days have a new purchase on them or close after
them.  What the answers change is appended to a feed, under the batch's own id, so a
replay after a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.operators import summary as S
from category_affinity.operators.parts import parts_for
from category_affinity.sources.tables import path_exists
from category_affinity.streaming.batches import BATCH_COL, gathered, run_available, store_batch
from category_affinity.streaming.lines import line_stream

# Tills with a reset clock date their sales before this day.
FIRST_VALID_DAY = dt.date(2000, 1, 1)
SILENT_DAYS = 90

ALERT_COLUMNS = ["customer_id", "last_purchase", "alert_date"]
FEED_SCHEMA = f"customer_id string, last_purchase date, alert_date date, withdrawn boolean, month string, {BATCH_COL} int"


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def _months_between(first: Column, last: Column) -> Column:
    return F.transform(F.sequence(F.trunc(first, "month"), last, F.expr("INTERVAL 1 MONTH")), _month)


class SilenceWatcher:
    """``foreachBatch`` handler keeping the feed of alerts and withdrawals current."""

    def __init__(self, root: str, silent_days: int = SILENT_DAYS):
        self.days = f"{root}/days"
        self.clock = f"{root}/clock"
        self.feed = f"{root}/feed"
        self.silent_days = silent_days

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, n = batch.sparkSession, self.silent_days
        batch = batch.where(F.col("transaction_date") >= F.lit(FIRST_VALID_DAY))
        before = self._today(spark, epoch_id)
        latest = batch.agg(F.max("transaction_date").alias("today"))
        latest.write.mode("overwrite").parquet(f"{self.clock}/{BATCH_COL}={epoch_id}")
        now = self._today(spark, epoch_id + 1)
        if now is None:
            return
        day = F.col("transaction_date")
        new = S.known_customers(batch).select("customer_id", "transaction_date", _month(day).alias("month"))
        parts, months = parts_for(batch), new.select("month").distinct().count()
        new = new.repartition(parts, "customer_id", "transaction_date").distinct()
        store_batch(gathered(new, "month", months, "customer_id", parts), epoch_id, self.days, "month")
        if not path_exists(spark, self.days):
            return

        due_after = F.date_sub(F.lit(before or FIRST_VALID_DAY), n)
        near = new.select(F.explode(_months_between(F.date_sub(day, n), F.date_add(day, n))).alias("month"))
        due = spark.range(1).select(F.explode(_months_between(due_after, F.lit(now))).alias("month"))
        months = [row[0] for row in near.union(due).distinct().collect()]
        schema = f"customer_id string, transaction_date date, month string, {BATCH_COL} int"
        stored = spark.read.schema(schema).parquet(self.days).where(F.col("month").isin(months) & (F.col(BATCH_COL) <= epoch_id))
        parts = max(parts, parts_for(stored))
        touched = new.select("customer_id").repartition(parts, "customer_id").distinct().withColumn("touched", F.lit(True))
        known = (
            stored.repartition(parts, "customer_id")
            .join(touched, "customer_id", "left")
            .where((day > due_after) | F.col("touched"))
            .groupBy("customer_id", "transaction_date")
            .agg(F.max(F.col(BATCH_COL) == epoch_id).alias("new"))
        )
        by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date"))
        passed = F.date_add(day, n) <= F.lit(now)
        asked = known.select(
            "customer_id",
            day.alias("last_purchase"),
            F.max("new").over(by_day.rangeBetween(0, n)).alias("near"),
            (passed & (F.count(F.lit(1)).over(by_day.rangeBetween(1, n)) == 0)).alias("silent"),
        ).where(F.col("near") | ((F.col("last_purchase") > due_after) & F.col("silent")))
        told = self._told(spark, epoch_id, months)
        changes = asked.repartition(parts, "customer_id", "last_purchase").join(told, ["customer_id", "last_purchase"], "left").where(
            F.col("silent") != F.coalesce("alerted", F.lit(False))
        )
        last = F.col("last_purchase")
        told_now = changes.select(
            "customer_id",
            last,
            F.date_add(last, n).alias("alert_date"),
            (~F.col("silent")).alias("withdrawn"),
            _month(last).alias("month"),
        )
        store_batch(gathered(told_now, "month", len(months), "customer_id", parts), epoch_id, self.feed, "month")

    def _today(self, spark: SparkSession, epoch_id: int) -> dt.date | None:
        """The latest day sold on in the batches before ``epoch_id``."""
        if not path_exists(spark, self.clock):
            return None
        clock = spark.read.schema(f"today date, {BATCH_COL} int").parquet(self.clock)
        return clock.where(F.col(BATCH_COL) < epoch_id).agg(F.max("today")).first()[0]

    def _told(self, spark: SparkSession, epoch_id: int, months: list[str] | None = None) -> DataFrame:
        """Whether the batches before ``epoch_id`` left an alert standing for each purchase they reported."""
        feed = spark.createDataFrame([], FEED_SCHEMA)
        if path_exists(spark, self.feed):
            feed = spark.read.schema(FEED_SCHEMA).parquet(self.feed).where(F.col(BATCH_COL) < epoch_id)
        if months is not None:
            feed = feed.where(F.col("month").isin(months))
        feed = feed.repartition(parts_for(feed), "customer_id", "last_purchase")
        return feed.groupBy("customer_id", "last_purchase").agg((~F.max_by("withdrawn", BATCH_COL)).alias("alerted"))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Alerts that no later line has disproved."""
        standing = self._told(spark, 2**31 - 1).where("alerted")
        return standing.withColumn("alert_date", F.date_add("last_purchase", self.silent_days)).select(*ALERT_COLUMNS)


def silent_customers(
    spark: SparkSession, landing_dir: str, root: str, silent_days: int = SILENT_DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Process the files in ``landing_dir``, oldest first; return the alerts that stand."""
    watcher = SilenceWatcher(root, silent_days)
    run_available(line_stream(spark, landing_dir, files_per_batch), watcher, f"{root}/checkpoint")
    return watcher.alerts(spark)


# Reference result in plain SQL (DuckDB dialect), used by the tests.

SILENT_CUSTOMERS_SQL = """
WITH l AS (SELECT * FROM receipt_lines WHERE transaction_date >= DATE '2000-01-01')
, d AS (SELECT DISTINCT customer_id, transaction_date AS day FROM l WHERE customer_id IS NOT NULL)
SELECT customer_id, day AS last_purchase, CAST(day + 90 AS DATE) AS alert_date
FROM d WHERE day + 90 <= (SELECT MAX(transaction_date) FROM l)
  AND NOT EXISTS (SELECT 1 FROM d n WHERE n.customer_id = d.customer_id AND n.day > d.day AND n.day <= d.day + 90)
"""
