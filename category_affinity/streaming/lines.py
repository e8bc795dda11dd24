"""Streaming jobs over till lines arriving in ingestion order.

* ``dedupe_lines`` stores each line once, whenever its re-delivered copy
  arrives: a batch is anti-joined with the stored lines of the months it
  touches only, so the check never scans the whole table.
* ``LineSummaryUpdater`` keeps the per-period category summary and the
  per-period missions current: touched (customer, Period) keys are
  recomputed from all lines received for them and merged into the stored
  tables, replacing only the Period partitions involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.operators import summary as S
from category_affinity.operators.parts import ROWS_PER_PART, parts_for
from category_affinity.plans.missions import MISSION_COLUMNS, PERIOD_KEYS, missions_of_summary
from category_affinity.sources.schemas import RECEIPT_LINES
from category_affinity.sources.tables import path_exists
from category_affinity.sources.writers import append_partitioned, overwrite_partitions
from category_affinity.streaming.batches import (
    gathered,
    read_stored,
    run_available,
    spread,
    store_batch,
    touched_values,
)

LINE_COLUMNS = [f.name for f in RECEIPT_LINES.fields]
SUMMARY_COLUMNS = ["customer_id", "Period", "grouped_category", "revenue_in_category", "purchases_in_category"]


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Till lines as a file stream with the declared schema, oldest first; all waiting files make one batch unless limited."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(RECEIPT_LINES).options(**limit).parquet(landing_dir)


def _month(col: str = "transaction_date"):
    return F.date_format(col, "yyyy-MM")


class LineDeduper:
    """``foreachBatch`` handler appending lines whose ``line_id`` is not stored yet."""

    def __init__(self, output_path: str):
        self.output_path = output_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("txn_month", _month())
        months = touched_values(batch, "txn_month")
        if not months:
            return
        stored, parts = None, parts_for(batch)
        if path_exists(spark, self.output_path):
            stored = spark.read.schema(batch.schema).parquet(self.output_path).where(F.col("txn_month").isin(months))
            parts = max(parts, parts_for(stored))
        fresh = batch.repartition(parts, "line_id").dropDuplicates(["line_id"])
        if stored is not None:
            fresh = fresh.join(stored.select("line_id"), "line_id", "left_anti")
        fresh = gathered(fresh.select(*LINE_COLUMNS, "txn_month"), "txn_month", len(months), "line_id", parts)
        # A replayed batch finds its own rows already stored and appends nothing.
        append_partitioned(fresh, self.output_path, "txn_month")


def dedupe_lines(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Store every arriving line once; return the stored lines."""
    run_available(line_stream(spark, landing_dir, files_per_batch), LineDeduper(f"{root}/lines"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/lines").select(*LINE_COLUMNS)


def touched_summary(lines: DataFrame, known: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """The (customer, Period) keys of a batch's rows ``known``, and the category summary of all ``lines`` for them.

    A small batch's keys go to every task, which drops other lines before any
    shuffle.  A larger batch's keys select from the summary, not from the lines:
    the summary has few rows even for a house card, whose lines would all meet in one task.
    """
    keys = list(PERIOD_KEYS)
    touched = known.select(*keys).repartition(parts, *keys).distinct()
    if known.count() <= ROWS_PER_PART:
        return touched, S.category_summary(lines.join(F.broadcast(touched), keys, "left_semi"), keys, parts=parts)
    return touched, S.category_summary(lines, keys, parts=parts).join(touched, keys, "left_semi")


class LineSummaryUpdater:
    """``foreachBatch`` handler maintaining the period summary and, optionally, the missions."""

    def __init__(self, root: str, with_missions: bool):
        self.received = f"{root}/received"
        self.summary = f"{root}/summary"
        self.missions = f"{root}/missions"
        self.with_missions = with_missions

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        known = S.with_period(S.known_customers(batch))
        store_batch(spread(known, "Period", "line_id"), epoch_id, self.received, "Period")
        periods = touched_values(known, "Period")
        if not periods:
            return
        lines = read_stored(spark, self.received, RECEIPT_LINES, "Period", periods)
        parts = parts_for(lines)
        touched, fresh = touched_summary(lines, known, parts)
        self._merge(
            fresh.select(*SUMMARY_COLUMNS), self.summary, touched, periods, SUMMARY_COLUMNS, "customer_id", epoch_id, parts
        )
        if self.with_missions:
            missions = missions_of_summary(fresh)
            self._merge(missions, self.missions, touched, periods, MISSION_COLUMNS, "customer", epoch_id, parts)

    @staticmethod
    def _merge(fresh, path, touched, periods, columns, customer_col, epoch_id, parts) -> None:
        """Replace the touched keys' rows in the Period partitions involved; keep all other rows.

        The merged partitions are staged under the batch id first, so the
        overwrite never reads the folders it replaces.  A replay that finds them
        staged completely only repeats the overwrite: the stored folders may be
        half replaced by then and must not be merged again.
        """
        spark = fresh.sparkSession
        schema, staging = fresh.schema, f"{path}__staging/batch={epoch_id}"
        if not path_exists(spark, f"{staging}/_SUCCESS"):
            merged = fresh
            if path_exists(spark, path):
                keys = touched.withColumnRenamed("customer_id", customer_col)
                old = spark.read.schema(schema).parquet(path).where(F.col("Period").isin(periods))
                old = old.repartition(parts, customer_col, "Period")
                kept = old.join(keys, [customer_col, "Period"], "left_anti").select(*columns)
                merged = fresh.unionByName(kept)
            merged.write.mode("overwrite").parquet(staging)
        staged = spark.read.schema(schema).parquet(staging).select(*columns)
        overwrite_partitions(spread(staged, "Period", customer_col), path, "Period")


def stream_summary(
    spark: SparkSession, landing_dir: str, root: str, with_missions: bool, files_per_batch: int | None = None
) -> None:
    """Run the summary (and mission) maintenance over every file available in ``landing_dir``."""
    handler = LineSummaryUpdater(root, with_missions)
    run_available(line_stream(spark, landing_dir, files_per_batch), handler, f"{root}/checkpoint")
