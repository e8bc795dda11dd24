"""Feed of mission changes: after each arriving file, who gained a mission or changed it.

The feed is its own memory: a customer's mission before a batch is the newest
one that earlier batches reported.  Every batch writes only folders under its
own id, so a replay after a stop repeats neither lines nor changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.functions.fiscal import utc_date
from category_affinity.operators import summary as S
from category_affinity.operators.parts import parts_for
from category_affinity.plans.missions import missions_of_summary
from category_affinity.sources.schemas import RECEIPT_LINES
from category_affinity.sources.tables import path_exists
from category_affinity.streaming.batches import (
    BATCH_COL,
    gathered,
    read_stored,
    run_available,
    spread,
    store_batch,
    touched_values,
)
from category_affinity.streaming.lines import line_stream, touched_summary

CHANGES_SCHEMA = (
    "arrival_quarter date, customer string, Period int, is_new boolean, previous_mission string, shopping_mission string"
)
CHANGE_COLUMNS = [field.split()[0] for field in CHANGES_SCHEMA.split(", ")]


class MissionChangeFeed:
    """``foreachBatch`` handler appending the mission changes that a batch of lines causes."""

    def __init__(self, root: str):
        self.received = f"{root}/received"
        self.changes = f"{root}/changes"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        known = S.with_period(S.known_customers(batch))
        periods = touched_values(known, "Period")
        if not periods:
            return
        store_batch(spread(known, "Period", "line_id"), epoch_id, self.received, "Period")
        quarter = batch.agg(F.trunc(utc_date(F.max("ingested_at")), "quarter")).first()[0]
        lines = read_stored(spark, self.received, RECEIPT_LINES, "Period", periods)
        parts = parts_for(lines)
        now = missions_of_summary(touched_summary(lines, known, parts)[1])
        changes = (
            now.select("customer", "Period", "shopping_mission")
            .join(self.missions_before(spark, epoch_id, periods, parts), ["customer", "Period"], "left")
            .withColumn("is_new", F.col("known").isNull())
            .where(F.col("is_new") | ~F.col("previous_mission").eqNullSafe(F.col("shopping_mission")))
            .withColumn("arrival_quarter", F.lit(quarter))
        )
        changes = gathered(changes.select(*CHANGE_COLUMNS), "Period", len(periods), "customer", parts)
        store_batch(changes, epoch_id, self.changes, "Period")

    def missions_before(self, spark: SparkSession, epoch_id: int, periods: list, parts: int) -> DataFrame:
        """The mission that batches before ``epoch_id`` reported last, per customer and Period."""
        if not path_exists(spark, self.changes):
            return spark.createDataFrame([], "customer string, Period int, previous_mission string, known boolean")
        told = spark.read.schema(f"{CHANGES_SCHEMA}, {BATCH_COL} int").parquet(self.changes)
        told = told.where(F.col("Period").isin(periods) & (F.col(BATCH_COL) < epoch_id))
        return told.repartition(parts, "customer", "Period").groupBy("customer", "Period").agg(
            F.max_by("shopping_mission", BATCH_COL).alias("previous_mission"), F.lit(True).alias("known")
        )


def mission_changes(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Process the files in ``landing_dir`` one by one, oldest first; return the whole feed."""
    run_available(line_stream(spark, landing_dir, files_per_batch=1), MissionChangeFeed(root), f"{root}/checkpoint")
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{root}/changes").select(*CHANGE_COLUMNS)
