"""Keep per-Period missions current as crawled summary files arrive.

Rows received and missions are stored by Period and by a hash of the customer.
A batch of newly arrived files reads, scores (exactly as the batch scoring job
does) and replaces only the parts that hold its own customers in its own
Periods.  All other parts are neither read nor written.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from category_affinity.plans.stage_two import JOB_COLUMNS, missions_from_extract
from category_affinity.sources.schemas import SUMMARY_EXTRACT
from category_affinity.sources.writers import overwrite_partitions
from category_affinity.streaming.batches import BATCH_COL, run_available


def extract_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The crawled summary as a file stream, oldest files first; all waiting files make one batch unless limited."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SUMMARY_EXTRACT).options(**limit).parquet(landing_dir)


# Parts that the customers of a Period are divided into.
CUSTOMER_PARTS = 16
PART = "customer_part"


class MissionRefresher:
    """``foreachBatch`` handler: store the batch, re-score the parts of Periods it touches, replace their output."""

    def __init__(self, received_path: str, output_path: str, parts: int = CUSTOMER_PARTS):
        self.received_path = received_path
        self.output_path = output_path
        self.parts = parts

    def _part(self, customer_col: str) -> Column:
        return F.pmod(F.xxhash64(customer_col), F.lit(self.parts)).cast("int")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn(PART, self._part("customer_id"))
        overwrite_partitions(batch.withColumn(BATCH_COL, F.lit(epoch_id)), self.received_path, ["Period", PART, BATCH_COL])
        touched = defaultdict(list)
        for period, part in batch.select("Period", PART).distinct().collect():
            touched[period].append(part)
        if not touched:
            return
        concerned = reduce(or_, ((F.col("Period") == p) & F.col(PART).isin(parts) for p, parts in touched.items()))
        rows = spark.read.schema(f"{_ddl(SUMMARY_EXTRACT)}, {PART} int").parquet(self.received_path).where(concerned)
        missions = missions_from_extract(rows.select(*SUMMARY_EXTRACT.names)).withColumn(PART, self._part("customer"))
        overwrite_partitions(missions, self.output_path, ["Period", PART])


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


def refresh_missions(spark: SparkSession, landing_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the refresh over all files available in ``landing_dir``; return the current missions.

    ``root`` holds the checkpoint, the received rows and the output; running
    again with the same root resumes from the checkpoint.
    """
    handler = MissionRefresher(f"{root}/received", f"{root}/missions")
    run_available(extract_stream(spark, landing_dir, files_per_batch), handler, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/missions").select(*JOB_COLUMNS)
