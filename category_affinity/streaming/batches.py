"""Shared micro-batch machinery: idempotent storage of received rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from category_affinity.operators.parts import parts_for
from category_affinity.sources.tables import path_exists
from category_affinity.sources.writers import overwrite_partitions

BATCH_COL = "__batch"


def store_batch(batch: DataFrame, epoch_id: int, path: str, partition_col: str) -> None:
    """Store a micro-batch under ``partition_col=<v>/__batch=<epoch>``; a replay rewrites the same folders."""
    overwrite_partitions(batch.withColumn(BATCH_COL, F.lit(epoch_id)), path, [partition_col, BATCH_COL])


def touched_values(batch: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (a period) in a micro-batch."""
    return [r[0] for r in batch.select(col).distinct().collect()]


def gathered(rows: DataFrame, folder: str, folders: int, key: str, parts: int) -> DataFrame:
    """``rows`` in ``parts`` partitions, each holding few of the ``folders``; else every task writes a file into each."""
    pieces = -(-parts // max(folders, 1))
    return rows.repartition(parts, folder, F.pmod(F.hash(key), F.lit(pieces)))


def spread(rows: DataFrame, folder: str, key: str) -> DataFrame:
    """``rows`` in parts of bounded size that each hold few folders.

    A task sorts its rows by folder before it writes them.  Rows just read from
    files come in as many parts as there are cores, which grow with the files.
    """
    return rows.repartitionByRange(parts_for(rows), folder, key)


def read_stored(spark: SparkSession, path: str, schema, partition_col: str, values: list) -> DataFrame:
    """Rows stored for the given partition values (partition pruning on ``partition_col``)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path).where(F.col(partition_col).isin(values))
    return df.drop(BATCH_COL)


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> StreamingQuery:
    """Process every file available now in micro-batches, then stop; progress goes to ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
