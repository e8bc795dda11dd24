"""Global ranks and quantile groups without a single-task window.

``F.rank().over(Window.orderBy(x))`` moves every row into one partition.
Here equal values are first collapsed with a partially aggregated count (a
value held by a third of all rows becomes one row), the distinct values are
range-partitioned, and each range's running counts are offset by the totals
of the ranges before it.  The only broadcast is the table of range totals,
one row per range, whose count is the number of partitions chosen here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from category_affinity.sources.workspace import checkpointed

_N = "__n"
_PID = "__range"


def value_ranks(df: DataFrame, value_col: str, descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Distinct values of ``value_col`` with ``rank`` (SQL ``RANK``: 1 + rows strictly before).

    Returns ``value_col, rank, count``.  The distinct values are
    checkpointed once range-partitioned, so the range assignment cannot change
    between the two uses if a task is recomputed after an executor loss.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias(_N))
    ranged = checkpointed(counts.repartitionByRange(partitions, order).withColumn(_PID, F.spark_partition_id()))
    totals = ranged.groupBy(_PID).agg(F.sum(_N).alias("__range_rows"))
    offsets = totals.select(
        _PID,
        F.coalesce(
            F.sum("__range_rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = Window.partitionBy(_PID).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("__before", F.coalesce(F.sum(_N).over(local), F.lit(0)))
    # ``offsets`` has one row per range, a count fixed above, so broadcasting it is safe.
    return within.join(F.broadcast(offsets), _PID).select(
        value_col,
        (F.col("__offset") + F.col("__before") + 1).alias("rank"),
        F.col(_N).alias("count"),
    )


def ntile_of_rank(rank_col: str, total: int, groups: int) -> F.Column:
    """The ``NTILE(groups)`` bucket of a 1-based position among ``total`` rows.

    Buckets differ in size by at most one, larger buckets first, exactly as
    SQL ``NTILE`` assigns them.
    """
    q, r = divmod(total, groups)
    pos = F.col(rank_col) - 1
    big = (q + 1) * r
    head = (pos / F.lit(max(q + 1, 1))).cast("int") + 1
    tail = F.lit(r) + ((pos - big) / F.lit(max(q, 1))).cast("int") + 1
    return F.when(pos < big, head).otherwise(tail)


def quantile_scores(
    df: DataFrame,
    value_col: str,
    out_col: str,
    groups: int = 5,
    descending: bool = False,
) -> DataFrame:
    """Add ``NTILE(groups)`` over ``value_col``; tied rows all take the bucket of their first position.

    Buckets follow the order of values, so the value at which each one starts
    settles every row: ``groups`` values are fetched and no row is joined.
    Rows without a value get no bucket.
    """
    total = df.count()
    value, score = F.col(value_col), F.lit(None).cast("int")
    if total:
        bucket = ntile_of_rank("rank", total, groups).alias("bucket")
        start = (F.max if descending else F.min)(value_col).alias("start")
        ranks = value_ranks(df, value_col, descending).where(value.isNotNull())
        for row in sorted(ranks.groupBy(bucket).agg(start).collect()):
            reached = value <= F.lit(row.start) if descending else value >= F.lit(row.start)
            score = F.when(reached, F.lit(row.bucket)).otherwise(score)
    return df.withColumn(out_col, score)
