"""Tables, written intermediate results and distributed running totals for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.sources.tables import table_path
from category_affinity.sources.workspace import work_dir


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` from any file system Spark can read."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later jobs then start from files, so neither several uses of the result nor
    a lost executor runs the steps before it again.
    """
    path = work_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which is set in proportion to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_start(df: DataFrame, group: str, key: str, amount: Column, name: str) -> DataFrame:
    """Add column ``name``: the total of ``amount`` over the earlier rows of the same ``group``.

    Rows are ordered by a hash of ``key`` into pieces and by ``key`` within a
    piece.  Only (group, piece) is ever gathered in one task, so a group that
    holds a third of all rows is spread over as many tasks as there are pieces.
    ``df`` is read twice; pass a written table.  A null group is a group.
    """
    pieces = shuffle_partitions(df.sparkSession)
    df = df.withColumn("_piece", F.pmod(F.xxhash64(key), F.lit(pieces)).cast("int")).withColumn("_amount", amount)
    earlier = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(F.col(group).alias("_group"), F.col("_piece").alias("_in"))
        .agg(F.sum("_amount").alias("_total"))
        .select("_group", "_in", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(group, "_piece").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_in")))
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .drop("_group", "_in", "_offset", "_piece", "_amount")
    )
