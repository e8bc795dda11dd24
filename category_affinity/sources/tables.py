"""Table access: Parquet paths with declared schemas, and catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from category_affinity.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a Parquet table with its declared schema.

    Known tables use the schema in :mod:`category_affinity.sources.schemas`;
    others need ``schema`` or fall back to the Parquet footer.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def register_parquet_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Register Parquet files as an external catalog table and return it.

    Fails if the catalog already has a table of that name; nothing is dropped.

    For a partitioned layout the partition folders are discovered with
    ``recoverPartitions``; without that step a partitioned table reads empty.
    """
    if schema is not None:
        spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
