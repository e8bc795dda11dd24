"""Helpers shared by the job modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from category_affinity.functions.fiscal import fiscal_year_bounds
from category_affinity.sources.tables import read_table

# Fiscal year the single-year reports describe (1 April 2023 to 31 March 2024).
REPORT_YEAR = 2024

# First and last day of the fiscal years whose sales are complete.
FIRST_DAY, LAST_DAY = fiscal_year_bounds(2022)[0], fiscal_year_bounds(2025)[1]


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales lines with their declared schema."""
    return read_table(spark, data_dir, "receipt_lines")


def summary_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled stage-one export (numbers as text)."""
    return read_table(spark, data_dir, "summary_extract")


def mission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missions appended by earlier scoring runs."""
    return read_table(spark, data_dir, "mission_history")


def category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-category to department map."""
    return read_table(spark, data_dir, "category_map")


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written Parquet folder (partition columns discovered) in ``columns`` order."""
    return spark.read.parquet(path).select(*columns)
