"""Declared schemas of the input tables.

Reading with a declared schema (never inferring one) keeps the column types
stable when a new file arrives with a narrower type, and lets the reader skip
the footer-merging pass over every file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw till lines: one sold line each; repeats share line_id and every column.
RECEIPT_LINES = _schema(
    ("line_id", LongType()),
    ("receipt_number", StringType()),
    ("customer_id", StringType()),
    ("transaction_date", DateType()),
    ("sub_category", StringType()),
    ("gross_sales", DecimalType(18, 2)),
    ("ingested_at", TimestampType()),
)

# Stage-one export as crawled from delivered text files: numbers are text.
SUMMARY_EXTRACT = _schema(
    ("customer_id", StringType()),
    ("grouped_category", StringType()),
    ("category_revenue", StringType()),
    ("category_purchases", StringType()),
    ("source_file", StringType()),
    ("arrived_at", TimestampType()),
    ("Period", IntegerType()),
)

# Missions written by earlier scoring runs (32-bit money, as the scoring job casts it).
MISSION_HISTORY = _schema(
    ("customer", StringType()),
    ("shopping_mission", StringType()),
    ("mission_revenue", FloatType()),
    ("mission_purchases", FloatType()),
    ("total_revenue", DoubleType()),
    ("revenue_percentage", DoubleType()),
    ("total_purchases", DoubleType()),
    ("purchase_percentage", DoubleType()),
    ("mission_metric", DoubleType()),
    ("Period", IntegerType()),
)

# Many-to-one roll-up from sub-category to department.
CATEGORY_MAP = _schema(
    ("sub_category", StringType()),
    ("department", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "summary_extract": SUMMARY_EXTRACT,
    "mission_history": MISSION_HISTORY,
    "category_map": CATEGORY_MAP,
}
