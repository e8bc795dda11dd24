"""Stage one: raw sales lines -> revenue and distinct receipts per customer and category.

The exact distinct count takes two aggregations.  The first is keyed on the
grouping columns plus the receipt, which spreads even a house card that carries
a tenth of all lines over many tasks.  Both run on parts of bounded size, so a
task needs no more memory on a larger table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from category_affinity.functions.categories import grouped_category
from category_affinity.functions.fiscal import fiscal_period, fiscal_year_bounds
from category_affinity.operators.parts import parts_for

CUSTOMER = "customer_id"
RECEIPT = "receipt_number"
DATE = "transaction_date"
SUB_CATEGORY = "sub_category"
AMOUNT = "gross_sales"
CATEGORY = "grouped_category"
PERIOD = "Period"


def known_customers(lines: DataFrame, customer_col: str = CUSTOMER) -> DataFrame:
    """Drop anonymous sales (NULL customer).  Ids compare as exact text."""
    return lines.where(F.col(customer_col).isNotNull())


def date_range(
    lines: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    date_col: str = DATE,
) -> DataFrame:
    """Keep rows whose date lies in ``[first, last]``, both ends inclusive.

    A timestamp column is compared by its date, so a sale late on the last day
    still counts.  The comparison stays a plain range on the column, which the
    Parquet reader receives as a pushed filter.
    """
    col = F.col(date_col)
    return lines.where(col.cast("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def fiscal_year_scope(
    lines: DataFrame,
    year: int,
    start_month: int = 4,
    date_col: str = DATE,
    customer_col: str = CUSTOMER,
) -> DataFrame:
    """Lines of known customers in fiscal year ``year``."""
    first, last = fiscal_year_bounds(year, start_month)
    return known_customers(date_range(lines, first, last, date_col), customer_col)


def with_period(
    lines: DataFrame,
    date_col: str = DATE,
    period_col: str = PERIOD,
    start_month: int = 4,
) -> DataFrame:
    """Add the fiscal period (year the April-to-March fiscal year ends in)."""
    return lines.withColumn(period_col, fiscal_period(date_col, start_month))


def with_category(
    lines: DataFrame,
    sub_category_col: str = SUB_CATEGORY,
    category_col: str = CATEGORY,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the grouped category of each line (see :func:`grouped_category`)."""
    return lines.withColumn(category_col, grouped_category(sub_category_col, mapping))


def revenue_and_receipts(
    amount_col: str = AMOUNT,
    receipt_col: str = RECEIPT,
    revenue_name: str = "revenue_in_category",
    purchases_name: str = "purchases_in_category",
) -> list[Column]:
    """Sum of amounts (NULL if all NULL) and exact count of distinct non-NULL receipts."""
    return [
        F.sum(amount_col).alias(revenue_name),
        F.count_distinct(receipt_col).alias(purchases_name),
    ]


def category_summary(
    lines: DataFrame,
    keys: Sequence[str] = (CUSTOMER,),
    sub_category_col: str = SUB_CATEGORY,
    category_col: str = CATEGORY,
    amount_col: str = AMOUNT,
    receipt_col: str = RECEIPT,
    mapping: Mapping[str, str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Revenue and distinct receipts per ``keys`` and grouped category.

    The category is relabelled *before* aggregating, so a many-to-one map
    counts a receipt once per target category (distinct counts do not add).
    Output columns: ``*keys, grouped_category, revenue_in_category,
    purchases_in_category``.  The rows come in ``parts`` partitions by ``keys``
    (by default as many as the lines need), so windows over ``keys`` add no shuffle.
    """
    parts = parts or parts_for(lines)
    receipt = [*keys, category_col, receipt_col]
    category = grouped_category(sub_category_col, mapping).alias(category_col)
    per_receipt = (
        lines.select(*keys, category, amount_col, receipt_col)
        .repartition(parts, *receipt)
        .groupBy(*receipt)
        .agg(F.sum(amount_col).alias("__revenue"))
    )
    return (
        per_receipt.repartition(parts, *keys)
        .groupBy(*keys, category_col)
        .agg(
            F.sum("__revenue").cast(per_receipt.schema["__revenue"].dataType).alias("revenue_in_category"),
            F.count(receipt_col).alias("purchases_in_category"),
        )
    )


def totals_and_distincts(
    lines: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    distincts: Mapping[str, str],
    amount_col: str = AMOUNT,
    many_groups: bool = False,
) -> DataFrame:
    """Sums or counts over ``amount_col``, and exact counts of distinct non-NULL values, per ``keys``.

    ``distincts`` maps each count's name to its column.  Several distinct counts
    in one aggregation make Spark copy every line for each of them within a
    task.  Here each column is grouped on its own, in parts of bounded size.  With
    ``many_groups`` (about as many as customers) the groups are divided likewise.
    """
    parts = parts_for(lines)
    counted = None
    for name, col in distincts.items():
        value = [*keys, col]
        if counted is None:  # the first column's groups carry the totals as well
            grouped = lines.select(*value, amount_col).repartition(parts, *value).groupBy(*value)
            groups = grouped.agg(*(total.alias(c) for c, total in totals.items()))
        else:
            groups = lines.select(*value).repartition(parts, *value).distinct()
        groups = groups.withColumn(name, F.col(col).isNotNull().cast("long")).drop(col)
        counted = groups if counted is None else counted.unionByName(groups, allowMissingColumns=True)
    kinds = dict(counted.dtypes)
    counted = counted.repartition(parts, *keys) if many_groups else counted
    return counted.groupBy(*keys).agg(
        *(F.sum(c).cast(kinds[c]).alias(c) for c in totals), *(F.sum(c).alias(c) for c in distincts)
    )


def category_summary_for_year(
    lines: DataFrame,
    year: int,
    start_month: int = 4,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage one for one fiscal year: ``customer_id, grouped_category, revenue, purchases``."""
    return category_summary(fiscal_year_scope(lines, year, start_month), mapping=mapping)


def category_summary_by_period(
    lines: DataFrame,
    start_month: int = 4,
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage one for every fiscal period at once, keyed by customer, Period and category."""
    return category_summary(
        with_period(known_customers(lines), start_month=start_month),
        keys=(CUSTOMER, PERIOD),
        mapping=mapping,
    )


def customer_totals(
    lines: DataFrame,
    keys: Sequence[str] = (CUSTOMER,),
    amount_col: str = AMOUNT,
    receipt_col: str = RECEIPT,
) -> DataFrame:
    """Total revenue and true distinct receipts per customer (a receipt counts once)."""
    return lines.groupBy(*keys).agg(
        *revenue_and_receipts(amount_col, receipt_col, "total_revenue", "total_purchases")
    )


def summary_with_totals(summary: DataFrame, totals: DataFrame, keys: Sequence[str] = (CUSTOMER,)) -> DataFrame:
    """Attach each customer's totals to the category rows (the documented six columns).

    Both sides are aggregates keyed by customer, so this is an equi-join of
    two already-reduced inputs; Spark decides its strategy from their sizes.
    """
    return summary.join(totals, list(keys), "inner")
