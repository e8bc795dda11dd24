"""Shaping category scores into wide feature rows for clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from category_affinity.functions.categories import feature_column_name, mapped_categories


def feature_columns(categories: Sequence[str] | None = None) -> list[str]:
    """Feature column names of the mapped categories, in map order."""
    return [feature_column_name(c) for c in (categories or mapped_categories())]


def wide_features(
    scores: DataFrame,
    value_col: str,
    keys: Sequence[str] = ("customer_id", "Period"),
    category_col: str = "grouped_category",
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys`` with a double column per category holding ``value_col``.

    Absent categories and NULL values give 0.0.  Categories outside the list
    (OTHERS, NULL) get no column, but their rows still yield a feature row.
    The pivot is a single conditional aggregation over a fixed column list,
    so no extra pass is needed to discover pivot values.
    """
    categories = list(categories or mapped_categories())
    cat = F.col(category_col)
    value = F.col(value_col).cast("double")
    return scores.groupBy(*keys).agg(
        *[
            F.coalesce(F.max(F.when(cat == name, value)), F.lit(0.0)).alias(feature_column_name(name))
            for name in categories
        ]
    )


def standardise(
    features: DataFrame,
    columns: Sequence[str],
    group_col: str = "Period",
) -> DataFrame:
    """Scale every column to mean 0 and population variance 1 within each group (0 where constant).

    Means and deviations are one small aggregate per group, joined back
    instead of a window over the whole group, so no group is gathered into
    one task.  Groups are fiscal periods, so there are few and the statistics
    are broadcast.
    """
    stats = features.groupBy(group_col).agg(
        *[F.avg(c).alias(f"__mean_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"__sd_{c}") for c in columns],
    )
    joined = features.join(F.broadcast(stats), group_col)
    scaled = {
        c: F.when(F.col(f"__sd_{c}") == 0, F.lit(0.0)).otherwise(
            (F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__sd_{c}")
        )
        for c in columns
    }
    return joined.withColumns(scaled).select(*features.columns)
