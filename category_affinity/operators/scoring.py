"""Stage two: score each customer's categories and pick the winner.

Totals are window sums over the customer's partition instead of an
aggregate joined back: the input is read once and the same hash partitioning
serves the totals and the ranking, so scoring adds a single shuffle.  Every
partition of that window holds one customer's already-aggregated categories,
so its size is bounded by the number of categories, not by sales volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from category_affinity.functions.scores import composite_metric, null_if_nan, share

_RANK = "__category_rank"


def score_categories(
    df: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    revenue_col: str = "category_revenue",
    purchases_col: str = "category_purchases",
    metric_col: str = "metric",
) -> DataFrame:
    """Add ``total_revenue, revenue_percentage, total_purchases, purchase_percentage, metric``.

    Rows with a NULL customer (the first key) are dropped.  Totals are sums
    per ``keys`` (NULLs skipped, NULL if all NULL); shares are doubles, NULL
    when a side is NULL or the total is 0; the metric is
    ``revenue share * purchase share * 100``.  Totals already present in the
    input are replaced.  Rows sharing a category are *not* merged.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys)
    base = df.drop("total_revenue", "revenue_percentage", "total_purchases", "purchase_percentage", metric_col)
    return (
        base.where(F.col(keys[0]).isNotNull())
        .withColumn("total_revenue", F.sum(revenue_col).over(w))
        .withColumn("revenue_percentage", share(revenue_col, "total_revenue"))
        .withColumn("total_purchases", F.sum(purchases_col).over(w))
        .withColumn("purchase_percentage", share(purchases_col, "total_purchases"))
        .withColumn(metric_col, composite_metric("revenue_percentage", "purchase_percentage"))
    )


def winner_order(metric_col: str, revenue_col: str, category_col: str) -> list[Column]:
    """Best first: highest metric, then highest revenue (NULL and NaN lowest), then lowest category (NULL last)."""
    return [
        F.desc_nulls_last(null_if_nan(metric_col)),
        F.desc_nulls_last(null_if_nan(revenue_col)),
        F.asc_nulls_last(category_col),
    ]


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = _RANK) -> DataFrame:
    """Number the rows of each ``keys`` group by ``order`` (1 = best)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """Keep the best ``n`` rows of each group.

    Comparing ``row_number`` with a literal lets Spark plan a
    ``WindowGroupLimit`` that drops losing rows before the full sort.
    """
    return rank_within(df, keys, order).where(F.col(_RANK) <= n).drop(_RANK)


def select_shopping_mission(
    scored: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    category_col: str = "grouped_category",
    metric_col: str = "metric",
    revenue_col: str = "category_revenue",
    purchases_col: str = "category_purchases",
    tie_breaks: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` group: the winning category, columns renamed for output.

    ``tie_breaks`` order rows that are equal in metric, revenue and category
    (for example restated copies from different files), so the pick is
    deterministic.

    Renames customer -> ``customer``, category -> ``shopping_mission``,
    revenue -> ``mission_revenue``, purchases -> ``mission_purchases`` and
    metric -> ``mission_metric``; every other column passes through.
    """
    keys = list(keys)
    missing = {*keys, category_col, metric_col, revenue_col, purchases_col} - set(scored.columns)
    if missing:
        raise ValueError(f"missing columns for mission selection: {sorted(missing)}")
    order = [*winner_order(metric_col, revenue_col, category_col), *tie_breaks]
    winners = top_per_group(scored, keys, order)
    return winners.withColumnsRenamed(
        {
            keys[0]: "customer",
            category_col: "shopping_mission",
            revenue_col: "mission_revenue",
            purchases_col: "mission_purchases",
            metric_col: "mission_metric",
        }
    )
