"""Column expressions shared by every job."""

from category_affinity.functions.categories import (
    DEFAULT_CATEGORY_MAP,
    OTHERS_SUFFIX,
    feature_column_name,
    grouped_category,
    is_default_map_key,
    near_map_key,
)
from category_affinity.functions.fiscal import fiscal_period, fiscal_year_bounds
from category_affinity.functions.scores import composite_metric, null_if_nan, share

__all__ = [
    "DEFAULT_CATEGORY_MAP",
    "OTHERS_SUFFIX",
    "composite_metric",
    "feature_column_name",
    "fiscal_period",
    "fiscal_year_bounds",
    "grouped_category",
    "is_default_map_key",
    "near_map_key",
    "null_if_nan",
    "share",
]
