"""Sub-category to grouped-category relabelling.

Till systems key a product sub-category such as ``DAIRY``; analytics group
them into the customer-facing categories below.  Matching is exact text: case,
spaces and Unicode all matter, so ``dairy`` or ``DAIRY `` are *not* mapped.
Any other non-NULL value ``v`` becomes ``v || ' OTHERS'`` and a NULL
sub-category stays NULL, forming a category of its own.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default category map: sub_category as keyed at the till -> grouped
# category, 19 exact pairs in their customary order.  BEVERAGES and SNACKS map
# to themselves so that they do not receive the OTHERS suffix.
DEFAULT_CATEGORY_MAP: dict[str, str] = {
    "DAIRY": "DAIRY PRODUCTS",
    "MEAT": "FRESH MEAT",
    "BAKERY": "BAKED GOODS",
    "PRODUCE": "FRESH PRODUCE",
    "SEAFOOD": "FRESH SEAFOOD",
    "BEVERAGES": "BEVERAGES",
    "SNACKS": "SNACKS",
    "FROZEN": "FROZEN FOODS",
    "CANNED": "CANNED GOODS",
    "CONDIMENTS": "CONDIMENTS/SAUCES",
    "SPICES": "SPICES AND HERBS",
    "INTERNATIONAL": "INTERNATIONAL FOODS",
    "GRAINS": "GRAINS AND PASTAS",
    "CLEANING": "CLEANING SUPPLIES",
    "HEALTH": "HEALTH AND WELLNESS",
    "BEAUTY": "PERSONAL CARE",
    "PETS": "PET SUPPLIES",
    "BABY": "BABY PRODUCTS",
    "MISC": "MISCELLANEOUS",
}

# Label appended to a sub-category the map does not know.
OTHERS_SUFFIX = " OTHERS"

# Leading or trailing white space in the Unicode sense (no-break and
# ideographic spaces included), as a Java regular expression.
_UNICODE_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _map_literal(mapping: Mapping[str, str]) -> Column:
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def grouped_category(
    sub_category: str | Column = "sub_category",
    mapping: Mapping[str, str] | None = None,
    others_suffix: str = OTHERS_SUFFIX,
) -> Column:
    """Relabel a sub-category column by ``mapping`` (default map if omitted).

    Mapped values take the map's label; other non-NULL values get
    ``others_suffix`` appended; NULL stays NULL.  The map may be many-to-one.
    The expression is a literal map lookup, evaluated inside whole-stage
    codegen with no join.
    """
    col = _as_column(sub_category)
    mapping = DEFAULT_CATEGORY_MAP if mapping is None else mapping
    mapped = F.try_element_at(_map_literal(mapping), col)
    return F.coalesce(mapped, F.concat(col, F.lit(others_suffix)))


def is_default_map_key(
    sub_category: str | Column = "sub_category",
    mapping: Mapping[str, str] | None = None,
) -> Column:
    """True when the value is exactly one of the map's keys (NULL stays NULL)."""
    mapping = DEFAULT_CATEGORY_MAP if mapping is None else mapping
    return _as_column(sub_category).isin(list(mapping))


def trim_unicode_space(col: str | Column) -> Column:
    """Strip leading and trailing Unicode white space (not just ASCII blanks)."""
    return F.regexp_replace(_as_column(col), _UNICODE_EDGE_SPACE, "")


def near_map_key(
    sub_category: str | Column = "sub_category",
    mapping: Mapping[str, str] | None = None,
) -> Column:
    """The map key a misspelt value probably meant: equal after trimming and upper-casing."""
    mapping = DEFAULT_CATEGORY_MAP if mapping is None else mapping
    candidate = F.upper(trim_unicode_space(sub_category))
    return F.when(candidate.isin(list(mapping)), candidate)


def is_nonstandard_text(sub_category: str | Column = "sub_category") -> Column:
    """True for text that is not already trimmed upper-case ASCII."""
    col = _as_column(sub_category)
    return (col != F.upper(trim_unicode_space(col))) | col.rlike(r"[^\x00-\x7F]")


def feature_column_name(category: str) -> str:
    """Column name for a category: lower case, runs of non-letters -> one underscore."""
    return re.sub(r"[^a-z]+", "_", category.lower()).strip("_")


def mapped_categories(mapping: Mapping[str, str] | None = None) -> list[str]:
    """Distinct target categories of a map, in first-seen order."""
    mapping = DEFAULT_CATEGORY_MAP if mapping is None else mapping
    return list(dict.fromkeys(mapping.values()))
