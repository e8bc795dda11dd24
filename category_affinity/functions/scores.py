"""Share and composite-metric expressions used to score categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def share(part: str | Column, total: str | Column) -> Column:
    """``part / total`` as a double; NULL when either side is NULL or the total is 0.

    Both operands are widened to double first so exact decimals and 32-bit
    floats give the same quotient as plain double arithmetic.
    """
    return F.try_divide(_as_column(part).cast("double"), _as_column(total).cast("double"))


def composite_metric(revenue_share: str | Column, purchase_share: str | Column) -> Column:
    """``revenue_share * purchase_share * 100``, in exactly that order, never rounded.

    Rounding or reordering can flip winners whose scores differ in the last
    bit, so the order of operations is part of the definition.
    """
    return _as_column(revenue_share) * _as_column(purchase_share) * F.lit(100.0)


def null_if_nan(col: str | Column) -> Column:
    """Turn NaN into NULL so that it sorts as the lowest value, like NULL."""
    c = _as_column(col)
    return F.when(~F.isnan(c), c)
