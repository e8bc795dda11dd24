"""Pieces of plain SQL used by the reference queries beside each job.

Each job module states what its result should be as one SQL text over the
input tables (``receipt_lines``, ``summary_extract``, ``mission_history``,
``category_map``), written independently of the DataFrame code: aggregates
are joined back instead of windowed, periods come from month arithmetic.
The tests run that SQL in DuckDB over the same Parquet files and compare.
"""

from __future__ import annotations

from category_affinity.functions.categories import DEFAULT_CATEGORY_MAP


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def category_case(column: str = "sub_category") -> str:
    """``CASE`` relabelling a sub-category by the default map, else ``v || ' OTHERS'``."""
    whens = " ".join(f"WHEN {column} = {_quote(k)} THEN {_quote(v)}" for k, v in DEFAULT_CATEGORY_MAP.items())
    return f"CASE {whens} ELSE {column} || ' OTHERS' END"


def period_expr(column: str = "transaction_date") -> str:
    """Fiscal period: the year an April-to-March fiscal year ends in."""
    return f"CAST(CASE WHEN month({column}) >= 4 THEN year({column}) + 1 ELSE year({column}) END AS INTEGER)"


MAP_KEYS_SQL = "(" + ", ".join(_quote(k) for k in DEFAULT_CATEGORY_MAP) + ")"

# Every sales line with its grouped category and fiscal period.
LINES_CTE = (
    "lines AS (SELECT *, "
    f"{category_case()} AS grouped_category, "
    f"{period_expr()} AS Period "
    "FROM receipt_lines)"
)

# Known customers' lines of fiscal year 2024.
FY2024_CTE = (
    "fy AS (SELECT * FROM lines WHERE transaction_date BETWEEN DATE '2023-04-01' AND DATE '2024-03-31' "
    "AND customer_id IS NOT NULL)"
)

# Per customer, Period and category: exact revenue and distinct receipts.
PERIOD_SUMMARY_CTE = (
    "psum AS (SELECT customer_id, Period, grouped_category, "
    "SUM(gross_sales) AS revenue_in_category, COUNT(DISTINCT receipt_number) AS purchases_in_category "
    "FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, Period, grouped_category)"
)

# Scores of every (customer, Period, category), totals joined back from an aggregate.
PERIOD_SCORES_CTE = (
    "ptot AS (SELECT customer_id, Period, SUM(revenue_in_category) AS total_revenue, "
    "SUM(purchases_in_category) AS total_purchases FROM psum GROUP BY customer_id, Period), "
    "pscore AS (SELECT s.*, t.total_revenue, "
    "CASE WHEN t.total_revenue <> 0 THEN CAST(s.revenue_in_category AS DOUBLE) / CAST(t.total_revenue AS DOUBLE) END "
    "AS revenue_percentage, t.total_purchases, "
    "CASE WHEN t.total_purchases <> 0 THEN CAST(s.purchases_in_category AS DOUBLE) / CAST(t.total_purchases AS DOUBLE) END "
    "AS purchase_percentage FROM psum s JOIN ptot t ON s.customer_id = t.customer_id AND s.Period = t.Period), "
    "pmetric AS (SELECT *, revenue_percentage * purchase_percentage * 100 AS metric, "
    "row_number() OVER (PARTITION BY customer_id, Period ORDER BY revenue_percentage * purchase_percentage * 100 "
    "DESC NULLS LAST, revenue_in_category DESC NULLS LAST, grouped_category ASC NULLS LAST) AS pos FROM pscore)"
)

# Missions per (customer, Period) under the output names.
MISSIONS_CTE = (
    "missions AS (SELECT customer_id AS customer, Period, grouped_category AS shopping_mission, "
    "revenue_in_category AS mission_revenue, purchases_in_category AS mission_purchases, total_revenue, "
    "revenue_percentage, total_purchases, purchase_percentage, metric AS mission_metric "
    "FROM pmetric WHERE pos = 1)"
)


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"


def parsed_number(column: str, sql_type: str) -> str:
    """Trimmed text parsed as ``sql_type`` when it is a plain decimal number, else NULL."""
    text = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({text} AS {sql_type}) END"
