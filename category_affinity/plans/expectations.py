"""How many purchases each customer will make, from a model of all customers' histories.

A customer is active in some months and not in others, and one day gives up for
good without saying so.  The chance to be active in a month and the chance to give
up after one differ from customer to customer, each following a beta distribution;
so does the chance that a purchase is the month's last.  The model has six
parameters, those under which the histories are most likely.  They depend on
counts of like histories only, which Spark makes; what reaches the driver does not
grow with the number of customers, or with its square root at most.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from category_affinity.functions.fiscal import fiscal_year_bounds
from category_affinity.operators import summary as S
from category_affinity.plans.common import FIRST_DAY, REPORT_YEAR, receipt_lines
from category_affinity.sources.workspace import checkpointed, work_dir

PARAMETERS = ["active_a", "active_b", "leave_a", "leave_b", "last_a", "last_b"]
HISTORY = ["active", "latest", "months"]


def purchase_histories(lines: DataFrame, last_day: dt.date, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """``customer_id, purchases, active, latest, months`` of every customer seen by ``last_day``.

    Months are counted from the customer's first one: how many have passed by
    ``last_day``, in how many of them the customer bought, and which was the latest.
    """
    seen = S.date_range(S.known_customers(lines), first_day, last_day)

    def number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day)

    month = number(F.col("transaction_date"))
    return seen.groupBy("customer_id").agg(
        F.count_distinct("receipt_number").alias("purchases"),
        (F.size(F.collect_set(month)) - 1).alias("active"),
        (F.max(month) - F.min(month)).alias("latest"),
        (number(F.lit(last_day)) - F.min(month)).alias("months"),
    )


def most_likely(log_likelihood: Callable[[np.ndarray], float], size: int) -> np.ndarray:
    """Positive parameters of greatest likelihood: steps up and down each, halved when none helps."""
    at, step = np.zeros(size), 1.0
    best = log_likelihood(np.exp(at))
    while step > 1e-3:
        improved = False
        for move in np.concatenate([np.eye(size), -np.eye(size)]) * step:
            tried = np.clip(at + move, -10, 10)
            value = log_likelihood(np.exp(tried))
            if value > best + 1e-9 * abs(best):
                at, best, improved = tried, value, True
        step = step if improved else step / 2
    return np.exp(at)


def _beta_ratios(a: float, b: float, n: int) -> np.ndarray:
    """``B(a + i, b + j) / B(a, b)`` for i and j from 0 to n: the chance of i successes and then j failures."""
    rise = [np.concatenate([[0.0], np.cumsum(np.log(v + np.arange(2 * n)))]) for v in (a, b, a + b)]
    i, j = np.ogrid[: n + 1, : n + 1]
    return np.exp(rise[0][i] + rise[1][j] - rise[2][i + j])


def history_chances(parameters: Iterable[float], n: int) -> tuple[Callable, np.ndarray, np.ndarray]:
    """The likelihood of a history (active, latest, months up to n), and what it is made of.

    The latter are the chances of being active in i and not in j months, and of
    not giving up in j months.
    """
    active_a, active_b, leave_a, leave_b = parameters
    buys, leaves = _beta_ratios(active_a, active_b, n), _beta_ratios(leave_a, leave_b, n)
    i, m = np.ogrid[: n + 1, : n + 1]
    # Active in i of the first m months, then gone for good.
    gone = np.where(i <= m, buys[i, np.maximum(m - i, 0)] * leaves[1][m], 0.0)
    gone = np.concatenate([np.zeros((n + 1, 1)), np.cumsum(gone, axis=1)], axis=1)

    def chance(active: np.ndarray, latest: np.ndarray, months: np.ndarray) -> np.ndarray:
        return buys[active, months - active] * leaves[0][months] + gone[active, months] - gone[active, latest]

    return chance, buys, leaves[0]


def fit_activity(histories: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The four parameters of activity; ``histories`` has a row (active, latest, months) for each count."""
    n = int(histories[:, 2].max())
    return most_likely(lambda p: float(counts @ np.log(history_chances(p, n)[0](*histories.T))), 4)


def fit_purchases(months: dict, more: dict, total: dict) -> np.ndarray:
    """The two parameters of purchases a month.

    The arguments say how many customers have how many active months, purchases
    beyond one in each of these, and purchases.
    """
    figures = [(np.array([*d], float), np.array([*d.values()], float)) for d in (months, more, total)]
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_likelihood(p: np.ndarray) -> float:
        parts = [customers @ (log_gamma(v + values) - math.lgamma(v)) for v, (values, customers) in zip((*p, p.sum()), figures)]
        return float(parts[0] + parts[1] - parts[2])

    return most_likely(log_likelihood, 2)


def _total(histories: DataFrame) -> DataFrame:
    """Add the purchases in ``total``, one at least for each active month, and the number of these in ``bought_in``."""
    bought_in = F.col("active") + 1
    return histories.withColumns({"bought_in": bought_in, "total": F.greatest(F.col("purchases"), bought_in.cast("long"))})


def store_model(histories: DataFrame, path: str) -> str:
    """Fit the model to ``histories`` and store its parameters.

    The driver receives one count for each triple of months, and for each number
    of purchases that any customer has made.  N purchases allow for no more than
    the square root of 2 N different numbers.
    """
    histories = _total(histories)
    like = np.array([tuple(r) for r in histories.groupBy(*HISTORY).count().collect()], np.int64).reshape(-1, 4)
    if not len(like):
        raise ValueError("there are no purchases to fit a model to")

    def customers(by: Column) -> dict:
        return dict(map(tuple, histories.groupBy(by).count().collect()))

    bought_in, total = F.col("bought_in"), F.col("total")
    monthly = fit_purchases(customers(bought_in), customers(total - bought_in), customers(total))
    values = [float(v) for v in (*fit_activity(like[:, :3], like[:, 3]), *monthly)]
    histories.sparkSession.createDataFrame([values], ", ".join(f"{p} double" for p in PARAMETERS)).write.parquet(path)
    return path


def expect_purchases(histories: DataFrame, model_path: str, ahead: int = 12) -> DataFrame:
    """Purchases each customer will make in the ``ahead`` months after their history, by the stored model."""
    spark = histories.sparkSession
    *activity, last_a, last_b = spark.read.parquet(model_path).select(*PARAMETERS).first()
    n = histories.agg(F.max("months")).first()[0] or 0
    chance, buys, stays = history_chances(activity, n + ahead + 1)
    triples = np.array([(a, latest, m) for m in range(n + 1) for latest in range(m + 1) for a in range(latest + 1)])
    active, _, months = triples.T
    still = np.array([stays[m + 1 : m + ahead + 1].sum() for m in range(n + 1)])
    busy = buys[active + 1, months - active] * still[months] / chance(*triples.T)
    rows = [(*map(int, t), float(e)) for t, e in zip(triples, busy)]
    # One row for each triple of months, whatever the number of customers.
    table = F.broadcast(spark.createDataFrame(rows, "active int, latest int, months int, busy_months double"))
    a_month = (last_a + last_b + F.col("total") - 1) / (last_a + F.col("bought_in") - 1)
    return _total(histories).join(table, HISTORY).select(
        "customer_id", "purchases", (F.col("busy_months") * a_month).alias("expected_purchases")
    )


def expected_purchases(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Purchases that each customer seen by the end of ``year`` is expected to make in the year after."""
    histories = checkpointed(purchase_histories(receipt_lines(spark, data_dir), fiscal_year_bounds(year)[1]))
    return expect_purchases(histories, store_model(histories, work_dir(spark, "purchase_model")))
