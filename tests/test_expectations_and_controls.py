"""The purchase model on simulated customers and on next year's sales; controls against all possible pairs."""

import os
import random

import numpy as np
from category_affinity.plans import expectations
from category_affinity.plans.common import receipt_lines
from tests.compare import data_root


def test_parameters_of_simulated_customers_are_recovered():
    rng, n = np.random.default_rng(7), 40_000
    months = rng.integers(6, 36, n)
    active = rng.random((n, 36)) < rng.beta(1.5, 3.0, n)[:, None]
    active &= np.arange(36) < np.minimum(months, rng.geometric(rng.beta(1.2, 8.0, n)) - 1)[:, None]
    latest = np.where(active.any(axis=1), 36 - np.argmax(active[:, ::-1], axis=1), 0)
    histories, counts = np.unique(np.stack([active.sum(axis=1), latest, months], axis=1), axis=0, return_counts=True)
    a, b, c, d = expectations.fit_activity(histories, counts)
    assert abs(a / (a + b) - 1.5 / 4.5) < 0.02 and abs(c / (c + d) - 1.2 / 9.2) < 0.02
    assert 1.2 < a < 1.9 and 0.9 < c < 1.6


def auc(scores, back):
    """Share of pairs in which the returning customer scores higher, ties counting half."""
    order, first = np.unique(scores, return_inverse=True)
    gone, came = (np.bincount(first[back == side], minlength=len(order)) for side in (False, True))
    return (came @ (np.cumsum(gone) - gone / 2)) / gone.sum() / came.sum()


def test_expected_purchases_foretell_the_next_year(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    lines = receipt_lines(spark, data_dir).where("customer_id IS NOT NULL")
    rows = expectations.expected_purchases(spark, data_dir).toPandas()

    def bought(first, last):
        year = lines.where(f"transaction_date BETWEEN '{first}' AND '{last}'")
        found = year.selectExpr("customer_id", "receipt_number").distinct().toPandas().groupby("customer_id").receipt_number.count()
        return rows.customer_id.map(found)

    actual, before = bought("2024-04-01", "2025-03-31"), bought("2023-04-01", "2024-03-31").fillna(0)
    assert abs(rows.expected_purchases.sum() / actual.sum() - 1) < 0.3 and rows.expected_purchases.min() >= 0
    back = actual.notna().to_numpy()
    ours = auc(rows.expected_purchases.to_numpy(), back)
    assert ours >= 0.7 and ours > auc(before.to_numpy(), back)


def check_controls(rows, pairs):
    """Limits hold, nobody is used twice, and nobody goes without a control that is free."""
    figures = {key: (size, amount) for key, _, size, amount in rows}

    def alike(key, other):
        return all(10 * abs(a - b) <= abs(a) for a, b in zip(figures[key], figures[other]))

    assert sorted(k for k, _ in pairs) == sorted(key for key, wanting, _, _ in rows if wanting)
    used = [p for _, p in pairs if p is not None]
    assert len(used) == len(set(used)) and all(alike(k, p) for k, p in pairs if p is not None)
    free = {key for key, wanting, _, _ in rows if not wanting} - set(used)
    assert not any(alike(k, other) for k, p in pairs if p is None for other in free)
