"""Sequences against counting every subsequence, as-of joins and stored buyers against plain recomputation."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from category_affinity.functions.categories import DEFAULT_CATEGORY_MAP
from category_affinity.operators import sequences
from category_affinity.operators.asof import join_latest
from category_affinity.plans import reach, rhythm
from category_affinity.plans.common import FIRST_DAY, LAST_DAY, receipt_lines
from tests.compare import data_root


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_sequences_equal_counting_every_subsequence(spark, dataset):
    lines = receipt_lines(spark, os.path.join(data_root(), dataset))
    if dataset == "odd":  # one customer in ten, as counting takes long
        lines = lines.where("customer_id LIKE '%1'")
    lines = lines.where("customer_id IS NOT NULL").where(lines.transaction_date.between(FIRST_DAY, LAST_DAY))
    days = defaultdict(lambda: defaultdict(set))
    for line in lines.collect():
        if line.sub_category is not None:
            category = DEFAULT_CATEGORY_MAP.get(line.sub_category, f"{line.sub_category} OTHERS")
            days[line.customer_id][line.transaction_date].add(category)
    histories = [[day for _, day in sorted(history.items())] for history in days.values()]

    def follows(history, steps):
        """Take each category on the earliest day after the one before."""
        at = iter(history)
        return all(any(step in day for day in at) for step in steps)

    least = max(10, -(-len(histories) // 50))
    held = Counter((c,) for history in histories for c in set().union(*history))
    frequent = {steps: n for steps, n in held.items() if n >= least}
    singles, longest, expected = [s[0] for s in frequent], dict(frequent), {}
    while longest:
        tried = {(*steps, c): sum(follows(h, (*steps, c)) for h in histories) for steps in longest for c in singles}
        longer = {steps: n for steps, n in tried.items() if n >= least}
        for steps, n in longer.items():
            expected[" > ".join(steps)] = (len(steps), n, n / len(histories), n / longest[steps[:-1]])
        longest = longer
    found = {r[0]: tuple(r)[1:] for r in rhythm.sequences_between_categories(lines).collect()}
    assert found == expected and expected


def sales(spark, bought):
    return spark.createDataFrame(
        [(c, FIRST_DAY + dt.timedelta(days=day), f"S{s:02}") for c, day, s in bought],
        "customer_id string, transaction_date date, sub_category string",
    )


def test_days_with_many_categories_take_no_longer(spark):
    """Each day has 2^20 sets of categories, but only one category of a day can be a step."""
    lines = sales(spark, [(f"c{c}", day, s) for c in range(12) for day in (3, 8) for s in range(20)])
    found = {r.sequence: (r.customers, r.confidence) for r in rhythm.sequences_between_categories(lines).collect()}
    assert found == {f"S{a:02} OTHERS > S{b:02} OTHERS": (12, 1.0) for a in range(20) for b in range(20)}


def test_sequences_do_not_depend_on_the_blocks_of_customers(spark, monkeypatch):
    rng = random.Random(4)
    bought = {(f"c{c}", rng.randrange(9), rng.randrange(5)) for c in range(70) for _ in range(rng.randrange(1, 12))}
    lines = sales(spark, sorted(bought))
    in_one = sorted(map(tuple, rhythm.sequences_between_categories(lines).collect()))
    monkeypatch.setattr(sequences, "CUSTOMERS_PER_BLOCK", 6)
    assert sorted(map(tuple, rhythm.sequences_between_categories(lines).collect())) == in_one and len(in_one) > 25


def test_latest_fact_equals_a_nested_loop(spark):
    rng = random.Random(1)
    events = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(12)])) for i in range(120)]
    facts = {(rng.choice("ab"), rng.randrange(12)): (rng.choice([None, 1, 2]), rng.choice("xyz")) for _ in range(12)}
    joined = join_latest(
        spark.createDataFrame(events, "n int, key string, time int"),
        spark.createDataFrame([(*k, *v) for k, v in facts.items()], "key string, time int, size int, name string"),
        "key", "time", ["size", "name"],
    )
    expected = set()
    for n, key, time in events:
        known = [t for k, t in facts if k == key and time is not None and t <= time]
        expected.add((n, key, time, *(facts[key, max(known)] if known else (None, None))))
    rows = [tuple(r) for r in joined.collect()]
    assert len(rows) == len(events) and set(rows) == expected


def test_buyers_of_random_ranges_from_days_added_in_turn(spark, tmp_path):
    rng = random.Random(3)
    lines = receipt_lines(spark, os.path.join(data_root(), "sf0.001"))
    root, parts = str(tmp_path / "buyers"), [lines.where(f"pmod(line_id, 3) = {i}") for i in range(3)]
    for part in (*parts, parts[1]):
        reach.store_buyers(part, root)
    bought = {(r.customer_id, r.transaction_date) for r in lines.collect() if r.customer_id is not None}
    starts = [FIRST_DAY + dt.timedelta(days=rng.randrange(1461)) for _ in range(60)]
    ranges = [(a, a + dt.timedelta(days=rng.choice([0, 1, 9, 400]))) for a in starts] + [(dt.date(1999, 1, 1), dt.date(1999, 2, 1))]
    found = {(r.from_date, r.to_date): r.buyers for r in reach.count_buyers(spark, root, ranges).collect()}
    assert found == {(a, b): len({c for c, day in bought if a <= day <= b}) for a, b in ranges}
    assert reach.count_buyers(spark, root, []).count() == 0
