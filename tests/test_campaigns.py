"""Basket rules, lapse probabilities and the feed of mission changes against plain recomputation."""

import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from category_affinity.functions.categories import DEFAULT_CATEGORY_MAP
from category_affinity.plans import baskets
from category_affinity.plans.common import receipt_lines
from category_affinity.plans.missions import compute_missions_by_period
from category_affinity.streaming.changes import CHANGE_COLUMNS, CHANGES_SCHEMA, MissionChangeFeed
from tests.compare import data_root


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_basket_rules_equal_counting_every_subset(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    receipts = defaultdict(set)
    year = receipt_lines(spark, data_dir).where("transaction_date BETWEEN '2023-04-01' AND '2024-03-31'")
    for receipt, sub in year.select("receipt_number", "sub_category").collect():
        if receipt is not None and sub is not None:
            receipts[receipt].add(DEFAULT_CATEGORY_MAP.get(sub, f"{sub} OTHERS"))
    held = Counter(
        subset
        for items in receipts.values()
        for size in range(1, len(items) + 1)
        for subset in itertools.combinations(sorted(items), size)
    )
    expected = {}
    for items, n in held.items():
        for one in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != one)
            if 200 * n >= len(receipts) and 5 * n >= held[rest]:
                lift = n / held[rest] / (held[(one,)] / len(receipts))
                expected[" + ".join(rest), one] = (len(rest), n, n / len(receipts), n / held[rest], pytest.approx(lift))
    found = {(r[0], r[1]): tuple(r[2:]) for r in baskets.basket_rules(spark, data_dir).collect()}
    assert found == expected and found


def test_mission_changes_follow_each_file_and_survive_a_replay(spark, tmp_path):
    lines = receipt_lines(spark, os.path.join(data_root(), "sf0.001")).withColumn("y", F.year("ingested_at"))
    years = sorted(r[0] for r in lines.select("y").distinct().collect())
    feed, before, expected = MissionChangeFeed(str(tmp_path)), {}, set()
    for epoch, year in enumerate(years):
        batch = lines.where(F.col("y") == year).drop("y")
        feed(batch, epoch)
        feed(batch, epoch)
        missions = compute_missions_by_period(lines.where(F.col("y") <= year))
        now = {(r.customer, r.Period): r.shopping_mission for r in missions.collect()}
        expected |= {(epoch, *k, k not in before, before.get(k), m) for k, m in now.items() if k not in before or before[k] != m}
        before = now
    told = spark.read.schema(f"{CHANGES_SCHEMA}, __batch int").parquet(feed.changes)
    rows = [tuple(r) for r in told.select("__batch", *CHANGE_COLUMNS[1:]).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert any(not r[3] for r in rows)
