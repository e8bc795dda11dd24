"""Alerts after each file equal those of all lines so far."""

import datetime as dt
import os

from pyspark.sql import functions as F

from category_affinity.plans.common import receipt_lines
from category_affinity.streaming.silence import FEED_SCHEMA, SilenceWatcher
from tests.compare import data_root


def expected(lines, n):
    lines = [line for line in lines if line.transaction_date >= dt.date(2000, 1, 1)]
    today = max(line.transaction_date for line in lines)
    bought = {}
    for line in lines:
        if line.customer_id is not None:
            bought.setdefault(line.customer_id, set()).add(line.transaction_date)
    gap = dt.timedelta(days=n)
    return {
        (customer, day, day + gap)
        for customer, days in bought.items()
        for day in days
        if day + gap <= today and not any(day < other <= day + gap for other in days)
    }


def test_alerts_follow_each_file_and_survive_a_replay(spark, tmp_path):
    """One line in eight comes a file later than it should."""
    file = F.expr("year(ingested_at) + int(line_id % 8 = 0)")
    lines = receipt_lines(spark, os.path.join(data_root(), "sf0.001")).withColumn("file", file)
    watcher, rows = SilenceWatcher(str(tmp_path), 40), lines.collect()
    for epoch, arrived in enumerate(sorted({r.file for r in rows})):
        batch = lines.where(F.col("file") == arrived).drop("file")
        for _ in range(1 + epoch % 2):
            watcher(batch, epoch)
        found = [tuple(r) for r in watcher.alerts(spark).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected([r for r in rows if r.file <= arrived], 40)
    feed = spark.read.schema(FEED_SCHEMA).parquet(watcher.feed)
    assert feed.where("withdrawn").count() > 0
    assert feed.count() == feed.select("customer_id", "last_purchase", "__batch").distinct().count()
