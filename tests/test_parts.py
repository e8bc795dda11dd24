"""Tasks keep their size when the table grows: more lines are divided into more parts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from category_affinity.operators import parts
from category_affinity.operators import summary as S
from category_affinity.plans.approx import approx_missions
from category_affinity.plans.categories import category_growth_yoy, category_monthly_revenue
from category_affinity.plans.common import receipt_lines
from category_affinity.plans.customers import customer_period_totals
from category_affinity.plans.missions import compute_missions_by_period, rolling_12m_missions
from category_affinity.streaming import lines as line_jobs
from category_affinity.streaming.changes import mission_changes
from category_affinity.streaming.silence import silent_customers

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def many_parts(spark, monkeypatch):
    """Parts so small that the lines need 40 of them."""
    monkeypatch.setattr(parts, "ROWS_PER_PART", -(-receipt_lines(spark, DATA).count() // 40))
    monkeypatch.setattr(line_jobs, "ROWS_PER_PART", 10)


def arrivals(spark, folder):
    """The lines in two files, the second of which repeats some of the first."""
    lines = receipt_lines(spark, DATA)
    late = F.col("transaction_date") >= F.lit(dt.date(2023, 10, 1))
    lines.where(~late).coalesce(1).write.parquet(f"{folder}/a")
    lines.where(late | (F.col("line_id") % 7 == 0)).coalesce(1).write.parquet(f"{folder}/b")
    return f"{folder}/*"


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", [category_monthly_revenue, category_growth_yoy, customer_period_totals])
def test_distinct_counts_copy_no_lines(spark, capsys, job):
    job(spark, DATA).explain()
    assert "Expand" not in capsys.readouterr().out


@pytest.mark.parametrize("job", [customer_period_totals, approx_missions])
def test_customers_are_divided_by_the_number_of_lines(spark, many_parts, job):
    assert job(spark, DATA).rdd.getNumPartitions() >= 38


def test_rolling_missions_are_divided_by_the_number_of_lines(spark, many_parts):
    assert rolling_12m_missions(spark, DATA).rdd.getNumPartitions() >= 25  # lines outside the windows don't count


def test_summary_and_missions_are_divided_by_the_number_of_lines(spark, many_parts):
    missions = compute_missions_by_period(receipt_lines(spark, DATA))
    assert missions.rdd.getNumPartitions() >= 35


def test_streams_over_many_parts(spark, many_parts, tmp_path):
    landing = arrivals(spark, f"{tmp_path}/landing")
    received = spark.read.parquet(landing)
    line_jobs.stream_summary(spark, landing, f"{tmp_path}/summary", with_missions=True, files_per_batch=1)
    summary = spark.read.parquet(f"{tmp_path}/summary/summary").select(*line_jobs.SUMMARY_COLUMNS)
    assert rows(summary) == rows(S.category_summary_by_period(received).select(*line_jobs.SUMMARY_COLUMNS))
    missions = spark.read.parquet(f"{tmp_path}/summary/missions").select(*line_jobs.MISSION_COLUMNS)
    expected = compute_missions_by_period(received)
    assert rows(missions) == rows(expected)
    feed = mission_changes(spark, landing, f"{tmp_path}/feed")
    last = feed.groupBy("customer", "Period").agg(F.count_if("is_new").alias("new"))
    assert last.where("new = 1").count() == last.count() == expected.count()
    stored = line_jobs.dedupe_lines(spark, landing, f"{tmp_path}/dedupe", files_per_batch=1)
    assert rows(stored) == rows(receipt_lines(spark, DATA).dropDuplicates(["line_id"]))
    by_file = silent_customers(spark, landing, f"{tmp_path}/silent", files_per_batch=1)
    assert rows(by_file) == rows(silent_customers(spark, landing, f"{tmp_path}/silent_at_once"))


def test_streams_write_files_of_bounded_size(spark, many_parts, tmp_path):
    """A task sorts what it writes, so no task may write a large part of the rows."""
    landing = arrivals(spark, f"{tmp_path}/landing")
    line_jobs.stream_summary(spark, landing, f"{tmp_path}/job", with_missions=False)
    for stored in ("received", "summary"):
        files = spark.read.parquet(f"{tmp_path}/job/{stored}").groupBy(F.input_file_name()).count()
        assert files.agg(F.max("count")).first()[0] <= 3 * parts.ROWS_PER_PART
