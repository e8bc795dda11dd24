"""The physical plans have the shape the jobs are designed for."""

import os
import re

from category_affinity.operators import summary as S
from category_affinity.plans.common import receipt_lines
from category_affinity.plans.missions import compute_missions_by_period, mission_profile, stratified_customer_sample
from tests.compare import data_root


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_missions_plan_scans_once_with_pushed_filter_and_no_python(spark):
    lines = receipt_lines(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(compute_missions_by_period(lines))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "IsNotNull(customer_id)" in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_fiscal_year_filter_reaches_the_scan(spark):
    lines = receipt_lines(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(S.category_summary_for_year(lines, 2024))
    assert "GreaterThanOrEqual(transaction_date,2023-04-01)" in plan
    assert "LessThanOrEqual(transaction_date,2024-03-31)" in plan
    assert "ReadSchema: struct<receipt_number:string,customer_id:string,transaction_date:date," in plan


def test_reports_of_one_year_read_that_year_only(spark):
    for job in (mission_profile, stratified_customer_sample):
        plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
        scans = re.findall(r"PushedFilters: .*", plan)
        assert scans and all("LessThanOrEqual(transaction_date,2024-03-31)" in scan for scan in scans)
