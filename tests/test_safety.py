"""Jobs leave other people's tables alone and survive a stop half-way."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from category_affinity.plans.common import receipt_lines
from category_affinity.plans.stage_one import SUMMARY_COLUMNS as EXPORT_COLUMNS
from category_affinity.plans.stage_one import export_category_summary
from category_affinity.streaming import lines as L

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_export_refuses_to_overwrite(spark, tmp_path):
    export_category_summary(receipt_lines(spark, DATA), str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        export_category_summary(receipt_lines(spark, DATA), str(tmp_path / "out"))
    assert set(EXPORT_COLUMNS) <= set(spark.read.parquet(str(tmp_path / "out")).columns)


def test_summary_stopped_between_deleting_and_writing_is_whole_after_the_replay(spark, tmp_path, monkeypatch):
    known = receipt_lines(spark, DATA).where("customer_id IS NOT NULL")
    early, late = known.where(F.col("line_id") % 2 == 0), known.where(F.col("line_id") % 2 == 1)

    def summary(root):
        return sorted(map(str, spark.read.parquet(f"{root}/summary").select(*L.SUMMARY_COLUMNS).collect()))

    whole = L.LineSummaryUpdater(str(tmp_path / "whole"), False)
    whole(early, 0)
    whole(late, 1)
    stopped = L.LineSummaryUpdater(str(tmp_path / "stopped"), False)
    stopped(early, 0)
    write = L.overwrite_partitions

    def stop(df, path, by):
        """Replace only one Period with nothing but a part of its rows, then fail."""
        write(df.where("Period = 2024").limit(1), path, by)
        raise RuntimeError("stopped")

    monkeypatch.setattr(L, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        stopped(late, 1)
    monkeypatch.setattr(L, "overwrite_partitions", write)
    stopped(late, 1)
    assert summary(tmp_path / "stopped") == summary(tmp_path / "whole")
