"""Results must not depend on the time zone of the session."""

import os

import pytest

from category_affinity.plans import quality


@pytest.mark.parametrize("job", [quality.late_arrival_report, quality.summary_as_of, quality.ingest_receipt_lines])
def test_a_new_york_session_gives_the_utc_results(spark, job):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

    def rows(zone):
        before = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            return sorted(map(str, job(spark, data_dir).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)

    assert rows("America/New_York") == rows("UTC")
