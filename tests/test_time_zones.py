"""Days, hours and parsed times are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from qsoline.plans import contacts, logs, tallies
from tests.conftest import rows_of

JOBS = [logs.hourly_line_counts, logs.log_line_parse, logs.late_log_lines,
        logs.log_component_errors, tallies.daily_mean_by_key, contacts.contact_daily_counts,
        contacts.contact_table_merge]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_time_zone(spark, odd, job):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        in_utc = rows_of(job(spark, odd).collect())
        spark.conf.set(key, "America/St_Johns")
        elsewhere = rows_of(job(spark, odd).collect())
    finally:
        spark.conf.set(key, before)
    assert in_utc == elsewhere
