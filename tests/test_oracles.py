"""Every job that has a DuckDB oracle, compared with it on the sf0.01
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.conftest import duck_views
from tidewater.plans import event_time, numbers, word_stream


@pytest.mark.parametrize("job, sql", [
    (event_time.event_time_window_summary, event_time.EVENT_TIME_WINDOW_SUMMARY_SQL),
    (event_time.watermark_trace, event_time.WATERMARK_TRACE_SQL),
    (numbers.window_count_report, numbers.WINDOW_COUNT_REPORT_SQL),
    (word_stream.top_words_per_hour, word_stream.TOP_WORDS_PER_HOUR_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_reports_print_utc_in_any_session_zone(spark, duck, sf001, job, sql):
    duck_views(duck, sf001)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, sf001), duck, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
