import datetime

from tessera.functions.dates import utc_day
from tessera.sources.text_lines import _checked_fields


def test_trailing_commas_are_dropped_only_at_the_very_end(spark):
    lines = spark.createDataFrame([("1,2,3,4,,",), ("1,2,3,4,\r",), ("1,2,3,4\r",)], "line string")
    assert [r.reason is None for r in _checked_fields(lines, 4).collect()] == [True, False, True]


def test_days_do_not_follow_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select timestamp '2026-03-01 23:30:00Z' as ts union all select timestamp '1969-12-31 23:59:59Z'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert [r[0] for r in times.select(utc_day("ts")).collect()] == [datetime.date(2026, 3, 1), datetime.date(1969, 12, 31)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
