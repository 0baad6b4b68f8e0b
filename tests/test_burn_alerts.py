"""Error budget alerts: equal to the SQL, whatever the order in which both logs arrive."""

import datetime as dt
import tempfile

from linkpulse import jobs
from linkpulse.streaming import alerts
from tests.compare import assert_same, rows_of


def test_alerts_match_sql(spark, sf001):
    got = jobs.burn_rate_alerts(spark, sf001)
    assert got.count() > 0
    assert_same(got, sf001, alerts.BURN_RATE_ALERTS_SQL)


def test_runs_spans_and_the_exact_threshold(spark):
    def at(minute):
        return dt.datetime(1970, 1, 1) + dt.timedelta(minutes=minute)

    def found(*minutes):
        return rows_of(alerts.burn_alerts(spark.createDataFrame(minutes, alerts.MINUTES)))

    # 144 of 10,000 are exactly the threshold, one more exceeds it.
    assert found((100, 10_000, 144)) == []
    # An outage goes on for the four minutes after it if no requests come, but not beyond the log's end.
    assert found((100, 10_000, 145), (101, 0, 0), (110, 1, 0)) == [(at(100).isoformat(), at(105).isoformat(), 10_000, 145, 14.5)]
    assert found((100, 10, 1)) == [(at(100).isoformat(), at(101).isoformat(), 10, 1, 100.0)]
    assert found() == []
