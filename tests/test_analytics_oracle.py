"""Per-link analytics against their reference SQL on the sf0.01 tables."""

import pytest

from linkpulse import jobs
from linkpulse.operators import analytics
from tests.compare import assert_same

CASES = [
    ("minute_rollup", analytics.MINUTE_ROLLUP_SQL),
    ("clicks_over_time", analytics.CLICKS_OVER_TIME_SQL),
    ("total_clicks", analytics.TOTAL_CLICKS_SQL),
    ("clicks_last_minute", analytics.CLICKS_LAST_MINUTE_SQL),
    ("clicks_by_country", analytics.CLICKS_BY_COUNTRY_SQL),
    ("device_breakdown", analytics.DEVICE_BREAKDOWN_SQL),
    ("top_referrers", analytics.TOP_REFERRERS_SQL),
    ("recent_geo_points", analytics.RECENT_GEO_POINTS_SQL),
    ("top_locations", analytics.TOP_LOCATIONS_SQL),
    ("filter_clicks", analytics.FILTER_CLICKS_SQL),
    ("cache_hit_rate", analytics.CACHE_HIT_RATE_SQL),
    ("referrer_hosts", analytics.REFERRER_HOSTS_SQL),
    ("device_trend", analytics.DEVICE_TREND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)
