"""Physical-plan checks: pruning reaches the scan, and Python runs only in the quota folds."""

import datetime as dt
import tempfile

import pytest

from linkpulse import jobs
from linkpulse.operators import analytics
from linkpulse.sources import stores
from linkpulse.sources.tables import read_table

PYTHON_NODES = ("MapInPandas", "PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_look_back_prunes_month_partitions(spark, sf001):
    store = tempfile.mkdtemp(prefix="pruning-") + "/facts"
    stores.write_click_facts(read_table(spark, sf001, "click_facts"), store)
    facts = stores.read_click_facts(spark, store)
    plan = _plan(analytics.filter_clicks(facts, dt.datetime(2026, 2, 28, tzinfo=dt.timezone.utc)))
    assert "PartitionFilters: [isnotnull(click_month" in plan and "(click_month#" in plan
    assert "GreaterThanOrEqual(clicked_at" in plan


@pytest.mark.parametrize(
    "name",
    ["minute_rollup", "clicks_over_time", "total_clicks", "top_referrers", "recent_geo_points", "top_locations",
     "device_breakdown", "link_report", "dashboard_report", "decode_click_events", "enrich_clicks",
     "resolve_redirects", "build_click_events", "assign_shards", "assign_replicas", "audit_constraints",
     "validate_link_requests", "route_regions", "click_rate_history"],
)
def test_no_python_outside_quota_folds(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_per_link_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.recent_geo_points(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
