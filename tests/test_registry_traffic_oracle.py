"""Registry, code and redirect-path jobs against their reference SQL."""

import pytest

from linkpulse import jobs
from linkpulse.operators import codes, registry, traffic
from tests.compare import assert_same

CASES = [
    ("link_click_counts", registry.LINK_CLICK_COUNTS_SQL),
    ("link_details", registry.LINK_DETAILS_SQL),
    ("list_links", registry.LIST_LINKS_SQL),
    ("link_page_summary", registry.LINK_PAGE_SUMMARY_SQL),
    ("audit_constraints", registry.AUDIT_CONSTRAINTS_SQL),
    ("propagate_deletes", registry.PROPAGATE_DELETES_SQL),
    ("deactivate_links", registry.DEACTIVATE_LINKS_SQL),
    ("assign_short_codes", codes.ASSIGN_SHORT_CODES_SQL),
    ("validate_link_requests", codes.VALIDATE_LINK_REQUESTS_SQL),
    ("find_code_conflicts", codes.FIND_CODE_CONFLICTS_SQL),
    ("resolve_client_ip", traffic.RESOLVE_CLIENT_IP_SQL),
    ("flag_private_ips", traffic.FLAG_PRIVATE_IPS_SQL),
    ("geolocate_requests", traffic.GEOLOCATE_REQUESTS_SQL),
    ("nearest_region", traffic.NEAREST_REGION_SQL),
    ("route_regions", traffic.ROUTE_REGIONS_SQL),
    ("region_traffic_share", traffic.REGION_TRAFFIC_SHARE_SQL),
    ("unresolved_ips", traffic.UNRESOLVED_IPS_SQL),
    ("resolve_redirects", traffic.RESOLVE_REDIRECTS_SQL),
    ("build_click_events", traffic.BUILD_CLICK_EVENTS_SQL),
    ("stream_redirect_outcomes", traffic.RESOLVE_REDIRECTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)
