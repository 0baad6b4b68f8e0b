"""Consistent-hash and quota jobs against their reference SQL."""

import pytest

from linkpulse import jobs
from linkpulse.operators import quota, shards
from tests.compare import assert_same

CASES = [
    ("assign_shards", shards.ASSIGN_SHARDS_SQL),
    ("assign_replicas", shards.ASSIGN_REPLICAS_SQL),
    ("shard_moves", shards.SHARD_MOVES_SQL),
    ("shard_load", shards.SHARD_LOAD_SQL),
    ("shard_move_summary", shards.SHARD_MOVE_SUMMARY_SQL),
    ("rate_limit", quota.RATE_LIMIT_SQL),
    ("apply_quota_policy", quota.APPLY_QUOTA_POLICY_SQL),
    ("quota_denials", quota.QUOTA_DENIALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)
