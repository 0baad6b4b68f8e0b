"""Streaming quotas: single-batch and multi-batch runs equal the reference SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linkpulse import jobs
from linkpulse.sources.tables import read_table
from linkpulse.streaming import quota as stream_quota
from tests.compare import assert_same


def test_stream_rate_limit_matches_sql(spark, sf001):
    assert_same(jobs.stream_rate_limit(spark, sf001), sf001, stream_quota.STREAM_RATE_LIMIT_SQL)


def test_stream_quota_policy_matches_sql(spark, sf001):
    assert_same(jobs.stream_quota_policy(spark, sf001), sf001, stream_quota.STREAM_QUOTA_POLICY_SQL)


def test_requests_are_decided_once_when_a_stream_goes_on_after_its_end(spark, sf001):
    """The new requests decide nothing, so the buffered ones must not keep an earlier decision."""
    requests = read_table(spark, sf001, "requests").orderBy("requested_at", "request_id").limit(60).persist()
    paths = stream_quota.QuotaPaths(tempfile.mkdtemp(prefix="quota-resume-"))
    at = requests.agg(F.max("requested_at")).first()[0]
    # Made-up arrival: all requests within one minute, so that the first batch only buffers them.
    close = requests.withColumn("requested_at", F.lit(at) + F.make_interval(secs=F.col("request_id") % 60))
    first, second = (close.where(F.col("request_id") % 2 == part) for part in (0, 1))
    stream_quota.quota_step(first, 0, paths, False)
    stream_quota.finish(spark, paths, False)
    assert stream_quota.general_decisions(spark, paths).count() == first.count()
    stream_quota.quota_step(second.withColumn("request_id", F.col("request_id") + 10**12), 1, paths, False)
    assert stream_quota.general_decisions(spark, paths).where("NOT late").count() == 0
    stream_quota.finish(spark, paths, False)
    decided = stream_quota.general_decisions(spark, paths)
    assert decided.count() == decided.select("request_id").distinct().count() == requests.count()
