"""Sliding-log quotas: brute force in Python, and keys that never pause cut into stretches."""

import math
import random

import pytest
from pyspark.sql import functions as F

from linkpulse.operators import quota
from linkpulse.operators.traffic import with_client_ips
from linkpulse.sources.tables import read_table

ROWS = "request_id long, quota_key string, t long"


def brute_force(rows, limit, window):
    """Per key, in (t, id) order: forget admitted <= t - W, admit if fewer than limit."""
    out = {}
    logs = {}
    for key, t, rid in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        log = [a for a in logs.get(key, []) if a > t - window]
        n = len(log)
        ok = n < limit
        if ok:
            log.append(t)
        logs[key] = log
        reset_at = (log[0] if log else t) + window
        out[rid] = (ok, max(0, limit - n - (1 if ok else 0)), reset_at, None if ok else math.ceil((reset_at - t) / 1000))
    return out


def decided(df):
    rows = df.collect()
    got = {r["request_id"]: (r["allowed"], r["remaining"], r["reset_at"], r["retry_after"]) for r in rows}
    assert len(got) == len(rows)
    return got


def undecided(df, limit):
    return df.select(
        "quota_key", F.lit(1).alias("kind"), "t", F.timestamp_millis("t").alias("requested_at"), "request_id", F.lit(limit).alias("limit")
    )


@pytest.mark.parametrize("limit,window", [(3, 3_600_000), (2, 60_000), (5, 86_400_000)])
def test_decisions_over_the_log_equal_brute_force(spark, sf001, limit, window):
    log = with_client_ips(read_table(spark, sf001, "requests")).select(
        "request_id", F.col("quota_ip").alias("quota_key"), F.unix_millis("requested_at").alias("t")
    )
    want = brute_force([(r["quota_key"], r["t"], r["request_id"]) for r in log.collect()], limit, window)
    assert decided(quota._fold(undecided(log, limit), window)) == want


@pytest.fixture(scope="module")
def busy(spark):
    """One key without a pause of a window, now below and now above its limit of 10 in a second; and rare ones."""
    draw = random.Random(5)
    rows, t = [], 0
    for i in range(6000):
        above = (t // 40_000) % 3 == 2
        t += draw.choice([0, 20, 90, 130] if above else [90, 130, 180, 250])
        rows.append((i, "busy", t))
    rows += [(10_000 + i, draw.choice(["a", "b", "", None]), draw.randrange(t)) for i in range(300)]
    return spark.createDataFrame(rows, ROWS), rows


def test_a_key_that_never_pauses_is_cut_and_equals_brute_force(busy):
    log, rows = busy
    assert decided(quota._fold(undecided(log, 10), 1000)) == brute_force([(k, t, i) for i, k, t in rows], 10, 1000)
    mine = quota.cut_keys(undecided(log, 10), 1000).where((F.col("quota_key") == "busy") & (F.col("kind") == 1))
    stretches = [r["count"] for r in mine.groupBy("_group").count().collect()]
    assert len(stretches) > 10
    assert sum(stretches) == 6000


def test_state_carried_over_equals_one_run(spark, busy):
    """The same requests in two steps, the second with the admitted times of the first."""
    log, rows = busy
    half = 200_500
    requests = undecided(log, 10)
    none = spark.createDataFrame([], "quota_key string, admitted_t long")
    first, state = quota.decide_with_state(requests.where(F.col("t") <= half), none, 1000, half - 1000)
    carried = state.collect()
    assert all(r["admitted_t"] > half - 1000 for r in carried)
    second, _ = quota.decide_with_state(requests.where(F.col("t") > half), spark.createDataFrame(carried, state.schema), 1000, half)
    assert decided(first) | decided(second) == brute_force([(k, t, i) for i, k, t in rows], 10, 1000)
    admitted = [i for i, d in decided(first).items() if d[0]]
    times = {i: t for i, _, t in rows}
    assert len(carried) == sum(times[i] > half - 1000 for i in admitted)
