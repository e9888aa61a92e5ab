"""Properties that must hold whatever the data: repeats change nothing, and
sessions agree with a sequential scan on random inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from castellan.operators.sessions import sessionize
from castellan.plans import campaigns, retention


def test_repeated_logins_change_nothing(spark, sf_small):
    regs = spark.read.parquet(f"{sf_small}/registrations.parquet")
    logins = spark.read.parquet(f"{sf_small}/logins.parquet")
    once = retention.weighted_retention(regs, logins).collect()
    twice = retention.weighted_retention(regs.unionByName(regs), logins.unionByName(logins)).collect()
    assert once == twice
    assert next(r for r in once if r.day == 0).retention_pct == 100.0


def test_repeated_actions_change_nothing(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/game_actions.parquet")
    camps = spark.read.parquet(f"{sf_small}/campaigns.parquet")
    for metric in (campaigns.funnel_conversion, campaigns.average_dau, campaigns.average_session_length):
        once = sorted(metric(campaigns.clean_actions(raw), camps).collect())
        twice = sorted(metric(campaigns.clean_actions(raw.unionByName(raw)), camps).collect())
        assert once == twice


def _sequential(times, gap):
    out = []
    for key, ts in times.items():
        ts = sorted(set(ts))
        if not ts:
            continue
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


BASE = dt.datetime(2024, 3, 1)
offsets = st.lists(st.integers(min_value=0, max_value=6 * 3600), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(a=offsets, b=offsets, chunk=st.sampled_from([60, 900, 3600]))
def test_sessions_match_sequential_scan(spark, a, b, chunk):
    # Made-up action times for two keys, with repeats and gaps around 30 minutes.
    times = {1: [BASE + dt.timedelta(seconds=s) for s in a], 2: [BASE + dt.timedelta(seconds=s * 7 % 21600) for s in b]}
    df = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "k INT, ts TIMESTAMP_NTZ")
    got = sorted((r.k, r.session_start, r.session_end, r.actions) for r in sessionize(df, ["k"], "ts", 1800, chunk).collect())
    assert got == _sequential(times, 1800)
