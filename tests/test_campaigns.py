import datetime as dt
import random

import pytest

from castellan.operators.sessions import sessionize
from castellan.operators.skew import PART, busy_keys, spread_join
from castellan.plans import campaigns as c
from tests.oracle import assert_matches_sql

CASES = [
    (c.campaign_audience_job, c.CAMPAIGN_AUDIENCE_SQL),
    (c.average_dau_job, c.AVERAGE_DAU_SQL),
    (c.stickiness_job, c.STICKINESS_SQL),
    (c.funnel_conversion_job, c.FUNNEL_CONVERSION_SQL),
    (c.campaign_daily_funnel_job, c.CAMPAIGN_DAILY_FUNNEL_SQL),
    (c.conversion_window_job, c.CONVERSION_WINDOW_SQL),
    (c.reward_ladder_job, c.REWARD_LADDER_SQL),
    (c.campaign_retention_job, c.CAMPAIGN_RETENTION_SQL),
    (c.campaign_cohort_retention_job, c.CAMPAIGN_COHORT_RETENTION_SQL),
    (c.levels_per_player_job, c.LEVELS_PER_PLAYER_SQL),
    (c.rewards_per_player_job, c.REWARDS_PER_PLAYER_SQL),
    (c.rollbacks_per_player_job, c.ROLLBACKS_PER_PLAYER_SQL),
    (c.churn_by_rollbacks_job, c.CHURN_BY_ROLLBACKS_SQL),
    (c.average_session_length_job, c.AVERAGE_SESSION_LENGTH_SQL),
    (c.player_satisfaction_job, c.PLAYER_SATISFACTION_SQL),
    (c.mechanic_satisfaction_job, c.MECHANIC_SATISFACTION_SQL),
    (c.k_factor_job, c.K_FACTOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_scorecard_matches_sql_and_replaces(spark, data_dir, tmp_path):
    out = str(tmp_path / "card")
    card = c.campaign_scorecard_job(spark, data_dir, out)
    assert_matches_sql(card, c.CAMPAIGN_SCORECARD_SQL, data_dir)
    assert c.campaign_scorecard_job(spark, data_dir, out).count() == 20


def test_approx_audience_within_two_percent(spark, data_dir):
    exact = {r.campaign: r.eau for r in c.campaign_audience_job(spark, data_dir).collect()}
    for r in c.approx_campaign_audience_job(spark, data_dir).collect():
        e = exact[r.campaign]
        assert (r.eau_approx == 0) == (e == 0)
        assert abs(r.eau_approx - e) <= 0.02 * e


def test_funnel_never_widens_and_stickiness_in_unit_range(spark, data_dir):
    rows = c.funnel_conversion_job(spark, data_dir).orderBy("campaign", "step").collect()
    by = {}
    for r in rows:
        by.setdefault(r.campaign, []).append(r.users)
    assert all(a >= b for us in by.values() for a, b in zip(us, us[1:]))
    for r in c.stickiness_job(spark, data_dir).collect():
        assert r.stickiness is None or 0 <= r.stickiness <= 1


def _brute_sessions(times, gap):
    out = []
    for key, ts in times.items():
        ts = sorted(set(ts))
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


def test_two_level_sessions_match_brute_force(spark):
    # Made-up action times: one hot key with steps up to 40 minutes across
    # many hour chunks, a key with a gap of exactly 30 minutes, and repeats.
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    times = {1: [], 2: [base, base + dt.timedelta(seconds=1800), base + dt.timedelta(seconds=3601)], 3: [base, base]}
    t = base
    for _ in range(3000):
        t += dt.timedelta(seconds=rng.choice([5, 60, 600, 1799, 1800, 1801, 2400]))
        times[1].append(t)
    rows = [(k, x) for k, xs in times.items() for x in xs]
    df = spark.createDataFrame(rows, "k INT, ts TIMESTAMP_NTZ")
    got = sorted((r.k, r.session_start, r.session_end, r.actions) for r in sessionize(df, ["k"], "ts", 1800, chunk_seconds=900).collect())
    assert got == _brute_sessions(times, 1800)


def test_repeated_and_missing_times_count_once(spark):
    """Made-up times, each there three times, some missing. Rows are shuffled by hour, then by key."""
    rows = [(1, dt.datetime(2024, 1, 1, 0, 50)), (1, dt.datetime(2024, 1, 1, 1, 10)), (1, None), (None, dt.datetime(2024, 1, 1)), (2, None)]
    found = sessionize(spark.createDataFrame(rows * 3, "k INT, ts TIMESTAMP_NTZ"), ["k"], "ts", 1800)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert sorted(((r.k, r.actions, r.length_seconds) for r in found.collect()), key=str) == [(1, 1, None), (1, 2, 1200.0), (2, 1, None), (None, 1, 0.0)]


def test_daily_funnel_hand_worked(spark):
    # Made-up actions of one campaign. Player 1 joins on Jan 1 and finishes the
    # funnel; player 2 plays before registering on Jan 2 and never plays after;
    # player 3 never registers; player 4 joins on Jan 2 with a repeated row and
    # stops at the level step; the null action is ignored.
    d = dt.datetime
    rows = [
        (1, 1, d(2020, 1, 1, 10), "register"), (1, 1, d(2020, 1, 1, 11), "play"),
        (1, 1, d(2020, 1, 2, 9), "level"), (1, 1, d(2020, 1, 2, 10), "reward"),
        (1, 2, d(2020, 1, 1, 9), "play"), (1, 2, d(2020, 1, 2, 8), "register"),
        (1, 3, d(2020, 1, 1, 12), "play"),
        (1, 4, d(2020, 1, 2, 12), "register"), (1, 4, d(2020, 1, 2, 13), "play"),
        (1, 4, d(2020, 1, 2, 13), "play"), (1, 4, d(2020, 1, 3, 8), "level"),
        (1, 4, d(2020, 1, 3, 9), None),
    ]
    actions = c.clean_actions(spark.createDataFrame(rows, c.ACTIONS_SCHEMA))
    campaigns = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), dt.date(2020, 1, 5), "made-up")], "campaign INT, start_date DATE, end_date DATE, title STRING"
    )
    got = {(r.join_date, r.step): (r.users, r.step_cr, r.total_cr) for r in c.daily_funnel(actions, campaigns).collect()}
    jan1, jan2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    assert got == {
        (jan1, 1): (1, None, None), (jan1, 2): (1, 1.0, 1.0), (jan1, 3): (1, 1.0, 1.0), (jan1, 4): (1, 1.0, 1.0),
        (jan2, 1): (2, None, None), (jan2, 2): (1, 0.5, 0.5), (jan2, 3): (1, 1.0, 0.5), (jan2, 4): (0, 0.0, 0.0),
    }


def test_only_busy_players_are_joined_in_parts(spark):
    """Made-up rows: one key has most of them, some have no key. The others' few rows are not repeated for each part."""
    many = spark.range(10_000).selectExpr("CASE WHEN id < 9000 THEN 1 WHEN id < 9990 THEN id END AS k", "id")
    few = spark.range(10_000).selectExpr("IF(id = 0, NULL, id) AS k", "id * 2 AS v")
    busy = busy_keys(many, ["k"], least=500)
    assert [r.k for r in busy.collect()] == [1]
    joined = spread_join(many, few, ["k"], busy=busy)
    assert joined.columns == ["k", PART, "id", "v"]
    assert joined.count() == 9_990 and joined.filter("v <> k * 2").count() == 0
    sizes = [r["count"] for r in joined.filter("k = 1").groupBy(PART).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1000
    assert spread_join(many, few, ["k"], busy=busy.limit(0)).filter(f"{PART} > 0").count() == 0


def test_funnel_of_a_busy_player(spark, monkeypatch):
    """Made-up actions, most of them by one player: the funnel is the same whoever counts as busy."""
    rows = spark.range(3000).selectExpr(
        "CAST(1 AS INT) AS campaign", "IF(id % 10 < 8, 0, id % 7) AS uid", "TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 37 % 3000) AS ts",
        "element_at(array('register', 'play', 'level', 'reward'), CAST(1 + id % 11 % 4 AS INT)) AS action",
    )
    usual = [sorted(tuple(map(str, r)) for r in t.collect()) for t in c.funnel_times(rows)]
    monkeypatch.setattr(c, "busy_keys", lambda rows, keys: busy_keys(rows, keys, least=1000))
    assert all(usual) and [sorted(tuple(map(str, r)) for r in t.collect()) for t in c.funnel_times(rows)] == usual
