import datetime as dt

import pytest
from pyspark.sql import functions as F

from castellan.plans import retention as r
from tests.oracle import assert_matches_sql

DAY = 86400
BASE = 1_600_000_000 - 1_600_000_000 % DAY  # a UTC midnight


def test_hand_worked_weighted_retention(spark):
    # Made-up players: (uid, registration day, login days).
    players = [
        (1, 0, [0, 0, 3, 3]),
        (2, 0, [0, 1]),
        (3, 1, [4]),
        (4, 4, [4]),
        (5, 0, []),
        (9, None, [3]),
    ]
    reg = [(BASE + d * DAY + 60, uid) for uid, d, _ in players if d is not None]
    auth = [(BASE + d * DAY + 120 + i, uid) for uid, _, ds in players for i, d in enumerate(ds)]
    regs = spark.createDataFrame(reg, "reg_ts BIGINT, uid BIGINT")
    logins = spark.createDataFrame(auth, "auth_ts BIGINT, uid BIGINT")
    got = {row.day: row.retention_pct for row in r.weighted_retention(regs, logins, [0, 1, 3]).collect()}
    assert got == {0: 100.0, 1: 33.33, 3: 33.33}


def test_empty_base_gives_null(spark):
    # Made-up player who never logs in on the registration day.
    regs = spark.createDataFrame([(BASE, 1)], "reg_ts BIGINT, uid BIGINT")
    logins = spark.createDataFrame([(BASE + 3 * DAY, 1)], "auth_ts BIGINT, uid BIGINT")
    rows = r.weighted_retention(regs, logins, [0, 3]).collect()
    assert [(x.day, x.retained, x.base, x.retention_pct) for x in rows] == [(0, 0, 0, None), (3, 0, 0, None)]


def test_earliest_signup_and_negative_days(spark):
    # Made-up player with repeated sign-ups and a login before the first one.
    regs = spark.createDataFrame([(BASE + 2 * DAY, 7), (BASE + DAY, 7), (BASE + DAY, 7)], "reg_ts BIGINT, uid BIGINT")
    logins = spark.createDataFrame([(BASE, 7), (BASE + DAY + 5, 7)], "auth_ts BIGINT, uid BIGINT")
    first = r.first_registration(regs).collect()[0]
    assert (first.reg_ts, first.signups, first.reg_date) == (BASE + DAY, 2, dt.date(2020, 9, 14))
    act = sorted((x.day, x.users) for x in r.cohort_activity(regs, logins).collect())
    assert act == [(-1, 1), (0, 1)]


def test_rounding_is_half_even_after_scaling(spark):
    df = spark.createDataFrame([(1, 8)], "r BIGINT, b BIGINT")
    from castellan.functions.numeric import percentage

    # 100 * 1 / 8 = 12.5 exactly: kept. 0.125 * 100 = 12.5 rounds to 12.
    assert df.select(percentage("r", "b")).first()[0] == 12.5
    df2 = spark.createDataFrame([(0.125,)], "x DOUBLE")
    from castellan.functions.numeric import round_half_even

    assert df2.select(round_half_even("x")).first()[0] == 0.12


@pytest.mark.parametrize(
    "job,sql",
    [
        (r.first_registration_job, r.FIRST_REGISTRATION_SQL),
        (r.cohort_activity_job, r.COHORT_ACTIVITY_SQL),
        (r.retention_matrix_job, r.RETENTION_MATRIX_SQL),
        (r.weighted_retention_job, r.WEIGHTED_RETENTION_SQL),
        (r.retention_since_job, r.RETENTION_SINCE_SQL),
    ],
)
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_retention_report_writes_curve_and_matrix(spark, data_dir, tmp_path):
    out = str(tmp_path / "report")
    curve = r.retention_report_job(spark, data_dir, out)
    assert_matches_sql(curve, r.RETENTION_REPORT_SQL, data_dir)
    assert curve.filter(F.col("day") == 0).first().retention_pct in (100.0, None)
    matrix = spark.read.parquet(f"{out}/cohort_matrix")
    assert len(matrix.columns) == 32
    again = r.retention_report_job(spark, data_dir, out)
    assert again.count() == 31


def test_login_ingest_is_idempotent(spark, data_dir, tmp_path):
    table = str(tmp_path / "clean")
    first = r.login_ingest_job(spark, data_dir, table)
    assert_matches_sql(first, r.LOGIN_INGEST_SQL, data_dir)
    n = first.count()
    again = r.login_ingest_job(spark, data_dir, table)
    assert again.count() == n
    assert again.groupBy("uid", "auth_ts").count().filter("count > 1").count() == 0
