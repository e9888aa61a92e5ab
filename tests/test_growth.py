import pytest

from castellan.plans import growth
from tests.oracle import assert_matches_sql

CASES = [(growth.player_growth_job, growth.PLAYER_GROWTH_SQL), (growth.campaign_login_effect_job, growth.CAMPAIGN_LOGIN_EFFECT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_months_without_logins_have_a_row(spark):
    """Made-up logins in January, April and May 2020."""
    stamps = {"jan": 1578000000, "apr": 1586000000, "may": 1589000000}
    logins = spark.createDataFrame([(stamps["jan"], 1), (stamps["jan"], 2), (stamps["apr"], 1), (stamps["may"], 1), (stamps["may"], 3)], "auth_ts BIGINT, uid BIGINT")
    rows = [(r.month.month, *r[1:]) for r in growth.player_growth(logins).orderBy("month").collect()]
    assert rows == [(1, 2, 2, 0, 0, 0), (2, 0, 0, 0, 0, 2), (3, 0, 0, 0, 0, 0), (4, 1, 0, 0, 1, 0), (5, 2, 1, 1, 0, 0)]
    assert growth.player_growth(logins.limit(0)).count() == 0
