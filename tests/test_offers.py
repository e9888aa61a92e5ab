import pytest

from castellan.operators.skew import PART, spread_join
from castellan.plans import offers
from castellan.sources.text import write_delimited
from tests.oracle import assert_matches_sql

CASES = [
    (offers.offer_test_export_job, offers.OFFER_TEST_EXPORT_SQL),
    (offers.revenue_per_cohort_job, offers.REVENUE_PER_COHORT_SQL),
    (offers.player_profile_job, offers.PLAYER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_players_of_no_single_arm_are_set_aside(spark):
    rows = [(1, "a", 5), (1, "a", 3), (2, "a", 1), (2, "b", 2), (3, "c", 1), (4, "b", 9)]
    kept, others = offers.split_players(spark.createDataFrame(rows, "uid BIGINT, testgroup STRING, assigned_ts BIGINT"))
    assert {tuple(r) for r in kept.collect()} == {(1, 3, "a"), (4, 9, "b")}
    assert {tuple(r) for r in others.collect()} == {(2, "shown both sets"), (3, "unknown set")}


def test_export_of_one_arm_has_nothing_to_test(spark, tmp_path):
    """Made-up exports: one with players of a single arm, and one with a player on two lines."""
    users = spark.createDataFrame([(k, 10 * (k % 3), "a") for k in range(30)], offers.EXPORT_SCHEMA)
    write_delimited(users, str(tmp_path / "one"))
    rows = {r.metric: r for r in offers.analyse_offer_export(spark, str(tmp_path / "one"), iterations=50).collect()}
    assert (rows["arpu"].value_a, rows["conversion"].value_a) == (10.0, pytest.approx(2 / 3))
    assert all((r.value_b, r.uplift, r.ci_low, r.ci_high, r.p_value, r.significant, r.winner) == (None,) * 5 + (False, "none") for r in rows.values())
    write_delimited(users.unionByName(users.limit(1)), str(tmp_path / "two"))
    with pytest.raises(ValueError, match="more than one line"):
        offers.analyse_offer_export(spark, str(tmp_path / "two"))


def test_a_hot_key_is_joined_in_parts(spark):
    many = spark.range(10_000).selectExpr("if(id < 9000, 1, id) AS k", "id")
    few = spark.range(10_000).selectExpr("id AS k", "id * 2 AS v")
    joined = spread_join(many, few, ["k"])
    assert joined.count() == 10_000 and joined.filter("v <> k * 2").count() == 0
    sizes = [r["count"] for r in joined.filter("k = 1").groupBy(PART).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1000
