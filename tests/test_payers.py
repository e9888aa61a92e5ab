import pytest
from pyspark.sql import functions as F

from castellan.plans import payers
from castellan.sources.tables import read_table
from tests.oracle import duck


def tables(spark, data_dir):
    return [read_table(spark, data_dir, name) for name in ("registrations", "logins", "purchases")]


def test_forecast_beats_the_share_of_payers(spark, sf_mid):
    rows = payers.payer_forecast_job(spark, sf_mid).collect()
    share = sum(r.paid for r in rows) / len(rows)
    error = sum((r.pay_probability - r.paid) ** 2 for r in rows) / len(rows)
    assert error <= 0.8 * share * (1 - share)


def test_players_and_payers_match_sql(spark, data_dir):
    end = payers.MOMENT + 30 * 86400
    paid = f"SELECT uid FROM purchases WHERE paid_ts >= {payers.MOMENT} AND paid_ts < {end}"
    sql = f"SELECT uid, uid IN ({paid}) FROM registrations GROUP BY uid HAVING min(reg_ts) < {payers.MOMENT}"
    rows = payers.payer_forecast_job(spark, data_dir).collect()
    assert sorted((r.uid, r.paid) for r in rows) == sorted(duck(data_dir).sql(sql).fetchall())
    assert all(0 <= r.pay_probability <= 1 for r in rows)


def test_later_and_repeated_rows_change_no_chance(spark, sf_small):
    full = {r.uid: r.pay_probability for r in payers.payer_forecast_job(spark, sf_small).collect()}
    cut = [t.filter(F.col(c) < payers.MOMENT) for t, c in zip(tables(spark, sf_small), ("reg_ts", "auth_ts", "paid_ts"))]
    again = payers.payer_forecast(*(t.unionByName(t) for t in cut)).collect()
    assert {r.uid: r.pay_probability for r in again} == pytest.approx(full, abs=1e-6)
    assert not any(r.paid for r in again)


def test_nothing_to_learn_from(spark):
    made_up = spark.createDataFrame([(payers.MOMENT - 5, 1)], "reg_ts BIGINT, uid BIGINT")
    none = spark.createDataFrame([], "uid BIGINT, auth_ts BIGINT, paid_ts BIGINT, purchase_id BIGINT, amount BIGINT")
    assert [tuple(r) for r in payers.payer_forecast(made_up, none, none).collect()] == [(1, 0.5, False)]


def test_moments_do_not_multiply_what_is_joined(spark, sf_small):
    """Up to the last step there is one row per player, whatever the number of moments."""
    moments = [payers.MOMENT - k * 30 * 86400 for k in range(5)]
    plan = payers.players_at(*tables(spark, sf_small), moments)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join") and plan.count("Generate") == 1
