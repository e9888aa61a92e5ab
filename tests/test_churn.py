import datetime as dt

import pytest
from pyspark.sql import functions as F

from castellan.plans import churn
from castellan.plans.campaigns import clean_actions


def tables(spark, data_dir):
    return (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("game_actions", "campaigns"))


def test_forecast_beats_the_learned_share(spark, sf_mid):
    actions, campaigns = tables(spark, sf_mid)
    rows = churn.churn_forecast_job(spark, sf_mid).collect()
    order = [r.campaign for r in campaigns.orderBy("start_date", "campaign").collect()]
    known, later = set(order[: (len(order) + 1) // 2]), set(order[(len(order) + 1) // 2 :])
    assert {r.campaign for r in rows} <= later and len(rows) >= 500
    pairs = churn.play_so_far(clean_actions(actions), campaigns)
    share = pairs.filter(F.col("campaign").isin(known)).agg(F.avg(F.col("churned").cast("int"))).first()[0]
    brier = sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows)
    constant = sum((share - r.churned) ** 2 for r in rows) / len(rows)
    assert brier < 0.95 * constant


def test_later_actions_and_repeats_change_no_probability(spark, data_dir):
    actions, campaigns = tables(spark, data_dir)
    order = [r.campaign for r in campaigns.orderBy("start_date", "campaign").collect()]
    later = F.col("campaign").isin(order[(len(order) + 1) // 2 :])
    moment = F.date_sub("end_date", 1).cast("timestamp_ntz")
    ends = campaigns.select("campaign", moment.alias("moment"))
    cut = actions.join(ends, "campaign").filter(~later | (F.col("ts") < F.col("moment"))).drop("moment")
    full = {(r.campaign, r.uid): r.churn_probability for r in churn.churn_forecast(clean_actions(actions), campaigns).collect()}
    part = churn.churn_forecast(clean_actions(cut.unionByName(cut)), campaigns).collect()
    assert {(r.campaign, r.uid): r.churn_probability for r in part} == pytest.approx(full)
    assert all(r.churned for r in part)


def test_nothing_to_learn_from(spark):
    campaigns = spark.createDataFrame([(k, dt.date(2020, 1, k), dt.date(2020, 1, k + 5)) for k in (1, 2)], "campaign INT, start_date DATE, end_date DATE")
    actions = spark.createDataFrame([(2, 7, dt.datetime(2020, 1, 3), "play")], "campaign INT, uid BIGINT, ts TIMESTAMP_NTZ, action STRING")
    assert [tuple(r) for r in churn.churn_forecast(actions, campaigns).collect()] == [(2, 7, 0.5, True)]
