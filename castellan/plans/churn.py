"""Forecasting which participants leave a campaign before its end.

The forecast is made at the start of the campaign's last day but one, from each
participant's play so far; who has no action from then on has left. A logistic
regression learns from earlier campaigns.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.dates import ntz_date
from castellan.plans.campaigns import IDLE_DAYS, clean_actions
from castellan.sources.sinks import cut_lineage
from castellan.sources.tables import read_table

FEATURES = ["actions", "late_actions", "rollbacks", "rewards", "levels", "active_days", "idle", "days_in", "days_before"]


def play_so_far(actions: DataFrame, campaigns: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """One row per participant with a forecast: features up to its day, and ``churned``."""
    moment = F.date_sub("end_date", idle_days - 1)
    dated = actions.select("campaign", "uid", "action", ntz_date("ts").alias("day"))
    rows = dated.join(campaigns.select("campaign", "start_date", moment.alias("moment")), "campaign")
    before = F.col("day") < F.col("moment")

    def log_count(condition):
        return F.log1p(F.count_if(before & condition).cast("double"))

    played = F.col("action") != "register"
    last = F.max(F.when(before, F.col("day")))
    first = F.min(F.when(before, F.col("day")))
    summary = rows.groupBy("campaign", "uid", "start_date", "moment").agg(
        F.count_if(before & played).alias("played"),
        (F.count_if(~before) == 0).alias("churned"),
        log_count(played).alias("actions"),
        log_count(F.datediff("moment", "day") <= 2).alias("late_actions"),
        *[log_count(F.col("action") == name).alias(f"{name}s") for name in ("rollback", "reward", "level")],
        F.log1p(F.count_distinct(F.when(before, F.col("day"))).cast("double")).alias("active_days"),
        F.log1p(F.datediff(F.first("moment"), last).cast("double")).alias("idle"),
        F.log1p(F.datediff(F.first("moment"), first).cast("double")).alias("days_in"),
    )
    length = F.datediff("moment", "start_date").cast("double").alias("days_before")
    return summary.filter("played > 0").select("campaign", "uid", "churned", *FEATURES[:-1], length)


def churn_forecast(actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Chance of leaving for participants of the later half of the campaigns.

    The earlier half, by start date, is learned from. If all learned participants
    fare alike, that is the forecast for everyone; without any it is one half.
    """
    place = F.row_number().over(Window.orderBy("start_date", "campaign"))
    learned = campaigns.withColumn("place", place).select("campaign", (F.col("place") * 2 <= campaigns.count() + 1).alias("learned"))
    pairs = cut_lineage(play_so_far(actions, campaigns).join(learned, "campaign"))
    known = pairs.filter("learned")
    share = known.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    scored = pairs.filter("not learned")
    if share in (None, 0.0, 1.0):
        return scored.select("campaign", "uid", F.lit(0.5 if share is None else share).alias("churn_probability"), "churned")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=1e-3).fit(
        assembler.transform(known.withColumn("label", F.col("churned").cast("double"))).select("features", "label")
    )
    judged = model.transform(assembler.transform(scored))
    return judged.select("campaign", "uid", vector_to_array("probability")[1].alias("churn_probability"), "churned")


def churn_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_forecast(clean_actions(read_table(spark, data_dir, "game_actions")), read_table(spark, data_dir, "campaigns"))
