"""Forecasting which players will pay, so that offers reach the right ones.

Each player's logins and payments up to a moment become a few numbers. A logistic regression
learns from earlier moments, for which the next 30 days are known, what they say about paying.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.functions.dates import SECONDS_PER_DAY
from castellan.plans.offers import payments
from castellan.sources.sinks import cut_lineage
from castellan.sources.tables import read_table

#: 2020-09-01 00:00 UTC.
MOMENT = 1598918400
HORIZON_DAYS = 30
#: Earlier moments to learn from, each a horizon before the next.
LEARNED = 4
SPANS = (30, 90)
FEATURES = ["age", *(f"{kind}_{part}" for kind in ("login", "paid") for part in ("days", "since", *(f"last_{n}" for n in SPANS))), "amount"]


def _summary(days: DataFrame, moments: Sequence[int], kind: str, more: Callable[[Column, int], list[Column]] = lambda before, moment: []) -> DataFrame:
    """Per player and for each moment, on how many days before it there is a row, in all and lately."""

    def at(moment: int) -> Column:
        before = F.col("day") * SECONDS_PER_DAY < moment
        ago = F.when(before, F.lit(moment // SECONDS_PER_DAY) - F.col("day"))
        lately = [F.log1p(F.count_if(ago <= n).cast("double")).alias(f"{kind}_last_{n}") for n in SPANS]
        all_days = F.log1p(F.count(ago).cast("double")).alias(f"{kind}_days")
        return F.struct(all_days, (1 / F.min(ago)).alias(f"{kind}_since"), *lately, *more(before, moment))

    return days.groupBy("uid").agg(F.array(*[at(m) for m in moments]).alias(kind))


def players_at(registrations: DataFrame, logins: DataFrame, purchases: DataFrame, moments: Sequence[int], horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per moment and player registered before it, with ``FEATURES`` and ``paid``.

    Moments are midnights in UTC. Logins and payments become one row per player and day
    first, so busy accounts are small and repeated rows do not count. A player's moments stay in
    one row until the end, so that tasks sort and join players, not players times moments.
    """
    day = F.floor(F.col("ts") / SECONDS_PER_DAY).alias("day")
    joined = registrations.groupBy("uid").agg(F.min("reg_ts").alias("reg_ts")).filter(F.col("reg_ts") < max(moments))
    played = logins.select("uid", F.col("auth_ts").alias("ts")).select("uid", day).distinct()
    bought = payments(purchases).select("uid", F.col("paid_ts").alias("ts"), "amount").groupBy("uid", day).agg(F.sum("amount").alias("spent"))

    def spending(before: Column, moment: int) -> list[Column]:
        amount = F.log1p(F.greatest(F.sum(F.when(before, F.col("spent"))), F.lit(0)).cast("double")).alias("amount")
        start = F.col("day") * SECONDS_PER_DAY
        return [amount, (F.count_if((start >= moment) & (start < moment + horizon * SECONDS_PER_DAY)) > 0).alias("paid")]

    rows = joined.join(_summary(played, moments, "login"), "uid", "left").join(_summary(bought, moments, "paid", spending), "uid", "left")
    each = F.array(*[F.struct(F.lit(m).alias("moment"), F.col("login")[k].alias("login"), F.col("paid")[k].alias("paid")) for k, m in enumerate(moments)])
    rows = rows.select("uid", "reg_ts", F.inline(each)).filter("reg_ts < moment")
    age = F.log1p((F.col("moment") - F.col("reg_ts")) / SECONDS_PER_DAY).alias("age")
    features = [F.coalesce(F.col("login" if c.startswith("login") else "paid")[c], F.lit(0.0)).alias(c) for c in FEATURES[1:]]
    return rows.select("uid", "moment", age, *features, F.coalesce(F.col("paid")["paid"], F.lit(False)).alias("paid"))


def payer_forecast(registrations: DataFrame, logins: DataFrame, purchases: DataFrame, moment: int = MOMENT, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Chance that each player registered before ``moment`` pays within ``horizon`` days from it on.

    Nothing from the moment on has a say in the chance. If all players of the earlier moments
    fared alike, that is the forecast for everyone; without any it is one half.
    """
    moments = [moment - k * horizon * SECONDS_PER_DAY for k in range(LEARNED + 1)]
    rows = cut_lineage(players_at(registrations, logins, purchases, moments, horizon))
    known, asked = rows.filter(F.col("moment") < moment), rows.filter(F.col("moment") == moment)
    share = known.agg(F.avg(F.col("paid").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return asked.select("uid", F.lit(0.5 if share is None else share).alias("pay_probability"), "paid")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=1e-4).fit(
        assembler.transform(known.withColumn("label", F.col("paid").cast("double"))).select("features", "label")
    )
    judged = model.transform(assembler.transform(asked))
    return judged.select("uid", vector_to_array("probability")[1].alias("pay_probability"), "paid")


def payer_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payer_forecast(*(read_table(spark, data_dir, name) for name in ("registrations", "logins", "purchases")))
