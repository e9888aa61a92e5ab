"""What moves the active audience: months of play, and logins around campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.dates import epoch_to_date
from castellan.functions.numeric import ratio
from castellan.sources.tables import read_table

#: Days before and after a campaign on which logins are compared.
SPAN_DAYS = 7


def player_growth(logins: DataFrame) -> DataFrame:
    """Per calendar month, how many players are new, stayed, came back or were lost.

    Logins are reduced to one row per player and month first, so a busy account is a few
    rows. The last window runs over one row per month.
    """
    months = logins.select("uid", F.trunc(epoch_to_date("auth_ts"), "month").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("uid").orderBy("month"))
    seen = months.withColumn("gap", F.months_between("month", before))
    counts = seen.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("gap").isNull()).alias("new"), F.count_if(F.col("gap") == 1).alias("retained")
    )
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first is not null")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = every.join(counts, "month", "left").na.fill(0)
    earlier = F.coalesce(F.lag("active").over(Window.orderBy("month")), F.lit(0))
    returned = F.col("active") - F.col("new") - F.col("retained")
    return filled.select("month", "active", "new", "retained", returned.alias("returned"), (earlier - F.col("retained")).alias("lost"))


def campaign_login_effect(
    registrations: DataFrame, logins: DataFrame, game_actions: DataFrame, campaigns: DataFrame, span: int = SPAN_DAYS
) -> DataFrame:
    """Mean login days in the ``span`` days before and after each campaign, of those who played it and those who did not.

    ``effect`` is how much more the days of those who took part rose. Only players who had
    registered before both spans count. Each campaign becomes one row per day of its spans, so
    logins meet it on an equal date and not on a range.
    """
    joined_on = registrations.groupBy("uid").agg(epoch_to_date(F.min("reg_ts")).alias("reg_date"))
    starts = campaigns.select("campaign", F.date_sub("start_date", span).alias("since"), "start_date", "end_date")
    took_part = game_actions.filter("action <> 'register'").select("campaign", "uid").distinct()
    took_part = took_part.join(joined_on, "uid").join(starts.select("campaign", "since"), "campaign").filter("reg_date < since")
    took_part = took_part.select("campaign", "uid", F.lit(True).alias("took_part"))

    sizes = joined_on.groupBy("reg_date").agg(F.count(F.lit(1)).alias("n"))
    players = starts.join(sizes, F.col("reg_date") < F.col("since")).groupBy("campaign").agg(F.sum("n").alias("players"))
    joined = took_part.groupBy("campaign").agg(F.count(F.lit(1)).alias("joined"))

    offsets = F.explode(F.sequence(F.lit(1), F.lit(span)))
    days = starts.select("campaign", "since", "start_date", "end_date", offsets.alias("k"))
    spans = days.select("campaign", "since", F.date_sub("start_date", F.col("k")).alias("day"), F.lit(True).alias("before")).unionByName(
        days.select("campaign", "since", F.date_add("end_date", F.col("k")).alias("day"), F.lit(False).alias("before"))
    )
    active = logins.select("uid", epoch_to_date("auth_ts").alias("day")).distinct()
    met = active.join(spans, "day").join(joined_on, "uid").filter("reg_date < since").join(took_part, ["campaign", "uid"], "left")
    mine, first = F.coalesce("took_part", F.lit(False)), F.col("before")
    logged = met.groupBy("campaign").agg(
        F.count_if(mine & first).alias("jb"), F.count_if(mine & ~first).alias("ja"), F.count_if(~mine & first).alias("ob"), F.count_if(~mine & ~first).alias("oa")
    )
    counts = campaigns.select("campaign").join(players, "campaign", "left").join(joined, "campaign", "left").join(logged, "campaign", "left").na.fill(0)
    counts = counts.withColumn("others", F.col("players") - F.col("joined"))
    means = counts.select(
        "campaign",
        "joined",
        "others",
        ratio("jb", "joined").alias("joined_before"),
        ratio("ja", "joined").alias("joined_after"),
        ratio("ob", "others").alias("others_before"),
        ratio("oa", "others").alias("others_after"),
    )
    rise = (F.col("joined_after") - F.col("joined_before")) - (F.col("others_after") - F.col("others_before"))
    return means.withColumn("effect", rise)


# --- jobs over a folder of tables -------------------------------------------------


def player_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_growth(read_table(spark, data_dir, "logins"))


def campaign_login_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_login_effect(*(read_table(spark, data_dir, t) for t in ("registrations", "logins", "game_actions", "campaigns")))


# --- reference SQL (DuckDB) ------------------------------------------------------

PLAYER_GROWTH_SQL = """
WITH m AS (SELECT DISTINCT uid, date_trunc('month', to_timestamp(auth_ts) AT TIME ZONE 'UTC')::DATE AS month FROM logins),
f AS (SELECT uid, min(month) AS first FROM m GROUP BY uid),
g AS (SELECT unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM m),
s AS (
  SELECT a.month, count(*) AS active, count(*) FILTER (WHERE f.first = a.month) AS new, count(b.uid) AS retained
  FROM m a JOIN f USING (uid) LEFT JOIN m b ON b.uid = a.uid AND b.month = (a.month - INTERVAL 1 MONTH)::DATE GROUP BY 1
)
SELECT g.month, coalesce(s.active, 0) AS active, coalesce(s.new, 0) AS new, coalesce(s.retained, 0) AS retained,
  coalesce(s.active - s.new - s.retained, 0) AS returned, coalesce(p.active, 0) - coalesce(s.retained, 0) AS lost
FROM g LEFT JOIN s USING (month) LEFT JOIN s p ON p.month = (g.month - INTERVAL 1 MONTH)::DATE
"""

CAMPAIGN_LOGIN_EFFECT_SQL = """
WITH r AS (SELECT uid, (to_timestamp(min(reg_ts)) AT TIME ZONE 'UTC')::DATE AS reg FROM registrations GROUP BY uid),
d AS (SELECT DISTINCT uid, (to_timestamp(auth_ts) AT TIME ZONE 'UTC')::DATE AS day FROM logins),
p AS (
  SELECT c.campaign, r.uid, c.start_date, c.end_date,
    EXISTS (SELECT 1 FROM game_actions a WHERE a.campaign = c.campaign AND a.uid = r.uid AND a.action <> 'register') AS took
  FROM campaigns c JOIN r ON r.reg < c.start_date - 7
),
n AS (
  SELECT p.campaign, p.uid, p.took, count(*) FILTER (WHERE d.day BETWEEN p.start_date - 7 AND p.start_date - 1) AS b,
    count(*) FILTER (WHERE d.day BETWEEN p.end_date + 1 AND p.end_date + 7) AS a
  FROM p LEFT JOIN d ON d.uid = p.uid GROUP BY 1, 2, 3
),
m AS (
  SELECT c.campaign, count(*) FILTER (WHERE took) AS joined, count(*) FILTER (WHERE NOT took) AS others,
    avg(b) FILTER (WHERE took) AS joined_before, avg(a) FILTER (WHERE took) AS joined_after,
    avg(b) FILTER (WHERE NOT took) AS others_before, avg(a) FILTER (WHERE NOT took) AS others_after
  FROM campaigns c LEFT JOIN n USING (campaign) GROUP BY 1
)
SELECT *, (joined_after - joined_before) - (others_after - others_before) AS effect FROM m
"""
