"""Jobs around the offer test: its export, player value over time and player profiles.

Payments are copies of each other if they share a ``purchase_id``, and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.dates import epoch_to_date
from castellan.functions.numeric import ratio
from castellan.operators.skew import PART, spread_join
from castellan.plans.campaigns import clean_actions
from castellan.plans.experiments import DEFAULT_ITERATIONS, DEFAULT_SEED, experiment_verdict
from castellan.session import job_folder
from castellan.sources.sinks import cut_lineage, replace_table
from castellan.sources.tables import read_table
from castellan.sources.text import read_delimited, write_delimited

ARMS = ("a", "b")


def payments(purchases: DataFrame) -> DataFrame:
    return purchases.dropDuplicates(["purchase_id"])


def shown_offers(assignments: DataFrame) -> DataFrame:
    """Per player: the first time offers were shown, the set, and whether it was always one."""
    label = F.coalesce("testgroup", F.lit(""))
    return assignments.groupBy("uid").agg(
        F.min("assigned_ts").alias("assigned_ts"), F.min(label).alias("testgroup"), (F.min(label) == F.max(label)).alias("steady")
    )


def split_players(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Players of exactly one known arm, and the others with the reason."""
    reason = F.when(~F.col("steady"), "shown both sets").when(~F.col("testgroup").isin(*ARMS), "unknown set")
    players = shown_offers(assignments).withColumn("reason", reason)
    return players.filter("reason is null").select("uid", "assigned_ts", "testgroup"), players.filter("reason is not null").select("uid", "reason")


def revenue_since_assignment(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """``user_id, revenue, testgroup``: what each player paid from the first showing on."""
    paid = payments(purchases).select("uid", "purchase_id", "paid_ts", "amount")
    since = spread_join(paid, players.select("uid", "assigned_ts"), ["uid"]).filter("paid_ts >= assigned_ts")
    sums = since.groupBy("uid", PART).agg(F.sum("amount").alias("amount")).groupBy("uid").agg(F.sum("amount").alias("amount"))
    revenue = F.coalesce("amount", F.lit(0)).cast("long").alias("revenue")
    return players.join(sums, "uid", "left").select(F.col("uid").alias("user_id"), revenue, "testgroup")


def offer_test_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-user revenue table as ``;`` text, and set aside players of no single arm."""
    out_dir = out_dir or job_folder(spark, "offer_test_export")
    players, others = split_players(read_table(spark, data_dir, "assignments"))
    export = cut_lineage(revenue_since_assignment(players, read_table(spark, data_dir, "purchases")))
    replace_table(others, f"{out_dir}/quarantine")
    write_delimited(export, f"{out_dir}/export")
    return export


EXPORT_SCHEMA = "user_id BIGINT, revenue BIGINT, testgroup STRING"


def analyse_offer_export(spark: SparkSession, export: str, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Decide from the ``;`` text in the folder ``export`` which set of offers is better.

    One row per metric with both arms' values, the uplift and the bootstrap test. An arm
    without players has no value and nothing to test. A player on more than one line means that
    the export is broken, and the job stops.
    """
    players = cut_lineage(read_delimited(spark, export, EXPORT_SCHEMA, newlines=False))
    repeated = players.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    examples = [r["user_id"] for r in repeated.orderBy("user_id").limit(5).collect()]
    if examples:
        raise ValueError(f"players on more than one line of {export}, such as {examples}")
    return experiment_verdict(players, iterations, seed)


def revenue_per_cohort(registrations: DataFrame, assignments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Running revenue and value per player of each sign-up date and arm, on days with payments and day 0."""
    joined = registrations.groupBy("uid").agg(epoch_to_date(F.min("reg_ts")).alias("cohort"))
    arms = shown_offers(assignments.filter("testgroup is not null")).filter("steady").select("uid", "testgroup")
    players = cut_lineage(joined.join(arms, "uid"))
    group = ["cohort", "testgroup"]
    sizes = players.groupBy(group).agg(F.count(F.lit(1)).alias("players"))
    day = F.datediff(epoch_to_date("paid_ts"), "cohort").alias("day")
    paid = payments(purchases).join(players, "uid").select(*group, day, "amount")
    start = sizes.select(*group, F.lit(0).alias("day"), F.lit(0).cast("long").alias("amount"))
    daily = paid.unionByName(start).groupBy(*group, "day").agg(F.sum("amount").alias("amount"))
    so_far = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("revenue", F.sum("amount").over(so_far))
    return running.join(sizes, group).select(*group, "day", "players", "revenue", ratio("revenue", "players").alias("ltv"))


def player_profile(
    registrations: DataFrame, logins: DataFrame, game_actions: DataFrame, invites: DataFrame, purchases: DataFrame
) -> DataFrame:
    """One row per registered player. Every log is reduced to one row per player before the joins."""
    players = registrations.groupBy("uid").agg(epoch_to_date(F.min("reg_ts")).alias("reg_date"))
    days = logins.select("uid", epoch_to_date("auth_ts").alias("day")).distinct()
    actions = clean_actions(game_actions)
    parts = [
        days.groupBy("uid").agg(F.count("day").alias("login_days"), F.max("day").alias("last_login")),
        actions.filter("action <> 'register'").select("uid", "campaign").distinct().groupBy("uid").agg(F.count("campaign").alias("campaigns")),
        actions.groupBy("uid").agg(
            F.count_if(F.col("action") == "reward").alias("rewards"), F.count_if(F.col("action") == "rollback").alias("rollbacks")
        ),
        invites.filter("accepted").groupBy(F.col("inviter").alias("uid")).agg(F.count(F.lit(1)).alias("invites_accepted")),
        payments(purchases).groupBy("uid").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue")),
    ]
    for part in parts:
        players = players.join(part, "uid", "left")
    counts = [c for c in players.columns if c not in ("uid", "reg_date", "last_login")]
    return players.select("uid", "reg_date", "login_days", "last_login", *counts[1:]).na.fill(0, counts)


# --- jobs over a folder of tables -------------------------------------------------


def revenue_per_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_per_cohort(*(read_table(spark, data_dir, t) for t in ("registrations", "assignments", "purchases")))


def player_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_profile(*(read_table(spark, data_dir, t) for t in ("registrations", "logins", "game_actions", "invites", "purchases")))


# --- reference SQL (DuckDB) ------------------------------------------------------

_PAID = "paid AS (SELECT purchase_id, min(uid) AS uid, min(paid_ts) AS paid_ts, min(amount) AS amount FROM purchases GROUP BY 1)"
_DATE = "DATE '1970-01-01' + CAST(floor({} / 86400) AS INTEGER)"

OFFER_TEST_EXPORT_SQL = f"""
WITH {_PAID},
p AS (SELECT uid, min(testgroup) AS testgroup, min(assigned_ts) AS first FROM assignments GROUP BY uid
      HAVING count(DISTINCT coalesce(testgroup, '')) = 1 AND min(testgroup) IN ('a', 'b'))
SELECT p.uid AS user_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue, any_value(testgroup) AS testgroup
FROM p LEFT JOIN paid ON paid.uid = p.uid AND paid_ts >= first GROUP BY p.uid
"""

REVENUE_PER_COHORT_SQL = f"""
WITH {_PAID},
r AS (SELECT uid, {_DATE.format("min(reg_ts)")} AS cohort FROM registrations GROUP BY uid),
a AS (SELECT uid, min(testgroup) AS testgroup FROM assignments GROUP BY uid HAVING count(DISTINCT testgroup) = 1),
p AS (SELECT * FROM r JOIN a USING (uid)),
n AS (SELECT cohort, testgroup, count(*) AS players FROM p GROUP BY 1, 2),
d AS (SELECT cohort, testgroup, {_DATE.format("paid_ts")} - cohort AS day, amount FROM paid JOIN p USING (uid)
      UNION ALL SELECT cohort, testgroup, 0, 0 FROM n),
s AS (SELECT cohort, testgroup, CAST(day AS INTEGER) AS day, sum(amount) AS amount FROM d GROUP BY 1, 2, 3),
c AS (SELECT cohort, testgroup, day, CAST(sum(amount) OVER (PARTITION BY cohort, testgroup ORDER BY day) AS BIGINT) AS revenue FROM s)
SELECT cohort, testgroup, day, players, revenue, revenue / players AS ltv FROM c JOIN n USING (cohort, testgroup)
"""

PLAYER_PROFILE_SQL = f"""
WITH {_PAID},
acts AS (SELECT DISTINCT campaign, uid, ts, action FROM game_actions WHERE action IS NOT NULL),
r AS (SELECT uid, {_DATE.format("min(reg_ts)")} AS reg_date FROM registrations GROUP BY uid),
l AS (SELECT uid, count(DISTINCT {_DATE.format("auth_ts")}) AS login_days, max({_DATE.format("auth_ts")}) AS last_login FROM logins GROUP BY uid),
g AS (SELECT uid, count(DISTINCT CASE WHEN action <> 'register' THEN campaign END) AS campaigns,
             count(*) FILTER (WHERE action = 'reward') AS rewards, count(*) FILTER (WHERE action = 'rollback') AS rollbacks FROM acts GROUP BY uid),
i AS (SELECT inviter AS uid, count(*) AS invites_accepted FROM invites WHERE accepted GROUP BY 1),
m AS (SELECT uid, count(*) AS purchases, sum(amount) AS revenue FROM paid GROUP BY uid)
SELECT uid, reg_date, coalesce(login_days, 0) AS login_days, last_login, coalesce(campaigns, 0) AS campaigns, coalesce(rewards, 0) AS rewards,
       coalesce(rollbacks, 0) AS rollbacks, coalesce(invites_accepted, 0) AS invites_accepted, coalesce(purchases, 0) AS purchases,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM r LEFT JOIN l USING (uid) LEFT JOIN g USING (uid) LEFT JOIN i USING (uid) LEFT JOIN m USING (uid)
"""
