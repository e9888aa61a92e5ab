"""Metrics of time-limited in-game campaigns.

Shared rules: identical action rows count once and null actions are ignored
(:func:`clean_actions`); a *participant* of a campaign is a uid with an action
other than ``register`` under that campaign; days are the calendar dates of the
``TIMESTAMP_NTZ`` action times, read as UTC. Metrics are reported for every
campaign of the campaigns table (a small dimension; Spark broadcasts it by
its measured size), with 0 or null where a campaign has no activity.

Skew: a busy account appears in many campaigns. Every distinct count is
planned by Spark as a partial aggregate on ``(group, uid)`` first, and the
funnel joins one-row-per-player tables to action rows, so no step gathers an
account's rows in one place; sessions use the two-level operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.dates import ntz_date, timestamp_to_epoch_seconds
from castellan.functions.numeric import percentage, ratio
from castellan.operators.sessions import sessionize
from castellan.operators.skew import PART, busy_keys, spread_join
from castellan.session import job_folder
from castellan.sources.sinks import cut_lineage, replace_table
from castellan.sources.tables import read_table

FUNNEL_STEPS = ("register", "play", "level", "reward")
DEFAULT_THRESHOLDS = (1, 5, 10)
DEFAULT_RETENTION_DAYS = (0, 1, 3, 7)
SESSION_GAP_SECONDS = 1800
IDLE_DAYS = 2
CHANNELS = ("in_game", "external")
# Log2 of the register count of the HLL sketch behind the approximate audience:
# 2^17 registers give a relative standard error near 0.3%, so a 2% error is
# about seven standard errors; the sketch stays below 128 KiB per campaign.
AUDIENCE_LG_K = 17

ACTIONS_SCHEMA = "campaign INT, uid BIGINT, ts TIMESTAMP_NTZ, action STRING"


def clean_actions(game_actions: DataFrame) -> DataFrame:
    return game_actions.select("campaign", "uid", "ts", "action").filter(F.col("action").isNotNull()).distinct()


def participant_actions(actions: DataFrame) -> DataFrame:
    return actions.filter(F.col("action") != "register")


def participants(actions: DataFrame) -> DataFrame:
    """Distinct ``(campaign, uid)`` participant pairs."""
    return participant_actions(actions).select("campaign", "uid").distinct()


def _per_campaign(campaigns: DataFrame, metrics: DataFrame) -> DataFrame:
    return campaigns.select("campaign").join(metrics, "campaign", "left")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def campaign_length(campaigns: DataFrame) -> Column:
    return (F.datediff("end_date", "start_date") + 1).cast("int")


# --- traffic ----------------------------------------------------------------------


def campaign_audience(actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Event active users: distinct participants over the whole campaign."""
    eau = participant_actions(actions).groupBy("campaign").agg(F.count_distinct("uid").alias("eau"))
    return _per_campaign(campaigns, eau).select("campaign", _zero("eau"))


def approx_campaign_audience(
    actions: DataFrame, campaigns: DataFrame, lg_k: int = AUDIENCE_LG_K
) -> DataFrame:
    """Participants per campaign from a mergeable HLL sketch of fixed size.

    The sketch is one binary buffer per group, merged map-side, so the cost does
    not grow with the number of distinct players; repeated rows need no prior
    distinct.
    """
    eau = participant_actions(actions).groupBy("campaign").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)).alias("eau_approx")
    )
    return _per_campaign(campaigns, eau).select("campaign", _zero("eau_approx"))


def average_dau(actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Mean over the campaign's dates of its daily distinct participants.

    Days without participants count as 0; actions dated outside the campaign
    are not counted.
    """
    dated = participant_actions(actions).select("campaign", "uid", ntz_date("ts").alias("day"))
    runs = campaigns.select("campaign", "start_date", "end_date")
    daily = (
        dated.join(runs, "campaign")
        .filter(F.col("day").between(F.col("start_date"), F.col("end_date")))
        .groupBy("campaign", "day")
        .agg(F.count_distinct("uid").alias("dau"))
        .groupBy("campaign")
        .agg(F.sum("dau").alias("_dau_days"))
    )
    return (
        campaigns.select("campaign", campaign_length(campaigns).alias("days"))
        .join(daily, "campaign", "left")
        .select("campaign", "days", ratio(F.coalesce("_dau_days", F.lit(0)), "days").alias("avg_dau"))
    )


def stickiness(actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Average daily participants over all participants of each campaign.

    One pass over distinct ``(campaign, uid, day)`` participant days: per
    player, the number of their days inside the campaign's dates; per
    campaign, the players (``eau``) and the sum of those day counts, which is
    the sum of daily distinct participants. The log is read and de-duplicated
    once, and each aggregate is combined map-side before its shuffle.
    """
    runs = campaigns.select("campaign", "start_date", "end_date")
    player_days = participant_actions(actions).select("campaign", "uid", ntz_date("ts").alias("day")).distinct()
    per_player = (
        player_days.join(runs, "campaign", "left")
        .groupBy("campaign", "uid")
        .agg(F.count_if(F.col("day").between(F.col("start_date"), F.col("end_date"))).alias("_days"))
    )
    per_campaign = per_player.groupBy("campaign").agg(F.count(F.lit(1)).alias("eau"), F.sum("_days").alias("_dau_days"))
    return (
        campaigns.select("campaign", campaign_length(campaigns).alias("days"))
        .join(per_campaign, "campaign", "left")
        .select("campaign", ratio(F.coalesce("_dau_days", F.lit(0)), "days").alias("avg_dau"), _zero("eau"))
        .select("campaign", "avg_dau", "eau", ratio("avg_dau", "eau").alias("stickiness"))
    )


# --- funnel -----------------------------------------------------------------------


def funnel_times(actions: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> list[DataFrame]:
    """Per step: ``campaign, uid, prev, at`` for players reaching it.

    Step 1's ``at`` is the earliest time of its action; each later step's is
    the earliest time of its action at or after the previous step's.

    The funnel's action rows are read and de-duplicated once and kept as a
    reliable checkpoint, and so is each step's one-row-per-player table: step
    ``n`` then joins its action rows to the stored step ``n - 1`` instead of
    re-deriving the whole chain from the raw log, and a lost executor costs
    one step, not the funnel. The rows of the busiest players are joined and
    reduced in several parts.
    """
    keys = ["campaign", "uid"]
    funnel_rows = cut_lineage(actions.filter(F.col("action").isin(list(steps))).select(*keys, "action", "ts"))
    busy = busy_keys(funnel_rows, keys)

    def rows_of(action: str) -> DataFrame:
        return funnel_rows.filter(F.col("action") == action).select(*keys, "ts")

    first = rows_of(steps[0]).groupBy(*keys).agg(F.min("ts").alias("at")).withColumn("prev", F.lit(None).cast("timestamp_ntz"))
    reached = [cut_lineage(first.select(*keys, "prev", "at"))]
    for action in steps[1:]:
        previous = reached[-1].select(*keys, F.col("at").alias("prev"))
        nxt = (
            spread_join(rows_of(action), previous, keys, busy=busy)
            .filter(F.col("ts") >= F.col("prev"))
            .groupBy(*keys, PART, "prev")
            .agg(F.min("ts").alias("ts"))
            .groupBy(*keys, "prev")
            .agg(F.min("ts").alias("at"))
        )
        reached.append(cut_lineage(nxt.select(*keys, "prev", "at")))
    return reached


def _step_counts(actions: DataFrame, steps: Sequence[str]) -> DataFrame:
    tables = funnel_times(actions, steps)
    stacked = tables[0].select("campaign", F.lit(1).alias("step"), "prev", "at")
    for i, t in enumerate(tables[1:], start=2):
        stacked = stacked.unionByName(t.select("campaign", F.lit(i).alias("step"), "prev", "at"))
    seconds = timestamp_to_epoch_seconds("at") - timestamp_to_epoch_seconds("prev")
    return stacked.groupBy("campaign", "step").agg(
        F.count(F.lit(1)).alias("users"), F.avg(seconds).alias("avg_seconds")
    )


def _step_grid(campaigns: DataFrame, steps: Sequence[str]) -> DataFrame:
    names = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(a).alias("action")) for i, a in enumerate(steps)])
    return campaigns.select("campaign", F.inline(names))


def funnel_conversion(
    actions: DataFrame, campaigns: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Players reaching each step in time order, with step and overall conversion."""
    counts = _step_grid(campaigns, steps).join(_step_counts(actions, steps), ["campaign", "step"], "left")
    per_campaign = Window.partitionBy("campaign").orderBy("step")
    users = F.coalesce(F.col("users"), F.lit(0)).cast("bigint")
    with_users = counts.select("campaign", "step", "action", users.alias("users"))
    first = F.first("users").over(per_campaign.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    previous = F.lag("users").over(per_campaign)
    return with_users.select(
        "campaign",
        F.col("step").cast("int").alias("step"),
        "action",
        "users",
        F.when(F.col("step") > 1, ratio("users", previous)).alias("step_cr"),
        F.when(F.col("step") > 1, ratio("users", first)).alias("total_cr"),
    )


def daily_funnel(actions: DataFrame, campaigns: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The time-ordered funnel per campaign and join date.

    A player's join date is the date of their first step-1 action in the
    campaign; each cohort of a campaign's join date gets its own funnel, so
    late joiners can be compared with early ones. Every step table holds one
    row per player, so the joins and counts never gather a busy account's
    actions in one task.
    """
    tables = funnel_times(actions, steps)
    cohort = tables[0].select("campaign", "uid", ntz_date("at").alias("join_date")).join(
        campaigns.select("campaign"), "campaign"
    )
    joiners = cohort.groupBy("campaign", "join_date").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(1))
    counts = joiners
    if len(tables) > 1:
        reached = tables[1].select("campaign", "uid", F.lit(2).alias("step"))
        for i, t in enumerate(tables[2:], start=3):
            reached = reached.unionByName(t.select("campaign", "uid", F.lit(i).alias("step")))
        later = reached.join(cohort, ["campaign", "uid"]).groupBy("campaign", "join_date", "step").agg(
            F.count(F.lit(1)).alias("users")
        )
        counts = joiners.unionByName(later)
    names = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(a).alias("action")) for i, a in enumerate(steps)])
    grid = joiners.select("campaign", "join_date", F.inline(names))
    per_cohort = Window.partitionBy("campaign", "join_date").orderBy("step")
    joined = grid.join(counts, ["campaign", "join_date", "step"], "left").select(
        "campaign", "join_date", F.col("step").cast("int").alias("step"), "action",
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
    )
    first_users = F.first("users").over(per_cohort.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return joined.select(
        "campaign",
        "join_date",
        "step",
        "action",
        "users",
        F.when(F.col("step") > 1, ratio("users", F.lag("users").over(per_cohort))).alias("step_cr"),
        F.when(F.col("step") > 1, ratio("users", first_users)).alias("total_cr"),
    )


def conversion_window(
    actions: DataFrame, campaigns: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Mean seconds from each funnel step to the next, over players reaching it."""
    grid = _step_grid(campaigns, steps).filter(F.col("step") > 1)
    return grid.join(_step_counts(actions, steps), ["campaign", "step"], "left").select(
        "campaign", "action", _zero("users"), "avg_seconds"
    )


def reward_ladder(
    actions: DataFrame, campaigns: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Players with at least each number of rewards, and conversion between rungs."""
    thresholds = [int(t) for t in thresholds]
    per_player = actions.filter(F.col("action") == "reward").groupBy("campaign", "uid").agg(
        F.count(F.lit(1)).alias("rewards")
    )
    rungs = per_player.groupBy("campaign").agg(
        *[F.count_if(F.col("rewards") >= t).alias(f"u{i}") for i, t in enumerate(thresholds)]
    )
    wide = _per_campaign(campaigns, rungs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.coalesce(F.col(f"u{i}"), F.lit(0)).cast("bigint").alias("users"),
                (ratio(F.coalesce(F.col(f"u{i}"), F.lit(0)), F.coalesce(F.col(f"u{i - 1}"), F.lit(0))) if i else F.lit(None).cast("double")).alias("step_cr"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select("campaign", F.inline(rows))


# --- retention and engagement -------------------------------------------------------


def campaign_retention(
    actions: DataFrame, campaigns: DataFrame, days: Sequence[int] = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """Weighted N-day retention from each player's join date in a campaign.

    The join date is the date of the player's earliest action of any kind in
    the campaign. Player days are made distinct first, so the per-player
    window runs over at most one row per day.
    """
    days = [int(d) for d in days]
    player_days = actions.select("campaign", "uid", ntz_date("ts").alias("day")).distinct()
    joined = F.min("day").over(Window.partitionBy("campaign", "uid"))
    offsets = player_days.select("campaign", F.datediff("day", joined).alias("offset")).filter(
        F.col("offset").isin(sorted(set(days) | {0}))
    )
    counts = offsets.groupBy("campaign").agg(
        *[F.count_if(F.col("offset") == d).alias(f"n{d}") for d in sorted(set(days) | {0})]
    )
    rows = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"n{d}").alias("retained")) for d in days])
    return (
        _per_campaign(campaigns, counts)
        .select("campaign", F.inline(rows), F.col("n0").alias("base"))
        .select(
            "campaign",
            F.col("day").cast("int").alias("day"),
            _zero("retained"),
            _zero("base"),
        )
        .withColumn("retention_pct", percentage("retained", "base"))
    )


def campaign_cohort_retention(
    actions: DataFrame, campaigns: DataFrame, days: Sequence[int] = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """N-day retention of the players who joined a campaign on the same date.

    One row per campaign, join date with players, and day. A player joins with
    their earliest action of any kind in the campaign.
    """
    player_days = actions.select("campaign", "uid", ntz_date("ts").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("campaign", "uid"))
    offsets = player_days.select("campaign", cohort.alias("cohort"), F.datediff("day", cohort).alias("offset"))
    wide = offsets.groupBy("campaign", "cohort").agg(
        F.count_if(F.col("offset") == 0).alias("players"), *[F.count_if(F.col("offset") == d).alias(f"n{d}") for d in days]
    )
    rows = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"n{d}").alias("retained")) for d in days])
    return (
        wide.join(campaigns.select("campaign"), "campaign", "left_semi")
        .select("campaign", "cohort", "players", F.inline(rows))
        .select("campaign", "cohort", "day", "players", "retained", percentage("retained", "players").alias("retention_pct"))
    )


def _count_per_participant_campaign(actions: DataFrame, campaigns: DataFrame, action: str, name: str) -> DataFrame:
    metrics = actions.groupBy("campaign").agg(
        F.count_if(F.col("action") == action).alias(name),
        F.count_distinct(F.when(F.col("action") != "register", F.col("uid"))).alias("participants"),
    )
    return _per_campaign(campaigns, metrics).select(
        "campaign", _zero(name), _zero("participants"), ratio(name, "participants").alias(f"avg_{name}")
    )


def levels_per_player(actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    return _count_per_participant_campaign(actions, campaigns, "level", "levels")


def rewards_per_player(actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    return _count_per_participant_campaign(actions, campaigns, "reward", "rewards")


def rollbacks_per_player(actions: DataFrame) -> DataFrame:
    """Per (campaign, participant): how many rollback rows, 0 when none."""
    return (
        actions.groupBy("campaign", "uid")
        .agg(
            F.count_if(F.col("action") == "rollback").alias("rollbacks"),
            F.count_if(F.col("action") != "register").alias("_acts"),
        )
        .filter(F.col("_acts") > 0)
        .select("campaign", "uid", F.col("rollbacks").cast("bigint"))
    )


def churn_by_rollbacks(actions: DataFrame, campaigns: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Churned share of participants by their number of rollbacks.

    A participant churned when they have no action of any kind dated from
    ``end_date - idle_days + 1`` on.
    """
    per_pair = (
        actions.groupBy("campaign", "uid")
        .agg(
            F.count_if(F.col("action") == "rollback").alias("rollbacks"),
            F.count_if(F.col("action") != "register").alias("_acts"),
            F.max(ntz_date("ts")).alias("_last"),
        )
        .filter(F.col("_acts") > 0)
        .join(campaigns.select("campaign", "end_date"), "campaign")
    )
    churned = F.col("_last") < F.date_sub("end_date", idle_days - 1)
    return per_pair.groupBy(F.col("rollbacks").cast("bigint").alias("rollbacks")).agg(
        F.count(F.lit(1)).alias("players"), ratio(F.count_if(churned), F.count(F.lit(1))).alias("churn_rate")
    )


def campaign_sessions(actions: DataFrame, gap: float = SESSION_GAP_SECONDS) -> DataFrame:
    return sessionize(actions, ["campaign", "uid"], "ts", gap)


def average_session_length(
    actions: DataFrame, campaigns: DataFrame, gap: float = SESSION_GAP_SECONDS
) -> DataFrame:
    per_campaign = campaign_sessions(actions, gap).groupBy("campaign").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("length_seconds").alias("avg_seconds")
    )
    return _per_campaign(campaigns, per_campaign).select("campaign", _zero("sessions"), "avg_seconds")


# --- satisfaction and virality ------------------------------------------------------


def player_satisfaction(surveys: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Mean 1-10 score per campaign and the literal PSAT, mean score x 100."""
    answers = surveys.select("campaign", "uid", "score", "liked").distinct().groupBy("campaign").agg(
        F.count("score").alias("answers"), F.sum("score").alias("_total")
    )
    mean = ratio("_total", "answers")
    return _per_campaign(campaigns, answers).select(
        "campaign", _zero("answers"), mean.alias("mean_score"), (mean * 100).alias("psat")
    )


def mechanic_satisfaction(surveys: DataFrame, campaigns: DataFrame) -> DataFrame:
    answers = surveys.select("campaign", "uid", "score", "liked").distinct().groupBy("campaign").agg(
        F.count("liked").alias("respondents"), F.count_if(F.col("liked")).alias("_yes")
    )
    return _per_campaign(campaigns, answers).select(
        "campaign", _zero("respondents"), ratio(F.col("_yes") * 100.0, "respondents").alias("satisfied_pct")
    )


def _virality(counts: DataFrame) -> DataFrame:
    x = ratio("inviters", "participants")
    y = ratio("invites", "inviters")
    z = ratio("accepted", "invites")
    return counts.withColumn("x", x).withColumn("y", y).withColumn("z", z).withColumn(
        "k", F.col("x") * F.col("y") * F.col("z")
    )


def k_factor(
    actions: DataFrame, invites: DataFrame, campaigns: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Per campaign and channel: x = inviters / participants, y = invites per
    inviter, z = accepted share (pending is not accepted), k = x * y * z."""
    sent = invites.groupBy("campaign", "channel").agg(
        F.count_distinct("inviter").alias("inviters"),
        F.count(F.lit(1)).alias("invites"),
        F.count_if(F.col("accepted")).alias("accepted"),
    )
    grid = campaigns.select("campaign", F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"))
    counts = (
        grid.join(campaign_audience(actions, campaigns).withColumnRenamed("eau", "participants"), "campaign")
        .join(sent, ["campaign", "channel"], "left")
        .select("campaign", "channel", "participants", _zero("inviters"), _zero("invites"), _zero("accepted"))
    )
    return _virality(counts)


def campaign_scorecard(
    actions: DataFrame, surveys: DataFrame, invites: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """One row per campaign: traffic, conversion, engagement and satisfaction.

    Levels, rewards and participants come from one grouped pass over the
    actions, both survey metrics from one pass over the answers and the
    virality counts (both channels together) from one pass over the invites;
    only daily activity, the funnel and the sessions need passes of their own.
    """
    counts = actions.groupBy("campaign").agg(
        F.count_if(F.col("action") == "level").alias("_levels"),
        F.count_if(F.col("action") == "reward").alias("_rewards"),
        F.count_distinct(F.when(F.col("action") != "register", F.col("uid"))).alias("_eau"),
    )
    answers = surveys.select("campaign", "uid", "score", "liked").distinct().groupBy("campaign").agg(
        F.count("score").alias("_answers"),
        F.sum("score").alias("_score_total"),
        F.count("liked").alias("_respondents"),
        F.count_if(F.col("liked")).alias("_liked"),
    )
    sent = invites.groupBy("campaign").agg(
        F.count_distinct("inviter").alias("_inviters"),
        F.count(F.lit(1)).alias("_invites"),
        F.count_if(F.col("accepted")).alias("_accepted"),
    )
    funnel = funnel_conversion(actions, campaigns).filter(F.col("action") == FUNNEL_STEPS[-1]).select("campaign", "total_cr")
    dau = average_dau(actions, campaigns).select("campaign", "avg_dau")
    session_len = average_session_length(actions, campaigns).select(
        "campaign", F.col("avg_seconds").alias("avg_session_seconds")
    )
    joined = (
        campaigns.select("campaign", "title")
        .join(counts, "campaign", "left")
        .join(dau, "campaign", "left")
        .join(funnel, "campaign", "left")
        .join(session_len, "campaign", "left")
        .join(answers, "campaign", "left")
        .join(sent, "campaign", "left")
    )
    eau = F.coalesce(F.col("_eau"), F.lit(0))
    inviters = F.coalesce(F.col("_inviters"), F.lit(0))
    invites_n = F.coalesce(F.col("_invites"), F.lit(0))
    k = ratio(inviters, eau) * ratio(invites_n, inviters) * ratio(F.coalesce(F.col("_accepted"), F.lit(0)), invites_n)
    return joined.select(
        "campaign",
        "title",
        "avg_dau",
        eau.cast("bigint").alias("eau"),
        ratio("avg_dau", eau).alias("stickiness"),
        "total_cr",
        ratio("_levels", eau).alias("avg_levels"),
        ratio("_rewards", eau).alias("avg_rewards"),
        "avg_session_seconds",
        (ratio("_score_total", "_answers") * 100).alias("psat"),
        ratio(F.col("_liked") * 100.0, "_respondents").alias("satisfied_pct"),
        k.alias("k"),
    )


# --- jobs over a folder of tables -------------------------------------------------


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_actions(read_table(spark, data_dir, "game_actions"))


def _campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaigns")


def campaign_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_audience(_actions(spark, data_dir), _campaigns(spark, data_dir))


def approx_campaign_audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_campaign_audience(read_table(spark, data_dir, "game_actions").filter(F.col("action").isNotNull()), _campaigns(spark, data_dir))


def average_dau_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_dau(_actions(spark, data_dir), _campaigns(spark, data_dir))


def stickiness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stickiness(_actions(spark, data_dir), _campaigns(spark, data_dir))


def funnel_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_conversion(_actions(spark, data_dir), _campaigns(spark, data_dir))


def campaign_daily_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_funnel(_actions(spark, data_dir), _campaigns(spark, data_dir))


def conversion_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_window(_actions(spark, data_dir), _campaigns(spark, data_dir))


def reward_ladder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reward_ladder(_actions(spark, data_dir), _campaigns(spark, data_dir))


def campaign_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_retention(_actions(spark, data_dir), _campaigns(spark, data_dir))


def campaign_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_cohort_retention(_actions(spark, data_dir), _campaigns(spark, data_dir))


def levels_per_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels_per_player(_actions(spark, data_dir), _campaigns(spark, data_dir))


def rewards_per_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rewards_per_player(_actions(spark, data_dir), _campaigns(spark, data_dir))


def rollbacks_per_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollbacks_per_player(_actions(spark, data_dir))


def churn_by_rollbacks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_by_rollbacks(_actions(spark, data_dir), _campaigns(spark, data_dir))


def average_session_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_session_length(_actions(spark, data_dir), _campaigns(spark, data_dir))


def player_satisfaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_satisfaction(read_table(spark, data_dir, "surveys"), _campaigns(spark, data_dir))


def mechanic_satisfaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mechanic_satisfaction(read_table(spark, data_dir, "surveys"), _campaigns(spark, data_dir))


def k_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return k_factor(_actions(spark, data_dir), read_table(spark, data_dir, "invites"), _campaigns(spark, data_dir))


SCORECARD_SCHEMA = (
    "campaign INT, title STRING, avg_dau DOUBLE, eau BIGINT, stickiness DOUBLE, total_cr DOUBLE, "
    "avg_levels DOUBLE, avg_rewards DOUBLE, avg_session_seconds DOUBLE, psat DOUBLE, satisfied_pct DOUBLE, k DOUBLE"
)


def campaign_scorecard_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole campaign job. Repeated action rows are dropped once and the clean
    actions are written, so the metrics below read them instead of redoing the
    distinct; the scorecard table is then replaced."""
    out_dir = out_dir or job_folder(spark, "campaign_scorecard")
    clean_path = replace_table(_actions(spark, data_dir), f"{out_dir}/clean_actions")
    actions = spark.read.schema(ACTIONS_SCHEMA).parquet(clean_path)
    card = campaign_scorecard(
        actions, read_table(spark, data_dir, "surveys"), read_table(spark, data_dir, "invites"), _campaigns(spark, data_dir)
    )
    return spark.read.schema(SCORECARD_SCHEMA).parquet(replace_table(card, f"{out_dir}/scorecard"))


# --- reference SQL (DuckDB) ------------------------------------------------------

ACTS_CTE = """
acts AS (SELECT DISTINCT campaign, uid, ts, action FROM game_actions WHERE action IS NOT NULL),
parts AS (SELECT DISTINCT campaign, uid FROM acts WHERE action <> 'register')"""

_EAU = "SELECT campaign, count(*) AS eau FROM parts GROUP BY campaign"
_DAU = """
SELECT c.campaign, CAST(datediff('day', c.start_date, c.end_date) + 1 AS INTEGER) AS days,
       coalesce(sum(d.n), 0) / (datediff('day', c.start_date, c.end_date) + 1) AS avg_dau
FROM campaigns c LEFT JOIN (
  SELECT a.campaign, CAST(a.ts AS DATE) AS day, count(DISTINCT a.uid) AS n
  FROM acts a JOIN campaigns c2 USING (campaign)
  WHERE a.action <> 'register' AND CAST(a.ts AS DATE) BETWEEN c2.start_date AND c2.end_date GROUP BY 1, 2
) d USING (campaign) GROUP BY c.campaign, c.start_date, c.end_date"""

CAMPAIGN_AUDIENCE_SQL = f"""WITH {ACTS_CTE}
SELECT c.campaign, CAST(coalesce(e.eau, 0) AS BIGINT) AS eau FROM campaigns c LEFT JOIN ({_EAU}) e USING (campaign)"""

AVERAGE_DAU_SQL = f"WITH {ACTS_CTE} {_DAU}"

STICKINESS_SQL = f"""WITH {ACTS_CTE}, dau AS ({_DAU}), eau AS ({_EAU})
SELECT dau.campaign, dau.avg_dau, CAST(coalesce(eau.eau, 0) AS BIGINT) AS eau,
       CASE WHEN coalesce(eau.eau, 0) > 0 THEN dau.avg_dau / eau.eau END AS stickiness
FROM dau LEFT JOIN eau USING (campaign)"""

_FUNNEL_CTE = """
t1 AS (SELECT campaign, uid, CAST(NULL AS TIMESTAMP) AS prev, min(ts) AS reached FROM acts WHERE action = 'register' GROUP BY 1, 2),
t2 AS (SELECT a.campaign, a.uid, t1.reached AS prev, min(a.ts) AS reached FROM acts a JOIN t1 USING (campaign, uid)
       WHERE a.action = 'play' AND a.ts >= t1.reached GROUP BY 1, 2, 3),
t3 AS (SELECT a.campaign, a.uid, t2.reached AS prev, min(a.ts) AS reached FROM acts a JOIN t2 USING (campaign, uid)
       WHERE a.action = 'level' AND a.ts >= t2.reached GROUP BY 1, 2, 3),
t4 AS (SELECT a.campaign, a.uid, t3.reached AS prev, min(a.ts) AS reached FROM acts a JOIN t3 USING (campaign, uid)
       WHERE a.action = 'reward' AND a.ts >= t3.reached GROUP BY 1, 2, 3),
steps AS (
  SELECT campaign, 1 AS step, prev, reached FROM t1 UNION ALL SELECT campaign, 2, prev, reached FROM t2
  UNION ALL SELECT campaign, 3, prev, reached FROM t3 UNION ALL SELECT campaign, 4, prev, reached FROM t4
),
sc AS (SELECT campaign, step, count(*) AS users, avg(epoch(reached) - epoch(prev)) AS avg_seconds FROM steps GROUP BY 1, 2),
grid AS (SELECT c.campaign, s.step, s.action FROM campaigns c,
         (VALUES (1, 'register'), (2, 'play'), (3, 'level'), (4, 'reward')) s(step, action)),
g AS (SELECT grid.campaign, grid.step, grid.action, coalesce(sc.users, 0) AS users, sc.avg_seconds
      FROM grid LEFT JOIN sc USING (campaign, step))"""

FUNNEL_CONVERSION_SQL = f"""WITH {ACTS_CTE}, {_FUNNEL_CTE}
SELECT campaign, CAST(step AS INTEGER) AS step, action, CAST(users AS BIGINT) AS users,
       CASE WHEN step > 1 AND lag(users) OVER w > 0 THEN users / lag(users) OVER w END AS step_cr,
       CASE WHEN step > 1 AND first_value(users) OVER w > 0 THEN users / first_value(users) OVER w END AS total_cr
FROM g WINDOW w AS (PARTITION BY campaign ORDER BY step)"""

CAMPAIGN_DAILY_FUNNEL_SQL = f"""WITH {ACTS_CTE}, {_FUNNEL_CTE},
coh AS (SELECT t1.campaign, t1.uid, CAST(t1.reached AS DATE) AS join_date FROM t1 JOIN campaigns USING (campaign)),
r AS (SELECT campaign, uid, 1 AS step FROM t1 UNION ALL SELECT campaign, uid, 2 FROM t2
      UNION ALL SELECT campaign, uid, 3 FROM t3 UNION ALL SELECT campaign, uid, 4 FROM t4),
dc AS (SELECT coh.campaign, coh.join_date, r.step, count(*) AS users FROM r JOIN coh USING (campaign, uid) GROUP BY 1, 2, 3),
dg AS (SELECT d.campaign, d.join_date, s.step, s.action FROM (SELECT DISTINCT campaign, join_date FROM coh) d,
       (VALUES (1, 'register'), (2, 'play'), (3, 'level'), (4, 'reward')) s(step, action)),
dd AS (SELECT dg.campaign, dg.join_date, dg.step, dg.action, coalesce(dc.users, 0) AS users
       FROM dg LEFT JOIN dc USING (campaign, join_date, step))
SELECT campaign, join_date, CAST(step AS INTEGER) AS step, action, CAST(users AS BIGINT) AS users,
       CASE WHEN step > 1 AND lag(users) OVER w > 0 THEN users / lag(users) OVER w END AS step_cr,
       CASE WHEN step > 1 AND first_value(users) OVER w > 0 THEN users / first_value(users) OVER w END AS total_cr
FROM dd WINDOW w AS (PARTITION BY campaign, join_date ORDER BY step)"""

CONVERSION_WINDOW_SQL = f"""WITH {ACTS_CTE}, {_FUNNEL_CTE}
SELECT campaign, action, CAST(users AS BIGINT) AS users, avg_seconds FROM g WHERE step > 1"""

REWARD_LADDER_SQL = f"""WITH {ACTS_CTE},
pp AS (SELECT campaign, uid, count(*) AS r FROM acts WHERE action = 'reward' GROUP BY 1, 2),
rungs AS (SELECT campaign, count(*) FILTER (WHERE r >= 1) AS u1, count(*) FILTER (WHERE r >= 5) AS u5,
                 count(*) FILTER (WHERE r >= 10) AS u10 FROM pp GROUP BY campaign),
w AS (SELECT c.campaign, coalesce(u1, 0) AS u1, coalesce(u5, 0) AS u5, coalesce(u10, 0) AS u10
      FROM campaigns c LEFT JOIN rungs USING (campaign))
SELECT campaign, 1 AS threshold, CAST(u1 AS BIGINT) AS users, CAST(NULL AS DOUBLE) AS step_cr FROM w
UNION ALL SELECT campaign, 5, CAST(u5 AS BIGINT), CASE WHEN u1 > 0 THEN u5 / u1 END FROM w
UNION ALL SELECT campaign, 10, CAST(u10 AS BIGINT), CASE WHEN u5 > 0 THEN u10 / u5 END FROM w"""

CAMPAIGN_RETENTION_SQL = f"""WITH {ACTS_CTE},
pd AS (SELECT DISTINCT campaign, uid, CAST(ts AS DATE) AS day FROM acts),
j AS (SELECT campaign, uid, min(day) AS jd FROM pd GROUP BY 1, 2),
o AS (SELECT pd.campaign, datediff('day', j.jd, pd.day) AS off FROM pd JOIN j USING (campaign, uid)),
n AS (SELECT campaign, off, count(*) AS n FROM o GROUP BY 1, 2),
grid AS (SELECT c.campaign, d.day FROM campaigns c, (VALUES (0), (1), (3), (7)) d(day))
SELECT grid.campaign, CAST(grid.day AS INTEGER) AS day, CAST(coalesce(r.n, 0) AS BIGINT) AS retained,
       CAST(coalesce(b.n, 0) AS BIGINT) AS base,
       round_even(100.0::DOUBLE * coalesce(r.n, 0) / nullif(b.n, 0) * 100, 0) / 100 AS retention_pct
FROM grid LEFT JOIN n r ON r.campaign = grid.campaign AND r.off = grid.day
LEFT JOIN n b ON b.campaign = grid.campaign AND b.off = 0"""


CAMPAIGN_COHORT_RETENTION_SQL = f"""WITH {ACTS_CTE},
pd AS (SELECT DISTINCT campaign, uid, CAST(ts AS DATE) AS day FROM acts),
j AS (SELECT campaign, uid, min(day) AS cohort FROM pd GROUP BY 1, 2),
o AS (SELECT campaign, uid, cohort, datediff('day', cohort, day) AS off FROM pd JOIN j USING (campaign, uid)),
n AS (SELECT campaign, cohort, off, count(*) AS n FROM o GROUP BY 1, 2, 3),
grid AS (SELECT n.*, d.day FROM n JOIN campaigns USING (campaign), (VALUES (0), (1), (3), (7)) d(day) WHERE off = 0)
SELECT grid.campaign, grid.cohort, CAST(grid.day AS INTEGER) AS day, grid.n AS players, coalesce(r.n, 0) AS retained,
       round_even(100.0::DOUBLE * coalesce(r.n, 0) / grid.n * 100, 0) / 100 AS retention_pct
FROM grid LEFT JOIN n r ON r.campaign = grid.campaign AND r.cohort = grid.cohort AND r.off = grid.day"""


def _per_participant_sql(action: str, name: str) -> str:
    return f"""WITH {ACTS_CTE},
m AS (SELECT campaign, count(*) FILTER (WHERE action = '{action}') AS k,
             count(DISTINCT CASE WHEN action <> 'register' THEN uid END) AS p FROM acts GROUP BY campaign)
SELECT c.campaign, CAST(coalesce(m.k, 0) AS BIGINT) AS {name}, CAST(coalesce(m.p, 0) AS BIGINT) AS participants,
       CASE WHEN m.p > 0 THEN m.k / m.p END AS avg_{name}
FROM campaigns c LEFT JOIN m USING (campaign)"""


LEVELS_PER_PLAYER_SQL = _per_participant_sql("level", "levels")
REWARDS_PER_PLAYER_SQL = _per_participant_sql("reward", "rewards")

ROLLBACKS_PER_PLAYER_SQL = f"""WITH {ACTS_CTE}
SELECT campaign, uid, count(*) FILTER (WHERE action = 'rollback') AS rollbacks FROM acts
GROUP BY campaign, uid HAVING count(*) FILTER (WHERE action <> 'register') > 0"""

CHURN_BY_ROLLBACKS_SQL = f"""WITH {ACTS_CTE},
pp AS (SELECT a.campaign, a.uid, count(*) FILTER (WHERE a.action = 'rollback') AS rollbacks,
              max(CAST(a.ts AS DATE)) AS last_day, any_value(c.end_date) AS end_date
       FROM acts a JOIN campaigns c USING (campaign) GROUP BY 1, 2
       HAVING count(*) FILTER (WHERE a.action <> 'register') > 0)
SELECT CAST(rollbacks AS BIGINT) AS rollbacks, count(*) AS players,
       count(*) FILTER (WHERE last_day < end_date - INTERVAL {IDLE_DAYS - 1} DAY) / count(*) AS churn_rate
FROM pp GROUP BY rollbacks"""

AVERAGE_SESSION_LENGTH_SQL = f"""WITH {ACTS_CTE},
t AS (SELECT DISTINCT campaign, uid, epoch(ts) AS t FROM acts),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY campaign, uid ORDER BY t) <= {SESSION_GAP_SECONDS} THEN 0 ELSE 1 END AS new
      FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY campaign, uid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f),
l AS (SELECT campaign, uid, sid, max(t) - min(t) AS len FROM s GROUP BY 1, 2, 3),
pc AS (SELECT campaign, count(*) AS sessions, avg(len) AS avg_seconds FROM l GROUP BY campaign)
SELECT c.campaign, CAST(coalesce(pc.sessions, 0) AS BIGINT) AS sessions, pc.avg_seconds
FROM campaigns c LEFT JOIN pc USING (campaign)"""

PLAYER_SATISFACTION_SQL = """
WITH s AS (SELECT DISTINCT campaign, uid, score, liked FROM surveys),
m AS (SELECT campaign, count(score) AS answers, sum(score) AS total FROM s GROUP BY campaign)
SELECT c.campaign, CAST(coalesce(m.answers, 0) AS BIGINT) AS answers,
       CASE WHEN m.answers > 0 THEN m.total / m.answers END AS mean_score,
       CASE WHEN m.answers > 0 THEN m.total / m.answers END * 100 AS psat
FROM campaigns c LEFT JOIN m USING (campaign)"""

MECHANIC_SATISFACTION_SQL = """
WITH s AS (SELECT DISTINCT campaign, uid, score, liked FROM surveys),
m AS (SELECT campaign, count(liked) AS respondents, count(*) FILTER (WHERE liked) AS yes FROM s GROUP BY campaign)
SELECT c.campaign, CAST(coalesce(m.respondents, 0) AS BIGINT) AS respondents,
       CASE WHEN m.respondents > 0 THEN (m.yes * 100.0::DOUBLE) / m.respondents END AS satisfied_pct
FROM campaigns c LEFT JOIN m USING (campaign)"""

K_FACTOR_SQL = f"""WITH {ACTS_CTE},
eau AS ({_EAU}),
sent AS (SELECT campaign, channel, count(DISTINCT inviter) AS inviters, count(*) AS invites,
                count(*) FILTER (WHERE accepted) AS accepted FROM invites GROUP BY 1, 2),
g AS (SELECT c.campaign, ch.channel, CAST(coalesce(eau.eau, 0) AS BIGINT) AS participants,
             CAST(coalesce(s.inviters, 0) AS BIGINT) AS inviters, CAST(coalesce(s.invites, 0) AS BIGINT) AS invites,
             CAST(coalesce(s.accepted, 0) AS BIGINT) AS accepted
      FROM campaigns c CROSS JOIN (VALUES ('in_game'), ('external')) ch(channel)
      LEFT JOIN eau ON eau.campaign = c.campaign
      LEFT JOIN sent s ON s.campaign = c.campaign AND s.channel = ch.channel),
v AS (SELECT *, CASE WHEN participants > 0 THEN inviters / participants END AS x,
             CASE WHEN inviters > 0 THEN invites / inviters END AS y,
             CASE WHEN invites > 0 THEN accepted / invites END AS z FROM g)
SELECT *, x * y * z AS k FROM v"""

CAMPAIGN_SCORECARD_SQL = f"""WITH {ACTS_CTE},
dau AS ({_DAU}), eau AS ({_EAU}),
{_FUNNEL_CTE},
fc AS (SELECT campaign, CASE WHEN first_value(users) OVER w > 0 THEN users / first_value(users) OVER w END AS total_cr, step
       FROM g WINDOW w AS (PARTITION BY campaign ORDER BY step)),
pm AS (SELECT campaign, count(*) FILTER (WHERE action = 'level') AS lv, count(*) FILTER (WHERE action = 'reward') AS rw,
              count(DISTINCT CASE WHEN action <> 'register' THEN uid END) AS p FROM acts GROUP BY campaign),
t AS (SELECT DISTINCT campaign, uid, epoch(ts) AS t FROM acts),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY campaign, uid ORDER BY t) <= {SESSION_GAP_SECONDS} THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY campaign, uid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f),
l AS (SELECT campaign, uid, sid, max(t) - min(t) AS len FROM s GROUP BY 1, 2, 3),
sl AS (SELECT campaign, avg(len) AS avg_session_seconds FROM l GROUP BY campaign),
sv AS (SELECT DISTINCT campaign, uid, score, liked FROM surveys),
sm AS (SELECT campaign, count(score) AS answers, sum(score) AS total, count(liked) AS resp,
              count(*) FILTER (WHERE liked) AS yes FROM sv GROUP BY campaign),
inv AS (SELECT campaign, count(DISTINCT inviter) AS inviters, count(*) AS invites,
               count(*) FILTER (WHERE accepted) AS accepted FROM invites GROUP BY campaign),
kv AS (SELECT c.campaign,
              (CASE WHEN coalesce(eau.eau, 0) > 0 THEN coalesce(inv.inviters, 0) / eau.eau END)
            * (CASE WHEN coalesce(inv.inviters, 0) > 0 THEN inv.invites / inv.inviters END)
            * (CASE WHEN coalesce(inv.invites, 0) > 0 THEN inv.accepted / inv.invites END) AS k
       FROM campaigns c LEFT JOIN eau USING (campaign) LEFT JOIN inv USING (campaign))
SELECT c.campaign, c.title, dau.avg_dau, CAST(coalesce(eau.eau, 0) AS BIGINT) AS eau,
       CASE WHEN coalesce(eau.eau, 0) > 0 THEN dau.avg_dau / eau.eau END AS stickiness,
       fc.total_cr,
       CASE WHEN pm.p > 0 THEN pm.lv / pm.p END AS avg_levels,
       CASE WHEN pm.p > 0 THEN pm.rw / pm.p END AS avg_rewards,
       sl.avg_session_seconds,
       CASE WHEN sm.answers > 0 THEN sm.total / sm.answers END * 100 AS psat,
       CASE WHEN sm.resp > 0 THEN (sm.yes * 100.0::DOUBLE) / sm.resp END AS satisfied_pct,
       kv.k
FROM campaigns c
LEFT JOIN dau USING (campaign) LEFT JOIN eau USING (campaign)
LEFT JOIN fc ON fc.campaign = c.campaign AND fc.step = 4
LEFT JOIN pm ON pm.campaign = c.campaign LEFT JOIN sl ON sl.campaign = c.campaign
LEFT JOIN sm ON sm.campaign = c.campaign LEFT JOIN kv ON kv.campaign = c.campaign"""
