"""Stream versions of the daily and session jobs.

Each job reads a table's files as a stream (``table_stream``), processes what
is available and stops; run it again with the same ``out_dir`` to pick up new
files. Results are tables under ``out_dir``; the final result equals the batch
computation over all rows read, late rows counted in their own day.

* ``daily_active_players_stream`` and ``campaign_activity_stream`` keep the
  distinct rows seen so far in a month-partitioned state table and count
  the days anew on which a batch has rows.
* ``live_sessions_stream`` keeps each player's distinct action times in a
  table partitioned by a hash bucket of ``(campaign, uid)`` and finds the sessions anew
  of the players a batch has rows of, so a late row can join or merge sessions.
* ``message_delivery_stream`` needs no distinct count: it is a native
  streaming aggregation with one state row per day. Each batch emits the
  complete per-day table (one row per day, so small) and replaces the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.dates import epoch_to_date, ntz_date
from castellan.operators.sessions import sessionize
from castellan.operators.skew import spread_join
from castellan.session import job_folder
from castellan.sources.sinks import append_table
from castellan.streaming.incremental import (
    append_unseen,
    month_of,
    read_partitions,
    run_available,
    table_stream,
    touched,
)

SESSION_GAP_SECONDS = 1800
SESSION_BUCKETS = 64

LOGIN_STATE = "uid BIGINT, auth_ts BIGINT, login_date DATE, month DATE"
DAILY_PLAYERS = "login_date DATE, logins BIGINT, players BIGINT"
ACTION_STATE = "campaign INT, uid BIGINT, ts TIMESTAMP_NTZ, action STRING, day DATE, month DATE"
CAMPAIGN_ACTIVITY = "campaign INT, day DATE, actions BIGINT, players BIGINT, rewards BIGINT"
TIMELINE_STATE = "campaign INT, uid BIGINT, ts TIMESTAMP_NTZ, bucket INT"
SESSIONS = "campaign INT, uid BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, actions BIGINT, known BIGINT"
DELIVERY = "messages BIGINT, delivered BIGINT, unknown BIGINT, to_self BIGINT, day DATE"


def _folders(out_dir: str) -> tuple[str, str, str]:
    return f"{out_dir}/state", f"{out_dir}/result", f"{out_dir}/checkpoint"


def daily_active_players_stream(spark: SparkSession, logins: DataFrame, out_dir: str) -> DataFrame:
    """Per UTC login date: distinct ``(uid, auth_ts)`` logins and distinct players."""
    state, result, checkpoint = _folders(out_dir)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = (
            batch.select("uid", "auth_ts")
            .distinct()
            .withColumn("login_date", epoch_to_date("auth_ts"))
            .withColumn("month", month_of("login_date"))
            .persist()
        )
        months, days = touched(rows, "month"), touched(rows, "login_date")
        append_unseen(spark, rows, state, LOGIN_STATE, ["uid", "auth_ts"], "month", months)
        seen = read_partitions(spark, state, LOGIN_STATE, "month", months).filter(F.col("login_date").isin(days))
        append_table(seen.groupBy("login_date").agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("uid").alias("players")), result)
        rows.unpersist()

    run_available(logins, handle, checkpoint)
    counts = spark.read.schema(DAILY_PLAYERS).parquet(result)
    return counts.groupBy("login_date").agg(F.max("logins").alias("logins"), F.max("players").alias("players"))


def campaign_activity_stream(spark: SparkSession, game_actions: DataFrame, out_dir: str) -> DataFrame:
    """Per campaign and UTC day: distinct action rows, distinct players, distinct rewards."""
    state, result, checkpoint = _folders(out_dir)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = (
            batch.filter(F.col("action").isNotNull())
            .select("campaign", "uid", "ts", "action")
            .distinct()
            .withColumn("day", ntz_date("ts"))
            .withColumn("month", month_of("day"))
            .persist()
        )
        months, days = touched(rows, "month"), touched(rows, "day")
        append_unseen(spark, rows, state, ACTION_STATE, ["campaign", "uid", "ts", "action"], "month", months)
        seen = read_partitions(spark, state, ACTION_STATE, "month", months).filter(F.col("day").isin(days))
        per_day = seen.groupBy("campaign", "day").agg(
            F.count(F.lit(1)).alias("actions"), F.count_distinct("uid").alias("players"), F.count_if(F.col("action") == "reward").alias("rewards")
        )
        append_table(per_day, result)
        rows.unpersist()

    run_available(game_actions, handle, checkpoint)
    counts = spark.read.schema(CAMPAIGN_ACTIVITY).parquet(result)
    return counts.groupBy("campaign", "day").agg(*[F.max(c).alias(c) for c in ("actions", "players", "rewards")])


def live_sessions_stream(
    spark: SparkSession,
    game_actions: DataFrame,
    out_dir: str,
    gap: float = SESSION_GAP_SECONDS,
    buckets: int = SESSION_BUCKETS,
) -> DataFrame:
    """Sessions per ``(campaign, uid)`` over distinct action times, a gap over
    ``gap`` seconds starting a new one; late rows can join or merge sessions."""
    state, result, checkpoint = _folders(out_dir)
    player = ["campaign", "uid"]
    bucket_of = F.pmod(F.xxhash64(*player), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        rows = (
            batch.filter(F.col("action").isNotNull())
            .select("campaign", "uid", "ts")
            .distinct()
            .withColumn("bucket", bucket_of)
            .persist()
        )
        hit = touched(rows, "bucket")
        append_unseen(spark, rows, state, TIMELINE_STATE, player + ["ts"], "bucket", hit)
        timeline = read_partitions(spark, state, TIMELINE_STATE, "bucket", hit).withColumn("player", F.struct(*player))
        active = rows.select(F.struct(*player).alias("player")).distinct()
        sessions = sessionize(spread_join(timeline, active, ["player"]), player, "ts", gap)
        known = F.sum("actions").over(Window.partitionBy(*player)).alias("known")
        append_table(sessions.select(*player, "session_start", "session_end", "actions", known), result)
        rows.unpersist()

    run_available(game_actions, handle, checkpoint)
    found = spark.read.schema(SESSIONS).parquet(result).withColumn("player", F.struct(*player))
    latest = found.groupBy("player").agg(F.max("known").alias("known"))
    return found.join(latest, ["player", "known"]).select(*player, "session_start", "session_end", "actions").distinct()


def message_delivery_stream(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Per UTC day of ``created_at``: messages, delivered, unknown delivery, sent to self."""
    _state, result, checkpoint = _folders(out_dir)
    daily = messages.groupBy(ntz_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_delivered") == 1).alias("delivered"),
        F.count_if(F.col("is_delivered").isNull()).alias("unknown"),
        F.count_if(F.col("from_user_id") == F.col("to_user_id")).alias("to_self"),
    )

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch.select("messages", "delivered", "unknown", "to_self", "day").write.mode("overwrite").parquet(result)

    query = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(DELIVERY).parquet(result).select("day", "messages", "delivered", "unknown", "to_self")


# --- jobs over a folder of tables -------------------------------------------------


def daily_active_players_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_folder(spark, "daily_active_players_stream")
    return daily_active_players_stream(spark, table_stream(spark, data_dir, "logins"), out_dir)


def campaign_activity_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_folder(spark, "campaign_activity_stream")
    return campaign_activity_stream(spark, table_stream(spark, data_dir, "game_actions"), out_dir)


def live_sessions_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_folder(spark, "live_sessions_stream")
    return live_sessions_stream(spark, table_stream(spark, data_dir, "game_actions"), out_dir)


def message_delivery_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_folder(spark, "message_delivery_stream")
    return message_delivery_stream(spark, table_stream(spark, data_dir, "messages"), out_dir)


# --- reference SQL (DuckDB) ------------------------------------------------------

DAILY_ACTIVE_PLAYERS_STREAM_SQL = """
WITH l AS (SELECT DISTINCT uid, auth_ts, DATE '1970-01-01' + CAST(floor(auth_ts / 86400) AS INTEGER) AS login_date FROM logins)
SELECT login_date, count(*) AS logins, count(DISTINCT uid) AS players FROM l GROUP BY login_date
"""

CAMPAIGN_ACTIVITY_STREAM_SQL = """
WITH a AS (SELECT DISTINCT campaign, uid, ts, action FROM game_actions WHERE action IS NOT NULL)
SELECT campaign, CAST(ts AS DATE) AS day, count(*) AS actions, count(DISTINCT uid) AS players,
       count(*) FILTER (WHERE action = 'reward') AS rewards
FROM a GROUP BY 1, 2
"""

LIVE_SESSIONS_STREAM_SQL = f"""
WITH t AS (SELECT DISTINCT campaign, uid, ts FROM game_actions WHERE action IS NOT NULL),
f AS (SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY campaign, uid ORDER BY ts)) <= {SESSION_GAP_SECONDS}
                     THEN 0 ELSE 1 END AS new FROM t),
s AS (SELECT *, sum(new) OVER (PARTITION BY campaign, uid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT campaign, uid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions FROM s GROUP BY campaign, uid, sid
"""

MESSAGE_DELIVERY_STREAM_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS messages, count(*) FILTER (WHERE is_delivered = 1) AS delivered,
       count(*) FILTER (WHERE is_delivered IS NULL) AS unknown, count(*) FILTER (WHERE from_user_id = to_user_id) AS to_self
FROM messages GROUP BY 1
"""
