"""Cohort retention over a sign-up log and a login log.

A cohort is the UTC calendar date of a player's earliest sign-up. A player is
active on a day offset ``k`` when they logged in on cohort date + ``k``; many
logins on one day count once. Weighted N-day retention is

    100 * sum(n_N over cohorts with n_0 > 0) / sum(n_0)

so the base is the players who logged in on their registration day (not all
who registered), and cohorts too young to reach day N stay in the base.

Plan shape: logins are reduced to distinct ``(uid, login_date)`` *before* the
join with registrations. The partial aggregate collapses a load-test account
that holds a large share of all logins to one row per day, so neither the
shuffle nor the join sees a hot key. The curve and the matrix are conditional
sums over the small cohort table; nothing is pivoted or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.functions.dates import epoch_to_date, epoch_to_timestamp
from castellan.functions.numeric import percentage
from castellan.session import job_folder
from castellan.sources.sinks import append_table, cut_lineage, replace_table
from castellan.sources.tables import read_table
from castellan.streaming.incremental import overwrite_partitions, table_exists

DEFAULT_DAYS = (0, 1, 3, 7, 14, 30)
MATRIX_DAYS = 30
# Default cutoff of the cut-off retention: 2020-07-31 21:00:00 UTC.
DEFAULT_SINCE = 1596229200


def first_registration(registrations: DataFrame) -> DataFrame:
    """One row per player: earliest ``reg_ts``, its UTC date and distinct sign-ups."""
    return (
        registrations.groupBy("uid")
        .agg(F.min("reg_ts").alias("reg_ts"), F.count_distinct("reg_ts").alias("signups"))
        .select("uid", "reg_ts", epoch_to_date("reg_ts").alias("reg_date"), "signups")
    )


def login_days(logins: DataFrame) -> DataFrame:
    """Distinct ``(uid, login_date)`` pairs."""
    return logins.select("uid", epoch_to_date("auth_ts").alias("login_date")).distinct()


def cohort_activity(registrations: DataFrame, logins: DataFrame) -> DataFrame:
    """Distinct active players per ``(cohort, day)``; negative days are kept."""
    reg = first_registration(registrations).select("uid", "reg_date")
    return (
        login_days(logins)
        .join(reg, "uid")
        .groupBy(
            F.col("reg_date").alias("cohort"),
            F.datediff("login_date", "reg_date").alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("users"))
    )


def retention_matrix_from_activity(activity: DataFrame, max_day: int = MATRIX_DAYS) -> DataFrame:
    """Cohort by day: columns ``d0..d<max_day>``, 0 where nobody was active."""
    cells = [
        F.coalesce(F.sum(F.when(F.col("day") == k, F.col("users"))), F.lit(0)).cast("bigint").alias(f"d{k}")
        for k in range(max_day + 1)
    ]
    return activity.groupBy("cohort").agg(*cells)


def retention_matrix(registrations: DataFrame, logins: DataFrame, max_day: int = MATRIX_DAYS) -> DataFrame:
    return retention_matrix_from_activity(cohort_activity(registrations, logins), max_day)


def weighted_retention_from_activity(activity: DataFrame, days: Sequence[int] = DEFAULT_DAYS) -> DataFrame:
    """Weighted retention per requested day from a cohort activity table."""
    days = [int(d) for d in days]
    wanted = sorted(set(days) | {0})
    per_cohort = activity.filter(F.col("day").isin(wanted)).groupBy("cohort").agg(
        *[F.sum(F.when(F.col("day") == d, F.col("users"))).alias(f"n{d}") for d in wanted]
    )
    kept = F.col("n0") > 0
    totals = per_cohort.agg(
        F.coalesce(F.sum("n0"), F.lit(0)).alias("base"),
        *[F.coalesce(F.sum(F.when(kept, F.col(f"n{d}"))), F.lit(0)).alias(f"r{d}") for d in wanted],
    )
    rows = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"r{d}").alias("retained")) for d in days])
    return totals.select(F.inline(rows), "base").select(
        F.col("day").cast("int").alias("day"),
        F.col("retained").cast("bigint").alias("retained"),
        F.col("base").cast("bigint").alias("base"),
        percentage("retained", "base").alias("retention_pct"),
    )


def weighted_retention(
    registrations: DataFrame, logins: DataFrame, days: Sequence[int] = DEFAULT_DAYS
) -> DataFrame:
    return weighted_retention_from_activity(cohort_activity(registrations, logins), days)


def retention_since(
    registrations: DataFrame,
    logins: DataFrame,
    since: int = DEFAULT_SINCE,
    days: Sequence[int] = (3,),
) -> DataFrame:
    """Weighted retention over the rows of both logs at or after ``since``.

    The cut is applied before the earliest sign-up is taken, so a player who
    signed up again after the cutoff is a member of the later cohort.
    """
    return weighted_retention(
        registrations.filter(F.col("reg_ts") >= since), logins.filter(F.col("auth_ts") >= since), days
    )


def login_ingest(logins: DataFrame, registrations: DataFrame) -> DataFrame:
    """Clean login rows: one per ``(uid, auth_ts)``, typed, flagged by registration."""
    reg = first_registration(registrations).select("uid", "reg_date")
    clean = logins.select("uid", "auth_ts").distinct()
    login_date = epoch_to_date("auth_ts")
    return (
        clean.join(reg, "uid", "left")
        .select(
            "uid",
            "auth_ts",
            epoch_to_timestamp("auth_ts").alias("login_ts"),
            login_date.alias("login_date"),
            F.col("reg_date").isNotNull().alias("registered"),
            F.datediff(login_date, F.col("reg_date")).alias("days_since_reg"),
        )
    )


CLEAN_LOGINS_SCHEMA = (
    "uid BIGINT, auth_ts BIGINT, login_ts TIMESTAMP_NTZ, registered BOOLEAN, days_since_reg INT, login_date DATE"
)
CLEAN_LOGIN_COLUMNS = ["uid", "auth_ts", "login_ts", "login_date", "registered", "days_since_reg"]


def read_clean_logins(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_LOGINS_SCHEMA).parquet(path).select(*CLEAN_LOGIN_COLUMNS)


def refresh_registrations(spark: SparkSession, registrations: DataFrame, table: str) -> None:
    """Bring stored logins up to date with registrations that arrived after them.

    Only login dates on which a player with a new or changed registration has rows are rewritten.
    """
    stored = read_clean_logins(spark, table)
    known = stored.groupBy("uid").agg(F.min(F.date_sub("login_date", F.col("days_since_reg"))).alias("known"))
    current = first_registration(registrations).select("uid", "reg_date")
    changed = known.join(current, "uid", "left").filter(~F.col("known").eqNullSafe(F.col("reg_date"))).select("uid")
    dates = stored.join(changed, "uid", "left_semi").select("login_date").distinct()
    rows = cut_lineage(login_ingest(stored.join(dates, "login_date", "left_semi"), registrations))
    if not rows.isEmpty():
        overwrite_partitions(rows.select(*CLEAN_LOGIN_COLUMNS), table, "login_date")


def ingest_logins_into(
    spark: SparkSession, logins: DataFrame, registrations: DataFrame, table: str
) -> DataFrame:
    """Add new clean logins to the date-partitioned table at ``table``.

    Rows already in the table are skipped by an anti join restricted to the
    login dates present in the batch, so a rerun, or a restart after a
    stopped run, never adds a login twice. Stored rows of players who have
    registered since are brought up to date first.
    """
    batch = login_ingest(logins, registrations)
    if table_exists(spark, table):
        refresh_registrations(spark, registrations, table)
        dates = batch.select("login_date").distinct()
        existing = read_clean_logins(spark, table).join(dates, "login_date", "left_semi")
        batch = batch.join(existing.select("uid", "auth_ts"), ["uid", "auth_ts"], "left_anti")
    append_table(batch.select(*CLEAN_LOGIN_COLUMNS).hint("rebalance", "login_date"), table, partition_by=["login_date"])
    return read_clean_logins(spark, table)


# --- jobs over a folder of tables -------------------------------------------------


def first_registration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_registration(read_table(spark, data_dir, "registrations"))


def cohort_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_activity(read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "logins"))


def retention_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_matrix(read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "logins"))


def weighted_retention_job(spark: SparkSession, data_dir: str, days: Sequence[int] = DEFAULT_DAYS) -> DataFrame:
    return weighted_retention(
        read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "logins"), days
    )


def retention_since_job(
    spark: SparkSession, data_dir: str, since: int = DEFAULT_SINCE, days: Sequence[int] = (3,)
) -> DataFrame:
    return retention_since(
        read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "logins"), since, days
    )


def retention_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole retention job: the curve for days 0..30 and the cohort matrix beside it.

    Both logs are read with their declared schemas; the activity table is
    computed once and cut from its lineage before the two outputs are written
    (``out_dir/curve`` and ``out_dir/cohort_matrix``, replaced on rerun).
    """
    out_dir = out_dir or job_folder(spark, "retention_report")
    activity = cohort_activity(read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "logins"))
    activity_path = replace_table(activity, f"{out_dir}/cohort_activity")
    activity = spark.read.schema("cohort DATE, day INT, users BIGINT").parquet(activity_path)
    replace_table(retention_matrix_from_activity(activity), f"{out_dir}/cohort_matrix")
    curve_path = replace_table(weighted_retention_from_activity(activity, range(MATRIX_DAYS + 1)), f"{out_dir}/curve")
    return spark.read.schema("day INT, retained BIGINT, base BIGINT, retention_pct DOUBLE").parquet(curve_path)


def login_ingest_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    table = table or f"{job_folder(spark, 'login_ingest')}/clean_logins"
    return ingest_logins_into(
        spark, read_table(spark, data_dir, "logins"), read_table(spark, data_dir, "registrations"), table
    )


# --- reference SQL (DuckDB) ------------------------------------------------------

_COHORT_ACTIVITY_CTE = """
reg AS (SELECT uid, CAST(floor(min(reg_ts) / 86400) AS INTEGER) AS rd FROM registrations GROUP BY uid),
ld AS (SELECT DISTINCT uid, CAST(floor(auth_ts / 86400) AS INTEGER) AS ld FROM logins),
ca AS (
  SELECT DATE '1970-01-01' + r.rd AS cohort, CAST(ld.ld - r.rd AS INTEGER) AS day, count(*) AS users
  FROM ld JOIN reg r USING (uid) GROUP BY 1, 2
)"""

FIRST_REGISTRATION_SQL = """
SELECT uid, min(reg_ts) AS reg_ts,
       DATE '1970-01-01' + CAST(floor(min(reg_ts) / 86400) AS INTEGER) AS reg_date,
       count(DISTINCT reg_ts) AS signups
FROM registrations GROUP BY uid
"""

COHORT_ACTIVITY_SQL = f"WITH {_COHORT_ACTIVITY_CTE} SELECT cohort, day, users FROM ca"

RETENTION_MATRIX_SQL = (
    f"WITH {_COHORT_ACTIVITY_CTE} SELECT cohort, "
    + ", ".join(
        f"CAST(coalesce(sum(CASE WHEN day = {k} THEN users END), 0) AS BIGINT) AS d{k}" for k in range(MATRIX_DAYS + 1)
    )
    + " FROM ca GROUP BY cohort"
)


def _weighted_sql(days: Sequence[int], cte: str) -> str:
    day_list = ", ".join(str(d) for d in days)
    return f"""
WITH {cte},
n0 AS (SELECT cohort, users AS n0 FROM ca WHERE day = 0),
d AS (SELECT unnest([{day_list}]) AS day),
r AS (SELECT ca.day, sum(ca.users) AS retained FROM ca JOIN n0 USING (cohort) GROUP BY ca.day),
b AS (SELECT coalesce(sum(n0), 0) AS base FROM n0)
SELECT CAST(d.day AS INTEGER) AS day, CAST(coalesce(r.retained, 0) AS BIGINT) AS retained,
       CAST(b.base AS BIGINT) AS base,
       round_even(100.0::DOUBLE * coalesce(r.retained, 0) / nullif(b.base, 0) * 100, 0) / 100 AS retention_pct
FROM d LEFT JOIN r ON r.day = d.day CROSS JOIN b
"""


WEIGHTED_RETENTION_SQL = _weighted_sql(DEFAULT_DAYS, _COHORT_ACTIVITY_CTE)
RETENTION_REPORT_SQL = _weighted_sql(range(MATRIX_DAYS + 1), _COHORT_ACTIVITY_CTE)
RETENTION_SINCE_SQL = _weighted_sql(
    (3,),
    _COHORT_ACTIVITY_CTE.replace("FROM registrations", f"FROM registrations WHERE reg_ts >= {DEFAULT_SINCE}").replace(
        "FROM logins", f"FROM logins WHERE auth_ts >= {DEFAULT_SINCE}"
    ),
)

LOGIN_INGEST_SQL = """
WITH reg AS (SELECT uid, CAST(floor(min(reg_ts) / 86400) AS INTEGER) AS rd FROM registrations GROUP BY uid),
l AS (SELECT DISTINCT uid, auth_ts FROM logins)
SELECT l.uid, l.auth_ts, CAST(make_timestamp(l.auth_ts * 1000000) AS TIMESTAMP) AS login_ts,
       DATE '1970-01-01' + CAST(floor(l.auth_ts / 86400) AS INTEGER) AS login_date,
       reg.rd IS NOT NULL AS registered,
       CAST(CAST(floor(l.auth_ts / 86400) AS INTEGER) - reg.rd AS INTEGER) AS days_since_reg
FROM l LEFT JOIN reg USING (uid)
"""
