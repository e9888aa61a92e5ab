"""Watching a running offer test: payers and revenue of each arm to date.

Three tables under ``out_dir`` only grow: the payments that count, one row each; per payer
the first day with one, again whenever a late payment brings an earlier day; and the counts of
each day that a batch touched. The result is appended too, as a whole: it has one row per day and arm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.functions.dates import epoch_to_date
from castellan.operators.skew import PART, spread_join
from castellan.plans.offers import split_players
from castellan.session import job_folder
from castellan.sources.sinks import append_table
from castellan.sources.tables import read_table
from castellan.streaming.incremental import append_unseen, month_of, read_partitions, run_available, table_exists, table_stream, touched

PAYMENTS = "purchase_id BIGINT, uid BIGINT, testgroup STRING, amount BIGINT, day DATE, month DATE"
FIRST_DAYS = "uid BIGINT, testgroup STRING, day DATE"
DAYS = "day DATE, testgroup STRING, payments BIGINT, revenue BIGINT"
RESULT = "day DATE, testgroup STRING, payments BIGINT, payers_to_date BIGINT, revenue_to_date BIGINT, known BIGINT"


def _to_date(days: DataFrame, first_days: DataFrame) -> DataFrame:
    """Running totals per arm, with the number of payments ``known`` in all."""
    latest = days.groupBy("day", "testgroup").agg(F.max("payments").alias("payments"), F.max_by("revenue", "payments").alias("revenue"))
    joined = first_days.groupBy("uid", "testgroup").agg(F.min("day").alias("day")).groupBy("day", "testgroup").agg(F.count(F.lit(1)).alias("joined"))
    so_far = Window.partitionBy("testgroup").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return latest.join(joined, ["day", "testgroup"], "left").select(
        "day",
        "testgroup",
        "payments",
        F.sum(F.coalesce("joined", F.lit(0))).over(so_far).alias("payers_to_date"),
        F.sum("revenue").over(so_far).alias("revenue_to_date"),
        F.sum("payments").over(Window.partitionBy(F.lit(0))).alias("known"),
    )


def offer_test_stream(spark: SparkSession, purchases: DataFrame, assignments: DataFrame, out_dir: str) -> DataFrame:
    """Per UTC day and arm, the day's payments and the payers and revenue up to it.

    Players of one arm count, from the first showing on; they have to be in ``assignments`` when
    their payments arrive. A late payment corrects its day and all later ones. Payments with one
    ``purchase_id`` are copies, however far apart they arrive, so a restart counts none twice.
    """
    stored, first, days, result = (f"{out_dir}/{name}" for name in ("payments", "first_days", "days", "result"))
    players, _others = split_players(assignments)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        paid = batch.select("purchase_id", "uid", "paid_ts", "amount").dropDuplicates(["purchase_id"])
        counted = spread_join(paid, players, ["uid"]).filter("paid_ts >= assigned_ts").drop(PART)
        day = epoch_to_date("paid_ts").alias("day")
        rows = counted.select("purchase_id", "uid", "testgroup", "amount", day).withColumn("month", month_of("day")).persist()
        months, fresh_days = touched(rows, "month"), touched(rows, "day")
        append_unseen(spark, rows, stored, PAYMENTS, ["purchase_id"], "month", months)

        payers = rows.groupBy("uid", "testgroup").agg(F.min("day").alias("day"))
        if table_exists(spark, first):
            known = spark.read.schema(FIRST_DAYS).parquet(first).select(F.col("uid").alias("payer"), F.col("day").alias("since"))
            payers = payers.join(known, (F.col("uid") == F.col("payer")) & (F.col("since") <= F.col("day")), "left_anti")
        append_table(payers, first)

        seen = read_partitions(spark, stored, PAYMENTS, "month", months).filter(F.col("day").isin(fresh_days))
        append_table(seen.groupBy("day", "testgroup").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")), days)
        append_table(_to_date(spark.read.schema(DAYS).parquet(days), spark.read.schema(FIRST_DAYS).parquet(first)), result)
        rows.unpersist()

    run_available(purchases, handle, f"{out_dir}/checkpoint")
    return current_totals(spark, result)


def current_totals(spark: SparkSession, result: str) -> DataFrame:
    """The latest of the results in the folder ``result``: the one that knows most payments."""
    rows = spark.read.schema(RESULT).parquet(result)
    return rows.join(rows.agg(F.max("known").alias("known")), "known").drop("known").distinct()


def offer_test_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_folder(spark, "offer_test_stream")
    return offer_test_stream(spark, table_stream(spark, data_dir, "purchases"), read_table(spark, data_dir, "assignments"), out_dir)


# --- reference SQL (DuckDB) ------------------------------------------------------

OFFER_TEST_STREAM_SQL = """
WITH p AS (
  SELECT uid, min(assigned_ts) AS since, min(testgroup) AS testgroup FROM assignments
  GROUP BY uid HAVING count(*) = count(testgroup) AND min(testgroup) = max(testgroup) AND min(testgroup) IN ('a', 'b')
),
c AS (
  SELECT DISTINCT purchase_id, uid, testgroup, amount, DATE '1970-01-01' + CAST(floor(paid_ts / 86400) AS INTEGER) AS day
  FROM purchases JOIN p USING (uid) WHERE paid_ts >= since
),
d AS (SELECT day, testgroup, count(*) AS payments FROM c GROUP BY 1, 2)
SELECT d.day, d.testgroup, d.payments, count(DISTINCT c.uid) AS payers_to_date, sum(c.amount)::BIGINT AS revenue_to_date
FROM d JOIN c ON c.testgroup = d.testgroup AND c.day <= d.day GROUP BY 1, 2, 3
"""
