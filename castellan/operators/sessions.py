"""Gap-based sessions that stay distributed when one key holds most rows.

A session of a key is a maximal run of its event times in which each time is
at most ``gap`` seconds after the previous one; a larger step starts a new
session.

A window over each key alone would put a hot key (one account holding a third
of all rows) into a single task. Here the work is split in two levels:

1. rows are sessionised within ``(key, time chunk)`` windows, so a hot key is
   spread over as many tasks as it has chunks;
2. the per-chunk sessions are merged per key where one ends at most ``gap``
   before the next starts. A key has at most ``span / min(gap, chunk) + 1``
   chunk sessions, a bound set by time, not by its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.functions.dates import timestamp_to_epoch_seconds

DEFAULT_CHUNK_SECONDS = 3600


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: float,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Sessions of ``events`` per ``keys`` over the ``TIMESTAMP_NTZ`` column ``ts``.

    Equal times count once. Returns ``keys..., session_start, session_end,
    actions, length_seconds`` where ``actions`` counts distinct times.
    """
    keys = list(keys)
    chunk = F.floor(timestamp_to_epoch_seconds(ts) / F.lit(float(chunk_seconds)))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(ts)
    # Equal times follow each other here, so they are dropped without a shuffle of their own.
    repeated = F.lag(F.lit(True), 1, False).over(in_chunk) & F.col(ts).eqNullSafe(F.lag(ts).over(in_chunk))
    times = events.select(*keys, ts, chunk.alias("_chunk")).withColumn("_repeated", repeated).filter("NOT _repeated")
    times = times.withColumn("_t", timestamp_to_epoch_seconds(ts))
    step = F.col("_t") - F.lag("_t").over(in_chunk)
    local = (
        times.withColumn("_new", F.when(step.isNull() | (step > gap), 1).otherwise(0))
        .withColumn("_local", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "_chunk", "_local")
        .agg(
            F.min("_t").alias("_start_t"),
            F.max("_t").alias("_end_t"),
            F.min(ts).alias("_start"),
            F.max(ts).alias("_end"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    per_key = Window.partitionBy(*keys).orderBy("_start_t")
    joins_previous = (F.col("_start_t") - F.lag("_end_t").over(per_key)) <= gap
    merged = (
        local.withColumn("_new", F.when(joins_previous, 0).otherwise(1))
        .withColumn("_session", F.sum("_new").over(per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "_session")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_n").alias("actions"),
            (F.max("_end_t") - F.min("_start_t")).alias("length_seconds"),
        )
    )
    return merged.select(*keys, "session_start", "session_end", F.col("actions").cast("bigint"), "length_seconds")
