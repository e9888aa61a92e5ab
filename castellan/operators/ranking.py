"""Top-k per group without funnelling a large group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64
# Spark's setting for the largest k it trims per group before the shuffle.
WINDOW_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_key: str,
    rank_col: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Keep the ``k`` first rows of each group under ``order``, numbered 1..k.

    A ``row_number`` filter lets Spark plan a partial group limit: every task
    keeps at most ``k`` rows per group before the shuffle, so however large a
    group is, its final ranking sees ``k`` rows per task. Spark does this up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; for a larger ``k`` each
    group is first cut to ``k`` rows per hash bucket of ``tie_key``, spreading
    a large group over ``salt_buckets`` tasks. ``order`` must be a total order,
    for example ending in ``tie_key``.
    """
    groups = list(group_cols)
    final = Window.partitionBy(*groups).orderBy(*order)
    threshold = int(df.sparkSession.conf.get(WINDOW_LIMIT_KEY, "1000") or 0)
    if k > threshold:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(tie_key), F.lit(salt_buckets)))
        local = Window.partitionBy(*groups, "_salt").orderBy(*order)
        df = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k).drop("_r", "_salt")
    return df.withColumn(rank_col, F.row_number().over(final).cast("int")).filter(F.col(rank_col) <= k)
