"""Exact quantiles of very many distinct values, without holding them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.session import checkpoint_root


def exact_quantiles(counts: DataFrame, group: str, value: str, weight: str, levels: Sequence[float]) -> DataFrame:
    """Quantiles per ``group`` with linear interpolation at ``q * (n - 1)``: ``group, q, value``.

    ``counts`` has one row per group and distinct value, never null, with the number of times it
    occurs. The values are sorted across partitions; the totals of the partitions before it tell
    each partition which ranks it holds, so a task holds its own values only and just the rows
    next to a quantile go any further.
    """
    checkpoint_root(counts.sparkSession)
    rows = counts.select(F.col(group).alias("of"), F.col(value).alias("at"), F.col(weight).alias("n"))
    placed = rows.repartitionByRange("of", "at").checkpoint().withColumn("part", F.spark_partition_id())
    sizes = placed.groupBy("part", "of").agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "of", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy("of")).alias("total"))

    in_part = Window.partitionBy("part", "of").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(offsets, ["part", "of"]).withColumn("end", F.col("before") + F.sum("n").over(in_part))
    first, last = F.col("end") - F.col("n"), F.col("end") - 1
    wanted = F.array(*[F.struct(F.lit(float(q)).alias("q"), (F.lit(float(q)) * (F.col("total") - 1)).alias("rank")) for q in levels])
    near = F.filter(wanted, lambda w: (F.floor(w["rank"]) <= last) & (F.ceil(w["rank"]) >= first))
    found = ranked.select("of", "at", first.alias("first"), last.alias("last"), F.inline(near))
    low = F.max(F.when(F.floor("rank") >= F.col("first"), F.col("at").cast("double")))
    high = F.min(F.when(F.ceil("rank") <= F.col("last"), F.col("at").cast("double")))
    share = F.first("rank") - F.floor(F.first("rank"))
    return found.groupBy(F.col("of").alias(group), "q").agg((low + (high - low) * share).alias("value"))
