"""Equal-width histograms computed in Spark, empty bins included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame,
    value: str,
    bins: int,
    group_cols: Sequence[str] = (),
    few_groups: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Split ``[min, max]`` of ``value`` per group into ``bins`` equal bins.

    Bin ``i`` (1-based) spans ``[lo, hi)`` and the last bin also holds the
    maximum. A constant group is widened to ``[min - 0.5, max + 0.5]``. Nulls
    are ignored. Returns ``group_cols..., bin, lo, hi, n`` with one row per bin,
    so ``n`` sums to the non-null count of each group.

    Only the per-group bounds (one row per group) are joined back to the rows;
    the bins themselves come from a ``sequence`` over that small table. Pass
    ``few_groups`` when the number of groups is known to be small (arms,
    populations): the bounds are then broadcast, so a group holding most rows
    is never sent to one task by a join on few keys. Otherwise adaptive
    execution broadcasts them once their measured size is known.

    With ``weight``, each row stands for that many values (a table of value
    counts), and ``n`` sums the weights.
    """
    groups = list(group_cols) or ["_all"]
    source = df if group_cols else df.withColumn("_all", F.lit(0))
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    values = source.select(*groups, F.col(value).cast("double").alias("_v"), w.alias("_w")).filter(
        F.col("_v").isNotNull()
    )
    bounds = (
        values.groupBy(*groups)
        .agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
        .select(
            *groups,
            F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
            F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
        )
    )
    n_bins = F.lit(float(bins))
    width = F.col("_hi") - F.col("_lo")
    assigned = values.join(F.broadcast(bounds) if few_groups or not group_cols else bounds, groups)
    counts = (
        assigned.select(
            *groups,
            F.least(F.floor((F.col("_v") - F.col("_lo")) * n_bins / width) + 1, F.lit(bins)).cast("int").alias("bin"),
            "_w",
        )
        .groupBy(*groups, "bin")
        .agg(F.sum("_w").alias("n"))
    )
    grid = bounds.select(*groups, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*groups, "bin"], "left").select(
        *group_cols,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width / n_bins).alias("lo"),
        (F.col("_lo") + F.col("bin") * width / n_bins).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def histogram_sql(source: str, value: str, bins: int, group_cols: Sequence[str] = ()) -> str:
    """DuckDB SQL computing :func:`equal_width_histogram` over ``source``."""
    g = ", ".join(group_cols)
    gsel = f"{g}, " if g else ""
    using = f"USING ({g})" if g else "ON TRUE"
    using_bin = f"USING ({g}, bin)" if g else "USING (bin)"
    return f"""
WITH v AS (SELECT {gsel}CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL),
b AS (
  SELECT {gsel}CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0
  FROM v {"GROUP BY " + g if g else ""}
),
c AS (
  SELECT {gsel}CAST(least(floor((v.v - b.lo0) * {float(bins)} / (b.hi0 - b.lo0)) + 1, {bins}) AS INTEGER) AS bin,
         count(*) AS n
  FROM v JOIN b {using} GROUP BY ALL
),
grid AS (SELECT {gsel}lo0, hi0, CAST(unnest(range(1, {bins + 1})) AS INTEGER) AS bin FROM b)
SELECT {gsel}bin, lo0 + (bin - 1) * (hi0 - lo0) / {float(bins)} AS lo, lo0 + bin * (hi0 - lo0) / {float(bins)} AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN c {using_bin}
"""
