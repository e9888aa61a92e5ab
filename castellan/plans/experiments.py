"""A/B test analysis: per-arm revenue metrics and a distributed bootstrap.

Inputs are ``(user_id, revenue, testgroup)`` rows; identical repeated rows
count once. Arm ``a`` is the control and arm ``b`` the test.

The bootstrap resamples both arms with replacement to ``N`` values each, where
``N`` is the size of the *larger* arm, and takes ``stat(a) - stat(b)``. It never
materialises individual draws. Each arm is first reduced in Spark to
``(value, count)``; drawing ``N`` values with replacement is then a multinomial
draw over the distinct values. The value table is split into blocks of
neighbouring values, so:

1. per replicate, a multinomial over the (few) block totals says how many of
   the ``N`` draws fall in each block;
2. per ``(arm, block, replicate chunk)``, ``cogroup`` hands one task the block's
   values and its replicates' draw counts, and a seeded multinomial over the
   block gives each value's weight.

Every draw is seeded by ``(seed, arm, replicate, block)``, so results do not
depend on partitioning, and a lost task recomputes the same numbers. The
output is sparse ``(replicate, arm, value, weight)`` rows; statistics are
aggregate builders over ``(value, weight)``, so the mean, the non-zero share
and the median share one set of draws.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.functions.numeric import normal_p_sql, normal_two_sided_p, ratio
from castellan.operators.histogram import equal_width_histogram, histogram_sql
from castellan.operators.numbering import dense_index
from castellan.operators.quantiles import exact_quantiles
from castellan.session import job_folder
from castellan.sources.sinks import cut_lineage, replace_table
from castellan.sources.tables import read_table

ARMS = ("a", "b")
DEFAULT_ITERATIONS = 4000
DEFAULT_SEED = 20200801
DEFAULT_CONFIDENCE = 0.95
QUANTILE_LEVELS = (0.025, 0.25, 0.5, 0.75, 0.975)
APPROX_QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# percentile_approx accuracy; the rank error is at most n / accuracy.
APPROX_ACCURACY = 10_000
# Distinct values per block handed to one bootstrap task.
BLOCK_SIZE = 50_000

Statistic = Callable[[Column, Column], Column]


def mean_statistic(value: Column, weight: Column) -> Column:
    """Weighted mean; exact integer sums when the values are integers."""
    return ratio(F.sum(value * weight), F.sum(weight))


def nonzero_share_statistic(value: Column, weight: Column) -> Column:
    """Share of weight on values other than 0."""
    return ratio(F.sum(F.when(value != 0, weight).otherwise(F.when(weight.isNotNull(), F.lit(0)))), F.sum(weight))


def median_statistic(value: Column, weight: Column) -> Column:
    return F.percentile(value, F.lit(0.5), weight)


STATISTICS: dict[str, Statistic] = {
    "mean": mean_statistic,
    "nonzero_share": nonzero_share_statistic,
    "median": median_statistic,
}
METRIC_STATISTICS = {"arpu": "mean", "conversion": "nonzero_share"}
# Statistics that are a sum over draws divided by the number of draws, with the
# per-task sum that feeds each.
ADDITIVE_STATISTICS = {"mean": "_total", "nonzero_share": "_nonzero"}


def unique_users(ab: DataFrame) -> DataFrame:
    """Identical repeated rows count once."""
    return ab.select("user_id", "revenue", "testgroup").distinct()


# --- per-arm metrics --------------------------------------------------------------


def arpu_by_arm(ab: DataFrame) -> DataFrame:
    return (
        unique_users(ab)
        .groupBy("testgroup")
        .agg(F.count("user_id").alias("user_count"), F.sum("revenue").alias("_rev"))
        .select("testgroup", "user_count", ratio("_rev", "user_count").alias("arpu"))
    )


def conversion_by_arm(ab: DataFrame) -> DataFrame:
    return (
        unique_users(ab)
        .groupBy("testgroup")
        .agg(
            F.count("user_id").alias("users"),
            F.count(F.when(F.col("revenue") != 0, F.col("user_id"))).alias("payers"),
        )
        .withColumn("cr", ratio("payers", "users"))
    )


def payer_summary(ab: DataFrame) -> DataFrame:
    return (
        unique_users(ab)
        .filter(F.col("revenue") != 0)
        .groupBy("testgroup")
        .agg(
            F.count_distinct("user_id").alias("payers"),
            F.sum("revenue").alias("revenue"),
            F.count("user_id").alias("_n"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
        .select("testgroup", "payers", "revenue", ratio("revenue", "_n").alias("arppu"), "min_revenue", "max_revenue")
    )


def revenue_moments(ab: DataFrame) -> DataFrame:
    return (
        unique_users(ab)
        .groupBy("testgroup")
        .agg(
            F.count("user_id").alias("n"),
            F.sum("revenue").alias("_rev"),
            F.stddev_pop(F.col("revenue").cast("double")).alias("stddev_pop"),
        )
        .select("testgroup", "n", ratio("_rev", "n").alias("mean"), "stddev_pop")
    )


def _value_counts(ab: DataFrame) -> DataFrame:
    """Users per arm and revenue; a table of such counts is returned as it is."""
    if "cnt" in ab.columns:
        return ab
    return unique_users(ab).groupBy("testgroup", "revenue").agg(F.count(F.lit(1)).alias("cnt"))


def _levels_to_rows(levels: Sequence[float], values: Column) -> Column:
    return F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), values.alias("value"))


def revenue_quantiles(ab: DataFrame, levels: Sequence[float] = QUANTILE_LEVELS) -> DataFrame:
    """Exact quantiles with linear interpolation at ``q * (n - 1)``.

    Users are reduced to value counts, and these are sorted across the cluster: no task
    holds all revenues of an arm.
    """
    return exact_quantiles(_value_counts(ab).filter("revenue is not null"), "testgroup", "revenue", "cnt", levels)


def approx_revenue_quantiles(
    ab: DataFrame, levels: Sequence[float] = APPROX_QUANTILE_LEVELS, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Quantiles from a mergeable sketch: each value is a revenue of the arm whose
    rank is within ``n / accuracy`` of ``q * n``; memory per arm is bounded."""
    qs = F.array(*[F.lit(float(q)) for q in levels])
    return (
        unique_users(ab)
        .groupBy("testgroup")
        .agg(F.percentile_approx("revenue", qs, accuracy).alias("_v"))
        .select("testgroup", F.inline(_levels_to_rows(levels, F.col("_v"))))
        .select("testgroup", "q", F.col("value").cast("bigint").alias("value"))
    )


def revenue_distribution(ab: DataFrame, all_bins: int = 100, payer_bins: int = 50) -> DataFrame:
    """Histograms per arm: all users, and payers (revenue not 0).

    The users are read once and reduced to a checkpointed table of value counts
    per arm, whose size is the number of distinct revenues, not of users; both
    histograms are built from it.
    """
    counts = cut_lineage(_value_counts(ab))
    everyone = equal_width_histogram(
        counts, "revenue", all_bins, ["testgroup"], few_groups=True, weight="cnt"
    ).withColumn("population", F.lit("all"))
    payers = equal_width_histogram(
        counts.filter(F.col("revenue") != 0), "revenue", payer_bins, ["testgroup"], few_groups=True, weight="cnt"
    ).withColumn("population", F.lit("payers"))
    return everyone.unionByName(payers).select("testgroup", "population", "bin", "lo", "hi", "n")


def sample_ratio_check(ab: DataFrame, share_a: float = 0.5, alpha: float = 0.001, arms: Sequence[str] = ARMS) -> DataFrame:
    """Chi-square test that the arm sizes match the planned split.

    With one degree of freedom the p-value is ``erfc(sqrt(chi2 / 2))``, the
    two-sided normal tail of ``sqrt(chi2)``. A mismatch (p below ``alpha``)
    means the assignment or the export is broken and the test's results should
    not be trusted.
    """
    a, b = arms
    counts = unique_users(ab).agg(
        F.count_distinct(F.when(F.col("testgroup") == a, F.col("user_id"))).alias("users_a"),
        F.count_distinct(F.when(F.col("testgroup") == b, F.col("user_id"))).alias("users_b"),
    )
    total = F.col("users_a") + F.col("users_b")
    expected_a = total * F.lit(share_a)
    expected_b = total * F.lit(1 - share_a)
    chi2 = F.try_divide((F.col("users_a") - expected_a) ** 2, expected_a) + F.try_divide(
        (F.col("users_b") - expected_b) ** 2, expected_b
    )
    p_value = normal_two_sided_p(F.sqrt(chi2), F.lit(1.0))
    return counts.select(
        "users_a", "users_b", F.lit(share_a).alias("planned_share_a"), chi2.alias("chi_square"), p_value.alias("p_value")
    ).withColumn("mismatch", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


# --- bootstrap --------------------------------------------------------------------


def _place_in_blocks(value_counts: DataFrame, arms: Sequence[str], block_size: int):
    """Cut the values of each arm, in ascending order, into blocks.

    Returns the values with their ``block``, the users per arm, and per arm its block
    numbers and the users in each. The driver reads two numbers per block, so a task's
    memory stays the same however many values there are.
    """
    rows = value_counts.groupBy("testgroup").agg(F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("values")).collect()
    sizes = {r.testgroup: int(r.n) for r in rows}
    if all(r["values"] <= block_size for r in rows):
        return value_counts.withColumn("block", F.lit(0)), sizes, {arm: ([0], [n]) for arm, n in sizes.items()}
    numbered = dense_index(value_counts, ["testgroup", "revenue"], "_at", start=0)
    placed = numbered.withColumn("block", F.floor(F.col("_at") / block_size).cast("int")).drop("_at")
    totals = placed.groupBy("testgroup", "block").agg(F.sum("cnt").alias("n")).orderBy("block").collect()
    blocks = {arm: tuple(zip(*[(r.block, r.n) for r in totals if r.testgroup == arm])) for arm in sizes}
    return placed, sizes, blocks


def bootstrap_draws(
    ab: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    arms: Sequence[str] = ARMS,
    block_size: int = BLOCK_SIZE,
    replicate_chunks: int | None = None,
    summarize: bool = False,
    medians: bool = False,
) -> DataFrame:
    """Sparse resamples: ``replicate, testgroup, value, weight`` with weight > 0.

    Each replicate draws ``N`` values with replacement from each arm, ``N``
    being the larger arm's size. With ``summarize`` each task returns, per
    replicate and arm, only the sums additive statistics need: ``n`` (draws),
    ``total`` (sum of drawn values, exact for integer values) and ``nonzero``
    (draws of values other than 0), one row per block instead of one per
    distinct value.

    With ``medians`` the result is ``replicate, testgroup, median`` instead. As
    blocks follow the order of values, the draws per block tell which block holds
    a replicate's middle, and only that one is drawn from.

    A task works off its replicates one by one, so it holds one block's draws.
    """
    spark = ab.sparkSession
    arms = list(arms)
    value_counts = _value_counts(ab).filter(F.col("testgroup").isin(arms))
    value_type = dict(value_counts.dtypes)["revenue"]
    blocked, sizes, blocks = _place_in_blocks(value_counts, arms, block_size)
    n_draw = max(sizes.values(), default=0)
    arm_index = {arm: i for i, arm in enumerate(arms)}
    parallelism = spark.sparkContext.defaultParallelism
    chunks = replicate_chunks or max(1, min(iterations, (4 * parallelism) // max(1, sum(len(b[0]) for b in blocks.values()))))

    def split_replicates(batches):
        for pdf in batches:
            out = []
            for rep in pdf["id"].to_numpy():
                for arm, (ids, weights) in blocks.items():
                    counts = np.array([n_draw])
                    if len(ids) > 1:
                        rng = np.random.default_rng([seed, arm_index[arm], int(rep), 1 << 30])
                        counts = rng.multinomial(n_draw, np.array(weights) / sum(weights))
                    before = np.cumsum(counts) - counts
                    for block, k, first in zip(ids, counts, before):
                        middle = [rank - first if first <= rank < first + k else -1 for rank in ((n_draw - 1) // 2, n_draw // 2)]
                        if k > 0 and (not medians or max(middle) >= 0):
                            out.append((arm, int(block), int(rep % chunks), int(rep), int(k), *map(int, middle)))
            yield pd.DataFrame(out, columns=["testgroup", "block", "chunk", "replicate", "k", "low", "high"])

    per_block = spark.range(0, iterations, numPartitions=max(1, min(iterations, parallelism))).mapInPandas(
        split_replicates, "testgroup STRING, block INT, chunk INT, replicate INT, k BIGINT, low BIGINT, high BIGINT"
    )
    values = blocked.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    integral = value_type in ("tinyint", "smallint", "int", "bigint")
    schema = (
        "replicate INT, testgroup STRING, half DOUBLE"
        if medians
        else f"replicate INT, testgroup STRING, n BIGINT, total {'BIGINT' if integral else 'DOUBLE'}, nonzero BIGINT"
        if summarize
        else f"replicate INT, testgroup STRING, value {value_type}, weight BIGINT"
    )
    columns = [field.split()[0] for field in schema.split(", ")]

    def draw(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=columns)
        right = right.sort_values("revenue", kind="stable")
        vals = right["revenue"].to_numpy()
        exact = vals.astype(np.int64) if integral else vals.astype(np.float64)
        p = right["cnt"].to_numpy(dtype=np.float64)
        p = p / p.sum()
        arm, block = left["testgroup"].iloc[0], int(left["block"].iloc[0])
        parts = []
        for rep, k, low, high in left[["replicate", "k", "low", "high"]].itertuples(index=False):
            weights = np.random.default_rng([seed, arm_index[arm], int(rep), block]).multinomial(int(k), p)
            if medians:
                ranks = np.array([rank for rank in (low, high) if rank >= 0])
                found = exact[np.searchsorted(np.cumsum(weights), ranks, side="right")]
                parts.append((rep, arm, float(found.sum()) / 2))
            elif summarize:
                parts.append((rep, arm, int(weights.sum()), (weights @ exact).item(), int(weights[vals != 0].sum())))
            else:
                drawn = np.flatnonzero(weights)
                parts.append((np.full(len(drawn), rep), vals[drawn], weights[drawn]))
        if medians or summarize:
            return pd.DataFrame(parts, columns=columns)
        replicate, value, weight = (np.concatenate(column) for column in zip(*parts))
        return pd.DataFrame({"replicate": replicate, "testgroup": arm, "value": value, "weight": weight})

    keys = ["testgroup", "block", "chunk"]
    drawn = per_block.groupBy(*keys).cogroup(values.groupBy(*keys)).applyInPandas(draw, schema)
    return drawn.groupBy("replicate", "testgroup").agg(F.sum("half").alias("median")) if medians else drawn


def bootstrap_replicates(
    ab: DataFrame,
    metrics: Mapping[str, str] = METRIC_STATISTICS,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    arms: Sequence[str] = ARMS,
) -> DataFrame:
    """One row per ``(replicate, metric)``: the statistic per arm and ``a - b``.

    Additive statistics (mean, non-zero share) are computed from per-task sums;
    the median alone is taken inside the sampling tasks; any other mix
    aggregates the sparse draws.
    """
    a, b = arms
    if all(stat in ADDITIVE_STATISTICS for stat in metrics.values()):
        sums = bootstrap_draws(ab, iterations, seed, arms, summarize=True)
        totals = sums.groupBy("replicate", "testgroup").agg(
            F.sum("n").alias("_n"), F.sum("total").alias("_total"), F.sum("nonzero").alias("_nonzero")
        )
        per_arm = totals.select(
            "replicate",
            "testgroup",
            *[ratio(ADDITIVE_STATISTICS[stat], "_n").alias(name) for name, stat in metrics.items()],
        )
    elif all(stat == "median" for stat in metrics.values()):
        per_arm = bootstrap_draws(ab, iterations, seed, arms, medians=True).select(
            "replicate", "testgroup", *[F.col("median").alias(name) for name in metrics]
        )
    else:
        draws = bootstrap_draws(ab, iterations, seed, arms)
        v, w = F.col("value"), F.col("weight")
        per_arm = draws.groupBy("replicate", "testgroup").agg(
            *[STATISTICS[stat](v, w).alias(name) for name, stat in metrics.items()]
        )
    wide = per_arm.groupBy("replicate").agg(
        *[F.max(F.when(F.col("testgroup") == arm, F.col(name))).alias(f"{name}__{arm}") for name in metrics for arm in (a, b)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                F.col(f"{name}__{a}").cast("double").alias("stat_a"),
                F.col(f"{name}__{b}").cast("double").alias("stat_b"),
            )
            for name in metrics
        ]
    )
    return wide.select("replicate", F.inline(rows)).withColumn("diff", F.col("stat_a") - F.col("stat_b"))


def _observed(ab: DataFrame, metrics: Mapping[str, str], arms: Sequence[str]) -> DataFrame:
    a, b = arms
    vc = _value_counts(ab)
    cells = []
    for name, stat in metrics.items():
        for arm in (a, b):
            mine = F.col("testgroup") == arm
            cells.append(
                STATISTICS[stat](F.when(mine, F.col("revenue")), F.when(mine, F.col("cnt"))).cast("double").alias(f"{name}__{arm}")
            )
    wide = vc.agg(*cells)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), F.col(f"{name}__{a}").alias("value_a"), F.col(f"{name}__{b}").alias("value_b"))
            for name in metrics
        ]
    )
    return wide.select(F.inline(rows))


def bootstrap_summary_from(
    observed: DataFrame, replicates: DataFrame, confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Per metric: arm values, observed difference, replicate mean and spread,
    percentile interval and the two-sided normal p-value of 0."""
    lo, hi = (1 - confidence) / 2, 1 - (1 - confidence) / 2
    obs = observed.select(
        "metric", F.lit(True).alias("_obs"), "value_a", "value_b", (F.col("value_a") - F.col("value_b")).alias("diff")
    )
    reps = replicates.select(
        "metric", F.lit(False).alias("_obs"), F.lit(None).cast("double").alias("value_a"),
        F.lit(None).cast("double").alias("value_b"), "diff",
    )
    rep_diff = F.when(~F.col("_obs"), F.col("diff"))
    summary = (
        obs.unionByName(reps)
        .groupBy("metric")
        .agg(
            F.max("value_a").alias("value_a"),
            F.max("value_b").alias("value_b"),
            F.max(F.when(F.col("_obs"), F.col("diff"))).alias("observed_diff"),
            F.avg(rep_diff).alias("boot_mean"),
            F.stddev_pop(rep_diff).alias("boot_sd"),
            F.percentile(rep_diff, F.array(F.lit(lo), F.lit(hi))).alias("_ci"),
        )
    )
    return summary.select(
        "metric", "value_a", "value_b", "observed_diff", "boot_mean", "boot_sd",
        F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"),
        normal_two_sided_p("boot_mean", "boot_sd").alias("p_value"),
    )


def bootstrap_summary(
    ab: DataFrame,
    metrics: Mapping[str, str] = METRIC_STATISTICS,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
    confidence: float = DEFAULT_CONFIDENCE,
    arms: Sequence[str] = ARMS,
) -> DataFrame:
    """Observed values and bootstrap interval per metric; the users are read once."""
    counts = cut_lineage(_value_counts(ab))
    return bootstrap_summary_from(
        _observed(counts, metrics, arms), bootstrap_replicates(counts, metrics, iterations, seed, arms), confidence
    )


TEST_COLUMNS = ["observed_diff", "boot_mean", "boot_sd", "ci_low", "ci_high", "p_value"]


def bootstrap_arpu_test(ab: DataFrame, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    return bootstrap_summary(ab, {"arpu": "mean"}, iterations, seed).select(*TEST_COLUMNS)


def bootstrap_conversion_test(ab: DataFrame, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    return bootstrap_summary(ab, {"conversion": "nonzero_share"}, iterations, seed).select(*TEST_COLUMNS)


def bootstrap_median_test(ab: DataFrame, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Bootstrap test of the difference in median revenue, arm a minus arm b.

    One row per population: ``all`` users, where the median is usually 0 when
    few users pay, and ``payers`` only, the median revenue per paying user. Each
    population is resampled on its own, to the size of its larger arm.
    """
    users = cut_lineage(_value_counts(ab))
    populations = (("all", users), ("payers", users.filter(F.col("revenue") != 0)))
    parts = [
        bootstrap_summary(frame, {"median": "median"}, iterations, seed).select(
            F.lit(name).alias("population"), *TEST_COLUMNS
        )
        for name, frame in populations
    ]
    return parts[0].unionByName(parts[1])


def bootstrap_distribution(
    ab: DataFrame, bins: int = 50, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Histogram of the replicate differences per metric, with the interval bounds."""
    counts = cut_lineage(_value_counts(ab))
    reps = cut_lineage(bootstrap_replicates(counts, METRIC_STATISTICS, iterations, seed))
    summary = bootstrap_summary_from(_observed(counts, METRIC_STATISTICS, ARMS), reps).select("metric", "ci_low", "ci_high")
    return equal_width_histogram(reps, "diff", bins, ["metric"], few_groups=True).join(F.broadcast(summary), "metric")


def verdict_from_summary(summary: DataFrame, alpha: float = 0.05) -> DataFrame:
    excludes_zero = (F.col("ci_low") > 0) | (F.col("ci_high") < 0)
    significant = F.coalesce(excludes_zero & (F.col("p_value") < alpha), F.lit(False))
    winner = (
        F.when(significant & (F.col("value_a") > F.col("value_b")), F.lit("a"))
        .when(significant & (F.col("value_b") > F.col("value_a")), F.lit("b"))
        .otherwise(F.lit("none"))
    )
    return summary.select(
        "metric", "value_a", "value_b",
        (F.try_divide(F.col("value_b"), F.col("value_a")) - 1).alias("uplift"),
        "ci_low", "ci_high", "p_value",
        significant.alias("significant"),
        winner.alias("winner"),
    )


def experiment_verdict(ab: DataFrame, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per metric (arpu, conversion): arm values, uplift of b over a, significance, winner.

    Significant when the percentile interval excludes 0 and p < 0.05. Both
    metrics are computed from one set of resamples.
    """
    return verdict_from_summary(bootstrap_summary(ab, METRIC_STATISTICS, iterations, seed))


def validate_ab(ab: DataFrame, arms: Sequence[str] = ARMS) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into usable ones and rejects with a reason.

    Rejected: a testgroup other than the arms, or a user listed under two arms.
    """
    rows = unique_users(ab)
    arm_count = rows.filter(F.col("testgroup").isin(list(arms))).groupBy("user_id").agg(
        F.count_distinct("testgroup").alias("_arms")
    )
    flagged = rows.join(arm_count, "user_id", "left").withColumn(
        "reason",
        F.when(~F.coalesce(F.col("testgroup").isin(list(arms)), F.lit(False)), F.lit("unknown testgroup")).when(
            F.col("_arms") > 1, F.lit("user in both arms")
        ),
    )
    flagged = cut_lineage(flagged)
    good = flagged.filter(F.col("reason").isNull()).select("user_id", "revenue", "testgroup")
    bad = flagged.filter(F.col("reason").isNotNull()).select("user_id", "revenue", "testgroup", "reason")
    return good, bad


def ab_test_report(
    spark: SparkSession, ab: DataFrame, out_dir: str, iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Validate, quarantine, summarise per arm, bootstrap both metrics, report."""
    good, bad = validate_ab(ab)
    replace_table(bad, f"{out_dir}/quarantine")
    good_path = replace_table(good, f"{out_dir}/validated")
    good = spark.read.schema("user_id BIGINT, revenue BIGINT, testgroup STRING").parquet(good_path)
    arm_summary = arpu_by_arm(good).join(conversion_by_arm(good).select("testgroup", "payers", "cr"), "testgroup")
    replace_table(arm_summary, f"{out_dir}/arm_summary")
    report_path = replace_table(experiment_verdict(good, iterations, seed), f"{out_dir}/report")
    return spark.read.schema(VERDICT_SCHEMA).parquet(report_path)


VERDICT_SCHEMA = (
    "metric STRING, value_a DOUBLE, value_b DOUBLE, uplift DOUBLE, ci_low DOUBLE, ci_high DOUBLE, "
    "p_value DOUBLE, significant BOOLEAN, winner STRING"
)


# --- jobs over a folder of tables -------------------------------------------------


def _ab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_users")


def arpu_by_arm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arpu_by_arm(_ab(spark, data_dir))


def conversion_by_arm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_by_arm(_ab(spark, data_dir))


def payer_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payer_summary(_ab(spark, data_dir))


def revenue_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_moments(_ab(spark, data_dir))


def revenue_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_quantiles(_ab(spark, data_dir))


def approx_revenue_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_revenue_quantiles(_ab(spark, data_dir))


def revenue_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_distribution(_ab(spark, data_dir))


def ab_sample_ratio_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_ratio_check(_ab(spark, data_dir))


def bootstrap_replicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_replicates(_ab(spark, data_dir))


def bootstrap_arpu_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_arpu_test(_ab(spark, data_dir))


def bootstrap_conversion_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_conversion_test(_ab(spark, data_dir))


def bootstrap_median_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_median_test(_ab(spark, data_dir))


def bootstrap_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_distribution(_ab(spark, data_dir))


def experiment_verdict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment_verdict(_ab(spark, data_dir))


def ab_test_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ab_test_report(spark, _ab(spark, data_dir), out_dir or job_folder(spark, "ab_test_report"))


# --- reference SQL (DuckDB) ------------------------------------------------------

_USERS = "(SELECT DISTINCT user_id, revenue, testgroup FROM ab_users)"

ARPU_BY_ARM_SQL = f"""
SELECT testgroup, count(DISTINCT user_id) AS user_count, sum(revenue) / count(user_id) AS arpu
FROM {_USERS} u GROUP BY testgroup
"""

CONVERSION_BY_ARM_SQL = f"""
SELECT testgroup, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN revenue <> 0 THEN user_id END) AS payers,
       count(DISTINCT CASE WHEN revenue <> 0 THEN user_id END) / count(DISTINCT user_id) AS cr
FROM {_USERS} u GROUP BY testgroup
"""

PAYER_SUMMARY_SQL = f"""
SELECT testgroup, count(DISTINCT user_id) AS payers, CAST(sum(revenue) AS BIGINT) AS revenue,
       sum(revenue) / count(user_id) AS arppu, min(revenue) AS min_revenue, max(revenue) AS max_revenue
FROM {_USERS} u WHERE revenue <> 0 GROUP BY testgroup
"""

REVENUE_MOMENTS_SQL = f"""
SELECT testgroup, count(user_id) AS n, sum(revenue) / count(user_id) AS mean, stddev_pop(revenue) AS stddev_pop
FROM {_USERS} u GROUP BY testgroup
"""

REVENUE_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT testgroup, {q}::DOUBLE AS q, CAST(quantile_cont(revenue, {q}) AS DOUBLE) AS value FROM {_USERS} u GROUP BY testgroup"
    for q in QUANTILE_LEVELS
)

REVENUE_DISTRIBUTION_SQL = f"""
SELECT testgroup, 'all' AS population, bin, lo, hi, n FROM ({histogram_sql(_USERS + " u", "revenue", 100, ["testgroup"])})
UNION ALL
SELECT testgroup, 'payers' AS population, bin, lo, hi, n
FROM ({histogram_sql("(SELECT * FROM " + _USERS + " x WHERE revenue <> 0) u", "revenue", 50, ["testgroup"])})
"""

AB_SAMPLE_RATIO_CHECK_SQL = f"""
WITH c AS (
  SELECT count(DISTINCT CASE WHEN testgroup = 'a' THEN user_id END) AS users_a,
         count(DISTINCT CASE WHEN testgroup = 'b' THEN user_id END) AS users_b FROM {_USERS} u
),
x AS (
  SELECT users_a, users_b, 0.5::DOUBLE AS planned_share_a,
         (users_a - (users_a + users_b) * 0.5) ** 2 / nullif((users_a + users_b) * 0.5, 0)
       + (users_b - (users_a + users_b) * 0.5) ** 2 / nullif((users_a + users_b) * 0.5, 0) AS chi_square
  FROM c
)
SELECT *, {normal_p_sql("sqrt(chi_square)", "1.0")} AS p_value,
       coalesce({normal_p_sql("sqrt(chi_square)", "1.0")} < 0.001, false) AS mismatch
FROM x
"""
