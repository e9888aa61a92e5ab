import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from castellan.operators.quantiles import exact_quantiles
from castellan.plans import experiments as e
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql",
    [
        (e.arpu_by_arm_job, e.ARPU_BY_ARM_SQL),
        (e.conversion_by_arm_job, e.CONVERSION_BY_ARM_SQL),
        (e.payer_summary_job, e.PAYER_SUMMARY_SQL),
        (e.revenue_moments_job, e.REVENUE_MOMENTS_SQL),
        (e.revenue_quantiles_job, e.REVENUE_QUANTILES_SQL),
        (e.revenue_distribution_job, e.REVENUE_DISTRIBUTION_SQL),
    ],
)
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_histogram_counts_sum_to_population(spark, data_dir):
    hist = e.revenue_distribution_job(spark, data_dir)
    sums = {(r.testgroup, r.population): r.n for r in hist.groupBy("testgroup", "population").agg(F.sum("n").alias("n")).collect()}
    users = e.unique_users(spark.read.parquet(f"{data_dir}/ab_users.parquet"))
    for r in users.groupBy("testgroup").agg(F.count("*").alias("n"), F.count_if(F.col("revenue") != 0).alias("p")).collect():
        assert sums[(r.testgroup, "all")] == r.n
        assert sums[(r.testgroup, "payers")] == r.p


def test_constant_group_histogram(spark):
    # Made-up constant values.
    df = spark.createDataFrame([(5,), (5,)], "v BIGINT")
    rows = e.equal_width_histogram(df, "v", 4).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in rows] == [(4.5, 4.75, 0), (4.75, 5.0, 0), (5.0, 5.25, 2), (5.25, 5.5, 0)]


def test_approx_quantiles_within_rank_error(spark, data_dir):
    ab = e.unique_users(spark.read.parquet(f"{data_dir}/ab_users.parquet"))
    got = e.approx_revenue_quantiles(ab).collect()
    values = {g: sorted(r.revenue for r in ab.filter(F.col("testgroup") == g).collect()) for g in ("a", "b")}
    for row in got:
        xs = values[row.testgroup]
        n = len(xs)
        assert row.value in xs
        lo = sum(1 for x in xs if x < row.value)
        hi = sum(1 for x in xs if x <= row.value)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    by_arm = {}
    for row in sorted(got, key=lambda r: (r.testgroup, r.q)):
        assert row.value >= by_arm.get(row.testgroup, -math.inf)
        by_arm[row.testgroup] = row.value


def _normal_p(m, s):
    return math.erfc(abs(m) / (s * math.sqrt(2)))


def _check_test_bounds(row, users, statistic):
    arms = {}
    for g in ("a", "b"):
        xs = [r.revenue for r in users if r.testgroup == g]
        vals = xs if statistic == "mean" else [1.0 if x != 0 else 0.0 for x in xs]
        mu = sum(vals) / len(vals)
        arms[g] = (mu, sum((v - mu) ** 2 for v in vals) / len(vals), len(vals))
    n = max(arms["a"][2], arms["b"][2])
    sigma = math.sqrt(arms["a"][1] / n + arms["b"][1] / n)
    obs = arms["a"][0] - arms["b"][0]
    assert row.observed_diff == pytest.approx(obs, rel=1e-9, abs=1e-12)
    assert abs(row.boot_mean - obs) <= 0.1 * sigma
    assert abs(row.boot_sd - sigma) <= 0.05 * sigma
    assert abs(row.ci_low - (obs - 1.96 * sigma)) <= 0.15 * sigma
    assert abs(row.ci_high - (obs + 1.96 * sigma)) <= 0.15 * sigma
    assert abs(row.p_value - _normal_p(obs, sigma)) <= 0.02


@pytest.mark.parametrize("statistic,scale", [("mean", "sf0.1"), ("nonzero_share", "sf0.01")])
def test_bootstrap_within_error_bounds(spark, statistic, scale):
    # The interval bounds assume a near-normal replicate distribution. Arm a's
    # revenue has a few huge payers, so the mean needs the sf0.1 table for that;
    # a brute-force bootstrap misses the bound at sf0.01 just the same.
    from tests.conftest import data_root

    ab = spark.read.parquet(f"{data_root()}/{scale}/ab_users.parquet")
    job = e.bootstrap_arpu_test if statistic == "mean" else e.bootstrap_conversion_test
    row = job(ab).collect()
    assert len(row) == 1
    _check_test_bounds(row[0], e.unique_users(ab).collect(), statistic)


def test_bootstrap_is_seeded_and_partition_independent(spark, sf_small):
    ab = spark.read.parquet(f"{sf_small}/ab_users.parquet")
    one = e.bootstrap_replicates(ab, iterations=50, seed=7).orderBy("replicate", "metric").collect()
    other = e.bootstrap_replicates(ab.repartition(5), iterations=50, seed=7).orderBy("replicate", "metric").collect()
    assert one == other
    draws = e.bootstrap_draws(ab, iterations=10, seed=7, replicate_chunks=3, block_size=20)
    sizes = draws.groupBy("replicate", "testgroup").agg(F.sum("weight").alias("w")).collect()
    n = max(r["count"] for r in e.unique_users(ab).groupBy("testgroup").count().collect())
    assert {r.w for r in sizes} == {n}
    assert len(sizes) == 20


def test_published_conversion_verdict(spark):
    # Made-up arms with the published payer counts: 1,928 of 202,103 and 1,805 of 202,667.
    a = spark.range(202_103).select(F.col("id").alias("user_id"), F.when(F.col("id") < 1928, 1).otherwise(0).cast("bigint").alias("revenue"), F.lit("a").alias("testgroup"))
    b = spark.range(202_667).select((F.col("id") + 10_000_000).alias("user_id"), F.when(F.col("id") < 1805, 1).otherwise(0).cast("bigint").alias("revenue"), F.lit("b").alias("testgroup"))
    row = e.bootstrap_conversion_test(a.unionByName(b), seed=11).first()
    assert 0.025 <= row.p_value <= 0.045
    assert row.observed_diff == pytest.approx(1928 / 202103 - 1805 / 202667)


def test_zero_spread_gives_null_p(spark):
    # Made-up arms where every user spent the same.
    ab = spark.createDataFrame([(1, 5, "a"), (2, 5, "a"), (3, 5, "b")], "user_id BIGINT, revenue BIGINT, testgroup STRING")
    row = e.bootstrap_arpu_test(ab, iterations=20).first()
    assert row.boot_sd == 0 and row.p_value is None


def test_verdict_rules(spark, sf_small):
    ab = spark.read.parquet(f"{sf_small}/ab_users.parquet")
    rows = {r.metric: r for r in e.experiment_verdict(ab).collect()}
    assert set(rows) == {"arpu", "conversion"}
    for r in rows.values():
        assert r.uplift == pytest.approx(r.value_b / r.value_a - 1)
        sig = (r.ci_low > 0 or r.ci_high < 0) and r.p_value < 0.05
        assert r.significant == sig
        assert r.winner == ("none" if not sig else ("a" if r.value_a > r.value_b else "b"))


def test_ab_report_quarantines_bad_rows(spark, tmp_path):
    # Made-up rows: user 3 in both arms, user 4 with an unknown arm, user 1 repeated.
    rows = [(1, 0, "a"), (1, 0, "a"), (2, 10, "b"), (3, 0, "a"), (3, 0, "b"), (4, 5, "c"), (5, 7, "a"), (6, 0, "b")]
    ab = spark.createDataFrame(rows, "user_id BIGINT, revenue BIGINT, testgroup STRING")
    report = e.ab_test_report(spark, ab, str(tmp_path), iterations=100)
    assert report.count() == 2
    bad = {(r.user_id, r.reason) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert bad == {(3, "user in both arms"), (4, "unknown testgroup")}
    summary = {r.testgroup: r.user_count for r in spark.read.parquet(str(tmp_path / "arm_summary")).collect()}
    assert summary == {"a": 2, "b": 2}


def test_bootstrap_agrees_with_brute_force(spark, sf_mid):
    import numpy as np

    ab = spark.read.parquet(f"{sf_mid}/ab_users.parquet")
    users = e.unique_users(ab).collect()
    a = np.array([r.revenue for r in users if r.testgroup == "a"], dtype=float)
    b = np.array([r.revenue for r in users if r.testgroup == "b"], dtype=float)
    n = max(len(a), len(b))
    rng = np.random.default_rng(3)
    brute = np.array([a[rng.integers(0, len(a), n)].mean() - b[rng.integers(0, len(b), n)].mean() for _ in range(4000)])
    row = e.bootstrap_arpu_test(ab).first()
    sd = brute.std()
    assert abs(row.boot_mean - brute.mean()) <= 0.1 * sd
    assert abs(row.boot_sd - sd) <= 0.05 * sd
    lo, hi = np.quantile(brute, [0.025, 0.975])
    assert abs(row.ci_low - lo) <= 0.15 * sd
    assert abs(row.ci_high - hi) <= 0.15 * sd


def test_summed_and_sparse_draws_agree(spark, sf_small):
    ab = spark.read.parquet(f"{sf_small}/ab_users.parquet")
    fast = e.bootstrap_replicates(ab, iterations=60, seed=3).orderBy("replicate", "metric").collect()
    # A non-additive statistic forces the sparse path; its mean and share rows must match.
    slow = e.bootstrap_replicates(ab, {"arpu": "mean", "conversion": "nonzero_share", "med": "median"}, 60, 3)
    slow = slow.filter("metric != 'med'").orderBy("replicate", "metric").collect()
    assert fast == slow


def test_sample_ratio_check_matches_sql(spark, data_dir):
    assert_matches_sql(e.ab_sample_ratio_check_job(spark, data_dir), e.AB_SAMPLE_RATIO_CHECK_SQL, data_dir)


def test_sample_ratio_check_flags_a_skewed_split(spark):
    import math

    # Made-up assignment: 600 users in arm a and 400 in arm b.
    ab = spark.range(1000).select(
        F.col("id").alias("user_id"), F.lit(0).cast("bigint").alias("revenue"),
        F.when(F.col("id") < 600, "a").otherwise("b").alias("testgroup"),
    )
    row = e.sample_ratio_check(ab).first()
    assert row.chi_square == pytest.approx(40.0)
    assert row.p_value == pytest.approx(math.erfc(math.sqrt(20.0)), abs=2e-7)
    assert row.mismatch


def test_median_bootstrap_agrees_with_brute_force(spark):
    import numpy as np

    # Made-up arms: most users pay nothing, payers spread over many values, arm b smaller.
    gen = np.random.default_rng(5)
    a = np.where(gen.random(3000) < 0.3, gen.integers(1, 400, 3000), 0)
    b = np.where(gen.random(2600) < 0.3, gen.integers(50, 500, 2600), 0)
    rows = [(i, int(v), "a") for i, v in enumerate(a)] + [(10_000 + i, int(v), "b") for i, v in enumerate(b)]
    rows += rows[:7]  # repeated rows count once
    ab = spark.createDataFrame(rows, "user_id BIGINT, revenue BIGINT, testgroup STRING")
    got = {r.population: r for r in e.bootstrap_median_test(ab, iterations=2000, seed=9).collect()}
    assert set(got) == {"all", "payers"}
    for name, (xa, xb) in {"all": (a, b), "payers": (a[a != 0], b[b != 0])}.items():
        n = max(len(xa), len(xb))
        brute = np.array(
            [np.median(xa[gen.integers(0, len(xa), n)]) - np.median(xb[gen.integers(0, len(xb), n)]) for _ in range(2000)]
        )
        row, sd = got[name], brute.std()
        assert row.observed_diff == pytest.approx(np.median(xa) - np.median(xb))
        if sd == 0:
            assert row.boot_sd == 0 and row.p_value is None
            continue
        assert abs(row.boot_mean - brute.mean()) <= 0.1 * sd
        assert abs(row.boot_sd - sd) <= 0.1 * sd
        lo, hi = np.quantile(brute, [0.025, 0.975])
        assert abs(row.ci_low - lo) <= 0.25 * sd
        assert abs(row.ci_high - hi) <= 0.25 * sd


def test_in_task_medians_match_sparse_draws(spark, sf_small):
    ab = spark.read.parquet(f"{sf_small}/ab_users.parquet")
    fast = {(r.replicate, r.stat_a, r.stat_b) for r in e.bootstrap_replicates(ab, {"med": "median"}, 40, 5).collect()}
    # Mixing in the mean forces the sparse path; its median rows must be the same.
    slow = e.bootstrap_replicates(ab, {"arpu": "mean", "med": "median"}, 40, 5).filter("metric = 'med'").collect()
    assert len(fast) == len(slow) == 40
    fast_by_rep = {rep: (x, y) for rep, x, y in fast}
    for r in slow:
        assert fast_by_rep[r.replicate] == (pytest.approx(r.stat_a), pytest.approx(r.stat_b))
    import numpy as np

    # Payers only, in blocks of 2 distinct values: the multi-block fallback's
    # medians must be those of its own sparse draws.
    payers = ab.filter("revenue != 0")
    many = {(r.replicate, r.testgroup): r.median for r in e.bootstrap_draws(payers, 30, 5, block_size=2, medians=True).collect()}
    drawn: dict = {}
    for r in e.bootstrap_draws(payers, 30, 5, block_size=2).collect():
        drawn.setdefault((r.replicate, r.testgroup), []).append((r.value, r.weight))
    assert set(many) == set(drawn) and len(many) == 60
    for key, pairs in drawn.items():
        values = np.repeat([v for v, _ in pairs], [w for _, w in pairs])
        assert many[key] == pytest.approx(float(np.median(values)))


def test_distribution_counts_every_replicate_between_the_bounds_of_its_summary(spark, sf_small):
    ab = spark.read.parquet(f"{sf_small}/ab_users.parquet")
    bins = e.bootstrap_distribution(ab, iterations=400, seed=5).collect()
    summary = {r.metric: r for r in e.bootstrap_summary(ab, iterations=400, seed=5).collect()}
    for metric in ("arpu", "conversion"):
        mine = [r for r in bins if r.metric == metric]
        assert sum(r.n for r in mine) == 400
        assert {(r.ci_low, r.ci_high) for r in mine} == {(summary[metric].ci_low, summary[metric].ci_high)}


def test_report_values_match_the_tables_it_is_made_from(spark, sf_small, tmp_path):
    ab = spark.read.parquet(f"{sf_small}/ab_users.parquet")
    report = {r.metric: r for r in e.ab_test_report(spark, ab, str(tmp_path), iterations=200).collect()}
    arpu = {r.testgroup: r.arpu for r in e.arpu_by_arm(ab).collect()}
    share = {r.testgroup: r.cr for r in e.conversion_by_arm(ab).collect()}
    for metric, values in (("arpu", arpu), ("conversion", share)):
        row = report[metric]
        assert (row.value_a, row.value_b) == pytest.approx((values["a"], values["b"]))
        assert row.uplift == pytest.approx(values["b"] / values["a"] - 1)
        assert row.ci_low <= row.ci_high and row.significant == ((row.ci_low > 0 or row.ci_high < 0) and row.p_value < 0.05)
        assert row.winner == ("none" if not row.significant else "a" if row.value_a > row.value_b else "b")


def test_quantiles_of_values_spread_over_partitions(spark):
    rng = np.random.default_rng(9)
    groups = {"a": rng.integers(-50, 5000, 3000), "b": np.array([7]), "c": np.repeat([1, 2], [5, 6])}
    rows = [(name, int(v), int(n)) for name, values in groups.items() for v, n in zip(*np.unique(values, return_counts=True))]
    levels = (0.0, 0.025, 1 / 3, 0.5, 0.9, 1.0)
    counts = spark.createDataFrame(rows, "arm STRING, v BIGINT, n BIGINT").repartition(5)
    found = {(r.arm, r.q): r.value for r in exact_quantiles(counts, "arm", "v", "n", levels).collect()}
    assert len(found) == len(groups) * len(levels)
    for (name, q), value in found.items():
        assert value == pytest.approx(np.quantile(groups[name], q), rel=1e-12)
