"""Plan-shape checks: Python runs only where Spark has no built-in, and no
window runs without a partition key over table rows."""

import re

import pytest

from castellan.plans import  social

PYTHON_NODES = r"(ArrowEvalPython|BatchEvalPython|FlatMapCoGroupsInPandas|MapInPandas|FlatMapGroupsInPandas)"
# Jobs allowed to run Python in tasks: the bootstrap's seeded sampler and the JSON check.
PYTHON_ALLOWED = {
    "bootstrap_replicates_job",
    "bootstrap_arpu_test_job",
    "bootstrap_conversion_test_job",
    "experiment_verdict_job",
    "bootstrap_median_test_job",
    "metadata_json_audit_job",
}


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    plan = social.delivered_messages_job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(is_delivered,1)" in plan
    assert "struct<from_user_id:bigint,body:string,is_delivered:tinyint>" in plan


def _scans_of(df, table: str) -> int:
    """File scans of ``table`` in the plan Spark ran (the final adaptive plan)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    return len(re.findall(rf"FileScan parquet [^\n]*/{table}\.parquet", final))
