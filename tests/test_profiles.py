import pytest

from castellan.plans import profiles as p
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql", [(p.key_completeness_check_job, p.KEY_COMPLETENESS_CHECK_SQL), (p.table_profile_job, p.TABLE_PROFILE_SQL)]
)
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_repeating_complete_key_is_not_unique(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k BIGINT")
    row = p.key_completeness_check({"t": df}).first()
    assert (row.rows, row.non_null, row.distinct_values, row.complete, row.unique) == (3, 2, 1, False, False)
    row = p.key_completeness_check({"t": df.dropna()}).first()
    assert (row.complete, row.unique) == (True, False)
