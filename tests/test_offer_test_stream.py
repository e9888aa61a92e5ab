import os
import shutil

import pytest
from pyspark.sql import functions as F

from castellan.plans.offers import offer_test_export_job
from castellan.sources.tables import read_table
from castellan.streaming.incremental import table_stream
from castellan.streaming.offer_test import OFFER_TEST_STREAM_SQL, offer_test_stream, offer_test_stream_job
from tests.oracle import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path):
    def once(folder, data_dir):
        stream = table_stream(spark, str(folder), "purchases", 1)
        return offer_test_stream(spark, stream, read_table(spark, data_dir, "assignments"), str(tmp_path / "out"))

    return once


def test_shuffled_files_and_a_restart_give_the_batch_result(spark, data_dir, tmp_path, run):
    """Every file holds rows of all days, and one file arrives twice."""
    purchases = read_table(spark, data_dir, "purchases")
    inbox = tmp_path / "inbox"
    for k, part in enumerate(purchases.randomSplit([1.0] * 4, 7)):
        part.write.parquet(str(tmp_path / f"part-{k}"))
    for k in (3, 0):
        shutil.copytree(tmp_path / f"part-{k}", inbox / f"purchases-{k}.parquet")
    run(inbox, data_dir)
    for name, k in (("late", 1), ("later", 2), ("again", 0)):
        shutil.copytree(tmp_path / f"part-{k}", inbox / f"purchases-{name}.parquet")
    assert_matches_sql(run(inbox, data_dir), OFFER_TEST_STREAM_SQL, data_dir)
    shutil.rmtree(os.path.join(tmp_path, "out", "checkpoint"))
    assert_matches_sql(run(inbox, data_dir), OFFER_TEST_STREAM_SQL, data_dir)


def test_last_revenue_is_that_of_the_export(spark, sf_small):
    last = offer_test_stream_job(spark, sf_small).groupBy("testgroup").agg(F.max_by("revenue_to_date", "day").alias("revenue"))
    export = offer_test_export_job(spark, sf_small).groupBy("testgroup").agg(F.sum("revenue").alias("revenue"))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, export.filter("revenue > 0").collect()))


def test_no_payments_that_count(spark, sf_small, tmp_path, run):
    read_table(spark, sf_small, "purchases").filter("paid_ts < 0").write.parquet(str(tmp_path / "inbox" / "purchases-0.parquet"))
    assert run(tmp_path / "inbox", sf_small).count() == 0
