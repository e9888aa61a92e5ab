import importlib.util
import pathlib

import pytest

import castellan

STAGES = pathlib.Path(castellan.__file__).parent.parent / "corpus_pipeline.py"


@pytest.fixture(scope="module")
def pipeline():
    spec = importlib.util.spec_from_file_location("corpus_pipeline", STAGES)
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


def test_stages_run_in_order_and_keep_the_columns(spark, pipeline, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    before = docs
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, before, sf_small).checkpoint()
        assert after.columns == docs.columns and after.count() > 0.5 * before.count(), name
        before = after
    packed = pipeline.STAGES[-1][1](spark, before, sf_small)
    assert packed.selectExpr("explode(doc_ids)").count() >= before.count()


def test_stages_take_odd_and_empty_documents(spark, pipeline, odd_docs, no_docs, sf_small):
    for name, stage in pipeline.STAGES:
        assert stage(spark, odd_docs, sf_small).count() > 0, name
        assert stage(spark, no_docs, sf_small).count() == 0, name
