import os
import shutil

import pytest
from pyspark.sql import functions as F

from castellan.streaming import jobs as j
from castellan.streaming.incremental import table_stream
from tests.oracle import assert_matches_sql

CASES = [
    ("logins", j.daily_active_players_stream, j.DAILY_ACTIVE_PLAYERS_STREAM_SQL),
    ("game_actions", j.campaign_activity_stream, j.CAMPAIGN_ACTIVITY_STREAM_SQL),
    ("game_actions", j.live_sessions_stream, j.LIVE_SESSIONS_STREAM_SQL),
    ("messages", j.message_delivery_stream, j.MESSAGE_DELIVERY_STREAM_SQL),
]


def _split(spark, data_dir, name, folder, parts=4):
    """Write the table as shuffled files, so that late rows arrive in later files."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet").orderBy(F.rand(7))
    staged = os.path.join(folder, "staged")
    df.repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [os.path.join(staged, f) for f in files]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_restart_equals_batch(spark, data_dir, tmp_path, name, job, sql):
    files = _split(spark, data_dir, name, str(tmp_path))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "out")
    for i, f in enumerate(files[:2]):
        shutil.copy(f, inbox / f"{name}-{i}.parquet")
    job(spark, table_stream(spark, str(inbox), name, 1), out)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, inbox / f"{name}-{i}.parquet")
    result = job(spark, table_stream(spark, str(inbox), name, 1), out)
    assert_matches_sql(result, sql, data_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_replayed_input_is_not_counted_twice(spark, sf_small, tmp_path, name, job, sql):
    out = str(tmp_path / "out")
    job(spark, table_stream(spark, sf_small, name), out)
    shutil.rmtree(os.path.join(out, "checkpoint"))
    result = job(spark, table_stream(spark, sf_small, name), out)
    assert_matches_sql(result, sql, sf_small)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_tables_stored_as_folders_are_streamed(spark, sf_small, tmp_path, name, job, sql):
    """A folder of part files, read again after more files have been added to it."""
    files = _split(spark, sf_small, name, str(tmp_path))
    folder = tmp_path / "data" / f"{name}.parquet"
    folder.mkdir(parents=True)
    out = str(tmp_path / "out")
    for batch in (files[:2], files[2:]):
        for f in batch:
            shutil.copy(f, folder)
        result = job(spark, table_stream(spark, str(tmp_path / "data"), name), out)
    assert_matches_sql(result, sql, sf_small)


@pytest.mark.parametrize("name,job,stamp", [("logins", j.daily_active_players_stream, "auth_ts"), ("game_actions", j.live_sessions_stream, "ts")])
def test_a_single_new_row_writes_little(spark, sf_small, tmp_path, name, job, stamp):
    """One more row of one player adds a result for its day or player and leaves all written files alone."""
    inbox, out = tmp_path / "inbox", tmp_path / "out"
    rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
    rows.write.parquet(str(inbox / f"{name}-0.parquet"))
    before = job(spark, table_stream(spark, str(inbox), name), str(out)).count()
    written = {f for f in out.glob("[rs]*/**/*.parquet")}
    one = rows.filter(f"uid is not null and {stamp} is not null").limit(1)
    late = F.lit(1577880000) if name == "logins" else F.lit("2019-01-01 10:00:00").cast("timestamp_ntz")
    one.withColumn(stamp, late).write.parquet(str(inbox / f"{name}-1.parquet"))
    assert job(spark, table_stream(spark, str(inbox), name), str(out)).count() in (before, before + 1)
    fresh = {f for f in out.glob("[rs]*/**/*.parquet")} - written
    assert written <= {f for f in out.glob("[rs]*/**/*.parquet")}
    added = spark.read.parquet(*[str(f) for f in fresh if f.is_relative_to(out / "result")])
    most = 1 if name == "logins" else rows.filter(F.col("uid") == one.first().uid).count() + 1
    assert added.count() <= most
