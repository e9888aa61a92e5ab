import pytest
from pyspark.sql import functions as F

from castellan.sources.sinks import load_typed_table
from castellan.sources.tables import SCHEMAS
from castellan.sources.text import read_delimited, write_delimited


def test_typed_load_orders_and_casts(spark, tmp_path):
    # Made-up login rows given as text, in the wrong column order.
    rows = spark.createDataFrame([("7", "1600000000"), ("8", "1600000100")], "uid STRING, auth_ts STRING")
    path = load_typed_table(rows, SCHEMAS["logins"], str(tmp_path / "logins"))
    back = spark.read.parquet(path)
    assert back.dtypes == [("auth_ts", "bigint"), ("uid", "bigint")]
    assert sorted(tuple(r) for r in back.collect()) == [(1600000000, 7), (1600000100, 8)]


def test_typed_load_fails_on_bad_value(spark, tmp_path):
    rows = spark.createDataFrame([("x", "1")], "uid STRING, auth_ts STRING")
    with pytest.raises(Exception):
        load_typed_table(rows, SCHEMAS["logins"], str(tmp_path / "bad"))


def test_delimited_round_trip_keeps_spaces_quotes_and_newlines(spark, tmp_path):
    # Made-up text values with separators, quotes, spaces, newlines and Cyrillic.
    rows = [(1, ' lead', 'trail ', 'a;b', 'say "hi"', 'two\nlines', 'Ёлка'), (2, '', None, ' ', '""', 'x', 'y')]
    schema = "id INT, a STRING, b STRING, c STRING, d STRING, e STRING, f STRING"
    df = spark.createDataFrame(rows, schema)
    path = write_delimited(df, str(tmp_path / "t"))
    back = read_delimited(spark, path, schema)
    # Empty text reads back as missing, like other readers of such files.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)
    assert read_delimited(spark, path).filter(F.col("id") == 1).count() == 1


def test_literal_table_types_and_empty(spark):
    from castellan.sources.tables import literal_table

    rows = literal_table(spark, [("a", 1), ("b", None)], "name STRING, n BIGINT")
    assert rows.dtypes == [("name", "string"), ("n", "bigint")]
    assert sorted(rows.collect(), key=lambda r: r.name) == [("a", 1), ("b", None)]
    empty = literal_table(spark, [], "name STRING, n BIGINT")
    assert empty.dtypes == rows.dtypes and empty.count() == 0
