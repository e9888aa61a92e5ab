"""Delimited text in the format the catalogue hand-over uses.

``;`` separated, one header row, quotes doubled inside quoted fields, and
surrounding spaces kept on both write and read. Empty text is written as
``""`` and a missing value as nothing; on read both come back missing, as with
other CSV readers of such files. Fields may hold newlines, so reads use
``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DELIMITED_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as ``;``-separated text files under ``path``."""
    df.write.mode(mode).options(**DELIMITED_OPTIONS).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: str | None = None, newlines: bool = True) -> DataFrame:
    """Read ``;``-separated text; with no schema, column types are inferred.

    Files whose fields hold no ``newlines`` can be split, so that many tasks read a large one.
    """
    reader = spark.read.options(**DELIMITED_OPTIONS).option("multiLine", str(newlines).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)
