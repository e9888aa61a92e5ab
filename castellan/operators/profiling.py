"""Table profiles computed in one aggregate pass per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from castellan.sources.tables import literal_table


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _as_text(df: DataFrame, column: str) -> Column:
    """The cell as text that differs wherever the values do; missing ones are null."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        value = value + F.lit(0.0)  # makes one zero of the two
    return F.when(~_missing(df, column), value.cast("string"))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type name, row count, missing values (null, or NaN for
    floats) and exact distinct non-missing values, compared byte for byte.

    Every cell becomes a pair of column number and value, and pairs are counted before
    they are shuffled, so at most one copy of the table goes over the network.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("at"), _as_text(df, c).alias("value")) for i, c in enumerate(df.columns)])
    values = df.select(F.inline(cells)).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("at").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"), F.count("value").alias("distinct_values")
    )
    columns = literal_table(df.sparkSession, [(i, c, t) for i, (c, t) in enumerate(df.dtypes)], "at INT, column_name STRING, data_type STRING")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing", "distinct_values")]
    return columns.join(found, "at", "left").select(F.lit(table).alias("table_name"), "column_name", "data_type", *counts)


def key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Completeness and uniqueness of one key column, reported separately."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count(key).alias("non_null"), F.count_distinct(key).alias("distinct_values")
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        "non_null",
        "distinct_values",
        (F.col("non_null") == F.col("rows")).alias("complete"),
        (F.col("distinct_values") == F.col("non_null")).alias("unique"),
    )
