"""Profiles of every analytics table: key completeness and column statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from castellan.operators.profiling import column_profile, key_profile
from castellan.sources.tables import ALL_TABLES, SCHEMAS, column_names, read_table


def key_completeness_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: is its first column complete, and, separately, unique."""
    parts = [key_profile(df, name, df.columns[0]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [column_profile(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ALL_TABLES}


def key_completeness_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_completeness_check(_all(spark, data_dir))


def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile(_all(spark, data_dir))


# --- reference SQL (DuckDB) ------------------------------------------------------


def _declared_types(name: str) -> dict[str, str]:
    return {part.strip().split()[0]: part.strip().split()[1].lower() for part in SCHEMAS[name].split(",")}


KEY_COMPLETENESS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{column_names(t)[0]}' AS key_column, count(*) AS rows, "
    f"count({column_names(t)[0]}) AS non_null, count(DISTINCT {column_names(t)[0]}) AS distinct_values, "
    f"count({column_names(t)[0]}) = count(*) AS complete, "
    f"count(DISTINCT {column_names(t)[0]}) = count({column_names(t)[0]}) AS \"unique\" FROM {t}"
    for t in ALL_TABLES
)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, count(DISTINCT \"{c}\") AS distinct_values FROM {t}"
    for t in ALL_TABLES
    for c, ty in _declared_types(t).items()
)
