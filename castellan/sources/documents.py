"""Document-store exports: one JSON Lines folder per shard.

A collection exported from a document store lands as ``<root>/shard=<name>/``
folders of JSON Lines. Fields absent from a document read as null. One
partition-discovering read covers every shard; skipped shards are pruned by a
filter on the partition column, so their files are never opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_shards(
    spark: SparkSession,
    root: str,
    schema: str,
    skip: Sequence[str] = (),
    fmt: str = "json",
    shard_column: str = "shard",
) -> DataFrame:
    """Stack all ``<root>/<shard_column>=<name>/`` shards except ``skip``.

    Folders cannot carry an empty name; Spark writes such a shard to its default
    partition, which is read back as the empty name here.
    """
    full_schema = f"{schema}, {shard_column} STRING"
    df = spark.read.format(fmt).schema(full_schema).option("basePath", root).load(root)
    df = df.withColumn(shard_column, F.coalesce(shard_column, F.lit("")))
    if skip:
        df = df.filter(~F.col(shard_column).isin(list(skip)))
    return df


def write_shards(df: DataFrame, root: str, fmt: str = "json", shard_column: str = "shard") -> str:
    """Export rows as one folder per shard value."""
    df.write.mode("errorifexists").format(fmt).partitionBy(shard_column).save(root)
    return root
