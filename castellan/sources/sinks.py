"""Table writers used by the jobs.

Outputs are Parquet folders. ``replace_table`` swaps the whole table, which is
what the jobs that "rewrite their report" need; ``write_snapshot`` adds a new,
never-overwritten version beside the earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``, replacing what a previous run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_snapshot(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a new version folder ``<root>/v=<version>`` and return it."""
    path = f"{root.rstrip('/')}/v={version or uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    from castellan.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def load_typed_table(df: DataFrame, schema, path: str, partition_by: list[str] | None = None) -> str:
    """Cast ``df`` to a declared schema (columns in declared order) and write it,
    replacing the table. Casts are strict under ANSI mode, so a value that does
    not fit its declared type fails the load instead of turning into null."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    return replace_table(typed, path, partition_by)
