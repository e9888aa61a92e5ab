"""Row changes for file tables: declared defaults and upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def apply_defaults(batch: DataFrame, schema: StructType, defaults: Mapping[str, Column]) -> DataFrame:
    """Shape ``batch`` to ``schema``: columns it omits take their default.

    A column present in the batch is kept as it is, nulls included; a column
    that is absent and has no default becomes null.
    """
    present = set(batch.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name, F.lit(None))
            cols.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def upsert_touching(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    value_cols: Sequence[str],
    now: Column,
    created_col: str = "created_at",
    updated_col: str = "updated_at",
) -> DataFrame:
    """Merge ``updates`` into ``existing`` by ``key``.

    A matched row takes the update's ``value_cols``; its ``updated_col`` becomes
    ``now`` only when one of them really differs (nulls compare equal), so
    replaying the same updates changes nothing. New keys are inserted with
    both timestamps ``now``; other rows are untouched.
    """
    old = existing.select(*[F.col(c).alias(f"_old_{c}") if c != key else F.col(c) for c in existing.columns])
    new = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in value_cols]).withColumn("_has_update", F.lit(True))
    joined = old.join(new, key, "full_outer")
    matched = F.coalesce(F.col("_has_update"), F.lit(False))
    inserted = matched & F.col(f"_old_{created_col}").isNull() & F.col(f"_old_{updated_col}").isNull()
    changed = F.lit(False)
    for c in value_cols:
        changed = changed | ~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
    out = []
    for c in existing.columns:
        if c == key:
            out.append(F.col(key))
        elif c in value_cols:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
        elif c == created_col:
            out.append(F.when(inserted, now).otherwise(F.col(f"_old_{c}")).alias(c))
        elif c == updated_col:
            out.append(F.when(inserted | (matched & changed), now).otherwise(F.col(f"_old_{c}")).alias(c))
        else:
            out.append(F.col(f"_old_{c}").alias(c))
    return joined.select(*out)
