"""Joins whose rows are grouped by the join's own keys, safe for keys with very many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.sources.sinks import cut_lineage

PART = "_part"
#: Rows that a busy key has at least.
BUSY_ROWS = 10_000
#: Most busy keys that are looked for. Any other key has under a thousandth of all rows.
BUSY_KEYS = 1000


def busy_keys(rows: DataFrame, keys: Sequence[str], least: int = BUSY_ROWS, most: int = BUSY_KEYS) -> DataFrame:
    """The ``most`` keys with most rows, of those with ``least`` rows or more: a table that stays small however many rows there are."""
    counts = rows.groupBy(*keys).count().filter(F.col("count") >= least)
    return cut_lineage(counts.orderBy(F.desc("count"), *keys).limit(most).select(*keys))


def spread_join(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner", parts: int = 16, busy: DataFrame | None = None
) -> DataFrame:
    """Join ``many`` rows per key to at most one row of ``few``, in ``parts`` parts per key.

    A plain join followed by a grouping on its keys leaves each key's rows in one
    task: the grouping relies on the join's partitioning, so Spark does not split
    the key. Here the result has a column ``_part``; grouping by the keys and ``_part``
    first, then by the keys, spreads a hot key without another shuffle of its rows.

    Every row of ``few`` is repeated for each part. With the ``busy`` keys given (:func:`busy_keys`),
    only theirs are, and all other keys have one part.
    """
    part, last = F.pmod(F.xxhash64(*many.columns), F.lit(parts)).cast("int"), F.lit(parts - 1)
    if busy is not None:
        marked = F.broadcast(busy.withColumn("_busy", F.lit(True)))
        many, few = many.join(marked, [*keys], "left"), few.join(marked, [*keys], "left")
        part, last = F.when(F.col("_busy"), part).otherwise(0), F.when(F.col("_busy"), last).otherwise(0)
    dealt = many.withColumn(PART, part).drop("_busy")
    repeated = few.withColumn(PART, F.explode(F.sequence(F.lit(0), last))).drop("_busy")
    return dealt.join(repeated, [*keys, PART], how)
