"""Consecutive row numbers over a total order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row to one task and
``monotonically_increasing_id`` leaves gaps. Instead rows are range-partitioned
on the order, sorted within each partition and checkpointed, which fixes each
row's partition and position even if a task is later recomputed. A row's number
is its partition's offset (a running sum over the per-partition counts, one row
per partition) plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castellan.session import checkpoint_root


def dense_index(
    df: DataFrame, order_cols: Sequence[str], name: str = "row_index", start: int = 1
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_cols`` (a unique key).

    The number of partitions follows ``spark.sql.shuffle.partitions``, so it can
    be sized to the data rather than to the cores of one run.
    """
    checkpoint_root(df.sparkSession)
    order = list(order_cols)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    located = placed.withColumn("_mid", mid).withColumn("_part", F.shiftright("_mid", 33))
    located = located.withColumn("_pos", F.col("_mid") - F.shiftleft("_part", 33))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(running), F.lit(0))).select("_part", "_offset")
    return (
        located.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(start))
        .drop("_mid", "_part", "_pos", "_offset")
    )
