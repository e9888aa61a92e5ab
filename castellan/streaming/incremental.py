"""Restartable, idempotent table maintenance for Structured Streaming.

The stream jobs keep exact distinct counts and gap-based sessions current while
rows arrive, late rows included: nothing is dropped by a watermark. Spark's own
streaming state cannot hold an exact distinct count per day without keeping
every key in the state store, so these jobs keep their state as Parquet
tables that only grow.

Each micro-batch, handed over by ``foreachBatch``:

1. drops rows already stored, by an anti join against the touched
   partitions of the state table, and appends the rest;
2. recomputes the results of the days or players its rows belong to, and appends them.

Stored rows never go away, so the counts of a day or player never fall: of several results
for one, that with the largest counts is the latest. Nothing is rewritten, a batch replayed after
a failure changes nothing, and the stream's checkpoint records which input files were
consumed, so a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from castellan.sources.tables import schema_of


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``data_dir`` as they arrive.

    Whatever is named ``<name>.parquet`` or ``<name>-*.parquet`` there, a file or a
    folder of part files, is read with the table's declared schema. Without a limit
    all waiting files make one micro-batch, so each partition is rewritten once.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def month_of(day: str) -> Column:
    """First day of the month: the partition of day-keyed state.

    Month partitions keep the file count low while a batch of late rows
    still touches only the months it falls in.
    """
    return F.trunc(day, "month")


def touched(batch: DataFrame, column: str) -> list:
    """Distinct dates or buckets in a micro-batch: few."""
    return [r[0] for r in batch.select(column).distinct().collect()]


def read_partitions(spark: SparkSession, path: str, schema: StructType | str, column: str, values: Sequence) -> DataFrame:
    """Rows of the partitioned table at ``path`` whose ``column`` is in ``values``."""
    df = spark.read.schema(schema).parquet(path)
    return df.filter(F.col(column).isin(list(values)))


def append_unseen(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: str,
    keys: Sequence[str],
    partition_col: str,
    values: Sequence,
) -> None:
    """Append the rows whose ``keys`` the state table does not hold yet."""
    if table_exists(spark, path):
        stored = read_partitions(spark, path, schema, partition_col, values).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        rows = rows.join(stored, same, "left_anti")
    rows.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df``."""
    df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)


def run_available(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    A later call with the same ``checkpoint`` resumes after the files already
    consumed.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
