"""What the corpus operators share: the documents table and its notion of a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


#: Bytes that Spark hands to Python at a time, where the session sets nothing else.
BATCH_KEY, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the corpus. Texts are long, so the session gets smaller batches for Python than usual."""
    if spark.conf.get(BATCH_KEY, None) is None:
        spark.conf.set(BATCH_KEY, BATCH_BYTES)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words in ``text``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts, to size groups of work by."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
