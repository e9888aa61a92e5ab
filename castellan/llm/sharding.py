"""Weighted rendezvous sharding: a record's shard depends on its key alone.

Every shard draws a score for every key from a hash of the two, and the highest
score wins. Adding a shard leaves all other scores as they were, so the only
records that move are those the new shard wins; removing one moves only its own.
A shard of weight ``w`` wins a share ``w / sum(weights)`` of the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.corpus import read_corpus
from castellan.operators.numbering import dense_index

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``.

    A shard's score is ``-weight / ln(u)`` with ``u`` uniform in (0, 1), taken
    from 52 bits of a hash of key and shard. All null keys count as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    scores = []
    for shard, weight in enumerate(weights):
        draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
        uniform = (draw.cast("double") + F.lit(0.5)) / F.lit(2.0**52)
        scores.append(F.struct((-F.lit(float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, following ``order``.

    Rows are numbered over the whole table first, which splits even a group that
    holds most rows over many tasks; each group's first number is then taken off.
    ``df`` may not have a column ``_at``. Null is a group of its own.
    """
    numbered = dense_index(df.withColumn("_at", F.monotonically_increasing_id()), [group, *order, "_at"], name, start=0)
    first = numbered.groupBy(F.col(group).alias("_group")).agg(F.min(name).alias("_first"))
    joined = numbered.join(first, F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(name, F.col(name) - F.col("_first")).drop("_at", "_group", "_first")


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``law`` (``key``: the id and the shards decide), ``shard``, ``slot`` (from 0 without
    gaps in each shard) and ``grown_shard`` (the shard if one more of mean weight joined).
    A null text counts as empty. Repeated ids share a shard and get slots of their own.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    grown = [*weights, sum(weights) / len(weights)]
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    slots = number_within(placed, "shard", ["doc_id", "text_crc32"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_documents(read_corpus(spark, data_dir))
