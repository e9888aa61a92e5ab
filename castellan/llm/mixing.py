"""Mixing sources to target weights by systematic sampling.

Each source gets a target, its share of all words by weight. A document's
expected number of copies is its source's target over its source's size. Laid
end to end along a line, these numbers cover it from a random offset; a document
is taken once for each whole number its stretch crosses. Documents lie in order
of size, so the words taken miss the target by about one document at most, and of
a few random offsets each source uses the one that brings it closest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.llm.corpus import read_corpus, word_count
from castellan.llm.sharding import number_within

#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (1.0, 2.0, 3.0)
#: No source, and so no document, is taken more often than this on average.
MAX_REPEAT = 3.0
SEED = 17
#: Random offsets that each source has to choose from.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Targets share out all words by weight. A source stops at ``max_repeat`` times
    its size and its excess goes to the others by weight, again and again until no
    source is above. The outcome is ``min(limit, level * weight)`` for one level:
    with sources in the order in which they fill up, the level that is left for a
    source and those after it once all before it are full, at the first source that
    it does not fill. The window functions run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = limited.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.max(holds).over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def crossings(position: Column, step: Column, offset: Column) -> Column:
    """Whole numbers in the stretch ``position`` of a line cut into equal steps."""
    return (F.floor((position + 1) * step + offset) - F.floor(position * step + offset)).cast("int")


def draw_copies(
    docs: DataFrame,
    keep: Sequence[str] = ("*",),
    weights: Sequence[float] = WEIGHTS,
    max_repeat: float = MAX_REPEAT,
    seed: int = SEED,
) -> DataFrame:
    """Decide how often each document goes into the mix.

    Returns ``row`` (a struct of the columns to ``keep``), ``size`` in words, ``source_size``,
    ``target`` and ``copies``. Null is a source of its own, a null text has no
    words, repeated rows are drawn separately, and an empty table gives an empty
    result. The same rows and seed give the same copies.
    """
    rows = docs.select(
        F.struct(*keep).alias("row"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffled"),
    )
    ranked = number_within(rows, "source", ["size", "shuffled"], "rank")
    targets = source_targets(ranked.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat)
    targets = targets.withColumnRenamed("source", "of")
    placed = ranked.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    step = F.coalesce(F.least(F.try_divide(F.col("target"), F.col("source_size")), F.lit(float(max_repeat))), F.lit(0.0))
    offsets = [
        F.pmod(F.xxhash64(F.lit(seed), F.lit(k), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20)) for k in range(OFFSETS)
    ]
    missed = [
        F.struct(
            F.abs(F.sum(F.col("size") * crossings(F.col("rank"), step, offset)) - F.first("target")).alias("by"),
            F.first(offset).alias("offset"),
        )
        for offset in offsets
    ]
    closest = placed.groupBy(F.col("source").alias("of")).agg(F.array_min(F.array(*missed))["offset"].alias("offset"))
    return placed.join(closest, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", crossings(F.col("rank"), step, F.col("offset")).alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`draw_copies` says."""
    drawn = draw_copies(docs, **options).filter("copies > 0")
    return drawn.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def mixing_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words the mix takes beside its source's size and target."""
    drawn = draw_copies(read_corpus(spark, data_dir), keep=["doc_id"])
    return drawn.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
