"""Near-duplicate embeddings by binary codes with error bounds.

Vectors are rotated at random and reduced to their signs. With the stored inner
product of a vector and its own code, a code gives an unbiased estimate of the cosine
to any other vector and a bound on its error; only pairs that may reach the threshold
within the bound are computed in full. Pairs are looked for among vectors that agree
in all bits of one of several bands of the codes.

Bands get longer as the labels grow, so that the vectors which agree by chance stay few, and
their number rises to keep the recall. At the threshold of 0.93 a bit differs with a chance
of 12%: a pair just above it is found with a chance of 98%, one at 0.97 with over 99.9%.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from castellan.llm.components import connected_components
from castellan.llm.corpus import read_corpus
from castellan.session import checkpoint_root

THRESHOLD = 0.93
#: Bits of a band, at least; more once chance would bring more than so many vectors of a label together.
BAND_BITS = 10
CHANCE_GROUP = 64
#: Chance with which a pair right at the threshold meets in a band.
RECALL = 0.98
#: Standard errors by which a pair's estimate may be off before it is ruled out.
CONFIDENCE = 5.0
#: Vectors compared with each other at a time; larger groups are split into blocks.
GROUP_BLOCK = 1024
#: Vectors that a task holds.
TASK_ROWS = 50_000


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and finite throughout."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    return np.linalg.qr(np.random.default_rng((size, number)).standard_normal((size, size)))[0]


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def band_numbers(units: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """For each vector and band, the signs of ``bits`` rotated coordinates as a number."""
    signs, number = [], 0
    while sum(s.shape[1] for s in signs) < bands * bits:
        signs.append(units @ rotation(units.shape[1], number) > 0)
        number += 1
    chosen = np.hstack(signs)[:, : bands * bits].reshape(len(units), bands, bits)
    return (chosen << np.arange(bits)).sum(axis=2).astype(np.int32)


def band_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Number of bands and bits of each, if the largest label has ``rows`` vectors."""
    bits = max(BAND_BITS, math.ceil(math.log2(max(1, rows) / CHANCE_GROUP)))
    agree = 1 - math.acos(threshold) / math.pi
    return math.ceil(math.log(1 - RECALL) / math.log1p(-(agree**bits))), bits


def sign_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's signs after the first rotation, packed, and its inner product with them."""
    turned = units @ rotation(units.shape[1], 0)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def linked_pairs(
    units: np.ndarray, turn: np.ndarray, codes: np.ndarray, own: np.ndarray, bands: np.ndarray, band: int, cross: np.ndarray | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at or above ``threshold`` that meet in ``band`` for the first time.

    ``turn`` is the first rotation; ``codes`` and ``own`` are what :func:`sign_codes` gave. Estimates are in single precision, whose
    error is far below the bound's; cosines are in double. With ``cross``, which names one of two
    blocks per row, only pairs between them count.
    """
    size = units.shape[1]
    turned = (units @ turn).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    slack = CONFIDENCE * np.sqrt(np.maximum(0, 1 - own**2) / max(1, size - 1)) + 1e-5
    least = ((threshold * own - slack) * np.sqrt(size)).astype(np.float32)
    possible = np.triu(turned @ signs.T >= least, 1)
    if cross is not None:
        possible &= cross[:, None] != cross[None, :]
    left, right = np.nonzero(possible)
    near = np.einsum("ij,ij->i", units[left], units[right]) >= threshold
    left, right = left[near], right[near]
    first = ~(bands[left, :band] == bands[right, :band]).any(axis=1)
    return left[first], right[first]


def link_vectors(vectors: DataFrame, threshold: float, bands: int, bits: int, block: int) -> DataFrame:
    """Links among distinct ``vector`` rows with ``id``, ``label`` and ``copies``.

    Returns ``id``, ``links`` (copies of other vectors linked to it) and ``root`` (a
    vector it is connected to), in several rows for one id if it has links in several groups.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            numbers, codes, own = np.zeros((len(sizes), bands), np.int32), np.full(len(sizes), b"", object), np.zeros(len(sizes))
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                units = unit_rows(batch["vector"].take(pa.array(chosen)), size)
                numbers[chosen] = band_numbers(units, bands, bits)
                packed, own[chosen] = sign_codes(units)
                codes[chosen] = [row.tobytes() for row in packed]
            offsets = pa.array(np.arange(len(sizes) + 1) * bands, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(numbers.ravel()))
            added = {"bands": lists, "code": pa.array(codes, pa.binary()), "own": pa.array(own)}
            yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], names=[*batch.schema.names, *added])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in group])
        keys = np.column_stack([table[c].to_numpy() for c in group])
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        ids, copies, side, own = (table[c].to_numpy() for c in ("id", "copies", "side", "own"))
        numbers = table["bands"].combine_chunks().flatten().to_numpy().reshape(-1, bands)
        whole, packed = table["vector"].combine_chunks(), table["code"].to_pylist()
        turns = {size: rotation(size, 0) for size in np.unique(table["size"].to_numpy())}
        out = [(np.zeros(0, np.int64),) * 3]
        for a, b in zip([0, *edges], [*edges, len(ids)]):
            _, size, band, _, low, high = keys[a]
            units = unit_rows(whole.slice(a, b - a), size)
            codes = np.frombuffer(b"".join(packed[a:b]), np.uint8).reshape(b - a, -1)
            left, right = linked_pairs(units, turns[size], codes, own[a:b], numbers[a:b], band, side[a:b] if low != high else None, threshold)
            if not len(left):
                continue
            links = np.bincount(left, copies[a:b][right], b - a) + np.bincount(right, copies[a:b][left], b - a)
            root, before = np.arange(b - a), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, left, before[right])
                np.minimum.at(root, right, before[left])
            found = np.flatnonzero(links)
            out.append((ids[a:b][found], links[found].astype(np.int64), ids[a:b][root[found]]))
        return pa.table(dict(zip(("id", "links", "root"), (np.concatenate(c) for c in zip(*out)))))

    group = ["label", "size", "band", "number", "low", "high"]
    coded = vectors.mapInArrow(code, vectors.select("*").schema.add("bands", ArrayType(IntegerType())).add("code", "binary").add("own", "double")).checkpoint()
    placed = coded.withColumn("size", F.size("vector")).select("*", F.posexplode("bands").alias("band", "number"))
    shared = placed.groupBy(group[:4]).agg(F.count(F.lit(1)).alias("members")).filter("members > 1").checkpoint()
    parts = F.ceil(F.col("members") / block).cast("int")
    met = placed.join(shared, group[:4]).withColumn("side", F.pmod(F.xxhash64("id"), parts).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    met = met.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    tasks = (shared.agg(F.sum(F.col("members") * parts)).first()[0] or 0) // TASK_ROWS + 1
    dealt = met.withColumn("task", F.pmod(F.xxhash64(*group), F.lit(tasks)))
    return dealt.select("task", "id", "copies", "vector", "bands", "code", "own", "side", *group).groupBy("task").applyInArrow(
        link, "id BIGINT, links BIGINT, root BIGINT"
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    plan: tuple[int, int] | None = None,
    block: int = GROUP_BLOCK,
) -> DataFrame:
    """Link ``embedding`` rows of one ``label`` with a cosine of ``threshold`` or more.

    Returns for every row ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether that is
    its own). Equal vectors are compared once and counted in full. Rows without an id or
    a label, and vectors that are null, zero, not finite or of another length, link with
    nothing. Rows that repeat an id are vectors of their own with one component.
    Other columns are ignored; an empty table gives an empty result.
    ``plan`` sets the number of bands and their bits, which else follow from the largest label.
    """
    checkpoint_root(vectors.sparkSession)
    vector = F.col("embedding")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
    sound = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = F.when(sound, F.struct("label", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    rows = rows.withColumn("same", same)
    distinct = rows.filter("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    ).checkpoint()
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bands, bits = plan or band_plan(largest, threshold)
    found = link_vectors(distinct.drop("same"), threshold, bands, bits, block).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = distinct.select("same", "id", "copies").join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
    groups = groups.select(
        F.col("same").alias("group"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = rows.join(groups, F.col("same") == F.col("group"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
