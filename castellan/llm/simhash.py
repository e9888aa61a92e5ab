"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the majority vote, bit by bit, of the hashes
of its word shingles, so similar documents differ in few bits. Cut into blocks, two
fingerprints that differ in at most ``d`` bits agree in all blocks but ``d`` at
least. Fingerprints are therefore grouped by every choice of blocks to agree in,
and only members of a group are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.components import connected_components
from castellan.llm.corpus import read_corpus
from castellan.session import checkpoint_root
from castellan.sources.tables import literal_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Blocks that a fingerprint is cut into. More blocks make smaller groups but more of them.
BLOCKS = 6
#: Fingerprints that are compared with each other in one task. Larger groups are split first.
GROUP_LIMIT = 4096
#: Fingerprints that a task holds, in many groups.
TASK_ROWS = 1_000_000
SEED = 42


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles of ``width`` words.

    Only A to Z are lower-cased. Shorter texts are one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends)]
    last = ends[min(width, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for block in range(0, len(last), 1 << 16):
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts[block:], last[block : block + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed long with the same bits, per row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(found.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id BIGINT, fingerprint BIGINT")


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def widen(mask: int, max_distance: int) -> list[int]:
    """Masks of which each adds one block of the bits free in ``mask``; for two
    fingerprints that agree in ``mask``, one of these blocks agrees as well."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * k // (max_distance + 1) for k in range(max_distance + 2)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def block_masks(blocks: int, max_distance: int) -> list[int]:
    """One mask for each choice of the blocks in which two fingerprints agree."""
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [sum(1 << bit for bit in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]


def forest(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that join what is within ``max_distance``, one fewer than members at most."""
    waiting, reached = np.arange(len(prints)), []
    while reached or len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        at = reached.pop()
        near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_distance
        for other in waiting[near]:
            yield at, other
            reached.append(other)
        waiting = waiting[~near]


def close_pairs(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``id`` whose ``fingerprint`` is close to another's.

    ``nodes`` has distinct fingerprints. Close fingerprints are connected by the links,
    if not always by a link of their own: a group of thousands would have millions.
    A group above ``group_limit`` is split by a further block that must agree, until
    so few bits are free that no group can be larger.
    """
    checkpoint_root(nodes.sparkSession)

    def link(table: pa.Table) -> pa.Table:
        ids, prints, keys, masks = (table[c].to_numpy() for c in ("id", "fingerprint", "key", "mask"))
        prints = prints.view(np.uint64)  # NumPy counts the bits of a negative number's absolute value
        order = np.lexsort((keys, masks))
        edges = np.flatnonzero((np.diff(keys[order]) != 0) | (np.diff(masks[order]) != 0)) + 1
        pairs = [
            (ids[group[a]], ids[group[b]])
            for group in np.split(order, edges)
            for a, b in forest(prints[group], max_distance)
        ]
        return pa.table({"a": [int(a) for a, _ in pairs], "b": [int(b) for _, b in pairs]}, pa.schema({"a": pa.int64(), "b": pa.int64()}))

    found = []
    masks = block_masks(blocks, max_distance)
    rows = nodes.select("id", "fingerprint", F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"))
    while True:
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        shared = rows.join(sizes, ["mask", "key"]).checkpoint()
        tasks = shared.count() // TASK_ROWS + 1
        last = 64 - min(m.bit_count() for m in masks) <= group_limit.bit_length() - 1
        small = shared if last else shared.filter(F.col("size") <= group_limit)
        dealt = small.withColumn("task", F.pmod(F.xxhash64("mask", "key"), F.lit(tasks * 8)))
        found.append(dealt.groupBy("task").applyInArrow(link, "a BIGINT, b BIGINT"))
        large = shared.filter(F.col("size") > group_limit)
        if last or large.isEmpty():
            break
        finer = [(signed(m), signed(w)) for m in masks for w in widen(m, max_distance)]
        masks = list({w for m in masks for w in widen(m, max_distance)})
        rows = large.join(F.broadcast(literal_table(nodes.sparkSession, finer, "mask BIGINT, finer BIGINT")), "mask")
        rows = rows.select("id", "fingerprint", F.col("finer").alias("mask")).distinct()
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints differ in ``max_distance`` bits or fewer.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached from link to link. Texts without words, null ones
    too, have fingerprint zero and link like others. Rows that repeat an id count as
    one document; rows without an id join no group and have no component. Other
    columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    printed = fingerprints(docs, width).checkpoint()
    nodes = printed.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    components = connected_components(close_pairs(nodes, max_distance))
    placed = nodes.join(components, F.col("id") == F.col("node"), "left")
    placed = placed.select(F.col("fingerprint").alias("print"), F.coalesce("component", "id").alias("component_id"))
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    found = printed.join(placed, F.col("fingerprint") == F.col("print"), "left")
    return found.select("doc_id", hexed, F.expr("if(doc_id is null, null, component_id)").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep the document with the smallest id of each group, and of equal rows one.

    Documents without an id stay. The columns of ``docs`` stay as they are.
    """
    found = near_duplicates(docs, width, max_distance)
    surplus = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns).dropDuplicates()


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_corpus(spark, data_dir))
