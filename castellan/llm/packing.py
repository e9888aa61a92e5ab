"""Best-fit packing of documents into training sequences of fixed capacity.

Documents are dealt at random into groups of bounded size and every group is
packed in one task. A group's bins are kept in order of the room left in them.
A document goes into the fullest bin that still has room for it, unless that bin
holds a copy of it or enough of its source already; then the next fuller
bin is tried, and a new bin is opened only if none is left.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.corpus import WORD_PATTERN, read_corpus, text_bytes
from castellan.llm.simhash import near_duplicates

#: Words in a sequence.
CAPACITY = 2048
#: Documents of one source that a sequence may hold.
PER_SOURCE = 2
#: UTF-8 bytes of text that one task packs at a time, on average.
GROUP_BYTES = 8 << 20

SEQUENCE_SCHEMA = "sequence_id STRING, size BIGINT, doc_ids ARRAY<BIGINT>, pieces ARRAY<INT>, sizes ARRAY<BIGINT>, texts ARRAY<STRING>"


def pack(sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int, per_source: int) -> list[list[int]]:
    """Best-fit decreasing under conflicts: bins as lists of item numbers.

    A bin carries one bitmap of the clusters in it and ``per_source`` bitmaps of
    its sources; a further document of a source goes into the next bitmap.
    """
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    cluster_bits = {c: 1 << i for i, c in enumerate(dict.fromkeys(clusters))}
    bins: list[list[int]] = []
    seen_clusters: list[int] = []
    seen_sources: list[list[int]] = []
    by_room: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, cluster = sizes[item], source_bits[sources[item]], cluster_bits[clusters[item]]
        for at in range(bisect_left(by_room, (size, -1)), len(by_room)):
            room, chosen = by_room[at]
            if not seen_clusters[chosen] & cluster and not all(level & source for level in seen_sources[chosen]):
                del by_room[at]
                break
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
            seen_clusters.append(0)
            seen_sources.append([0] * per_source)
        bins[chosen].append(item)
        seen_clusters[chosen] |= cluster
        levels = seen_sources[chosen]
        free = next(i for i, level in enumerate(levels) if not level & source)
        levels[free] |= source
        insort(by_room, (room - size, chosen))
    return bins


def cut(text: str, capacity: int) -> Iterator[tuple[int, str]]:
    """Cut a text before every ``capacity``-th word; the pieces join up to the text."""
    starts = [m.start() for m in re.finditer(WORD_PATTERN, text)]
    edges = [0, *starts[capacity::capacity], len(text)]
    for k, (left, right) in enumerate(zip(edges, edges[1:])):
        yield min(capacity, len(starts) - k * capacity), text[left:right]


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, group_bytes: int = GROUP_BYTES, cluster: str | None = None
) -> DataFrame:
    """Pack all documents, whole, into sequences of up to ``capacity`` words.

    Longer documents are cut into pieces first. Returns one row per sequence:
    ``sequence_id``, ``size`` in words and, in order of placement, the ``doc_ids``,
    ``pieces`` (a piece's number in its document), ``sizes`` and ``texts``.
    Equal texts never share a sequence, nor do two pieces of one document. Nor do
    documents with the same value in the column ``cluster``, if one is named; those
    without a value go with the documents of equal text. Null
    is a source of its own; texts that are null or have no words take no room but
    are placed like others, null as empty. Repeated rows are packed as often as they
    come. An empty table gives no sequences, and other columns are ignored.
    """
    groups = text_bytes(docs) // group_bytes + 1

    def pack_group(table: pa.Table) -> pa.Table:
        columns = [table[c].to_pylist() for c in ("doc_id", "source", "text", "cluster")]
        known = {text: name for text, name in zip(*columns[2:]) if name is not None}
        items = [
            (doc_id, piece, size, part, source, known.get(text, text) if name is None else name)
            for doc_id, source, text, name in zip(*columns)
            for piece, (size, part) in enumerate(cut(text, capacity))
        ]
        ids, pieces, sizes, parts, sources, clusters = zip(*items)
        bins = pack(sizes, sources, clusters, capacity, per_source)
        group = table["group"][0].as_py()
        rows = {
            "sequence_id": [f"{group}-{k}" for k in range(len(bins))],
            "size": [sum(sizes[i] for i in b) for b in bins],
            **{
                name: [[values[i] for i in b] for b in bins]
                for name, values in (("doc_ids", ids), ("pieces", pieces), ("sizes", sizes), ("texts", parts))
            },
        }
        return pa.table(rows, schema=schema)

    long_list, text_list = pa.list_(pa.int64()), pa.list_(pa.string())
    schema = pa.schema(
        {"sequence_id": pa.string(), "size": pa.int64(), "doc_ids": long_list, "pieces": pa.list_(pa.int32()), "sizes": long_list, "texts": text_list}
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt = F.pmod(F.xxhash64("doc_id", "source", text), F.lit(groups))
    named = (F.col(cluster) if cluster else F.lit(None)).cast("long").alias("cluster")
    rows = docs.select(F.col("doc_id").cast("long"), "source", text.alias("text"), named, dealt.alias("group"))
    return rows.groupBy("group").applyInArrow(pack_group, SEQUENCE_SCHEMA)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences that hold no two near copies."""
    docs = read_corpus(spark, data_dir).select("doc_id", "source", "text")
    found = near_duplicates(docs).filter("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return pack_documents(docs.join(found, "doc_id", "left"), cluster="component_id")
