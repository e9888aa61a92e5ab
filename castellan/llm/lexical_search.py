"""Ranking documents for word queries, by rare and frequent words in turn.

Documents are indexed in segments of bounded size. In a segment, a query's words
with short posting lists are taken term at a time: their scores are summed per
document. The sums then count as one more list beside the long ones, and all are walked
document at a time: windows of documents are visited in order of the highest score
they could hold, and those that cannot reach the results found so far are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castellan.llm.corpus import read_corpus
from castellan.llm.repeats import parts, ranges
from castellan.session import checkpoint_root

TOP = 50
#: UTF-8 bytes of text in a segment of the index, about.
SEGMENT_BYTES = 8 << 20
#: Queries whose texts together have so many bytes are answered in one go.
QUERY_BYTES = 4 << 20
#: Documents that are skipped or visited together.
WINDOW_DOCS = 64
#: A posting list is long if it holds more than one document in so many.
LONG_SHARE = 32

#: ASCII letters in lower case and digits; other ASCII characters separate terms.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Statistics:
    """Documents with terms, terms in all of them, and documents per query term."""

    documents: int
    length: int
    frequencies: dict[int, int]

    def weight(self, term: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.frequencies.get(term, 0) + 1)))

    def burden(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length counts against it, 100 for one of average length."""
        return 50 + 50 * lengths * self.documents // max(1, self.length)


class Segment:
    """Posting lists of some documents with the score of each posting."""

    def __init__(self, row: dict[str, np.ndarray], known: Statistics) -> None:
        self.ids = row["ids"]
        burden = known.burden(row["lengths"])
        weights = np.repeat([known.weight(int(t)) for t in row["terms"]], row["sizes"]).astype(np.int64)
        counts = row["counts"].astype(np.int64)
        self.docs = row["docs"]
        self.scores = weights * (1_000_000_000 * counts // (1000 * counts + 20 * burden[self.docs]))
        ends = np.cumsum(row["sizes"])
        self.lists = {int(t): slice(b - n, b) for t, n, b in zip(row["terms"], row["sizes"], ends)}
        self.windows = -(-len(self.ids) // WINDOW_DOCS)
        self.highest: dict[int, np.ndarray] = {}

    def window_maxima(self, term: int) -> np.ndarray:
        """The highest score that a long list has in each window."""
        if term not in self.highest:
            where = self.lists[term]
            self.highest[term] = np.zeros(self.windows, np.int64)
            np.maximum.at(self.highest[term], self.docs[where] // WINDOW_DOCS, self.scores[where])
        return self.highest[term]

    def search(self, query: list[int], best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` scores and ids with those of this segment that are among the ``top`` highest."""
        found = [t for t in query if t in self.lists]
        size = {t: self.lists[t].stop - self.lists[t].start for t in found}
        long = [t for t in found if size[t] * LONG_SHARE > len(self.ids)]
        sums = np.zeros(self.windows * WINDOW_DOCS, np.int64)
        for term in found:
            if term not in long:
                sums[self.docs[self.lists[term]]] += self.scores[self.lists[term]]
        bounds = sums.reshape(-1, WINDOW_DOCS).max(axis=1) + sum(self.window_maxima(t) for t in long)
        order = np.argsort(-bounds, kind="stable")
        at, step = 0, max(1, 2 * top // WINDOW_DOCS)
        while at < len(order):
            least = best[0][-1] if len(best[0]) == top else 1
            visited = np.sort(order[at : at + step])
            visited = visited[bounds[visited] >= least]
            if not len(visited):
                break
            docs = ranges(visited * WINDOW_DOCS, np.full(len(visited), WINDOW_DOCS))
            docs = docs[docs < len(self.ids)]
            scores = sums[docs]
            for term in long:
                mine = self.docs[self.lists[term]]
                place = np.minimum(np.searchsorted(mine, docs), len(mine) - 1)
                scores = scores + np.where(mine[place] == docs, self.scores[self.lists[term]][place], 0)
            good = np.flatnonzero(scores >= least)
            best = highest(np.r_[best[0], scores[good]], np.r_[best[1], self.ids[docs[good]]], top)
            at, step = at + step, step * 4
        return best


def highest(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per segment: its documents, and posting lists of the terms in ``vocabulary``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, SEGMENT_BYTES)):
            lengths, found = [], []
            for k, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                words = terms(text)
                lengths.append(len(words))
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                found.append(np.array([(t, k, n) for t, n in counts.items()], np.int64).reshape(-1, 3))
            postings = np.concatenate(found)
            postings = postings[np.argsort(postings[:, 0], kind="stable")]
            names, sizes = np.unique(postings[:, 0], return_counts=True)
            columns = {"ids": batch["doc_id"].to_numpy(), "lengths": lengths, "terms": names, "sizes": sizes, "docs": postings[:, 1], "counts": postings[:, 2]}
            yield pa.record_batch({c: pa.array([v], pa.list_(types[c])) for c, v in columns.items()})

    types = {"ids": pa.int64(), "lengths": pa.int64(), "terms": pa.int32(), "sizes": pa.int32(), "docs": pa.int32(), "counts": pa.int32()}
    schema = "ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, terms ARRAY<INT>, sizes ARRAY<INT>, docs ARRAY<INT>, counts ARRAY<INT>"
    return docs.mapInArrow(index, schema)


def corpus_statistics(segments: DataFrame) -> Statistics:
    """Sums over all segments; as many numbers reach the driver as the queries have terms."""
    lengths = segments.select(F.explode("lengths").alias("n")).filter("n > 0").agg(F.count("n"), F.sum("n")).first()
    sizes = segments.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).groupBy("list.terms").agg(F.sum("list.sizes").alias("n"))
    return Statistics(lengths[0], lengths[1] or 0, {r["terms"]: r["n"] for r in sizes.collect()})


def rank_documents(queries: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query by the terms they share, rare ones counting more.

    ``queries`` has ``item_id`` and ``text``. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``, ties to the smaller id, and only scores above zero. Terms are runs
    of letters, digits and non-ASCII characters; only A to Z are lower-cased. Each term of
    a query counts once, and rows that share an ``item_id`` are one query. Null and empty
    texts have no terms; rows without an id take no part on either side; documents that
    repeat an id are ranked one by one. Empty tables give an empty result. Queries are
    read to the driver in blocks of bounded size, with one pass over the documents for each.
    """
    checkpoint_root(docs.sparkSession)
    asked = queries.filter("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = [answer(asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), docs, top) for b in range(blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def answer(queries: DataFrame, docs: DataFrame, top: int) -> DataFrame:
    """The best documents of every task for each query of one block."""
    vocabulary: dict[bytes, int] = {}
    wanted: dict[int, set[int]] = {}
    for row in queries.collect():
        numbers = (vocabulary.setdefault(t, len(vocabulary)) for t in terms(row["text"].encode()))
        wanted.setdefault(row["item_id"], set()).update(numbers)
    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    segments = build_index(rows, vocabulary).checkpoint()
    known = corpus_statistics(segments)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {item: (none, none) for item in wanted}
        for batch in batches:
            for k in range(len(batch)):
                segment = Segment({c: batch[c][k].values.to_numpy() for c in batch.schema.names}, known)
                for item, query in wanted.items():
                    best[item] = segment.search(sorted(query), best[item], top)
        for item, (scores, ids) in best.items():
            yield pa.record_batch({"item_id": pa.array(np.full(len(ids), item)), "doc_id": pa.array(ids), "score": pa.array(scores)})

    return segments.mapInArrow(search, "item_id BIGINT, doc_id BIGINT, score BIGINT")


def ranked_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item."""
    return rank_documents(read_corpus(spark, data_dir, "benchmark"), read_corpus(spark, data_dir))
