"""A quality classifier that compares how well a text compresses.

One zstandard dictionary is built from good text and one from bad. A text is
compressed with each; the dictionary that shares more with it gives the smaller
result. The difference of the two sizes over the size of the text, put through a
logistic curve fitted on labelled text, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.corpus import read_corpus

#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_DOCS = 2000
DICTIONARY_BYTES = 112_640
#: Texts are compressed in blocks of this size, so that the dictionary counts in all of them.
BLOCK_BYTES = 1024
LEVEL = 3
THRESHOLD = 0.3


@dataclass(frozen=True)
class CompressionClassifier:
    """The two dictionaries and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is good; null counts as empty."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(self.slope * differences(self.good, self.bad, texts) + self.intercept)))


def differences(good: bytes, bad: bytes, texts: list[str | None]) -> np.ndarray:
    """Compressed size with the bad dictionary less that with the good one, over the text's size."""
    packers = [
        zstandard.ZstdCompressor(
            level=LEVEL,
            dict_data=zstandard.ZstdCompressionDict(d),
            write_content_size=False,
            write_dict_id=False,
        )
        for d in (bad, good)
    ]
    out = np.zeros(len(texts))
    for k, text in enumerate(texts):
        data = memoryview((text or "").encode("utf-8", "surrogatepass"))
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        with_bad, with_good = (sum(len(p.compress(b)) for b in blocks) for p in packers)
        out[k] = (with_bad - with_good) / max(1, len(data))
    return out


def held_out(doc_id: Column) -> Column:
    """One document in five, whose label the classifier never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature, by Newton's method with a slight pull to zero."""
    scale = np.abs(x).max() or 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    found = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ found))
        slope = rows.T @ (weight * (y - p)) - 1e-3 * found
        bend = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        found += step
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0] / scale), float(found[1])


def dictionary(texts: list[str]) -> bytes:
    """A dictionary of what the texts share, or their plain text if they are too few to tell."""
    samples = [t.encode("utf-8", "surrogatepass") for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[:DICTIONARY_BYTES]


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> CompressionClassifier:
    """Fit on a random sample of the labelled documents that are not held out, by their whole texts.

    Half of the sample makes the dictionaries, the other half the curve, weighted to
    the shares of good and bad among all labels. Labels that are null or have no
    document are ignored. Without labels of both kinds every score is the share of
    good ones, or one half if there are none.
    """
    open_labels = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in open_labels.groupBy("quality").count().collect()}
    mixed = F.xxhash64("doc_id")
    chosen = [open_labels.filter(F.col("quality") == q).orderBy(mixed, "doc_id").limit(sample_docs) for q in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    found = docs.select("doc_id", "text").join(sample, "doc_id").filter("text is not null")
    rows = sorted(found.collect(), key=lambda r: (r["doc_id"], r["text"]))
    texts = {q: [r["text"] for r in rows if r["quality"] == q] for q in (0, 1)}
    if min(map(len, texts.values())) < 2:
        good = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
        return CompressionClassifier(b"", b"", 0.0, float(np.log((good + 1e-3) / (1 - good + 1e-3))))
    good, bad = (dictionary(texts[q][::2]) for q in (1, 0))
    judged = [(t, q) for q in (0, 1) for t in texts[q][1::2]]
    y = np.array([q for _, q in judged], float)
    weight = np.array([counts[q] / len(texts[q][1::2]) for _, q in judged])
    x = differences(good, bad, [t for t, _ in judged])
    return CompressionClassifier(good, bad, *fit_curve(x, y, weight * len(y) / weight.sum()))


def score_documents(docs: DataFrame, classifier: CompressionClassifier, name: str = "quality_score") -> DataFrame:
    """Add the score as column ``name`` to every row, from its whole ``text`` alone.

    A null text is scored as an empty one, equal texts score alike, repeated rows stay,
    and an empty table gives an empty result. All other columns stay; one that has
    this name already is replaced.
    """
    kept = docs.select([c for c in docs.columns if c != name])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(classifier.score(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return kept.mapInArrow(measure, kept.select("*").schema.add(name, "double"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with their columns as they are.

    Null texts count as empty, and of repeated rows all stay or none.
    """
    unused = "_" * (1 + max(map(len, docs.columns)))
    scored = score_documents(docs, fit(docs, labels), unused)
    return scored.filter(F.col(unused) >= threshold).drop(unused)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its score and whether it passes, with the held-out ones marked."""
    docs = read_corpus(spark, data_dir)
    scored = score_documents(docs.select("doc_id", "text"), fit(docs, read_corpus(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
