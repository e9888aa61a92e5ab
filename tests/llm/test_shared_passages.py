import hashlib
import os
import random

import pytest

from castellan.llm import shared_passages
from tests.llm.conftest import sentence


def brute_force(texts, window):
    """Words that stay, per document, by comparing every window with all of smaller ids."""
    seen, out = set(), {}
    for k in sorted(texts):
        words = (texts[k] or "").encode().split()
        windows = [tuple(words[a : a + window]) for a in range(len(words) - window + 1)]
        gone = {a + n for a, w in enumerate(windows) if w in seen for n in range(window)}
        out[k] = len(words), b" ".join(w for a, w in enumerate(words) if a not in gone).decode()
        seen.update(windows)
    return out


def test_matches_brute_force_on_odd_documents(odd_docs, texts, no_docs):
    want = brute_force(texts, shared_passages.WINDOW)
    rows = shared_passages.without_shared_passages(odd_docs).select("row.doc_id", "kept", "n_words", "n_removed").collect()
    assert len(rows) == len(texts) + 1 and sum(r.n_removed for r in rows) > 10_000
    for r in rows:
        assert (r.n_words, r.kept) == want[r.doc_id] and r.n_removed == r.n_words - len(r.kept.split())
    assert shared_passages.without_shared_passages(no_docs).count() == 0


@pytest.mark.parametrize("small", [False, True])
def test_passages_shared_by_very_many_documents(spark, monkeypatch, small):
    """Made-up documents: a line shorter than a window and a longer passage in ever new surroundings."""
    if small:
        for name, value in (("CROWD", 5), ("TASK_WINDOWS", 500), ("SHARD_WORDS", 300), ("STREAM_WORDS", 400)):
            monkeypatch.setattr(shared_passages, name, value)
    rng = random.Random(4)
    line, passage = sentence(rng, 30), sentence(rng, 64)
    texts = {k: " ".join([sentence(rng, 40), passage if k % 3 else line, sentence(rng, 40), texts_end(k)]) for k in range(120)}
    texts |= {k: texts[k - 110] for k in range(120, 140)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING").repartition(3)
    want = brute_force(texts, shared_passages.WINDOW)
    rows = shared_passages.without_shared_passages(docs).select("row.doc_id", "kept", "n_words").collect()
    assert {r.doc_id: (r.n_words, r.kept) for r in rows} == want


def texts_end(k: int) -> str:
    """A tail that repeats itself inside the document, which is no reason to remove it."""
    return " ".join([f"w{k}"] * 70)


def test_passages_repeated_in_a_later_document_go_every_time(spark):
    """Made-up documents, more than are compared at once: the later ones hold lines of an early one several times."""
    rng = random.Random(7)
    line = sentence(rng, 55)
    texts = {k: sentence(rng, 5) for k in range(600)}
    texts |= {k: f"{line} {' '.join(['again'] * 60)}" for k in (0, 1)}
    texts |= {k: " ".join([line, sentence(rng, 9), line, line, *["again"] * 200, texts_end(k)]) for k in range(100, 600, 60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING").repartition(3)
    rows = shared_passages.without_shared_passages(docs).select("row.doc_id", "kept", "n_words").collect()
    assert {r.doc_id: (r.n_words, r.kept) for r in rows} == brute_force(texts, shared_passages.WINDOW)


def test_rows_that_share_an_id_are_one_document(spark):
    rng = random.Random(6)
    one, two = sentence(rng, 80), sentence(rng, 90)
    rows = [(1, one), (1, f"{two} {one}"), (2, two), (None, one), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = {(r.doc_id, r.n_words): r.n_removed for r in shared_passages.without_shared_passages(docs).select("row.doc_id", "n_words", "n_removed").collect()}
    assert found == {(1, 80): 0, (1, 170): 0, (2, 90): 90, (None, 80): 0, (3, 0): 0}


def test_digests_of_the_small_corpus(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    want = brute_force(texts, shared_passages.WINDOW)
    for r in shared_passages.shared_passage_report_job(spark, sf_small).collect():
        n, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, n - len(kept.split()), hashlib.sha256(kept.encode()).hexdigest())
