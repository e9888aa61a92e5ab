import math
import os
import re
from collections import Counter

import pytest

from castellan.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(queries, docs, top):
    """Score every document for every query; rows of ``docs`` are ids and texts."""
    counted = [(k, Counter(terms(t))) for k, t in docs]
    n = sum(bool(c) for _, c in counted)
    length = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for k, count in counted:
            m = 50 + 50 * sum(count.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                for t in set(terms(text))
                if count[t]
            )
            if score > 0:
                scores.append((-score, k))
        out |= {(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark_ranking_matches_brute_force(spark, sf_small, odd_dir, name):
    folder = sf_small if name == "sf0.001" else odd_dir
    queries = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()]
    got = {tuple(r) for r in lexical_search.ranked_benchmark_job(spark, folder).collect()}
    assert got == brute_force(queries, docs, lexical_search.TOP)


def test_small_segments_and_query_blocks_give_the_same(spark, odd_docs, texts, no_docs, monkeypatch):
    for name, value in (("SEGMENT_BYTES", 3000), ("QUERY_BYTES", 200), ("WINDOW_DOCS", 2), ("LONG_SHARE", 6)):
        monkeypatch.setattr(lexical_search, name, value)
    asked = [(k, texts[k]) for k in (1, 5, 61, 70, 86, 87)] + [(5, "one TWO"), (90, None), (91, " .;"), (92, "É é E")]
    queries = spark.createDataFrame([*asked, (None, "one")], "item_id BIGINT, text STRING")
    got = [tuple(r) for r in lexical_search.rank_documents(queries, odd_docs, top=7).collect()]
    merged = {k: " ".join(t or "" for i, t in asked if i == k) for k, _ in asked}
    want = brute_force(merged.items(), [*texts.items(), (3, texts[3])], 7)
    assert set(got) == want and len(got) == len(want) > 20
    assert lexical_search.rank_documents(queries, no_docs).count() == 0
    assert lexical_search.rank_documents(queries.limit(0), odd_docs).count() == 0
