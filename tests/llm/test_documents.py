import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from castellan.llm import mixing, packing, quality, repeats, sharding, simhash
from castellan.llm.suffix_order import equal_strings


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(odd_docs, texts):
    rows = sharding.shard_documents(odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*texts, 3])
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_follow_their_weights(spark):
    shard = sharding.rendezvous_shard(F.col("id"), [1.0, 3.0])
    share = spark.range(20_000).select(F.avg(shard)).first()[0]
    assert abs(share - 0.75) < 0.02


def expected_targets(sizes, limit=3.0):
    """Share out by weight and take back what is above the limit until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(names)}
    full, out = set(), {}
    while True:
        rest = sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        out = {s: limit * sizes[s] if s in full else rest * weight[s] / free for s in names}
        above = {s for s in names if out[s] > limit * sizes[s] * (1 + 1e-12)}
        if not above:
            return out
        full |= above


def test_mix_meets_targets(odd_docs, texts):
    rows = mixing.draw_copies(odd_docs, keep=["doc_id"]).collect()
    assert len(rows) == len(texts) + 1
    by_source, taken, largest = Counter(), Counter(), Counter()
    name = lambda k: None if k % 7 == 0 else f"s{k % 4}"
    for r in rows:
        k = r.row.doc_id
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[k] or "")) and 0 <= r.copies <= 3
        by_source[name(k)] += r["size"]
        taken[name(k)] += r["size"] * r.copies
        largest[name(k)] = max(largest[name(k)], r["size"])
    want = expected_targets(by_source)
    for r in rows:
        assert r.target == pytest.approx(want[name(r.row.doc_id)]) and r.source_size == by_source[name(r.row.doc_id)]
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in want)
    again = mixing.draw_copies(odd_docs, keep=["doc_id"]).collect()
    assert Counter(map(str, again)) == Counter(map(str, rows))


def test_a_small_source_stops_at_its_limit(spark):
    rows = [(k, "word " * 10, "a") for k in range(2)] + [(k, "word " * 10, "b") for k in range(2, 100)]
    docs = spark.createDataFrame([(k, t, "c" if k == 99 else s) for k, t, s in rows], "doc_id BIGINT, text STRING, source STRING")
    found = {r.source: r for r in mixing.draw_copies(docs, keep=["source"]).select("row.source", "target", "copies").distinct().collect()}
    assert found["a"].target == 60 and found["a"].copies == 3 and found["c"].target == 30


def test_mixed_rows_keep_their_columns(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.schema == odd_docs.schema and mixed.count() > 0
    assert mixing.mix_sources(no_docs).count() == 0


def test_packing_is_a_round_trip_without_conflicts(odd_docs, texts, no_docs):
    rows = packing.pack_documents(odd_docs, capacity=128, group_bytes=30_000).collect()
    pieces = defaultdict(list)
    for r in rows:
        assert r["size"] == sum(r.sizes) <= 128 and len(set(r.doc_ids)) == len(r.doc_ids)
        assert len({texts[k] for k in r.doc_ids}) == len(r.doc_ids)
        source = Counter(None if k % 7 == 0 else k % 4 for k in r.doc_ids)
        assert max(source.values()) <= packing.PER_SOURCE
        for k, piece, text in zip(r.doc_ids, r.pieces, r.texts):
            pieces[k].append((piece, text))
    assert len(pieces.pop(3)) == 2
    assert {k: "".join(t for _, t in sorted(p)) for k, p in pieces.items()} == {k: t or "" for k, t in texts.items() if k != 3}
    assert packing.pack_documents(no_docs).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    """Made-up documents of which each has a near copy in another source."""
    rng = np.random.default_rng(8)
    texts = [" ".join(map(str, rng.integers(0, 10_000, 300))) for _ in range(6)]
    rows = [(2 * k + n, text + " end" * n, f"s{k}-{n}") for k, text in enumerate(texts) for n in range(2)]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING").write.parquet(f"{tmp_path}/documents.parquet")
    group = {r.doc_id: r.component_id for r in simhash.near_duplicates_job(spark, str(tmp_path)).collect()}
    assert len(set(group.values())) < len(rows)
    packed = [r.doc_ids for r in packing.pack_documents_job(spark, str(tmp_path)).collect()]
    assert sorted(k for ids in packed for k in ids) == list(range(len(rows)))
    assert all(len({group[k] for k in ids}) == len(ids) for ids in packed)


def test_packing_takes_the_tightest_bin():
    assert packing.pack([6, 5, 4, 3], "abcd", "abcd", 10, 1) == [[0, 2], [1, 3]]
    assert packing.pack([6, 5, 4, 3], "abad", "abcd", 10, 1) == [[0, 3], [1, 2]]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def components(prints, distance):
    """Smallest reachable key per key, by plain search."""
    root, todo = {}, sorted(prints)
    for first in todo:
        stack = [first] if first not in root else []
        while stack:
            at = stack.pop()
            if at in root:
                continue
            root[at] = first
            stack += [k for k in todo if k not in root and (prints[k] ^ prints[at]).bit_count() <= distance]
    return root


def test_near_duplicates_match_brute_force(odd_docs, texts, no_docs):
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    want = components(prints, 3)
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {k: (prints[k], want[k]) for k in texts}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_large_groups_of_close_fingerprints_are_split(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 4)
    prints = {}
    for k in range(600):
        bits = rng.choice(64, rng.integers(0, 4), replace=False)
        prints.setdefault(int(seeds[k % 4]) ^ sum(1 << int(b) for b in bits), k)
    prints = {k: p for p, k in prints.items()}
    nodes = spark.createDataFrame([(k, simhash.signed(p)) for k, p in prints.items()], "id BIGINT, fingerprint BIGINT")
    links = [(r.a, r.b) for r in simhash.close_pairs(nodes, group_limit=16).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    want = components(prints, 3)
    reached = {}
    for first in sorted(prints):
        stack = [first]
        while stack:
            at = stack.pop()
            if at not in reached:
                reached[at] = first
                stack += near[at]
    assert reached == want


def test_equal_strings_are_numbered_alike():
    rng = np.random.default_rng(2)
    for round_ in range(20):
        text = np.tile(rng.integers(97, 99 + round_ % 3, 150).astype(np.uint8), 3)
        starts = np.flatnonzero(rng.random(len(text) - 20) < 0.8)
        strings = [text[s : s + 20].tobytes() for s in starts]
        pairs = set(zip(strings, equal_strings(text, starts, 20).tolist()))
        assert len(pairs) == len(set(strings)) == len({n for _, n in pairs})


def brute_repeats(texts, match):
    seen, out = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - match + 1):
            if data[at : at + match] in seen:
                gone[at : at + match] = b"x" * match
            seen.add(data[at : at + match])
        out[k] = data, bytes(gone)
    return out


def test_repeats_match_brute_force(odd_docs, texts, no_docs):
    want = brute_repeats(texts, repeats.MATCH_BYTES)
    rows = repeats.without_repeats(odd_docs).select("row.doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        data, gone = want[r.doc_id]
        assert bytes(r.kept) == bytes(c for c, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), gone.count(b"x"), len(re.findall(b"x+", gone)))
    clean = repeats.drop_repeats(odd_docs)
    assert clean.schema == odd_docs.schema and clean.filter("text is null").count() == 0
    assert repeats.drop_repeats(no_docs).count() == 0


def test_a_line_in_all_documents_is_dealt_to_many_tasks(spark, monkeypatch):
    """Made-up documents that hold one line, or a passage longer than a match, in ever new surroundings."""
    rng = np.random.default_rng(3)
    around = rng.integers(97, 123, (1500, 2, 150), np.uint8)
    shared = {0: "Made for the test under a licence that every second text names in one line.", 1: "".join(map(chr, rng.integers(97, 123, 130)))}
    texts = {k: a.tobytes().decode() + shared[k % 2] + b.tobytes().decode() for k, (a, b) in enumerate(around)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING").repartition(4)
    rows = docs.select(F.col("doc_id").alias("id"), repeats.text_mark().alias("mark"), "text")

    unsure = repeats.repeated_stretches(rows, repeats.MATCH_BYTES).filter("open").checkpoint()
    dealt = repeats.dealt_stretches(rows, unsure, repeats.MATCH_BYTES, task_bytes=1 << 17, bucket_bytes=1 << 14)
    sizes = [r.size for r in dealt.groupBy("task").agg(F.sum(F.length("bytes")).alias("size")).collect()]
    assert len(sizes) > 10 and max(sizes) < 3 * sum(sizes) / len(sizes)

    monkeypatch.setattr(repeats.dealt_stretches, "__defaults__", (1 << 17, 1 << 14))
    want = brute_repeats(texts, repeats.MATCH_BYTES)
    for r in repeats.without_repeats(docs).select("row.doc_id", "kept").collect():
        data, gone = want[r.doc_id]
        assert bytes(r.kept) == bytes(c for c, g in zip(data, gone) if not g)


def test_digest_of_kept_text(spark, sf_small):
    rows = repeats.repeat_report_job(spark, sf_small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()}
    want = brute_repeats(texts, repeats.MATCH_BYTES)
    for r in rows:
        data, gone = want[r.doc_id]
        assert r.kept_sha256 == hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()


def test_quality_on_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    rows = quality.document_quality_job(spark, sf_mid).join(labels, "doc_id").filter("held_out").collect()
    right = [r.predicted == r.quality for r in rows]
    assert len(right) > 50 and sum(right) / len(right) > 0.9
    good = [r.predicted for r in rows if r.quality == 1]
    assert sum(good) / len(good) > 0.95


def test_quality_of_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(50)] + [(51, None), (999, 1)], "doc_id BIGINT, quality INT")
    scored = quality.score_documents(odd_docs, quality.fit(odd_docs, labels))
    assert scored.columns == [*odd_docs.columns, "quality_score"]
    assert scored.filter("quality_score between 0 and 1").count() == odd_docs.count()
    assert quality.drop_low_quality(odd_docs, labels, 0.0).schema == odd_docs.schema
    unlabelled = quality.fit(odd_docs, labels.limit(0))
    assert {round(r.quality_score, 6) for r in quality.score_documents(odd_docs, unlabelled).collect()} == {0.5}
    assert quality.drop_low_quality(no_docs, labels).count() == 0


def test_different_texts_with_one_id(spark):
    """Made-up rows; of the texts that share an id, one repeats a passage of document 0 and both repeat each other."""
    rng = np.random.default_rng(5)
    one, two, three = ("".join(map(chr, rng.integers(97, 123, 300))) for _ in range(3))
    docs = spark.createDataFrame([(0, one), (1, two + one + three), (1, three), (1, three)], "doc_id BIGINT, text STRING")
    kept = sorted(len(r.kept) for r in repeats.without_repeats(docs).filter("row.doc_id = 1").collect())
    assert kept in ([0, 0, 600], [300, 300, 300])
    assert repeats.without_repeats(docs).filter("row.doc_id = 0").first().n_removed == 0


def test_columns_named_like_those_the_operators_add(spark, sf_small, tmp_path):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    extra = ["quality", "component_id", "cluster", "id", "mark", "gram", "label", "kept", "task", "copies"]
    docs.select("*", *[F.lit(7).alias(c) for c in extra]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(os.path.join(sf_small, "labels.parquet")).write.parquet(f"{tmp_path}/labels.parquet")
    n = docs.count()
    assert packing.pack_documents_job(spark, str(tmp_path)).select(F.explode("doc_ids")).distinct().count() == n
    for job in (quality.document_quality_job, repeats.repeat_report_job, mixing.mixing_plan_job, sharding.shard_documents_job):
        assert job(spark, str(tmp_path)).count() == n
    wide = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for clean in (quality.drop_low_quality(wide, spark.read.parquet(f"{tmp_path}/labels.parquet")), simhash.drop_near_duplicates(wide), repeats.drop_repeats(wide)):
        assert clean.columns == wide.columns and clean.count() > 0
