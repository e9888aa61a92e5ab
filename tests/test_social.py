import unicodedata

import pytest
from pyspark.sql import functions as F

from castellan.operators.numbering import dense_index
from castellan.plans import social as s
from castellan.sources.dump import read_insert_dump
from castellan.sources.tables import schema_of


def test_views_register(spark, sf_small):
    t = {n: spark.read.parquet(f"{sf_small}/{n}.parquet") for n in ("members", "messages", "media")}
    s.register_views(spark, t["members"], t["messages"], t["media"])
    assert spark.sql("SELECT count(*) FROM delivered_messages").first()[0] == s.delivered_messages(t["members"], t["messages"]).count()
    assert spark.table("media_owner").columns == ["filename", "full_owners_name"]


def test_most_liked_ranks_are_consecutive(spark, data_dir):
    rows = s.most_liked_targets_job(spark, data_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r.target_type_id, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by.values())
    assert set(by) <= {1, 2, 3}


def test_dangling_likes_are_found_without_sorting(spark):
    likes = spark.createDataFrame([(1, 1, 1), (2, 9, 1), (3, 2, 2), (4, 1, 4), (5, None, 1)], "id BIGINT, target_id BIGINT, target_type_id BIGINT")
    targets = [spark.range(1, n).select("id") for n in (3, 4, 5)]
    assert sorted(r.id for r in s.dangling_likes(likes, *targets).collect()) == [2, 4]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = s.dangling_likes(likes, *targets)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "HashAggregate" not in plan


def _loose(text):
    text = text.rstrip(" ")
    text = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))
    return text.casefold()


def _sequential_load(rows):
    emails, phones, accepted = set(), set(), []
    for r in sorted(rows, key=lambda r: r.id):
        fields = [r.first_name, r.last_name, r.email, r.phone]
        if any(v is None or len(v) > 100 for v in fields):
            continue
        e, p = _loose(r.email), _loose(r.phone)
        if e in emails or p in phones:
            continue
        emails.add(e)
        phones.add(p)
        accepted.append(r.id)
    return accepted


def test_dense_index_is_consecutive(spark):
    # Made-up keys in scrambled order.
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    out = dense_index(df, ["k"], name="n", start=11).collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 11) for k in range(5000)]


def test_dump_reader_handles_escapes(spark, tmp_path):
    # A made-up dump line with quotes, commas, parentheses, escapes and NULLs.
    line = (
        "INSERT INTO `members` VALUES (1,'O\\'Brien','a, (b)','x@e','NULL','2020-01-01 10:00:00',NULL),"
        "(2,'back\\\\slash','new\\nline','q\\\"uote',NULL,NULL,'2020-01-02 00:00:00');\r"
    )
    path = tmp_path / "dump.sql"
    path.write_text("-- header\nINSERT INTO `other` VALUES (9);\n" + line + "\n", encoding="utf-8")
    rows = sorted(read_insert_dump(spark, str(path), "members", schema_of("members")).collect())
    assert rows[0].first_name == "O'Brien" and rows[0].last_name == "a, (b)" and rows[0].phone == "NULL"
    assert rows[0].updated_at is None and str(rows[0].created_at) == "2020-01-01 10:00:00"
    assert rows[1].first_name == "back\\slash" and rows[1].last_name == "new\nline" and rows[1].email == 'q"uote'
    assert rows[1].phone is None


def test_top_k_salted_and_limited_paths_agree(spark):
    import itertools

    from castellan.operators.ranking import WINDOW_LIMIT_KEY, top_k_per_group

    # Made-up scores: group 0 holds most rows, with many ties on the score.
    rows = spark.range(5000).select(
        F.when(F.col("id") < 4000, 0).otherwise(F.col("id") % 7).alias("g"),
        F.col("id").alias("item"),
        (F.col("id") % 13).alias("score"),
    )
    order = [F.desc("score"), F.asc("item")]
    limited = {tuple(r) for r in top_k_per_group(rows, ["g"], order, 5, "item").collect()}
    old = spark.conf.get(WINDOW_LIMIT_KEY)
    spark.conf.set(WINDOW_LIMIT_KEY, "0")
    try:
        salted = {tuple(r) for r in top_k_per_group(rows, ["g"], order, 5, "item", salt_buckets=8).collect()}
    finally:
        spark.conf.set(WINDOW_LIMIT_KEY, old)
    brute = set()
    ranked = sorted((r.g, -r.score, r.item) for r in rows.collect())
    for group, items in itertools.groupby(ranked, key=lambda t: t[0]):
        for rank, (_, neg, item) in enumerate(list(items)[:5], start=1):
            brute.add((group, item, -neg, rank))
    assert limited == salted == brute
