"""Social-network views, like resolution and per-member activity.

The source schema's two views become functions (and, on request, temporary
views). A like names its target by ``(target_type_id, target_id)``: type 1 is
a message, 2 a member, 3 a media file and 4 a post, for which no table exists.

Skew: a few members send and receive most messages and popular targets draw
many likes. Fact tables are aggregated per key before any join (partial
aggregation absorbs hot keys), and the joins that keep fact rows are left to
adaptive execution, which splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.functions.text import full_name
from castellan.operators.ranking import top_k_per_group
from castellan.sources.tables import read_table

# Target types of a like and the table each one points to.
TARGET_TABLES = {1: "messages", 2: "members", 3: "media", 4: "posts"}
TARGETS_PER_TASK = 500_000


def delivered_messages(members: DataFrame, messages: DataFrame) -> DataFrame:
    """Each delivered message body with its sender's full name; repeats stay."""
    senders = members.select(F.col("id").alias("from_user_id"), "first_name", "last_name")
    return (
        messages.filter(F.col("is_delivered") == 1)
        .join(senders, "from_user_id")
        .select(F.col("body").alias("delivered_message"), full_name("first_name", "last_name").alias("full_sender_name"))
    )


def media_owner(members: DataFrame, media: DataFrame) -> DataFrame:
    """Each media file name with its owner's full name; unknown owners drop."""
    owners = members.select(F.col("id").alias("user_id"), "first_name", "last_name")
    return media.join(owners, "user_id").select(
        "filename", full_name("first_name", "last_name").alias("full_owners_name")
    )


def register_views(spark: SparkSession, members: DataFrame, messages: DataFrame, media: DataFrame) -> None:
    """Register both views as temporary views of the session."""
    delivered_messages(members, messages).createOrReplaceTempView("delivered_messages")
    media_owner(members, media).createOrReplaceTempView("media_owner")


def target_keys(messages: DataFrame, members: DataFrame, media: DataFrame) -> DataFrame:
    """``(target_type_id, target_id)`` of every row that can be liked."""
    tagged = [
        t.select(F.lit(kind).cast("bigint").alias("target_type_id"), F.col("id").alias("target_id"))
        for kind, t in ((1, messages), (2, members), (3, media))
    ]
    union = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
    return union.filter(F.col("target_id").isNotNull())


def like_targets(messages: DataFrame, members: DataFrame, media: DataFrame) -> DataFrame:
    """Every existing target as ``(target_type_id, target_id)``, one row each."""
    return target_keys(messages, members, media).distinct()


def like_target_audit(likes: DataFrame, messages: DataFrame, members: DataFrame, media: DataFrame) -> DataFrame:
    """Per target type in likes: likes and dangling likes (no such target).

    Likes are counted per target first (map-side), so a popular target is one
    row when it meets the target keys.
    """
    found = like_targets(messages, members, media).withColumn("_found", F.lit(True))
    per_target = likes.groupBy("target_type_id", "target_id").agg(F.count(F.lit(1)).alias("_likes"))
    return (
        per_target.join(found, ["target_type_id", "target_id"], "left")
        .groupBy("target_type_id")
        .agg(
            F.sum("_likes").alias("likes"),
            F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_likes"))), F.lit(0)).alias("dangling"),
        )
    )


def dangling_likes(likes: DataFrame, messages: DataFrame, members: DataFrame, media: DataFrame) -> DataFrame:
    """Likes whose target does not exist.

    A task holds the keys of about ``TARGETS_PER_TASK`` targets, however many there are, and
    likes stream past them. Spark would else choose tasks by bytes, and keys take very few.
    """
    keys = ["target_type_id", "target_id"]
    targets = target_keys(messages, members, media)
    tasks = targets.count() // TARGETS_PER_TASK + 1
    asked = likes.filter(F.col("target_id").isNotNull() & F.col("target_type_id").isNotNull()).repartition(tasks, *keys)
    return asked.join(targets.repartition(tasks, *keys).hint("shuffle_hash"), keys, "left_anti").select(*likes.columns)


def most_liked_targets(
    likes: DataFrame, messages: DataFrame, members: DataFrame, media: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` most liked existing targets per type, ties by target id.

    Likes are counted per target before the existence check, so the join sees
    one row per target however popular it is.
    """
    counted = (
        likes.groupBy("target_type_id", "target_id")
        .agg(F.count(F.lit(1)).alias("likes"), F.count_distinct("user_id").alias("likers"))
        .join(like_targets(messages, members, media), ["target_type_id", "target_id"], "left_semi")
    )
    order = [F.desc("likes"), F.asc("target_id")]
    return top_k_per_group(counted, ["target_type_id"], order, k, "target_id").select(
        "target_type_id", "target_id", "likes", "likers", "rank"
    )


ACTIVITY_COUNTS = ["sent", "received", "delivered_sent", "media_files", "media_bytes", "likes_given", "likes_received"]


def member_activity(members: DataFrame, messages: DataFrame, media: DataFrame, likes: DataFrame) -> DataFrame:
    """Per member: messages sent, received and sent-delivered, files and bytes
    uploaded, likes given and likes received as a member target.

    Each fact table is scanned once: a message row becomes one row for its
    sender and one for its recipient, a like one row for the liker and one for
    a liked member, each ``(id, counts...)``. The stacked rows are summed per id
    with a single (map-side combined) aggregate and joined to members once,
    instead of one join per count.
    """

    def part(df: DataFrame, *sides: tuple[Column, dict[str, Column]]) -> DataFrame:
        rows = [
            F.struct(key.alias("id"), *[values.get(c, F.lit(0)).cast("bigint").alias(c) for c in ACTIVITY_COUNTS])
            for key, values in sides
        ]
        return df.select(F.inline(F.array(*rows))).filter(F.col("id").isNotNull())

    one = F.lit(1)
    delivered = F.when(F.col("is_delivered") == 1, 1).otherwise(0)
    liked_member = F.when(F.col("target_type_id") == 2, F.col("target_id"))
    stacked = (
        part(
            messages,
            (F.col("from_user_id"), {"sent": one, "delivered_sent": delivered}),
            (F.col("to_user_id"), {"received": one}),
        )
        .unionByName(part(media, (F.col("user_id"), {"media_files": one, "media_bytes": F.coalesce(F.col("size"), F.lit(0))})))
        .unionByName(part(likes, (F.col("user_id"), {"likes_given": one}), (liked_member, {"likes_received": one})))
    )
    totals = stacked.groupBy("id").agg(*[F.sum(c).alias(c) for c in ACTIVITY_COUNTS])
    ids = members.select("id").filter(F.col("id").isNotNull()).distinct()
    return ids.join(totals, "id", "left").select(
        "id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ACTIVITY_COUNTS]
    )


# --- jobs over a folder of tables -------------------------------------------------


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def delivered_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_messages(*_t(spark, data_dir, "members", "messages"))


def media_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_owner(*_t(spark, data_dir, "members", "media"))


def like_target_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return like_target_audit(*_t(spark, data_dir, "likes", "messages", "members", "media"))


def most_liked_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_liked_targets(*_t(spark, data_dir, "likes", "messages", "members", "media"))


def member_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_activity(*_t(spark, data_dir, "members", "messages", "media", "likes"))


# --- reference SQL (DuckDB) ------------------------------------------------------

DELIVERED_MESSAGES_SQL = """
SELECT m.body AS delivered_message, u.first_name || ' ' || u.last_name AS full_sender_name
FROM messages m JOIN members u ON m.from_user_id = u.id WHERE m.is_delivered = 1
"""

MEDIA_OWNER_SQL = """
SELECT f.filename, u.first_name || ' ' || u.last_name AS full_owners_name
FROM media f JOIN members u ON f.user_id = u.id
"""

_TARGETS = """
targets AS (
  SELECT DISTINCT * FROM (
    SELECT CAST(1 AS BIGINT) AS target_type_id, id AS target_id FROM messages
    UNION ALL SELECT 2, id FROM members UNION ALL SELECT 3, id FROM media
  ) WHERE target_id IS NOT NULL
)"""

LIKE_TARGET_AUDIT_SQL = f"""WITH {_TARGETS}
SELECT l.target_type_id, count(*) AS likes, count(*) FILTER (WHERE t.target_id IS NULL) AS dangling
FROM likes l LEFT JOIN targets t ON t.target_type_id = l.target_type_id AND t.target_id = l.target_id
GROUP BY l.target_type_id"""

MOST_LIKED_TARGETS_SQL = f"""WITH {_TARGETS},
c AS (SELECT l.target_type_id, l.target_id, count(*) AS likes, count(DISTINCT l.user_id) AS likers
      FROM likes l SEMI JOIN targets t ON t.target_type_id = l.target_type_id AND t.target_id = l.target_id
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY target_type_id ORDER BY likes DESC, target_id) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""

MEMBER_ACTIVITY_SQL = """
WITH ids AS (SELECT DISTINCT id FROM members WHERE id IS NOT NULL),
s AS (SELECT from_user_id AS id, count(*) AS sent, count(*) FILTER (WHERE is_delivered = 1) AS ds FROM messages GROUP BY 1),
r AS (SELECT to_user_id AS id, count(*) AS received FROM messages GROUP BY 1),
f AS (SELECT user_id AS id, count(*) AS files, sum(size) AS bytes FROM media GROUP BY 1),
g AS (SELECT user_id AS id, count(*) AS given FROM likes GROUP BY 1),
rc AS (SELECT target_id AS id, count(*) AS got FROM likes WHERE target_type_id = 2 GROUP BY 1)
SELECT ids.id, CAST(coalesce(s.sent, 0) AS BIGINT) AS sent, CAST(coalesce(r.received, 0) AS BIGINT) AS received,
       CAST(coalesce(s.ds, 0) AS BIGINT) AS delivered_sent, CAST(coalesce(f.files, 0) AS BIGINT) AS media_files,
       CAST(coalesce(f.bytes, 0) AS BIGINT) AS media_bytes, CAST(coalesce(g.given, 0) AS BIGINT) AS likes_given,
       CAST(coalesce(rc.got, 0) AS BIGINT) AS likes_received
FROM ids LEFT JOIN s USING (id) LEFT JOIN r USING (id) LEFT JOIN f USING (id) LEFT JOIN g USING (id) LEFT JOIN rc USING (id)
"""
