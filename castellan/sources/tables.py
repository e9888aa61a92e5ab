"""Declared schemas of the analytics tables and a typed reader.

Every job reads through :func:`read_table`, so a file whose types drift from
the declaration fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # game
    "registrations": "reg_ts BIGINT, uid BIGINT",
    "logins": "auth_ts BIGINT, uid BIGINT",
    "ab_users": "user_id BIGINT, revenue BIGINT, testgroup STRING",
    "campaigns": "campaign INT, start_date DATE, end_date DATE, title STRING",
    "game_actions": "campaign INT, uid BIGINT, ts TIMESTAMP_NTZ, action STRING",
    "surveys": "campaign INT, uid BIGINT, score INT, liked BOOLEAN",
    "invites": "invite_id BIGINT, campaign INT, inviter BIGINT, invitee BIGINT, channel STRING, accepted BOOLEAN",
    "assignments": "uid BIGINT, testgroup STRING, assigned_ts BIGINT",
    "purchases": "purchase_id BIGINT, uid BIGINT, paid_ts BIGINT, amount BIGINT",
    # film catalogue, every field as scraped text
    "films_raw": (
        "_id STRING, film_name STRING, film_year STRING, film_time STRING, country STRING, "
        "director STRING, genre STRING, main_roles STRING, rating STRING, shard STRING"
    ),
    # social network
    "members": (
        "id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "messages": (
        "id BIGINT, from_user_id BIGINT, to_user_id BIGINT, body STRING, is_important TINYINT, "
        "is_delivered TINYINT, created_at TIMESTAMP_NTZ"
    ),
    "media": (
        "id BIGINT, media_type_id BIGINT, user_id BIGINT, filename STRING, size INT, metadata STRING, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "likes": "id BIGINT, user_id BIGINT, target_id BIGINT, target_type_id BIGINT, created_at TIMESTAMP_NTZ",
}

GAME_TABLES = ("registrations", "logins", "ab_users", "campaigns", "game_actions", "surveys", "invites")
FILM_TABLES = ("films_raw",)
SOCIAL_TABLES = ("members", "messages", "media", "likes")
ALL_TABLES = GAME_TABLES + FILM_TABLES + SOCIAL_TABLES


def column_names(name: str) -> list[str]:
    """Declared column names, in order, without a running session."""
    return [part.strip().split()[0] for part in SCHEMAS[name].split(",")]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A small table of literal rows (check names, lookup ids, patches).

    The rows become one literal array expanded on the JVM, so building the
    table needs no Python worker and no serialised local data.
    """
    from pyspark.sql import functions as F

    fields = StructType.fromDDL(schema).fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
