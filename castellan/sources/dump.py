"""Typed rows from a SQL text dump of multi-row ``INSERT`` statements.

A dump holds one statement per line, ``INSERT INTO `t` VALUES (..),(..);``.
Only the data lines are read: Spark scans the text in parallel, keeps the
lines of the wanted table, splits tuples and fields with regular expressions
that respect quoted text, and casts each field to the declared type. Splitting
on ``),(`` would break inside quoted text, so tuples are matched whole.

Field text follows the dump's escaping: ``NULL`` (unquoted) is a missing
value and ``'NULL'`` is text; inside quotes ``\\'``, ``\\"``, ``\\n``, ``\\r``,
``\\t``, ``\\0``, ``\\Z`` and ``\\\\`` are undone without misreading an escaped
backslash. CRLF line ends are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# One parenthesised tuple: quoted strings (with escapes) or unquoted tokens.
TUPLE_PATTERN = r"\(((?:'(?:[^'\\]++|\\.)*+'|[^'()]++)*+)\)"
# One field of a tuple: a quoted string, or an unquoted token up to a comma.
FIELD_PATTERN = r"'(?:[^'\\]++|\\.)*+'|[^,']++"
# Escape sequences of the dump format and the characters they stand for.
ESCAPES = (("\\'", "'"), ('\\"', '"'), ("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\0", "\x00"), ("\\Z", "\x1a"))


def _unescape(text):
    """Undo the escapes between escaped backslashes, which can then not be misread."""

    def undo(part):
        for seq, ch in ESCAPES:
            part = F.replace(part, F.lit(seq), F.lit(ch))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), undo), "\\")


def read_insert_dump(spark: SparkSession, path: str, table: str, schema: StructType | str) -> DataFrame:
    """Rows of ``table`` from the dump at ``path``, typed by ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    prefix = f"INSERT INTO `{table}` VALUES "
    lines = spark.read.text(path).select(F.regexp_replace("value", r"\r$", "").alias("line"))
    tuples = lines.filter(F.col("line").startswith(prefix)).select(
        F.explode(F.regexp_extract_all(F.col("line"), F.lit(TUPLE_PATTERN), 1)).alias("_tuple")
    )
    fields = tuples.select(F.regexp_extract_all(F.col("_tuple"), F.lit(FIELD_PATTERN), 0).alias("_f"))
    cols = []
    for i, field in enumerate(schema.fields):
        token = F.col("_f")[i]
        text = F.when(token.startswith("'"), _unescape(F.expr(f"substring(_f[{i}], 2, length(_f[{i}]) - 2)"))).when(
            F.trim(token) == "NULL", F.lit(None).cast("string")
        ).otherwise(F.trim(token))
        value = text if isinstance(field.dataType, StringType) else text.cast(field.dataType)
        cols.append(value.alias(field.name))
    return fields.select(*cols)
