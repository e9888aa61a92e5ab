"""String columns used by the cleaning jobs, views and uniqueness checks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comparison used by the social schema's unique keys: case and accents are
# ignored and trailing spaces are dropped; leading spaces still count.
CASE_ACCENT_TRAILING_SPACE_INSENSITIVE = "UNICODE_CI_AI_RTRIM"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c: str | Column) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(_col(c), " ", 1)


def strip_literals(c: str | Column, *literals: str) -> Column:
    """Remove every occurrence of each literal, one literal after the other.

    The order matters: removing ``"... "`` and then ``", "`` from
    ``"A, B... "`` gives ``"AB"``. Literals are not patterns.
    """
    out = _col(c)
    for lit in literals:
        out = F.replace(out, F.lit(lit), F.lit(""))
    return out


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first || ' ' || last``; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def split_list(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty items and spaces."""
    return F.split(_col(c), re.escape(sep), -1)


def loose_key(c: str | Column) -> Column:
    """Collated form of a text for case-, accent- and trailing-space-blind grouping."""
    return F.collate(_col(c), CASE_ACCENT_TRAILING_SPACE_INSENSITIVE)


def plain_decimal(c: str | Column) -> Column:
    """True when the text is digits with an optional fraction, nothing else."""
    return _col(c).rlike(r"^[0-9]+(\.[0-9]+)?$")
