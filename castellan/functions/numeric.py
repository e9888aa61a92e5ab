"""Numeric columns: safe ratios, rounding as NumPy does, normal p-values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round by scaling and ``rint``, as NumPy's ``round`` does.

    ``round`` rounds half up and ``bround`` works on the decimal text, so both
    differ from NumPy on values such as 0.125 and 1.015.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percentage(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half to even; null on a zero base."""
    raw = F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))
    return round_half_even(raw, places)


# Abramowitz and Stegun 7.1.26 rational approximation of erf, |error| < 1.5e-7.
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc_nonneg(x: Column) -> Column:
    """``erfc(x)`` for ``x >= 0`` by Abramowitz and Stegun 7.1.26."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERF_P) * x)
    a1, a2, a3, a4, a5 = (F.lit(a) for a in ERF_A)
    poly = t * (a1 + t * (a2 + t * (a3 + t * (a4 + t * a5))))
    return poly * F.exp(-(x * x))


def normal_two_sided_p(mean: str | Column, sd: str | Column) -> Column:
    """Two-sided p-value of 0 under ``Normal(mean, sd)``: ``2 * min(F(0), 1 - F(0))``.

    Equal to ``erfc(|mean| / (sd * sqrt(2)))``; null when ``sd`` is 0 or null.
    """
    m, s = _col(mean), _col(sd)
    z = F.abs(m) / (s * F.lit(2.0**0.5))
    return F.when(s > 0, F.least(F.lit(1.0), erfc_nonneg(z)))


def normal_p_sql(mean: str, sd: str) -> str:
    """The same p-value as SQL text, usable in Spark and DuckDB."""
    a1, a2, a3, a4, a5 = ERF_A
    z = f"(abs({mean}) / ({sd} * sqrt(2.0)))"
    t = f"(1.0 / (1.0 + {ERF_P} * {z}))"
    poly = f"({t} * ({a1} + {t} * ({a2} + {t} * ({a3} + {t} * ({a4} + {t} * {a5})))))"
    return f"CASE WHEN {sd} > 0 THEN least(1.0, {poly} * exp(-({z} * {z}))) END"
