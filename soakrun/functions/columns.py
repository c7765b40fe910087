"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them starts a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as logger CSV cells carry it: sign, digits, optional
# point and fraction, optional exponent. NaN and inf spellings do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Clock text of the master table: HH:MM:SS with hour 00-23.
HMS_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Hourless clock of short and check logger lines: MM:SS, optional fraction.
MS_PATTERN = r"^([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,6}))?$"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_reading(c: str | Column) -> Column:
    """NaN and infinite readings become NULL; NULL means missing everywhere."""
    x = _col(c)
    return F.when(F.isnan(x) | x.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(x).cast("double")


def parse_reading(text: str | Column) -> Column:
    """Decimal text to DOUBLE; NULL for empty, junk, NaN or infinite cells."""
    t = F.trim(_col(text))
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return clean_reading(value)


def clock_from_index(index: str | Column) -> Column:
    """Sample number as seconds after midnight, 'HH:MM:SS', wrapping daily."""
    s = F.pmod(_col(index), F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d", (s / 3600).cast("long"), ((s % 3600) / 60).cast("long"), (s % 60).cast("long")
    )


def parse_hms(text: str | Column) -> Column:
    """'HH:MM:SS' to a TIMESTAMP_NTZ on 1900-01-01; NULL when malformed."""
    t = _col(text)
    return F.when(
        t.rlike(HMS_PATTERN),
        F.to_timestamp_ntz(F.concat(F.lit("1900-01-01 "), t), F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def seconds_of_day(text: str | Column) -> Column:
    """'HH:MM:SS' between optional spaces as seconds after midnight; NULL when malformed."""
    t = F.trim(_col(text))
    hours, minutes, seconds = (F.substring(t, at, 2).try_cast("long") for at in (1, 4, 7))
    return F.when(t.rlike(HMS_PATTERN) & (F.length(t) == 8), hours * 3600 + minutes * 60 + seconds)


def parse_minute_clock(text: str | Column) -> Column:
    """'MM:SS[.f]' to 1900-01-01 00:MM:SS.f as TIMESTAMP_NTZ; no hour is inferred."""
    t = _col(text)
    minutes = F.regexp_extract(t, MS_PATTERN, 1).cast("int")
    seconds = F.concat_ws(
        ".", F.regexp_extract(t, MS_PATTERN, 2), F.coalesce(F.nullif(F.regexp_extract(t, MS_PATTERN, 4), F.lit("")), F.lit("0"))
    ).cast("decimal(16,6)")
    stamp = F.make_timestamp_ntz(F.lit(1900), F.lit(1), F.lit(1), F.lit(0), minutes, seconds)
    return F.when(t.rlike(MS_PATTERN), stamp)


def round2(c: str | Column) -> Column:
    """Round to 2 decimals as value*100 to the nearest integer, ties to even."""
    return F.rint(_col(c) * 100) / 100


def ratio_percent(num: str | Column, den: str | Column) -> Column:
    """num / den * 100, NULL on a NULL input or a zero denominator."""
    return F.try_divide(_col(num), F.nullif(_col(den), F.lit(0.0))) * 100


def student_t_two_sided_p(t: str | Column, dof: str | Column) -> Column:
    """Two-sided p-value of Student's t via the regularised incomplete beta.

    p = I(v / (v + t^2); v/2, 1/2), computed by the JVM's bundled Commons Math
    through ``reflect``; NULL when t or v is NULL or v < 1.
    """
    tt = _col(t).cast("double")
    v = _col(dof).cast("double")
    x = v / (v + tt * tt)
    call = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        v / 2,
        F.lit(0.5),
    ).cast("double")
    return F.when(tt.isNotNull() & v.isNotNull() & (v >= 1), call)
