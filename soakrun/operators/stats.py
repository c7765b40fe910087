"""Grouped statistics of paired differences: describe, paired t-test and
approximate quantiles. Every statistic is a built-in aggregate with partial
(map-side) aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soakrun.functions.columns import student_t_two_sided_p

QUARTILES = (0.25, 0.5, 0.75)


def describe_aggs(d: str = "d") -> list[Column]:
    """n, mean, sample std, min, linearly interpolated quartiles, max of ``d``
    over its non-NULL values; std needs two values; all NULL when n is 0."""
    q = F.percentile(F.col(d), F.array(*[F.lit(x) for x in QUARTILES]))
    return [
        F.count(d).alias("n"),
        F.avg(d).alias("mean_diff"),
        F.stddev_samp(d).alias("std_diff"),
        F.min(d).alias("min_diff"),
        q.alias("_q"),
        F.max(d).alias("max_diff"),
    ]


def unpack_quartiles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"q25": F.col("_q")[0], "median": F.col("_q")[1], "q75": F.col("_q")[2]}
    ).drop("_q")


def ttest_columns(n: str = "n", mean: str = "mean_diff", sd: str = "sd") -> dict[str, Column]:
    """t = mean / (sd / sqrt(n)) and its two-sided p with n - 1 degrees of
    freedom; NULL when n < 2 or sd is 0."""
    ok = (F.col(n) >= 2) & (F.col(sd) != 0)
    t = F.when(ok, F.col(mean) / (F.col(sd) / F.sqrt(F.col(n).cast("double"))))
    return {"t": t, "p": student_t_two_sided_p(t, F.col(n) - 1)}


def paired_ttest(df: DataFrame, keys: Sequence[str], d: str = "d") -> DataFrame:
    """Per group: n_rows, n, mean_diff, t, p and the all-or-nothing t_strict,
    p_strict (NULL unless every pair of the group is complete)."""
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(d).alias("n"),
        F.avg(d).alias("mean_diff"),
        F.stddev_samp(d).alias("sd"),
    )
    g = g.withColumns(ttest_columns())
    complete = F.col("n") == F.col("n_rows")
    return g.withColumns({"t_strict": F.when(complete, F.col("t")), "p_strict": F.when(complete, F.col("p"))}).drop("sd")


def approx_quantiles(df: DataFrame, keys: Sequence[str], probs: Sequence[float], d: str = "d", accuracy: int = 2000) -> DataFrame:
    """Exact count and approximate quantiles (rank error about n / accuracy),
    each an actual value of ``d``; mergeable sketches, so groups of any size
    aggregate in bounded memory."""
    q = F.percentile_approx(F.col(d), F.array(*[F.lit(p) for p in probs]), accuracy)
    return df.groupBy(*keys).agg(F.count(d).alias("n"), q.alias("_q"))
