"""Outlier tests against a centred rolling median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakrun.operators.windows import rolling_median


def median_test(
    df: DataFrame, keys: Sequence[str], pos: str, col: str, width: int, threshold: float, block: int
) -> DataFrame:
    """Add ``rolling_median`` of ``col`` and ``outcome``: 'kept' when the
    reading is present and strictly within ``threshold`` of the median,
    'missing' when the reading is NULL, else 'outlier'."""
    out = rolling_median(df, keys, pos, col, width, block)
    x = F.col(col)
    outcome = (
        F.when(x.isNull(), F.lit("missing"))
        .when(F.abs(x - F.col("rolling_median")) < F.lit(threshold), F.lit("kept"))
        .otherwise(F.lit("outlier"))
    )
    return out.withColumn("outcome", outcome)


def mask_outliers(
    df: DataFrame, keys: Sequence[str], pos: str, cols: Sequence[str], width: int, threshold: float, block: int
) -> DataFrame:
    """Blank each reading of ``cols`` not strictly within ``threshold`` of its
    own column's centred rolling median; every row is kept."""
    meds = [f"_med_{c}" for c in cols]
    out = rolling_median(df, keys, pos, cols, width, block, meds)
    return out.withColumns(
        {c: F.when(F.abs(F.col(c) - F.col(f"_med_{c}")) < F.lit(threshold), F.col(c)) for c in cols}
    ).drop(*meds)
