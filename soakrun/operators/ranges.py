"""Time points met with the [lo, hi] spans that cover them.

Spark has no interval join, so spans are cut into fixed time buckets and the
spans of a bucket are gathered in one short list. A point looks up the list of
its own bucket, so it meets only the spans near it and stays a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
DEFAULT_BUCKET_SECONDS = 600


def time_bucket(at: Column, bucket: int) -> Column:
    """Number of the time bucket holding a TIMESTAMP_NTZ, free of time zones."""
    return F.floor(F.timestamp_diff("SECOND", F.expr(EPOCH), at) / F.lit(bucket)).cast("long")


def covering_spans(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], at: str, out: str, bucket: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``out``: the spans of the point's key with ``lo <= at <= hi``, as an
    array of structs of the span's columns other than the keys. It is empty or
    NULL where no span covers the point; equal spans appear once."""
    first, last = time_bucket(F.col("lo"), bucket), time_bucket(F.col("hi"), bucket)
    span = F.struct(*[c for c in spans.columns if c not in keys])
    lists = (
        spans.filter(F.col("lo") <= F.col("hi"))
        .select(*keys, span.alias("_span"), F.explode(F.sequence(first, last)).alias("_bucket"))
        .groupBy(*keys, "_bucket")
        .agg(F.collect_set("_span").alias(out))
    )
    met = points.withColumn("_bucket", time_bucket(F.col(at), bucket)).join(lists, [*keys, "_bucket"], "left")
    return met.select(
        *points.columns, F.filter(out, lambda s: F.col(at).between(s["lo"], s["hi"])).alias(out)
    )
