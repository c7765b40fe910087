"""Jobs over the master series: smoothing, cleaning, gaps and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.functions.columns import parse_hms, ratio_percent
from soakrun.operators.outliers import mask_outliers as mask_op
from soakrun.operators.outliers import median_test
from soakrun.operators.series import KEYS, SERIES, TEMPS
from soakrun.operators.windows import centred_average as centred_op
from soakrun.operators.windows import gradient as gradient_op
from soakrun.operators.windows import moving_average as moving_op
from soakrun.operators.windows import rolling_median as median_op
from soakrun.plans.common import over_series, series
from soakrun.session import block_rows
from soakrun.sources.tables import table

# Widths and thresholds used by the live report and the cleaning step.
SMOOTH_WIDTH = 120
MEDIAN_WIDTH = 20
MEDIAN_THRESHOLD = 5.0
MASK_WIDTH = 30
MASK_THRESHOLD = 1.0
GRADIENT_SMOOTH = 30
# Width in pixels of the trend charts.
CHART_SLOTS = 1000


def master_series(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, de-duplicated, numbered series of every rig."""
    return series(spark, folder)


MASTER_SERIES_SQL = over_series("SELECT * FROM series")


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 120-sample mean of the four temperatures."""
    s = series(spark, folder).drop("source_file", "time")
    out = moving_op(s, KEYS, "seq", TEMPS, SMOOTH_WIDTH, block_rows(spark))
    return out.select("rig_id", "index_sample", *TEMPS)


MOVING_AVERAGE_SQL = over_series(
    "SELECT rig_id, index_sample, "
    + ", ".join(
        f"avg({c}) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS {c}"
        for c in TEMPS
    )
    + " FROM series"
)


def centred_average(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 120-sample mean of the four temperatures (rows i-60..i+59)."""
    s = series(spark, folder).drop("source_file", "time")
    out = centred_op(s, KEYS, "seq", TEMPS, SMOOTH_WIDTH, block_rows(spark))
    return out.select("rig_id", "index_sample", *TEMPS)


CENTRED_AVERAGE_SQL = over_series(
    "SELECT rig_id, index_sample, "
    + ", ".join(
        f"avg({c}) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 60 PRECEDING AND 59 FOLLOWING) AS {c}"
        for c in TEMPS
    )
    + " FROM series"
)


def rolling_median(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 20-sample rolling median of coated_b (rows i-10..i+9)."""
    s = series(spark, folder).drop("source_file", "time")
    out = median_op(s, KEYS, "seq", "coated_b_temp", MEDIAN_WIDTH, block_rows(spark))
    return out.select("rig_id", "index_sample", "coated_b_temp", "rolling_median")


ROLLING_MEDIAN_SQL = over_series(
    "SELECT rig_id, index_sample, coated_b_temp, median(coated_b_temp) OVER "
    "(PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 9 FOLLOWING) AS rolling_median FROM series"
)


def _median_tested(spark: SparkSession, folder: str) -> DataFrame:
    s = series(spark, folder).drop("source_file", "time")
    return median_test(s, KEYS, "seq", "coated_b_temp", MEDIAN_WIDTH, MEDIAN_THRESHOLD, block_rows(spark))


def drop_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows whose coated_b is present and within 5 of its rolling median."""
    t = _median_tested(spark, folder)
    return t.filter(F.col("outcome") == "kept").select("rig_id", "index_sample", "seq", *TEMPS)


_MEDIAN_CTE = over_series(
    "SELECT *, median(coated_b_temp) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 10 PRECEDING AND 9 FOLLOWING) AS m "
    "FROM series"
)

DROP_OUTLIERS_SQL = (
    f"WITH t AS ({_MEDIAN_CTE}) SELECT rig_id, index_sample, seq, {', '.join(TEMPS)} FROM t "
    "WHERE coated_b_temp IS NOT NULL AND abs(coated_b_temp - m) < 5"
)


def removed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows that outlier removal drops, with the reason."""
    t = _median_tested(spark, folder)
    return t.filter(F.col("outcome") != "kept").select(
        "rig_id", "index_sample", "coated_b_temp", "rolling_median", F.col("outcome").alias("reason")
    )


REMOVED_ROWS_SQL = (
    f"WITH t AS ({_MEDIAN_CTE}) SELECT rig_id, index_sample, coated_b_temp, m AS rolling_median, "
    "CASE WHEN coated_b_temp IS NULL THEN 'missing' ELSE 'outlier' END AS reason FROM t "
    "WHERE coated_b_temp IS NULL OR abs(coated_b_temp - m) >= 5"
)


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rig: samples, outliers, missing and kept under the median test."""
    t = _median_tested(spark, folder)
    return t.groupBy("rig_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("outcome") == "outlier").alias("outliers"),
        F.count_if(F.col("outcome") == "missing").alias("missing"),
        F.count_if(F.col("outcome") == "kept").alias("kept"),
    )


OUTLIER_COUNTS_SQL = (
    f"WITH t AS ({_MEDIAN_CTE}) SELECT rig_id, count(*) AS samples, "
    "count(*) FILTER (WHERE coated_b_temp IS NOT NULL AND abs(coated_b_temp - m) >= 5) AS outliers, "
    "count(*) FILTER (WHERE coated_b_temp IS NULL) AS missing, "
    "count(*) FILTER (WHERE coated_b_temp IS NOT NULL AND abs(coated_b_temp - m) < 5) AS kept FROM t GROUP BY rig_id"
)


def mask_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Blank readings at least 1 degree from their centred 30-sample median."""
    s = series(spark, folder).drop("source_file", "time")
    out = mask_op(s, KEYS, "seq", TEMPS, MASK_WIDTH, MASK_THRESHOLD, block_rows(spark))
    return out.select("rig_id", "index_sample", *TEMPS)


MASK_OUTLIERS_SQL = over_series(
    "SELECT rig_id, index_sample, "
    + ", ".join(
        f"CASE WHEN abs({c} - median({c}) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)) < 1 "
        f"THEN {c} END AS {c}"
        for c in TEMPS
    )
    + " FROM series"
)


def gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-to-sample change of coated_a, raw and over a trailing 30."""
    s = series(spark, folder).drop("source_file", "time")
    out = gradient_op(s, KEYS, "seq", "coated_a_temp", GRADIENT_SMOOTH, block_rows(spark))
    return out.select("rig_id", "index_sample", "gradient", "gradient_smooth")


GRADIENT_SQL = over_series(
    "SELECT rig_id, index_sample, gradient, avg(gradient) OVER (PARTITION BY rig_id ORDER BY seq "
    "ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS gradient_smooth FROM (SELECT *, coalesce(coated_a_temp - "
    "lag(coated_a_temp) OVER (PARTITION BY rig_id ORDER BY seq), 0) AS gradient FROM series)"
)


def pair_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Bare minus coated per pair, signed and absolute."""
    s = series(spark, folder)
    gap_a = F.col("bare_a_temp") - F.col("coated_a_temp")
    gap_b = F.col("bare_b_temp") - F.col("coated_b_temp")
    return s.select(
        "rig_id", "index_sample", gap_a.alias("gap_a"), gap_b.alias("gap_b"),
        F.abs(gap_a).alias("abs_gap_a"), F.abs(gap_b).alias("abs_gap_b"),
    )


PAIR_DIFFERENCE_SQL = over_series(
    "SELECT rig_id, index_sample, bare_a_temp - coated_a_temp AS gap_a, bare_b_temp - coated_b_temp AS gap_b, "
    "abs(bare_a_temp - coated_a_temp) AS abs_gap_a, abs(bare_b_temp - coated_b_temp) AS abs_gap_b FROM series"
)


def cooling_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Cooling of each coated conductor as a percentage of its bare partner."""
    s = series(spark, folder)
    return s.select(
        "rig_id", "index_sample",
        ratio_percent(F.col("bare_a_temp") - F.col("coated_a_temp"), "bare_a_temp").alias("cooling_a"),
        ratio_percent(F.col("bare_b_temp") - F.col("coated_b_temp"), "bare_b_temp").alias("cooling_b"),
    )


COOLING_PERCENT_SQL = over_series(
    "SELECT rig_id, index_sample, (bare_a_temp - coated_a_temp) / nullif(bare_a_temp, 0) * 100 AS cooling_a, "
    "(bare_b_temp - coated_b_temp) / nullif(bare_b_temp, 0) * 100 AS cooling_b FROM series"
)


def parse_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The HH:MM:SS clock text as a 1900-01-01 time-of-day timestamp."""
    s = series(spark, folder)
    return s.select("rig_id", "index_sample", parse_hms("time").alias("clock"))


PARSE_CLOCK_SQL = over_series(
    "SELECT rig_id, index_sample, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN CAST(strptime('1900-01-01 ' || time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS clock FROM series"
)


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Per rig: sample count, first/last index and clock, highest reading."""
    s = series(spark, folder)
    return s.groupBy("rig_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("index_sample").alias("first_index"),
        F.max("index_sample").alias("last_index"),
        F.min_by("time", "index_sample").alias("first_time"),
        F.max_by("time", "index_sample").alias("last_time"),
        F.max(F.greatest(*[F.col(c) for c in TEMPS])).alias("max_temp"),
    )


SERIES_EXTENT_SQL = over_series(
    "SELECT rig_id, count(*) AS samples, min(index_sample) AS first_index, max(index_sample) AS last_index, "
    "arg_min(time, index_sample) AS first_time, arg_max(time, index_sample) AS last_time, "
    "max(greatest(coated_a_temp, coated_b_temp, bare_a_temp, bare_b_temp)) AS max_temp FROM series GROUP BY rig_id"
)


def head_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The first five samples of every rig's series."""
    s = series(spark, folder)
    return s.filter(F.col("seq") < 5).select(
        "rig_id", "seq", "index_sample", "time", *TEMPS
    )


HEAD_SAMPLES_SQL = over_series(
    f"SELECT rig_id, seq, index_sample, time, {', '.join(TEMPS)} FROM series WHERE seq < 5"
)


def series_long_form(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sample and temperature channel (the chart data)."""
    s = series(spark, folder)
    return s.unpivot(["rig_id", "index_sample", "time"], TEMPS, "variable", "value")


SERIES_LONG_FORM_SQL = over_series(
    " UNION ALL ".join(
        f"SELECT rig_id, index_sample, time, '{c}' AS variable, {c} AS value FROM series" for c in TEMPS
    )
)

__all__ = ["SERIES"]


EMA_ALPHA = 0.3


def exponential_average(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive exponentially weighted average (alpha 0.3) of the four temperatures."""
    from soakrun.operators.ema import ewm

    s = series(spark, folder)
    out = ewm(s, KEYS, "seq", TEMPS, EMA_ALPHA, False, block_rows(spark), keep=["index_sample"])
    return out.select("rig_id", "index_sample", *TEMPS)


def exponential_average_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted-mean exponentially weighted average (alpha 0.3) of the four temperatures."""
    from soakrun.operators.ema import ewm

    s = series(spark, folder)
    out = ewm(s, KEYS, "seq", TEMPS, EMA_ALPHA, True, block_rows(spark), keep=["index_sample"])
    return out.select("rig_id", "index_sample", *TEMPS)


def master_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each rig's series as CSV with a header, in sample order, in place
    of the previous export; returns the rows read back from the files written."""
    from soakrun.sources.exports import export_home, export_master_csv, read_master_csv

    version = export_master_csv(table(spark, folder, "master_samples"), export_home(spark, "master_csv", folder))
    return read_master_csv(spark, version)


MASTER_CSV_EXPORT_SQL = over_series(
    "SELECT rig_id, coated_b_temp, coated_a_temp, bare_a_temp, bare_b_temp, source_file, index_sample, time FROM series"
)


def rig_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rig and calendar day: samples, and the mean and highest temperature of
    each channel group, in the rig's own unit.

    A sample is taken ``index_sample`` seconds after the rig's start, on a clock
    without time zone. Samples of a rig that the rig table lacks have no day.
    """
    rigs = table(spark, folder, "rigs").select("rig_id", "started_at")
    taken = F.timestamp_add("SECOND", F.col("index_sample"), F.col("started_at").cast("timestamp_ntz"))
    days = series(spark, folder).join(rigs, "rig_id", "left").groupBy("rig_id", taken.cast("date").alias("day"))
    temps = [f(c).alias(f"{c.removesuffix('_temp')}_{name}") for c in TEMPS for name, f in (("mean", F.avg), ("max", F.max))]
    return days.agg(F.count(F.lit(1)).alias("samples"), *temps)


RIG_DAY_SUMMARY_SQL = over_series(
    "SELECT s.rig_id, CAST(r.started_at + to_seconds(s.index_sample) AS DATE) AS day, count(*) AS samples, "
    + ", ".join(f"avg({c}_temp) AS {c}_mean, max({c}_temp) AS {c}_max" for c in ("coated_a", "coated_b", "bare_a", "bare_b"))
    + " FROM series s LEFT JOIN rigs r USING (rig_id) GROUP BY ALL"
)


def trend_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature series thinned to what a chart of ``CHART_SLOTS`` pixels
    can show: per slot of equal length the earliest, latest, lowest and highest
    reading, so that no spike is lost. Equal extremes keep the earliest; a reading
    kept for several reasons appears once."""
    readings = table(spark, folder, "master_samples").groupBy("rig_id").agg(
        F.min("index_sample").alias("_first"), F.max("index_sample").alias("_last")
    ).join(series(spark, folder), "rig_id")
    # whole-number division: the slot is exact for series of any length
    slot = F.expr(f"CAST((index_sample - _first) * {CHART_SLOTS} div (_last - _first + 1) AS INT)").alias("slot")
    channels = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("reading")) for c in TEMPS]))
    long = readings.select("rig_id", slot, "index_sample", channels.alias("_c")).select(
        "rig_id", "slot", "index_sample", "_c.*"
    ).filter(F.col("reading").isNotNull())
    point = F.struct("index_sample", "reading")
    kept = long.groupBy("rig_id", "channel", "slot").agg(F.array_distinct(F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct("reading", "index_sample")),
        F.max_by(point, F.struct(F.col("reading"), -F.col("index_sample"))),
    )).alias("_kept"))
    return kept.select("rig_id", "channel", "slot", F.inline("_kept"))


TREND_CHART_POINTS_SQL = over_series(
    ", ends AS (SELECT rig_id, min(index_sample) AS a, max(index_sample) AS b FROM series GROUP BY rig_id), long AS ("
    + " UNION ALL ".join(
        f"SELECT rig_id, '{c}' AS channel, CAST((index_sample - a) * 1000 // (b - a + 1) AS INTEGER) AS slot, "
        f"index_sample, {c} AS reading FROM series JOIN ends USING (rig_id) WHERE {c} IS NOT NULL"
        for c in TEMPS
    )
    + """), placed AS (SELECT *, row_number() OVER (w ORDER BY index_sample) AS early,
  row_number() OVER (w ORDER BY index_sample DESC) AS late,
  row_number() OVER (w ORDER BY reading, index_sample) AS low,
  row_number() OVER (w ORDER BY reading DESC, index_sample) AS high
  FROM long WINDOW w AS (PARTITION BY rig_id, channel, slot))
SELECT rig_id, channel, slot, index_sample, reading FROM placed WHERE least(early, late, low, high) = 1"""
)
