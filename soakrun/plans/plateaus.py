"""Plateau jobs: trend flags, stable runs, segments and the live report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.functions.columns import ratio_percent, round2
from soakrun.operators.blocks import BLK
from soakrun.operators.plateaus import (
    DEFAULTS,
    LIVE_REPORT,
    NOTEBOOK,
    Detector,
    Pre,
    accepted,
    by_block,
    had_rise,
    number_by_start,
    refusal,
    run_table,
    series_max,
    smoothing_pre,
    stretch_runs,
    stretches,
    trend_flags as flags_op,
    with_runs,
)
from soakrun.operators.series import KEYS, TEMPS
from soakrun.operators.windows import centred_reach, frame_mean, frame_median, trailing_reach
from soakrun.plans.common import over_series, series
from soakrun.session import block_rows, persisted, written

REPORT_SMOOTH = 120
MASK_WIDTH = 30
MASK_THRESHOLD = 1.0
NOTEBOOK_SMOOTH = 30


def _with_channels(s: DataFrame, *channels: str) -> DataFrame:
    """The series with these temperatures only, to keep less in memory."""
    return s.select(*KEYS, "seq", "index_sample", "time", *channels)


def _segment_output(segs: DataFrame, marker: DataFrame) -> DataFrame:
    return segs.join(marker, KEYS, "left").select(
        "rig_id", "segment_id", "first_index", "last_index", "n_rows", "marker"
    )


def trend_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Stable / rising flags of coated_a with the detector defaults."""
    s = series(spark, folder)
    f = flags_op(s, KEYS, "seq", "coated_a_temp", DEFAULTS, block_rows(spark))
    return f.select("rig_id", "index_sample", "g", "stable", "rising")


def _default_runs(spark: SparkSession, folder: str, finish) -> DataFrame:
    s = _with_channels(series(spark, folder), "coated_a_temp")
    block = block_rows(spark)
    flags = flags_op(s, KEYS, "seq", "coated_a_temp", DEFAULTS, block)
    with persisted(flags):
        rows = with_runs(flags, KEYS, "seq")
        runs = number_by_start(run_table(rows, KEYS, "seq", "coated_a_temp"), KEYS, "run_no", block)
        return written(spark, finish(runs), "stable_runs")


def stable_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive stable samples per rig (no length filter)."""
    return _default_runs(spark, folder, lambda r: r.select("rig_id", "run_no", "first_index", "last_index", "n_rows"))


def recent_rise(spark: SparkSession, folder: str) -> DataFrame:
    """Per stable run: whether a rising sample lies within 600 before its start."""
    lo = F.greatest(F.col("run_start") - F.lit(DEFAULTS.lookback), F.lit(0))
    return _default_runs(spark, folder, lambda r: r.select(
        "rig_id", "run_no",
        F.coalesce(F.col("rise_pos") >= lo, F.lit(False)).alias("had_rise"),
        F.col("rise_index").alias("last_rise_index"),
    ))


def _on_segments(spark: SparkSession, folder: str, det: Detector, finish, purpose: str, col: str = "coated_a_temp",
                 pre=None) -> DataFrame:
    """Detect segments, keeping the flagged series in memory while ``finish``
    (rows, segs) builds the result; the result is written and returned."""
    s = _with_channels(series(spark, folder), col)
    block = block_rows(spark)
    flags = flags_op(s, KEYS, "seq", col, det, block, pre)
    with persisted(flags):
        rows = with_runs(flags, KEYS, "seq")
        segs = number_by_start(accepted(run_table(rows, KEYS, "seq", col), det), KEYS, "segment_id", block)
        return written(spark, finish(rows, segs), purpose)


def stable_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Plateaus after a heat-up on coated_a with the live report's settings."""
    return _on_segments(spark, folder, LIVE_REPORT,
                        lambda rows, segs: _segment_output(segs, series_max(rows, KEYS, "coated_a_temp")), "stable_segments")


def stable_segments_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """Plateaus with the notebook detector (trailing gradient, no drift test)."""
    return _on_segments(spark, folder, NOTEBOOK,
                        lambda rows, segs: _segment_output(segs, series_max(rows, KEYS, "coated_a_temp")), "stable_segments")


def segment_annotation(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with its plateau id and the start / end marker columns."""
    return _on_segments(
        spark, folder, LIVE_REPORT, lambda rows, segs: _annotate(rows, segs, block_rows(spark)), "segment_annotation"
    )


def _annotate(rows: DataFrame, segs: DataFrame, block: int) -> DataFrame:
    marker = series_max(rows, KEYS, "coated_a_temp")
    ids = by_block(segs.join(marker, KEYS, "left"), block).select(
        *KEYS, BLK, "run_start", "segment_id", "run_end", "marker"
    )
    out = rows.join(ids, [*KEYS, BLK, "run_start"], "left")
    return out.select(
        "rig_id", "index_sample",
        F.when(F.col("seq") == F.col("run_start"), F.col("marker")).alias("start_marker"),
        F.when(F.col("seq") == F.col("run_end"), F.col("marker")).alias("end_marker"),
        F.col("segment_id").isNotNull().alias("stable_segment"),
        "segment_id",
    )


def segment_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per plateau (start and end) with clock, reading and marker."""
    return _on_segments(spark, folder, LIVE_REPORT, _markers, "segment_markers")


def _markers(rows: DataFrame, segs: DataFrame) -> DataFrame:
    marker = series_max(rows, KEYS, "coated_a_temp")
    ends = segs.select(
        *KEYS, "segment_id",
        F.explode(F.array(
            F.struct(F.lit("start").alias("kind"), F.col("run_start").alias("seq")),
            F.struct(F.lit("end").alias("kind"), F.col("run_end").alias("seq")),
        )).alias("e"),
    ).select(*KEYS, "segment_id", "e.kind", "e.seq")
    pts = ends.join(rows.select(*KEYS, "seq", "index_sample", "time", "coated_a_temp"), [*KEYS, "seq"], "inner")
    return pts.join(marker, KEYS, "left").select(
        "rig_id", "segment_id", "kind", "index_sample", "time", F.col("coated_a_temp").alias("value"), "marker"
    )


def _on_pairs(spark: SparkSession, s: DataFrame, pairs: Sequence[tuple[str, str]], means, highest=lambda *_: {}) -> DataFrame:
    """The live report's plateaus of the smoothed coated channel of each (coated,
    bare) pair, with the ``means`` and ``highest`` values over their rows (functions
    of the two names). All pairs read one shuffle of the series, which is reduced to
    its stretches in the same pass; these few rows are written, then put together."""
    s, block = s.select(*KEYS, "seq", "index_sample", *[c for pair in pairs for c in pair]), block_rows(spark)

    def parts(coated: str, bare: str) -> DataFrame:
        flags = flags_op(s, KEYS, "seq", coated, LIVE_REPORT, block, smoothing_pre([coated, bare], REPORT_SMOOTH))
        found = stretches(flags, KEYS, "seq", coated, means(coated, bare), highest(coated, bare))
        return found.withColumn("coated", F.lit(coated))

    found = written(spark, reduce(DataFrame.unionByName, [parts(*pair) for pair in pairs]), "stretches")
    keys = [*KEYS, "coated"]
    runs = stretch_runs(found, keys, means(*pairs[0]), highest(*pairs[0]))
    return number_by_start(accepted(runs, LIVE_REPORT), keys, "segment_id", block)


def _cooling(coated: str, bare: str) -> Column:
    return ratio_percent(F.col(bare) - F.col(coated), bare)


def _gap(coated: str, bare: str) -> Column:
    return F.abs(F.col(bare) - F.col(coated))


def _report(spark: SparkSession, s: DataFrame, coated: str, bare: str, with_cooling: bool) -> DataFrame:
    def means(coated: str, bare: str) -> dict[str, Column]:
        cooling = {"cooling_pct": _cooling(coated, bare)} if with_cooling else {}
        return {"bare_mean": F.col(bare), "coated_mean": F.col(coated), **cooling, "avg_gap": _gap(coated, bare)}

    segs = _on_pairs(spark, s, [(coated, bare)], means, lambda *pair: {"max_gap": _gap(*pair)})
    return segs.select(
        *KEYS, "segment_id", "bare_mean", "coated_mean", *(["cooling_pct"] if with_cooling else []),
        round2("avg_gap").alias("avg_gap"), round2("max_gap").alias("max_gap"),
    )


def report_a(spark: SparkSession, s: DataFrame) -> DataFrame:
    """The first live report table over an already built series."""
    return _report(spark, s, "coated_a_temp", "bare_a_temp", True)


def plateau_report_a(spark: SparkSession, folder: str) -> DataFrame:
    """Per plateau of smoothed coated_a: means, cooling percent and the gap."""
    return report_a(spark, series(spark, folder))


def plateau_report_b(spark: SparkSession, folder: str) -> DataFrame:
    """Per plateau of smoothed coated_b: means and the bare-coated gap."""
    return _report(spark, series(spark, folder), "coated_b_temp", "bare_b_temp", False)


PAIRS = [("a", "coated_a_temp", "bare_a_temp"), ("b", "coated_b_temp", "bare_b_temp")]


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rig: series rows and plateau counts on each coated channel."""
    s = series(spark, folder)
    n = s.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("samples"))
    segs = _on_pairs(spark, s, [pair for _, *pair in PAIRS], lambda *_: {})
    found = segs.groupBy(*KEYS).agg(
        *[F.count_if(F.col("coated") == coated).alias(f"segments_{pair}") for pair, coated, _ in PAIRS]
    )
    return n.join(found, KEYS, "left").select(
        "rig_id", "samples", F.coalesce("segments_a", F.lit(0)).alias("segments_a"),
        F.coalesce("segments_b", F.lit(0)).alias("segments_b"),
    )


def coating_ageing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per rig and coated conductor: how the cooling on its plateaus changes over
    the test, as first, last and mean percentage and as the slope of a
    least-squares line per hour (NULL with fewer than two plateaus)."""
    segs = _on_pairs(spark, series(spark, folder), [pair for _, *pair in PAIRS], lambda *pair: {"cooling": _cooling(*pair)})
    names = F.coalesce(*[F.when(F.col("coated") == coated, pair) for pair, coated, _ in PAIRS])
    segs = segs.select("rig_id", names.alias("pair"), "segment_id", "cooling", (F.col("first_index") / 3600).alias("hour"))
    return segs.filter(F.col("cooling").isNotNull()).groupBy("rig_id", "pair").agg(
        F.count(F.lit(1)).alias("plateaus"),
        F.min_by("cooling", "segment_id").alias("first_cooling"),
        F.max_by("cooling", "segment_id").alias("last_cooling"),
        F.avg("cooling").alias("mean_cooling"),
        F.regr_slope("cooling", "hour").alias("slope_per_hour"),
    )


def segment_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every stable run of the live report's detector on both coated channels, with
    the first test it failed, or its plateau number if it passed all: shows what a
    change of the detector's settings would let in or keep out."""
    s, block = series(spark, folder), block_rows(spark)

    def judged(coated: str) -> DataFrame:
        flags = flags_op(_with_channels(s, coated), KEYS, "seq", coated, LIVE_REPORT, block, smoothing_pre([coated], REPORT_SMOOTH))
        with persisted(flags):
            runs = run_table(with_runs(flags, KEYS, "seq"), KEYS, "seq", coated).select(
                "*", had_rise(LIVE_REPORT).alias("had_rise"), refusal(LIVE_REPORT).alias("reason"),
                F.abs(F.col("x_end") - F.col("x_start")).alias("drift"),
            )
            runs = written(spark, runs, "stable_runs")
        ids = number_by_start(runs.filter(F.col("reason").isNull()), KEYS, "segment_id", block)
        return runs.join(ids.select(*KEYS, "run_start", "segment_id"), [*KEYS, "run_start"], "left").select(
            "rig_id", F.lit(coated).alias("channel"), "first_index", "last_index", "n_rows", "had_rise", "drift",
            "reason", "segment_id",
        )

    return judged("coated_a_temp").unionByName(judged("coated_b_temp"))


def masked_and_smoothed(cols: list[str]) -> Pre:
    """A pre-step that blanks outliers of ``cols`` and then smooths them."""
    (before, after), reach = centred_reach(MASK_WIDTH), trailing_reach(NOTEBOOK_SMOOTH)

    def smoothed(x: np.ndarray) -> np.ndarray:
        return frame_mean(np.where(np.abs(x - frame_median(x, MASK_WIDTH)) < MASK_THRESHOLD, x, np.nan), reach)

    return cols, lambda x: {c: smoothed(x[c]) for c in cols}, (before + reach[0], after)


def notebook_plateau_study(spark: SparkSession, folder: str) -> DataFrame:
    """Mask outliers, smooth over 30, then find plateaus with the notebook detector."""
    def finish(rows: DataFrame, segs: DataFrame) -> DataFrame:
        marker = rows.groupBy(*KEYS).agg(F.max("coated_a_temp").alias("marker"))
        return segs.join(marker, KEYS, "left").select(
            "rig_id", "segment_id", "first_index", "last_index", "n_rows",
            F.col("first_time").alias("start_time"), F.col("last_time").alias("end_time"), "marker",
        )

    return _on_segments(spark, folder, NOTEBOOK, finish, "notebook_plateau_study", pre=masked_and_smoothed(["coated_a_temp"]))


# ---------------------------------------------------------------- SQL oracles


def _detector_sql(source: str, col: str, det: Detector) -> str:
    """Runs and accepted segments of ``col`` over view ``source`` in SQL."""
    gb, ga = centred_reach(det.gradient) if det.centred else (det.gradient - 1, 0)
    drift = f"AND coalesce(abs(x1 - x0) <= {det.drift}, true)" if det.drift is not None else ""
    return f"""
sm AS (SELECT *, avg({col}) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN {det.smooth - 1} PRECEDING AND CURRENT ROW) AS sig FROM {source}),
df AS (SELECT *, coalesce(sig - lag(sig) OVER (PARTITION BY rig_id ORDER BY seq), 0) AS d FROM sm),
gg AS (SELECT *, avg(d) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN {gb} PRECEDING AND {ga} FOLLOWING) AS g FROM df),
fl AS (SELECT *, abs(g) < {det.stable} AS stable, g > {det.rise} AS rising FROM gg),
rr AS (SELECT *, sum(CASE WHEN stable THEN 0 ELSE 1 END) OVER (PARTITION BY rig_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS grp,
  max(CASE WHEN rising THEN seq END) OVER (PARTITION BY rig_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lr,
  max(CASE WHEN rising THEN index_sample END) OVER (PARTITION BY rig_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lri FROM fl),
runs AS (SELECT rig_id, grp, min(seq) AS s0, max(seq) AS s1, count(*) AS n_rows,
  first(index_sample ORDER BY seq) AS first_index, last(index_sample ORDER BY seq) AS last_index,
  first({col} ORDER BY seq) AS x0, last({col} ORDER BY seq) AS x1, first(lr ORDER BY seq) AS lr,
  first(lri ORDER BY seq) AS lri, first(time ORDER BY seq) AS start_time, last(time ORDER BY seq) AS end_time
  FROM rr WHERE stable GROUP BY rig_id, grp),
acc AS (SELECT *, row_number() OVER (PARTITION BY rig_id ORDER BY s0) AS segment_id FROM runs
  WHERE n_rows >= {det.min_length} AND lr >= greatest(0, s0 - {det.lookback}) {drift})"""


TREND_FLAGS_SQL = over_series(
    "SELECT rig_id, index_sample, g, abs(g) < 0.02 AS stable, g > 0.07 AS rising FROM ("
    "SELECT *, avg(d) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING) AS g FROM ("
    "SELECT *, coalesce(sig - lag(sig) OVER (PARTITION BY rig_id ORDER BY seq), 0) AS d FROM ("
    "SELECT *, avg(coated_a_temp) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sig "
    "FROM series)))"
)

STABLE_RUNS_SQL = over_series(
    "," + _detector_sql("series", "coated_a_temp", DEFAULTS)
    + "\nSELECT rig_id, row_number() OVER (PARTITION BY rig_id ORDER BY s0) AS run_no, first_index, last_index, n_rows FROM runs"
)

RECENT_RISE_SQL = over_series(
    "," + _detector_sql("series", "coated_a_temp", DEFAULTS)
    + "\nSELECT rig_id, row_number() OVER (PARTITION BY rig_id ORDER BY s0) AS run_no, "
    "coalesce(lr >= greatest(0, s0 - 600), false) AS had_rise, lri AS last_rise_index FROM runs"
)

_MARKER_A = "mk AS (SELECT rig_id, max(coated_a_temp) AS marker FROM series GROUP BY rig_id)"

STABLE_SEGMENTS_SQL = over_series(
    "," + _detector_sql("series", "coated_a_temp", LIVE_REPORT) + ",\n" + _MARKER_A
    + "\nSELECT rig_id, segment_id, first_index, last_index, n_rows, marker FROM acc JOIN mk USING (rig_id)"
)

STABLE_SEGMENTS_TRAILING_SQL = over_series(
    "," + _detector_sql("series", "coated_a_temp", NOTEBOOK) + ",\n" + _MARKER_A
    + "\nSELECT rig_id, segment_id, first_index, last_index, n_rows, marker FROM acc JOIN mk USING (rig_id)"
)

SEGMENT_ANNOTATION_SQL = over_series(
    "," + _detector_sql("series", "coated_a_temp", LIVE_REPORT) + ",\n" + _MARKER_A
    + """
SELECT s.rig_id, s.index_sample,
  CASE WHEN s.seq = a.s0 THEN mk.marker END AS start_marker,
  CASE WHEN s.seq = a.s1 THEN mk.marker END AS end_marker,
  a.segment_id IS NOT NULL AS stable_segment, a.segment_id
FROM series s LEFT JOIN acc a ON s.rig_id = a.rig_id AND s.seq BETWEEN a.s0 AND a.s1
LEFT JOIN mk ON s.rig_id = mk.rig_id"""
)

SEGMENT_MARKERS_SQL = over_series(
    "," + _detector_sql("series", "coated_a_temp", LIVE_REPORT) + ",\n" + _MARKER_A
    + """,
pts AS (SELECT rig_id, segment_id, 'start' AS kind, s0 AS seq FROM acc UNION ALL SELECT rig_id, segment_id, 'end', s1 FROM acc)
SELECT p.rig_id, p.segment_id, p.kind, s.index_sample, s.time, s.coated_a_temp AS value, mk.marker
FROM pts p JOIN series s ON p.rig_id = s.rig_id AND p.seq = s.seq JOIN mk ON p.rig_id = mk.rig_id"""
)


def _judged_sql(coated: str) -> str:
    rise = f"coalesce(r.lr >= greatest(0, r.s0 - {LIVE_REPORT.lookback}), false)"
    return over_series(
        f""", smoothed AS (SELECT rig_id, seq, index_sample, time, avg({coated}) OVER (PARTITION BY rig_id ORDER BY seq
  ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS {coated} FROM series),"""
        + _detector_sql("smoothed", coated, LIVE_REPORT)
        + f"""
SELECT r.rig_id, '{coated}' AS channel, r.first_index, r.last_index, r.n_rows, {rise} AS had_rise,
  abs(r.x1 - r.x0) AS drift, CASE WHEN r.n_rows < 300 THEN 'too_short' WHEN NOT had_rise THEN 'no_recent_rise'
  WHEN abs(r.x1 - r.x0) > 1.8 THEN 'drift' END AS reason, a.segment_id
FROM runs r LEFT JOIN acc a ON a.rig_id = r.rig_id AND a.s0 = r.s0"""
    )


SEGMENT_DRIFT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_judged_sql(coated)})" for coated in ("coated_a_temp", "coated_b_temp")
)


def _pair_sql(coated: str, bare: str, measures: str) -> str:
    """``measures`` of every plateau of a smoothed pair (rows ``s``, segments ``a``)."""
    smooth = ", ".join(
        f"avg({c}) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS {c}" for c in TEMPS
    )
    return over_series(
        f", smoothed AS (SELECT rig_id, seq, index_sample, time, {smooth} FROM series),"
        + _detector_sql("smoothed", coated, LIVE_REPORT)
        + f"""
SELECT a.rig_id, a.segment_id, {measures}
FROM acc a JOIN smoothed s ON a.rig_id = s.rig_id AND s.seq BETWEEN a.s0 AND a.s1
GROUP BY a.rig_id, a.segment_id"""
    )


def _cooling_sql(coated: str, bare: str) -> str:
    return f"avg(({bare} - {coated}) / nullif({bare}, 0) * 100)"


def _report_sql(coated: str, bare: str, with_cooling: bool) -> str:
    cooling = f"{_cooling_sql(coated, bare)} AS cooling_pct, " if with_cooling else ""
    return _pair_sql(coated, bare, f"""avg(s.{bare}) AS bare_mean, avg(s.{coated}) AS coated_mean, {cooling}
  round_even(avg(abs(s.{bare} - s.{coated})), 2) AS avg_gap, round_even(max(abs(s.{bare} - s.{coated})), 2) AS max_gap""")


COATING_AGEING_REPORT_SQL = (
    "WITH cooled AS ("
    + " UNION ALL ".join(
        f"SELECT *, '{pair}' AS pair FROM ("
        + _pair_sql(coated, bare, f"{_cooling_sql(coated, bare)} AS cooling, min(a.first_index) / 3600 AS hour") + ")"
        for pair, coated, bare in PAIRS
    )
    + """)
SELECT rig_id, pair, count(*) AS plateaus, min_by(cooling, segment_id) AS first_cooling,
  max_by(cooling, segment_id) AS last_cooling, avg(cooling) AS mean_cooling,
  CASE WHEN count(*) > 1 THEN regr_slope(cooling, hour) END AS slope_per_hour
FROM cooled WHERE cooling IS NOT NULL GROUP BY rig_id, pair"""
)

PLATEAU_REPORT_A_SQL = _report_sql("coated_a_temp", "bare_a_temp", True)
PLATEAU_REPORT_B_SQL = _report_sql("coated_b_temp", "bare_b_temp", False)

SEGMENT_COUNTS_SQL = (
    "WITH n AS (" + over_series("SELECT rig_id, count(*) AS samples FROM series GROUP BY rig_id") + "), "
    "a AS (SELECT rig_id, count(*) AS k FROM (" + PLATEAU_REPORT_A_SQL + ") GROUP BY rig_id), "
    "b AS (SELECT rig_id, count(*) AS k FROM (" + PLATEAU_REPORT_B_SQL + ") GROUP BY rig_id) "
    "SELECT n.rig_id, n.samples, coalesce(a.k, 0) AS segments_a, coalesce(b.k, 0) AS segments_b "
    "FROM n LEFT JOIN a USING (rig_id) LEFT JOIN b USING (rig_id)"
)

NOTEBOOK_PLATEAU_STUDY_SQL = over_series(
    ", masked AS (SELECT rig_id, seq, index_sample, time, "
    + ", ".join(
        f"CASE WHEN abs({c} - median({c}) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)) < 1 THEN {c} END AS {c}"
        for c in TEMPS
    )
    + " FROM series), smoothed AS (SELECT rig_id, seq, index_sample, time, "
    + ", ".join(
        f"avg({c}) OVER (PARTITION BY rig_id ORDER BY seq ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS {c}" for c in TEMPS
    )
    + " FROM masked),"
    + _detector_sql("smoothed", "coated_a_temp", NOTEBOOK)
    + ", mk AS (SELECT rig_id, max(coated_a_temp) AS marker FROM smoothed GROUP BY rig_id)"
    + "\nSELECT rig_id, segment_id, first_index, last_index, n_rows, start_time, end_time, marker FROM acc JOIN mk USING (rig_id)"
)


def live_plateau_report(spark: SparkSession, folder: str) -> DataFrame:
    """The plateau report kept current while the master table is read as a
    stream; the final report over the whole table."""
    from soakrun.session import run_dir
    from soakrun.sources.tables import stream_path
    from soakrun.streaming.live_report import run_live_report

    return run_live_report(spark, stream_path(folder, "master_samples"), run_dir(spark, "live_plateau_report"))
