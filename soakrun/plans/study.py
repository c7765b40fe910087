"""Study workbook jobs: readings, phases, exclusions and treated-versus-control
statistics (describe, paired t-test, top differences, quantiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soakrun.operators import study as S
from soakrun.operators.stats import approx_quantiles, describe_aggs, ttest_columns, unpack_quartiles
from soakrun.operators.stats import paired_ttest as ttest_op
from soakrun.sources.tables import table

GROUP = ["workbook_id", "phase_no", "column_no"]
CENTRE_PATTERN = "[Cc]entre"
TOP_K = 10
# Warming in degrees per square ampere up to which a channel counts as unheated.
FLAT_SLOPE = 1e-9
TOP_BLOCK_ROWS = 1 << 16
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def _tables(spark: SparkSession, folder: str):
    return (
        table(spark, folder, "workbooks"),
        table(spark, folder, "workbook_rows"),
        table(spark, folder, "study_channels"),
        table(spark, folder, "study_phases"),
    )


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One typed reading per workbook row and channel, labelled by header text."""
    wb, rows, _, _ = _tables(spark, folder)
    return S.scan(wb, rows)


WORKBOOK_SCAN_SQL = """
SELECT r.workbook_id, r.row_no, r.time, CAST(i AS BIGINT) AS column_no, w.header[i + 1] AS label, r.cells[i] AS reading
FROM workbook_rows r JOIN workbooks w USING (workbook_id), range(1, len(w.header)) t(i)
"""


def channel_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Study channels whose label contains 'centre' or 'Centre' (case-sensitive)."""
    ch = table(spark, folder, "study_channels")
    return ch.filter(F.col("label").rlike(CENTRE_PATTERN)).select("workbook_id", "column_no", "label", "role").dropDuplicates(
        ["workbook_id", "column_no"]
    )


CHANNEL_SELECTION_SQL = """
SELECT DISTINCT workbook_id, column_no, label, role FROM study_channels WHERE regexp_matches(label, '[Cc]entre')
"""


def label_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows assigned to every included phase whose time range holds them."""
    _, rows, _, phases = _tables(spark, folder)
    return S.label_phases(rows.select("workbook_id", "row_no", "time"), phases).drop("time")


_BOUNDS_SQL = """
b AS (SELECT p.*, lo.time AS lo, hi.time AS hi FROM (SELECT DISTINCT * FROM study_phases) p
  JOIN workbook_rows lo ON lo.workbook_id = p.workbook_id AND lo.row_no = p.first_row
  JOIN workbook_rows hi ON hi.workbook_id = p.workbook_id AND hi.row_no = p.last_row),
lp AS (SELECT r.workbook_id, r.row_no, b.phase_no, b.phase, b.current_a FROM workbook_rows r
  JOIN b ON r.workbook_id = b.workbook_id AND b.included AND r.time BETWEEN b.lo AND b.hi),
ex AS (SELECT lp.* FROM lp JOIN workbook_rows r USING (workbook_id, row_no) WHERE NOT EXISTS
  (SELECT 1 FROM b WHERE NOT b.included AND b.workbook_id = r.workbook_id AND r.time BETWEEN b.lo AND b.hi))"""

LABEL_PHASES_SQL = f"WITH {_BOUNDS_SQL} SELECT * FROM lp"


def exclude_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Phase-labelled rows outside every excluded fault span of their workbook."""
    _, rows, _, phases = _tables(spark, folder)
    return S.label_phases(rows.select("workbook_id", "row_no", "time"), phases, exclude=True).drop("time")


EXCLUDE_TIME_RANGES_SQL = f"WITH {_BOUNDS_SQL} SELECT * FROM ex"


def drop_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows without the fault value -190.504 in any channel."""
    _, rows, _, _ = _tables(spark, folder)
    return rows.filter(~S.has_sentinel()).select("workbook_id", "row_no", "time")


DROP_SENTINEL_SQL = """
SELECT DISTINCT workbook_id, row_no, time FROM workbook_rows
WHERE NOT coalesce(list_bool_or(list_transform(cells, lambda x: coalesce(x = -190.504, false))), false)
"""


def mask_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook reading, blanked inside excluded fault spans."""
    wb, rows, _, phases = _tables(spark, folder)
    return S.scan(wb, S.mask_excluded(rows, phases)).select("workbook_id", "row_no", "column_no", "reading")


MASK_TIME_RANGE_SQL = f"""
WITH {_BOUNDS_SQL}, sc AS ({WORKBOOK_SCAN_SQL})
SELECT sc.workbook_id, sc.row_no, sc.column_no,
  CASE WHEN EXISTS (SELECT 1 FROM b WHERE NOT b.included AND b.workbook_id = sc.workbook_id AND sc.time BETWEEN b.lo AND b.hi)
  THEN NULL ELSE sc.reading END AS reading
FROM sc
"""


def _describe(wb, rows, channels, phases) -> DataFrame:
    data = S.group_rows(wb, rows, channels, phases)
    stats = unpack_quartiles(data.groupBy(*GROUP).agg(*describe_aggs()))
    g = S.groups(wb, rows, channels, phases)
    return g.join(stats, GROUP, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


DESCRIBE_COLUMNS = ["n", "mean_diff", "std_diff", "min_diff", "q25", "median", "q75", "max_diff"]


def describe_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of control minus treated per workbook, phase, channel."""
    d = _describe(*_tables(spark, folder))
    return d.select(*GROUP, "control_column_no", *DESCRIBE_COLUMNS)


_PAIRS_SQL = """
ch AS (SELECT DISTINCT * FROM study_channels),
pr AS (SELECT t.workbook_id, t.column_no, t.label, t.position, c.column_no AS control_column_no FROM ch t
  LEFT JOIN ch c ON c.workbook_id = t.workbook_id AND c.position = t.position AND c.role = 'control'
  WHERE t.role = 'treated'),
gr AS (SELECT DISTINCT p.workbook_id, p.phase_no, p.phase, p.current_a, pr.column_no, pr.label, pr.position,
  pr.control_column_no, w.site FROM study_phases p JOIN pr USING (workbook_id) JOIN workbooks w USING (workbook_id)
  WHERE p.included),
dd AS (SELECT ex.workbook_id, ex.phase_no, pr.column_no, r.row_no,
  CASE WHEN r.cells[pr.control_column_no] = -190.504 OR r.cells[pr.column_no] = -190.504 THEN NULL
  ELSE r.cells[pr.control_column_no] - r.cells[pr.column_no] END AS d
  FROM ex JOIN workbook_rows r USING (workbook_id, row_no) JOIN pr USING (workbook_id))"""

DESCRIBE_DIFFERENCE_SQL = f"""
WITH {_BOUNDS_SQL}, {_PAIRS_SQL}
SELECT g.workbook_id, g.phase_no, g.column_no, g.control_column_no, count(dd.d) AS n, avg(dd.d) AS mean_diff,
  stddev_samp(dd.d) AS std_diff, min(dd.d) AS min_diff, quantile_cont(dd.d, 0.25) AS q25,
  quantile_cont(dd.d, 0.5) AS median, quantile_cont(dd.d, 0.75) AS q75, max(dd.d) AS max_diff
FROM gr g LEFT JOIN dd ON dd.workbook_id = g.workbook_id AND dd.phase_no = g.phase_no AND dd.column_no = g.column_no
GROUP BY g.workbook_id, g.phase_no, g.column_no, g.control_column_no
"""


def _ttest(wb, rows, channels, phases) -> DataFrame:
    data = S.group_rows(wb, rows, channels, phases)
    tt = ttest_op(data, GROUP)
    g = S.groups(wb, rows, channels, phases).select(*GROUP)
    return g.join(tt, GROUP, "left").withColumns(
        {"n_rows": F.coalesce("n_rows", F.lit(0)).cast("long"), "n": F.coalesce("n", F.lit(0)).cast("long")}
    )


def paired_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Paired t-test of control against treated per workbook, phase, channel."""
    t = _ttest(*_tables(spark, folder))
    return t.select(*GROUP, "n_rows", "n", "mean_diff", "t", "p", "t_strict", "p_strict")


def phase_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Indoor study: describe and t-test of every phase and treated specimen,
    from one aggregation of the group rows."""
    wb, rows, channels, phases = _tables(spark, folder)
    indoor = wb.filter(F.col("site") == "indoor")
    data = S.group_rows(indoor, rows, channels, phases).join(indoor.select("workbook_id"), S.WB, "left_semi")
    stats = unpack_quartiles(
        data.groupBy(*GROUP).agg(*describe_aggs(), F.stddev_samp("d").alias("sd"))
    ).withColumns(ttest_columns())
    g = S.groups(indoor, rows, channels, phases)
    out = g.join(stats, GROUP, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select("workbook_id", "phase", "current_a", "label", *DESCRIBE_COLUMNS, "t", "p")


def outdoor_study_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outdoor study: each treated centre channel against the bare centre one,
    after removing fault rows and excluded spans."""
    wb, rows, channels, phases = _tables(spark, folder)
    outdoor = wb.filter(F.col("site") == "outdoor")
    centre = channels.filter(
        (F.col("role") == "control") | ((F.col("role") == "treated") & (F.col("position") == "centre"))
    )
    data = S.group_rows(outdoor, rows, centre, phases, exclude=True, drop_sentinel_rows=True)
    data = data.join(outdoor.select("workbook_id"), S.WB, "left_semi")
    stats = unpack_quartiles(
        data.groupBy(*GROUP).agg(*describe_aggs(), F.stddev_samp("d").alias("sd"))
    ).withColumns(ttest_columns())
    g = S.groups(outdoor, rows, centre, phases)
    out = g.join(stats, GROUP, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select("workbook_id", "phase", "label", *DESCRIBE_COLUMNS, "t", "p")


def top_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest control-minus-treated rows per workbook and treated
    channel in each workbook's first phase.

    Two-stage top-k: each block of rows keeps its own best ten, then the
    candidates of a group are ranked, so no group is sorted whole.
    """
    wb, rows, channels, phases = _tables(spark, folder)
    data = S.group_rows(wb, rows, channels, phases, exclude=False).filter(F.col("phase_no") == 1)
    order = [F.col("d").desc_nulls_last(), F.col("row_no").asc()]
    data = data.withColumn("_tb", F.floor(F.col("row_no") / F.lit(TOP_BLOCK_ROWS)))
    local = Window.partitionBy("workbook_id", "column_no", "_tb").orderBy(*order)
    cand = data.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= TOP_K)
    ranked = cand.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy("workbook_id", "column_no").orderBy(*order))
    ).filter(F.col("rank_no") <= TOP_K)
    return ranked.select("workbook_id", "column_no", F.col("rank_no").cast("int"), "row_no", F.col("d").alias("diff"))


TOP_DIFFERENCES_SQL = f"""
WITH {_BOUNDS_SQL}, {_PAIRS_SQL.replace("FROM ex JOIN", "FROM lp ex JOIN")}
SELECT workbook_id, column_no, CAST(rank_no AS INTEGER) AS rank_no, row_no, d AS diff FROM (
  SELECT *, row_number() OVER (PARTITION BY workbook_id, column_no ORDER BY d DESC NULLS LAST, row_no) AS rank_no
  FROM dd WHERE phase_no = 1) WHERE rank_no <= 10
"""


def current_gain(spark: SparkSession, folder: str) -> DataFrame:
    """How much more current each coated conductor can carry before it gets as
    hot as the bare one, per workbook, phase and treated channel.

    Heating grows with the square of the current, so a line is fitted to the
    channel's mean temperature over current squared, each phase weighing the same.
    ``equal_current`` is where this line reaches the control's mean temperature,
    ``gain_pct`` the increase over the phase's own current. Both are NULL when the
    channel saw fewer than two currents or does not warm with current. Phases
    without current or without complete pairs of readings are left out.
    """
    wb, rows, channels, phases = _tables(spark, folder)
    data = S.group_rows(wb, rows, channels, phases).filter((F.col("current_a") > 0) & S.is_finite("d"))
    means = data.groupBy(*GROUP, "current_a").agg(
        F.count(F.lit(1)).alias("n"), F.avg("control").alias("control_mean"), F.avg("treated").alias("treated_mean")
    )
    squared = F.col("current_a").cast("double") * F.col("current_a")
    channel = Window.partitionBy("workbook_id", "column_no")
    fitted = means.withColumns({
        "_slope": F.regr_slope("treated_mean", squared).over(channel),
        "_mean_square": F.avg(squared).over(channel),
        "_mean_treated": F.avg("treated_mean").over(channel),
        "_varies": F.min("current_a").over(channel) < F.max("current_a").over(channel),
    })
    equal = F.col("_mean_square") + (F.col("control_mean") - F.col("_mean_treated")) / F.col("_slope")
    current = F.when(F.col("_varies") & (F.col("_slope") > FLAT_SLOPE) & (equal >= 0), F.sqrt(equal))
    return fitted.withColumn("equal_current", current).select(
        *GROUP, "current_a", "n", "control_mean", "treated_mean", "equal_current",
        (100 * (F.col("equal_current") / F.col("current_a") - 1)).alias("gain_pct"),
    )


CURRENT_GAIN_SQL = f"""
WITH {_BOUNDS_SQL}, {_PAIRS_SQL},
m AS (SELECT ex.workbook_id, ex.phase_no, pr.column_no, ex.current_a, count(*) AS n,
  avg(r.cells[pr.control_column_no]) AS control_mean, avg(r.cells[pr.column_no]) AS treated_mean
  FROM ex JOIN workbook_rows r USING (workbook_id, row_no) JOIN pr USING (workbook_id)
  WHERE ex.current_a > 0 AND isfinite(r.cells[pr.control_column_no]) AND isfinite(r.cells[pr.column_no])
    AND r.cells[pr.control_column_no] <> -190.504 AND r.cells[pr.column_no] <> -190.504
  GROUP BY ALL),
l AS (SELECT workbook_id, column_no, regr_slope(treated_mean, current_a * current_a) AS slope,
  regr_intercept(treated_mean, current_a * current_a) AS base
  FROM m GROUP BY ALL HAVING count(DISTINCT current_a) > 1),
e AS (SELECT m.*, CASE WHEN slope > 1e-9 AND control_mean >= base THEN sqrt((control_mean - base) / slope) END AS equal_current
  FROM m LEFT JOIN l USING (workbook_id, column_no))
SELECT *, 100 * (equal_current / current_a - 1) AS gain_pct FROM e
"""


def approx_difference_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate 5/25/50/75/95 % quantiles of control minus
    treated per workbook, included phase and treated channel."""
    wb, rows, channels, phases = _tables(spark, folder)
    data = S.group_rows(wb, rows, channels, phases)
    q = approx_quantiles(data, GROUP, QUANTILES)
    names = ["q05", "q25", "q50", "q75", "q95"]
    q = q.withColumns({n: F.col("_q")[i] for i, n in enumerate(names)}).drop("_q")
    g = S.groups(wb, rows, channels, phases).select(*GROUP)
    out = g.join(q, GROUP, "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select(*GROUP, "n", *names)


def workbook_time_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: rows, first and last time, and a plot window padded 3 minutes."""
    _, rows, _, _ = _tables(spark, folder)
    pad = F.expr("INTERVAL 3 MINUTES")
    g = rows.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return g.withColumns({"window_start": F.col("first_time") - pad, "window_end": F.col("last_time") + pad})


WORKBOOK_TIME_EXTENT_SQL = """
SELECT workbook_id, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
  min(time) - INTERVAL 3 MINUTE AS window_start, max(time) + INTERVAL 3 MINUTE AS window_end
FROM (SELECT DISTINCT * FROM workbook_rows) GROUP BY workbook_id
"""
