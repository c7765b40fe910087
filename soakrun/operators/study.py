"""Study workbooks: channel readings, phase ranges, exclusions and the
treated-versus-control pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakrun.operators.ranges import covering_spans

# The logger's fault value; a reading equal to it is not a temperature.
SENTINEL = -190.504
WB = ["workbook_id"]


def scan(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """One reading per workbook row and channel, labelled by header text.

    Channels are the header entries after the first ('time'), numbered from
    1; the reading is the cells element at that position (NULL if absent).
    """
    heads = workbooks.select("workbook_id", "header")
    r = rows.join(heads, WB, "inner")
    labels = F.slice(F.col("header"), 2, F.greatest(F.size("header") - 1, F.lit(0)))
    r = r.select("workbook_id", "row_no", "time", "cells", F.posexplode(labels).alias("_pos", "label"))
    column_no = (F.col("_pos") + 1).cast("long")
    return r.select(
        "workbook_id", "row_no", "time", column_no.alias("column_no"), "label",
        F.try_element_at(F.col("cells"), column_no.cast("int")).alias("reading"),
    )


def has_sentinel(cells: str = "cells") -> F.Column:
    """True when some element equals the fault value; NULL elements never count."""
    return F.exists(F.col(cells), lambda x: x.eqNullSafe(F.lit(SENTINEL)))


def is_finite(c: str) -> F.Column:
    """False for NULL, NaN and infinite values."""
    return F.coalesce(F.abs(F.col(c)) < F.lit(float("inf")), F.lit(False))


def phase_bounds(rows: DataFrame, phases: DataFrame) -> DataFrame:
    """Each phase with lo / hi = time of its first_row / last_row rows, both
    looked up in one reading of the rows.

    A phase whose bound rows do not exist is dropped (it holds no rows).
    """
    ends = phases.select(
        "workbook_id", "phase_no", "phase", "current_a", "included",
        F.explode(F.create_map(F.lit("lo"), "first_row", F.lit("hi"), "last_row")).alias("_end", "row_no"),
    )
    at = lambda end: F.max(F.when(F.col("_end") == end, F.col("time"))).alias(end)
    bounds = rows.select("workbook_id", "row_no", "time").join(ends, ["workbook_id", "row_no"], "inner")
    return bounds.groupBy("workbook_id", "phase_no", "phase", "current_a", "included").agg(at("lo"), at("hi")).filter(
        F.col("lo").isNotNull() & F.col("hi").isNotNull()
    )


def _with_spans(rows: DataFrame, phases: DataFrame) -> DataFrame:
    return covering_spans(rows, phase_bounds(rows, phases), WB, "time", "_spans")


def _faulty() -> F.Column:
    """True for rows inside some excluded span."""
    return F.coalesce(F.exists("_spans", lambda s: ~s["included"]), F.lit(False))


def label_phases(rows: DataFrame, phases: DataFrame, exclude: bool = False) -> DataFrame:
    """Rows once for every included phase whose time range [lo, hi] holds them,
    with the phase's number, name and current. A row on a bound that two phases
    share sits in both. With ``exclude``, rows inside an excluded span are left out."""
    spans = _with_spans(rows, phases)
    if exclude:
        spans = spans.filter(~_faulty())
    phase = F.explode(F.filter("_spans", lambda s: s["included"])).alias("_phase")
    return spans.select(*rows.columns, phase).select(
        *rows.columns, "_phase.phase_no", "_phase.phase", "_phase.current_a"
    )


def mask_excluded(rows: DataFrame, phases: DataFrame) -> DataFrame:
    """The rows, without cells where an excluded span covers them."""
    return _with_spans(rows, phases).withColumn("cells", F.when(~_faulty(), F.col("cells"))).drop("_spans")


def pairs(channels: DataFrame) -> DataFrame:
    """Each treated channel with the control channel of the same workbook
    and position (NULL control when the workbook has none there)."""
    ch = channels
    treated = ch.filter(F.col("role") == "treated").select("workbook_id", "column_no", "label", "position")
    control = ch.filter(F.col("role") == "control").select(
        "workbook_id", "position", F.col("column_no").alias("control_column_no")
    ).dropDuplicates(["workbook_id", "position"])
    return treated.join(control, ["workbook_id", "position"], "left")


def group_rows(
    workbooks: DataFrame, rows: DataFrame, channels: DataFrame, phases: DataFrame,
    exclude: bool = True, drop_sentinel_rows: bool = False,
) -> DataFrame:
    """Rows of each (workbook, included phase, treated channel) group with the
    ``control`` and ``treated`` readings and their difference ``d`` (NULL when
    either reading is NULL or the fault value)."""
    labelled = label_phases(rows, phases, exclude)
    if drop_sentinel_rows:
        labelled = labelled.filter(~has_sentinel())
    data = labelled.drop("time").join(pairs(channels), WB, "inner")
    data = data.withColumns({
        "control": F.try_element_at("cells", F.col("control_column_no").cast("int")),
        "treated": F.try_element_at("cells", F.col("column_no").cast("int")),
    }).drop("cells")
    bad = F.col("control").eqNullSafe(F.lit(SENTINEL)) | F.col("treated").eqNullSafe(F.lit(SENTINEL))
    return data.withColumn("d", F.when(~bad, F.col("control") - F.col("treated")))


def groups(workbooks: DataFrame, rows: DataFrame, channels: DataFrame, phases: DataFrame) -> DataFrame:
    """Every (workbook, included phase, treated channel), rows or not."""
    inc = phases.filter(F.col("included")).select("workbook_id", "phase_no", "phase", "current_a").dropDuplicates(
        ["workbook_id", "phase_no"]
    )
    return inc.join(pairs(channels), WB, "inner").join(workbooks.select("workbook_id", "site"), WB, "inner")
