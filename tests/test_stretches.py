"""Stable runs put together from stretches of blocks, against runs found row by row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from soakrun.operators.plateaus import Detector, run_table, smoothing_pre, stretch_runs, stretches, trend_flags, with_runs

COLUMNS = ["run_start", "run_end", "n_rows", "first_index", "last_index", "x_start", "x_end", "rise_pos", "mean", "top"]


def heated(spark):
    """Made-up series: one with heat-ups and missing readings, one that never changes."""
    draw = np.random.default_rng(4)
    x = np.cumsum(np.repeat(draw.integers(-1, 3, 40), 15) * 0.2) + draw.normal(size=600) / 50
    readings = {1: [None if i % 37 == 5 else float(v) for i, v in enumerate(x)], 2: [20.0] * 90}
    rows = [(rig, i, 3 * i, v, "00:00:00") for rig, values in readings.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "rig_id long, seq long, index_sample long, x double, time string")


@pytest.mark.parametrize("block", [7, 64, 1 << 16])
@pytest.mark.parametrize("rise", [0.1, 0.01])
def test_runs_from_stretches_equal_runs_from_rows(spark, block, rise):
    # with the lower rise, a row can be stable and rising at once
    det = Detector(smooth=4, gradient=6, stable=0.05, rise=rise)
    flags = trend_flags(heated(spark), ["rig_id"], "seq", "x", det, block, smoothing_pre(["x"], 3)).cache()
    parts = stretches(flags, ["rig_id"], "seq", "x", {"mean": F.col("x")}, {"top": F.col("x")})
    found = stretch_runs(parts, ["rig_id"], ["mean"], ["top"]).select("rig_id", *COLUMNS).toPandas()

    rows = with_runs(flags, ["rig_id"], "seq")
    values = rows.filter("stable").groupBy("rig_id", "run_start").agg(F.avg("x").alias("mean"), F.max("x").alias("top"))
    runs = run_table(rows, ["rig_id"], "seq", "x").join(values, ["rig_id", "run_start"])
    expected = runs.select("rig_id", *COLUMNS).toPandas()

    found, expected = (t.sort_values(["rig_id", "run_start"]).to_numpy(dtype=float) for t in (found, expected))
    assert len(expected) > 10
    np.testing.assert_allclose(found, expected, rtol=1e-12)


def test_trend_is_found_without_row_windows(spark):
    flags = trend_flags(heated(spark), ["rig_id"], "seq", "x", Detector(), 64)
    assert "Window" not in flags._jdf.queryExecution().executedPlan().toString()
