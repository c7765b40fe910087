"""Peaks found block by block against plain loops over whole series."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import duck
from soakrun.operators.peaks import local_maxima, prominences, spaced_peaks
from soakrun.plans.heating import heat_up_peaks, heating_rates
from soakrun.plans.common import series


def plain_peaks(g: np.ndarray, height: float, distance: int) -> list[tuple[int, float]]:
    """Position and prominence of each peak."""
    tops, i = [], 1
    while i < len(g) - 1:
        end = i
        while end < len(g) - 1 and g[end + 1] == g[i]:
            end += 1
        if g[i - 1] < g[i] and end < len(g) - 1 and g[end + 1] < g[i] and g[i] >= height:
            tops.append((i + end) // 2)
        i = end + 1
    kept = []
    for top in sorted(tops, key=lambda t: (-g[t], -t)):
        if all(abs(top - other) >= distance for other in kept):
            kept.append(top)
    out = []
    for top in sorted(kept):
        left = right = top
        while left > 0 and g[left - 1] <= g[top]:
            left -= 1
        while right < len(g) - 1 and g[right + 1] <= g[top]:
            right += 1
        out.append((top, g[top] - max(g[left : top + 1].min(), g[top : right + 1].min())))
    return out


@pytest.mark.parametrize("block", [7, 40, 1 << 16])
def test_peaks_match_a_plain_loop(spark, block):
    draw = np.random.default_rng(8)
    # Made-up series with flat tops, rising and falling trends, ties and one single row.
    shapes = {
        1: np.round(np.cumsum(draw.normal(size=400)) * 2) / 2,
        2: np.repeat(draw.integers(0, 5, 90), draw.integers(1, 9, 90)).astype(float),
        3: np.arange(300) / 8 + draw.integers(0, 4, 300),
        4: -np.arange(300) / 8 + draw.integers(0, 4, 300) + 40,
        5: np.array([9.0]),
    }
    rows = [(rig, i, float(v)) for rig, values in shapes.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "rig_id long, seq long, g double").cache()
    peaks = spaced_peaks(local_maxima(table, ["rig_id"], "seq", "g", 1.0, block), ["rig_id"], 6, block)
    found = prominences(peaks, table, ["rig_id"], "seq", "g", block).collect()
    expected = [(rig, *peak) for rig, values in shapes.items() for peak in plain_peaks(values, 1.0, 6)]
    assert sorted((r["rig_id"], r["peak"], r["prominence"]) for r in found) == expected and len(expected) > 90


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_heat_ups_match_a_plain_loop(spark, data_dir, folder):
    path, expected = os.path.join(data_dir, folder), {}
    rates = heating_rates(series(spark, path), 1 << 16).toPandas()
    for rig, rows in rates.sort_values("seq").groupby("rig_id"):
        index, rate = rows["index_sample"].to_numpy(), rows["rate"].to_numpy()
        for top, prominence in plain_peaks(rate, 0.08, 300):
            if prominence >= 0.05:
                expected[rig, index[top]] = (index[max(0, top - 50)], rate[top], prominence)
    spark.conf.set("soakrun.block.rows", "1000")
    found = heat_up_peaks(spark, path).collect()
    spark.conf.unset("soakrun.block.rows")
    assert found and {(r[0], r[1]) for r in found} == set(expected)
    for r in found:
        start, rate, prominence = expected[r["rig_id"], r["peak_index"]]
        assert r["start_index"] == start
        assert r["peak_rate"] == pytest.approx(rate) and r["prominence"] == pytest.approx(prominence)


def test_heating_rates_match_sql(spark, data_dir, small_blocks):
    from soakrun.plans.series import MASK_OUTLIERS_SQL

    path = os.path.join(data_dir, "sf0.001")
    sql = f"""WITH masked AS ({MASK_OUTLIERS_SQL}), smooth AS (SELECT rig_id, index_sample, avg(coated_a_temp) OVER
      (PARTITION BY rig_id ORDER BY index_sample ROWS 29 PRECEDING) AS x FROM masked),
    change AS (SELECT rig_id, index_sample, coalesce(x - lag(x) OVER (PARTITION BY rig_id ORDER BY index_sample), 0) AS d FROM smooth)
    SELECT rig_id, index_sample, avg(d) OVER (PARTITION BY rig_id ORDER BY index_sample ROWS 29 PRECEDING) AS rate
    FROM change ORDER BY rig_id, index_sample"""
    expected = duck(path).execute(sql).df()
    got = heating_rates(series(spark, path), 53).toPandas().sort_values(["rig_id", "index_sample"])
    assert len(got) == len(expected) and np.allclose(got["rate"], expected["rate"], rtol=0, atol=1e-9)
