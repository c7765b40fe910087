"""Real times of logged lines and the shift between two loggers, on rows made up
for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from soakrun.operators.timeshift import best_shifts
from soakrun.operators.wallclock import logged_seconds, with_gaps

FILES = "file_id long, rig_id long, file_name string, header array<string>, name_time timestamp_ntz"
READINGS = "rig_id long, pair_no int, row_no long, reading double"


@pytest.mark.parametrize("block", [1, 2, 100_000])
def test_lines_get_dates_across_midnight_and_back(spark, block):
    start = dt.datetime(2025, 3, 1, 23, 59, 58)
    head = ["Time", "CTA-1", "BRA-1"]
    files = spark.createDataFrame(
        [(1, 7, "a", head, start), (2, 7, "b", head, dt.datetime(2025, 3, 2, 0, 0, 1)), (3, 7, "c", head, None)], FILES
    )
    lines = spark.createDataFrame(
        [(1, 0, ["23:59:59", "1", "2"]), (1, 1, [" 00:00:01 ", "3", ""]), (1, 2, ["24:00:00", "9", "9"]),
         (1, 3, [None, "9", "9"]), (1, 4, ["23:59:59", "5", "4"]), (1, 5, ["11:59:59", "6", "6"]),
         (2, 0, ["00:00:01", "5", "8"]), (3, 0, ["00:00:01", "5", "8"])],
        "file_id long, line_no long, cells array<string>",
    )
    rows = with_gaps(logged_seconds(lines, files, block), block).orderBy("logged_at").collect()
    found = [(r.logged_at, r.lines, r.coated_a_temp, r.bare_a_temp, r.coated_b_temp, r.gap_seconds) for r in rows]
    assert found == [
        (dt.datetime(2025, 3, 1, 23, 59, 59), 2, 3.0, 3.0, None, None),
        (dt.datetime(2025, 3, 2, 0, 0, 1), 2, 4.0, 8.0, None, 1),
        # half a day from the line before it either way: the later moment
        (dt.datetime(2025, 3, 2, 11, 59, 59), 1, 6.0, 6.0, None, 43_197),
    ]


def readings(spark, values, rig=1, pair=1):
    return spark.createDataFrame([(rig, pair, i, v) for i, v in enumerate(values)], READINGS)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_shift_with_the_smallest_difference(spark, block):
    main = readings(spark, [1.0, 2.0, 4.0, 8.0]).union(readings(spark, [1.0, 1.0, 1.0], rig=2))
    main = main.union(readings(spark, [5.0, None], rig=3))
    check = readings(spark, [9.0, 1.0, 2.0, 4.0, 8.0]).union(readings(spark, [1.0, 1.0, 1.0], rig=2))
    check = check.union(readings(spark, [None, None], rig=3))
    found = {r.rig_id: (r.shift, r.pairs, r.mean_abs_diff) for r in best_shifts(main, check, 5, block).collect()}
    assert found == {1: (1, 4, 0.0), 2: (0, 3, 0.0)}


@pytest.mark.parametrize("seed", [1, 2])
def test_shift_equals_a_plain_loop(spark, seed):
    import numpy as np

    random = np.random.default_rng(seed)
    main = np.cumsum(random.normal(size=(2, 40)), axis=1)
    check = np.roll(main, 4, axis=1)[:, :33] + random.normal(scale=0.1, size=(2, 33))
    means = {}
    for k in range(-20, 21):
        rows = [r for r in range(40) if 0 <= r + k < 33]
        if 2 * len(rows) >= 33:
            means[k] = np.mean([abs(check[p, r + k] - main[p, r]) for r in rows for p in (0, 1)])
    frames = [readings(spark, map(float, x[0])).union(readings(spark, map(float, x[1]), pair=2)) for x in (main, check)]
    found = best_shifts(*frames, 20, 7).select(F.col("shift")).distinct().collect()
    assert [r.shift for r in found] == [min(means, key=means.get)]
