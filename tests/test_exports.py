"""Published CSVs read back complete, and a rerun replaces what readers see."""

from __future__ import annotations

import os

from soakrun.operators.series import STORED, master_series, samples_in_order
from soakrun.plans import series
from soakrun.session import run_dir
from soakrun.sources.exports import current_version, export_master_csv, read_master_csv, replace_rig_csvs
from soakrun.sources.warehouse import MASTER_SCHEMA


def test_rerun_replaces_the_master_export(spark, data_dir):
    home = run_dir(spark, "export-test")
    full = series.master_series(spark, os.path.join(data_dir, "sf0.001"))
    first = export_master_csv(full, home)
    assert current_version(spark, home) == first
    export_master_csv(full.where("index_sample < 10"), home)
    seen = read_master_csv(spark, current_version(spark, home))
    assert seen.count() == full.where("index_sample < 10").count()
    assert read_master_csv(spark, first).count() == full.count()


def test_exports_take_stored_rows_and_shuffle_them_once(spark):
    # Made-up samples in falling order, some stored twice, with missing and infinite readings.
    rows = [(rig, 20.0 + i, None, float("inf"), float("nan"), f"{c}.csv", i, f"00:00:{i:02d}")
            for rig in (1, 2, None) for i in range(30, -1, -1) for c in ("b", "a")[: 1 + i % 2]]
    rows += [(1, 5.0, None, None, None, "a.csv", None, None)] * 2
    stored = spark.createDataFrame(rows, MASTER_SCHEMA)
    expected = sorted(map(tuple, master_series(stored, 7).select(*STORED).collect()), key=str)
    assert len(expected) == 2 * 31 + 2
    ordered = samples_in_order(stored)
    assert ordered._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [r["index_sample"] for r in ordered.where("rig_id = 2").collect()] == list(range(31))
    home = run_dir(spark, "test-csvs")
    replace_rig_csvs(stored, home)
    for place in (home, export_master_csv(stored, run_dir(spark, "export-test"))):
        assert sorted(map(tuple, read_master_csv(spark, place).collect()), key=str) == expected
