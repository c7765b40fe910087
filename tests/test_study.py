"""Study statistics against figures worked out apart from Spark, and how often
the jobs read the workbooks' rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import duck
from frames import mismatches
from soakrun.plans import study

FOLDERS = ["sf0.001", "odd"]
NAMED = """
SELECT d.*, w.site, p.phase, p.current_a, c.label, c.position FROM ({describe}) d
JOIN workbooks w USING (workbook_id)
JOIN (SELECT DISTINCT workbook_id, phase_no, phase, current_a FROM study_phases) p USING (workbook_id, phase_no)
JOIN (SELECT DISTINCT workbook_id, column_no, label, position FROM study_channels) c USING (workbook_id, column_no)
"""


def two_sided_p(t: float, dof: float) -> float:
    """Area of Student's density beyond -|t| and |t|, summed up numerically after
    the substitution x = sqrt(dof) * tan(angle), which makes the range finite."""
    if math.isnan(t):
        return math.nan
    edges = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 200_001)
    heights = np.cos((edges[1:] + edges[:-1]) / 2) ** (dof - 1)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)
    return 2 * scale * float(heights.sum()) * (edges[1] - edges[0])


def with_test(stats: pd.DataFrame) -> pd.DataFrame:
    tested = (stats["n"] >= 2) & (stats["std_diff"] > 0)
    t = (stats["mean_diff"] / (stats["std_diff"] / np.sqrt(stats["n"]))).where(tested)
    return stats.assign(t=t, p=[two_sided_p(a, n - 1) for a, n in zip(t, stats["n"])])


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert not mismatches(got, expected, rel=1e-6), mismatches(got, expected, rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_paired_ttest(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    con = duck(path)
    expected = with_test(con.execute(study.DESCRIBE_DIFFERENCE_SQL).df())
    rows = con.execute(
        f"SELECT workbook_id, phase_no, count(*) AS n_rows FROM ({study.EXCLUDE_TIME_RANGES_SQL}) GROUP BY ALL"
    ).df()
    expected = expected.merge(rows, how="left").fillna({"n_rows": 0}).astype({"n_rows": "int64"})
    complete = expected["n"] == expected["n_rows"]
    expected = expected.assign(t_strict=expected["t"].where(complete), p_strict=expected["p"].where(complete))
    assert_same(study.paired_ttest(spark, path).toPandas(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_phase_comparison(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    named = duck(path).execute(NAMED.format(describe=study.DESCRIBE_DIFFERENCE_SQL)).df()
    assert_same(study.phase_comparison(spark, path).toPandas(), with_test(named[named["site"] == "indoor"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_outdoor_study_report(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    con = duck(path)
    # a row with a fault value anywhere counts for nothing, but may still bound a phase
    con.execute(
        f"""CREATE OR REPLACE VIEW workbook_rows AS
        SELECT * REPLACE (CASE WHEN list_contains(cells, {study.S.SENTINEL}) THEN NULL ELSE cells END AS cells)
        FROM '{path}/workbook_rows.parquet'"""
    )
    named = con.execute(NAMED.format(describe=study.DESCRIBE_DIFFERENCE_SQL)).df()
    centre = named[(named["site"] == "outdoor") & (named["position"] == "centre")]
    assert_same(study.outdoor_study_report(spark, path).toPandas(), with_test(centre))


def test_approximate_quantiles_are_near_their_rank(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    differences = study.S.group_rows(*study._tables(spark, path)).select(*study.GROUP, "d").toPandas().dropna()
    groups = {key: np.sort(part["d"].to_numpy()) for key, part in differences.groupby(study.GROUP)}
    checked = 0
    for row in study.approx_difference_quantiles(spark, path).collect():
        values = groups.get((row.workbook_id, row.phase_no, row.column_no), np.array([]))
        assert row.n == len(values)
        for share, found in zip(study.QUANTILES, row[4:]):
            if len(values):
                slack = 1 + len(values) / 1000
                assert np.searchsorted(values, found, "left") <= share * len(values) + slack
                assert np.searchsorted(values, found, "right") >= share * len(values) - slack
                checked += 1
    assert checked


@pytest.mark.parametrize("job", ["describe_difference", "paired_ttest", "outdoor_study_report", "mask_time_range"])
def test_rows_are_read_once_for_bounds_and_once_for_readings(spark, data_dir, job):
    path = os.path.join(data_dir, "sf0.001")
    plan = getattr(study, job)(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "Relation" in line and "row_no" in line and "cells" in line]
    assert len(reads) == 2, plan
