"""Ingested files against their present copies, on rows made up for the test."""

from __future__ import annotations

from soakrun.operators.repair import compared_copies

TEMPS = "coated_a double, coated_b double, bare_a double, bare_b double"
STORED = "coated_a_temp double, coated_b_temp double, bare_a_temp double, bare_b_temp double"


def test_later_and_changed_lines_are_counted(spark):
    files = spark.createDataFrame(
        [(1, 10, "grown.csv"), (1, 11, "emptied.csv")], "rig_id long, file_id long, file_name string"
    )
    series = spark.createDataFrame(
        [(1, "grown.csv", 5, 1.0, 2.0, 3.0, None), (1, "grown.csv", 9, 1.0, 2.0, 3.0, 4.0),
         (1, "grown.csv", 12, 1.0, 2.0, 3.0, 4.0), (1, "emptied.csv", 20, 1.0, 2.0, 3.0, 4.0)],
        f"rig_id long, source_file string, index_sample long, {STORED}",
    )
    # a rounded reading, a missing one, a changed one, and two later lines
    kept = spark.createDataFrame(
        [(10, 0, 1.0004, 2.0, 3.0, None), (10, 2, 1.0, 2.0, None, 4.0), (10, 3, 1.0, 2.001, 3.0, 4.0),
         (10, 7, 1.0, 2.0, 3.0, 4.0), (10, 8, 1.0, 2.0, 3.0, 4.0)],
        f"file_id long, line_no long, {TEMPS}",
    )
    for block in (2, 100):
        found = compared_copies(series, kept, files, block).select("file_id", "stored", "current", "missing", "differing")
        assert sorted(map(tuple, found.collect())) == [(10, 3, 5, 2, 2), (11, 1, 0, 0, 0)]
