"""Scheduled runs over logger folders, the CSV files they publish, and repairs of
the master table. All files and readings are made up here."""

from __future__ import annotations

import os

import pytest
from soakrun.plans.ingest import ingest_and_publish, ingest_once, repair_master
from soakrun.session import run_dir
from soakrun.sources.exports import read_master_csv, replace_rig_csvs
from soakrun.sources.tables import table
from soakrun.sources.warehouse import LEDGER_SCHEMA, MASTER_SCHEMA, Warehouse


def log_name(day: int) -> str:
    return f"LogFile_2024-01-{day:02d}-00-00-00.csv"


def put(root: str, rig: int, name: str, text: str) -> None:
    os.makedirs(f"{root}/{rig}", exist_ok=True)
    with open(f"{root}/{rig}/{name}", "w") as f:
        f.write(text)


def readings(count: int, level: float) -> str:
    return "Time,CTB-1,BRA-1\n" + "".join(f"00:00:{i:02d},{level + i / 8},\n" for i in range(count))


def empty_warehouse(spark, purpose: str) -> Warehouse:
    wh = Warehouse(run_dir(spark, purpose))
    wh.create(spark.createDataFrame([], MASTER_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA))
    return wh


def test_runs_keep_one_csv_per_rig_in_its_place(spark, small_blocks):
    root, home = run_dir(spark, "test-folders"), run_dir(spark, "test-csvs")
    wh = empty_warehouse(spark, "test-publish")
    put(root, 1, log_name(1), readings(40, 20))
    put(root, 1, log_name(2), "")
    put(root, 2, log_name(1), readings(3, 50))
    key = lambda r: (r["rig_id"], r["index_sample"])
    first = sorted(ingest_and_publish(spark, wh, root, home).collect(), key=key)
    assert [key(r) for r in first] == [(1, i) for i in range(40)] + [(2, i) for i in range(3)]
    again = sorted(ingest_and_publish(spark, wh, root, home).collect(), key=key)
    assert again == first and wh.rejected(spark).count() == 1
    put(root, 1, log_name(2), readings(2, 30))
    grown = sorted(ingest_and_publish(spark, wh, root, home).collect(), key=key)
    assert [r for r in grown if r["source_file"] != log_name(2)] == first
    assert [r["index_sample"] for r in grown if r["source_file"] == log_name(2)] == [40, 41]
    for rig in (1, 2):
        assert os.listdir(f"{home}/rig_id={rig}") == ["master_logs.csv"]
    with open(f"{home}/rig_id=1/master_logs.csv") as f:
        lines = f.read().splitlines()
    assert lines[0].startswith("coated_b_temp,") and [int(x.split(",")[5]) for x in lines[1:]] == list(range(42))


def test_unfinished_exports_are_not_read(spark):
    home = run_dir(spark, "test-csvs")
    rows = [(1, 20.0, None, None, None, "a,\"b\".csv", i, "00:00:00") for i in range(5)]
    replace_rig_csvs(spark.createDataFrame(rows, MASTER_SCHEMA), home)
    before = read_master_csv(spark, home).collect()
    assert sorted(map(tuple, before)) == rows
    # An unfinished file, as a lost task leaves it, is not read.
    put(home, "rig_id=1", "_unfinished", "header\n1,2")
    assert read_master_csv(spark, home).count() == 5


def test_a_stopped_repair_leaves_the_old_table(spark, monkeypatch):
    wh = empty_warehouse(spark, "test-repair")
    files = spark.createDataFrame(
        [(7, 1, log_name(1), None, ["Time", "CTB-1"])],
        "file_id long, rig_id long, file_name string, modified_at timestamp_ntz, header array<string>",
    )
    lines = spark.createDataFrame([(7, i, ["", "20"]) for i in range(4)], "file_id long, line_no long, cells array<string>")
    commit = Warehouse._commit
    monkeypatch.setattr(Warehouse, "_commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        repair_master(spark, wh, files, lines)
    assert wh.master(spark).count() == 0 and wh.ledger(spark).count() == 0
    monkeypatch.setattr(Warehouse, "_commit", commit)
    assert repair_master(spark, wh, files, lines).count() == 4 and wh.ledger(spark).count() == 1
    assert [r["next_index"] for r in wh.next_index(spark).collect()] == [4]
