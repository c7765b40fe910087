"""Streaming equals batch across micro-batch splits and restarts; the
warehouse commits exactly once; workbook files decode exactly; results do
not depend on the block size; plans stay free of per-row Python."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import re
import shutil
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from frames import mismatches
from soakrun.operators import ingest as I
from soakrun.plans import plateaus, series
from soakrun.plans import ingest as J
from soakrun.session import run_dir
from soakrun.sources.tables import table
from soakrun.sources.warehouse import LEDGER_SCHEMA, MASTER_SCHEMA, Warehouse
from soakrun.sources.workbooks import decode_headers, decode_rows
from soakrun.streaming.ingest_stream import FILES_SCHEMA, run_ingest_stream
from soakrun.streaming.live_report import run_live_report
from soakrun.streaming.spike_alerts import starts
from soakrun.streaming.state import EpochStore, bucket_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_table(spark, path: str, parts: int, key: str) -> list[str]:
    """Write a table as ``parts`` files, rows dealt by a hash of ``key``."""
    out = scratch()
    df = spark.read.parquet(path)
    for i in range(parts):
        df.filter(F.pmod(F.hash(key), F.lit(parts)) == i).coalesce(1).write.parquet(f"{out}/p{i}")
    return sorted(glob.glob(f"{out}/p*/*.parquet"))


def test_live_report_survives_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    files = split_table(spark, f"{folder}/master_samples.parquet", 3, "index_sample")
    src, state = scratch(), scratch()
    shutil.copy(files[0], f"{src}/a.parquet")
    run_live_report(spark, src, state, 1)
    for j, f in enumerate(files[1:]):
        shutil.copy(f, f"{src}/b{j}.parquet")
    got = run_live_report(spark, src, state, 1).toPandas()
    assert not mismatches(got, plateaus.plateau_report_a(spark, folder).toPandas())


def test_micro_batch_reads_only_the_buckets_it_touches(spark):
    schema = StructType([StructField("rig_id", LongType()), StructField("index_sample", LongType())])
    store = EpochStore(scratch())
    rigs = spark.range(200).select(F.col("id").alias("rig_id"), F.lit(1).cast("long").alias("index_sample"))
    store.add_series_rows(rigs, "rows", 0, "a0", "rig_id", "index_sample", 100)
    store.commit(spark, 0, "a0")
    # rows of an attempt that failed before its commit
    store.add_series_rows(rigs, "rows", 1, "failed", "rig_id", "index_sample", 100)
    new = spark.createDataFrame([(7, 2), (7, 3), (900, 1)], schema)
    store.add_series_rows(new, "rows", 1, "a1", "rig_id", "index_sample", 100)
    touched, rows = store.series_rows(spark, "rows", schema, 1, "a1", "rig_id")
    assert sorted(r.rig_id for r in touched.collect()) == [7, 900]
    assert sorted(map(tuple, rows.collect())) == [(7, 1), (7, 2), (7, 3), (900, 1)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "index_sample" in line)
    buckets = {r.bucket for r in new.select(bucket_of("rig_id")).collect()}
    pruned = re.search(r"PartitionFilters: \[.*?bucket#\d+ IN \(([\d,]+)\)", scan)
    assert pruned and {int(b) for b in pruned[1].split(",")} == buckets


def _warehouse(spark, folder):
    wh = Warehouse(run_dir(spark, "test_warehouse"))
    wh.create(table(spark, folder, "master_samples"), table(spark, folder, "ingested_files"))
    return wh


def test_ingest_stream_late_file_and_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lf = table(spark, folder, "log_files")
    lines = table(spark, folder, "log_lines")
    src = scratch()
    order = lf.select("modified_at").distinct().orderBy("modified_at").collect()
    cut = order[len(order) // 2]["modified_at"]
    lf.filter(F.col("modified_at") < F.lit(cut)).coalesce(1).write.parquet(f"{src}/g0")
    wh = _warehouse(spark, folder)
    stream_src = scratch()
    shutil.copy(glob.glob(f"{src}/g0/*.parquet")[0], f"{stream_src}/0.parquet")
    run_ingest_stream(spark, wh, stream_src, lines, wh.path("ck"), 1)
    lf.filter(F.col("modified_at") >= F.lit(cut)).coalesce(1).write.parquet(f"{src}/g1")
    shutil.copy(glob.glob(f"{src}/g1/*.parquet")[0], f"{stream_src}/1.parquet")
    got = run_ingest_stream(spark, wh, stream_src, lines, wh.path("ck"), 1).toPandas()
    keys = got[["rig_id", "index_sample"]]
    assert not keys.duplicated().any()
    for _, g in got.groupby("rig_id"):
        idx = sorted(g["index_sample"])
        assert idx == list(range(idx[0], idx[0] + len(idx)))


def _tiny_xlsx(path: str) -> None:
    # a made-up two-channel workbook using a shared-string header
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Bare  x</t></is></c></row>'
             '<row r="2"><c r="A2"><v>45000.5</v></c><c r="B2"><v>-190.504</v></c></row>'
             '<row r="3"><c r="A3"><v>45000.500011574077</v></c><c r="B3"><v>1.5</v></c><c r="C3"><v>2</v></c></row>'
             '</sheetData></worksheet>')
    shared = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>time</t></si>'
              '<si><t>Coated 1.centre</t></si></sst>')
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
          '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/data.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)


def test_workbook_decode(spark):
    folder = scratch()
    _tiny_xlsx(f"{folder}/study.xlsx")
    h = decode_headers(spark, folder).collect()[0]
    assert list(h["header"]) == ["time", "Coated 1.centre", "Bare  x"]
    rows = decode_rows(spark, folder).orderBy("row_no").collect()
    assert [list(r["cells"]) for r in rows] == [[-190.504, None], [1.5, 2.0]]
    assert str(rows[0]["time"]) == "2023-03-15 12:00:00" and str(rows[1]["time"]) == "2023-03-15 12:00:01"


@pytest.mark.parametrize("name", ["plateau_report_a", "stable_runs", "notebook_plateau_study"])
def test_block_size_does_not_change_results(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    out = []
    for block in ("17", "300", "65536"):
        spark.conf.set("soakrun.block.rows", block)
        out.append(getattr(plateaus, name)(spark, folder).toPandas())
    spark.conf.unset("soakrun.block.rows")
    assert not mismatches(out[0], out[2]) and not mismatches(out[1], out[2])


def test_stored_row_order_does_not_matter(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    shuffled = scratch()
    for t in ("master_samples",):
        spark.read.parquet(f"{folder}/{t}.parquet").orderBy(F.rand(7)).repartition(5).write.parquet(f"{shuffled}/{t}.parquet")
    a = series.moving_average(spark, folder).toPandas()
    b = series.moving_average(spark, shuffled).toPandas()
    assert not mismatches(a, b)


@pytest.mark.parametrize("name", ["plateau_report_a", "rolling_median", "exponential_average"])
def test_plans_have_no_row_python(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    mod = plateaus if hasattr(plateaus, name) else series
    plan = getattr(mod, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "Window [" not in plan or "_blk" in plan or "_iblk" in plan or "rig_id" in plan


@pytest.mark.parametrize("name,job", [("master_samples", plateaus.live_plateau_report)])
def test_streams_read_a_table_of_many_files_like_one_file(spark, data_dir, name, job):
    source = f"{data_dir}/sf0.001"
    folder = run_dir(spark, "test-layout")
    for other in {name, "log_files"}:
        spark.read.parquet(f"{source}/{other}.parquet").repartition(5).write.parquet(f"{folder}/{other}.parquet")
    rows = sorted(map(repr, job(spark, source).collect()))
    assert rows and rows == sorted(map(repr, job(spark, folder).collect()))


def test_refused_files_are_recorded_once_without_accepted_ones(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.001/log_files.parquet")
    lines = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet")
    wh = Warehouse(run_dir(spark, "test-refused"))
    wh.create(spark.createDataFrame([], MASTER_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA))
    refused = I.rejected_files(files, wh.ledger(spark)).select("file_id")
    only_refused = files.join(refused, "file_id")
    expected = refused.count()
    for _ in range(2):
        assert J.ingest_once(spark, wh, only_refused, lines).files_ingested == 0
        assert expected and wh.rejected(spark).count() == expected


def _copies(spark, folder: str, copies: list[tuple]) -> None:
    """Listing rows made up for a test: (file_id, name, day, header or None)."""
    rows = [(i, 5, "main", name, dt.datetime(2024, 1, day), 1, header) for i, name, day, header in copies]
    listing = spark.createDataFrame(rows, FILES_SCHEMA).coalesce(1)
    listing.write.mode("append").parquet(folder)


@pytest.mark.parametrize("batches", [1, 2, 4])
def test_refused_file_leaves_its_name_to_a_later_copy(spark, batches):
    name, other = "LogFile_2024-01-02-00-00-00.csv", "LogFile_2024-01-01-00-00-00.csv"
    head = ["Time", "CTB-1", "CTA-1"]
    arrivals = [
        [(10, name, 1, None), (11, "notes.csv", 1, head)],
        [(12, name, 2, head), (13, name, 2, head)],
        [(14, other, 3, head), (15, name, 3, head)],
        [(16, name, 4, None), (17, "notes.csv", 4, head)],
    ]
    lines = [(f, n, ["0", str(20 + n), str(f)]) for f in range(10, 18) for n in range(3)]
    lines = spark.createDataFrame(lines, "file_id long, line_no long, cells array<string>")
    wh = Warehouse(run_dir(spark, "test-arrivals"))
    wh.create(spark.createDataFrame([], MASTER_SCHEMA), spark.createDataFrame([], LEDGER_SCHEMA))
    source, step = run_dir(spark, "test-listing"), len(arrivals) // batches
    for at in range(0, len(arrivals), step):
        _copies(spark, source, [copy for group in arrivals[at : at + step] for copy in group])
        rows = run_ingest_stream(spark, wh, source, lines, wh.path("ck")).orderBy("index_sample").collect()
    # Of two equally new copies the larger id counts; the late file with the earlier name follows.
    assert [(r["index_sample"], r["source_file"], r["coated_a_temp"], r["coated_b_temp"]) for r in rows] == [
        (n, name if n < 3 else other, 13.0 if n < 3 else 14.0, 20.0 + n % 3) for n in range(6)
    ]
    refused = {(r["file_id"], r["reason"]) for r in wh.rejected(spark).collect()}
    assert refused == {(10, "empty"), (11, "bad_name"), (17, "bad_name")}
    assert sorted(r["file_name"] for r in wh.ledger(spark).collect()) == [other, name]
