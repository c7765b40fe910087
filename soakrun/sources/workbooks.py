"""Spreadsheet workbook files (xlsx) decoded into rows on the executors.

A folder of workbooks is listed with Spark's ``binaryFile`` source; each
file is decoded inside a task (first sheet, first row as the header) with
the standard library's zip and XML readers, so many studies decode in
parallel and no file passes through the driver. The first column holds the
sample time (a spreadsheet date serial), the others the channel readings.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of spreadsheet date serials (1900 date system).
SERIAL_EPOCH = pd.Timestamp("1899-12-30")

ROW_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("row_no", LongType()),
    StructField("time", TimestampNTZType()), StructField("cells", ArrayType(DoubleType())),
])
HEADER_SCHEMA = StructType([StructField("file_name", StringType()), StructField("header", ArrayType(StringType()))])


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rid = wb.find(f"{MAIN}sheets/{MAIN}sheet").get(f"{REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{PKG}Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{MAIN}t")) for si in root.findall(f"{MAIN}si")]


def sheet_rows(content: bytes) -> Iterator[dict[int, object]]:
    """Rows of the first sheet as {column index: value}; strings as text,
    numbers as float, empty cells absent."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        with z.open(_first_sheet(z)) as f:
            for _, el in ET.iterparse(f, events=("end",)):
                if el.tag != f"{MAIN}row":
                    continue
                row: dict[int, object] = {}
                for c in el.findall(f"{MAIN}c"):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value: object = "".join(t.text or "" for t in c.iter(f"{MAIN}t"))
                    else:
                        v = c.find(f"{MAIN}v")
                        if v is None or v.text is None:
                            continue
                        value = shared[int(v.text)] if kind == "s" else v.text if kind in ("str", "e") else float(v.text)
                    row[_col_index(c.get("r"))] = value
                el.clear()
                yield row


def _serial_to_time(v: object):
    if not isinstance(v, float):
        return None
    return SERIAL_EPOCH + pd.to_timedelta(round(v * 86400 * 1_000_000), unit="us")


def _decode(batches: Iterator[pd.DataFrame], header_only: bool) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            rows = sheet_rows(bytes(content))
            head = next(rows, {})
            width = max(head) + 1 if head else 0
            header = [str(head.get(i, "")) for i in range(width)]
            if header_only:
                yield pd.DataFrame({"file_name": [name], "header": [header]})
                continue
            out = {"file_name": [], "row_no": [], "time": [], "cells": []}
            for i, r in enumerate(rows):
                out["file_name"].append(name)
                out["row_no"].append(i)
                out["time"].append(_serial_to_time(r.get(0)))
                out["cells"].append([r.get(j) if isinstance(r.get(j), float) else None for j in range(1, width)])
            yield pd.DataFrame(out)


def _files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def decode_rows(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per data row of every workbook's first sheet:
    file_name, row_no (0-based), time, cells (readings after the time column)."""
    return _files(spark, folder, glob).mapInPandas(lambda it: _decode(it, False), ROW_SCHEMA)


def decode_headers(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """The header row of every workbook's first sheet."""
    return _files(spark, folder, glob).mapInPandas(lambda it: _decode(it, True), HEADER_SCHEMA)


__all__ = ["decode_rows", "decode_headers", "sheet_rows", "F"]
