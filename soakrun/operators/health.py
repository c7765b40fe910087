"""Thermocouple health: missing readings, outliers and offsets from replicates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soakrun.operators.blocks import BLK, CORE, with_halo
from soakrun.operators.cells import readings
from soakrun.operators.logs import GROUPS, channel_cells
from soakrun.operators.windows import centred_reach

COUNTS = ["readings", "missing", "outliers", "compared"]


def channel_health(lines: DataFrame, files: DataFrame, width: int, threshold: float, block: int) -> DataFrame:
    """Per rig and channel: files, readings, missing readings, outliers and mean
    offset from the replicates.

    An outlier strays by ``threshold`` or more from the centred median of ``width``
    lines of its file at the same header position. The offset is taken from the
    mean of the channel's group on lines where at least two of the group's sensors
    read; it is NULL for a channel without such lines. The lines are read once:
    each block of a file's lines is judged as one matrix."""
    columns = ["rig_id", "file_id", "header", "line_no", "cells"]
    blocks = with_halo(channel_cells(lines, files).select(*columns), "line_no", block, *centred_reach(width))

    def judge(lines: pa.Table) -> pa.Table:
        lines = lines.sort_by("line_no").combine_chunks()
        header = lines.column("header")[0].as_py()
        names = header[1:]
        values = readings(lines.column("cells").combine_chunks(), len(header))[:, 1:]
        own = np.asarray(lines.column(CORE))
        middle = pd.DataFrame(values).rolling(width, center=True, min_periods=1).median().to_numpy()[own]
        values = values[own]
        offset = np.full(values.shape, np.nan)
        for _, prefix in GROUPS:
            group = np.array([(name or "").startswith(prefix) for name in names], dtype=bool)
            together = (~np.isnan(values[:, group])).sum(axis=1) > 1
            part = values[np.ix_(together, group)]
            offset[np.ix_(together, group)] = part - np.nanmean(part, axis=1, keepdims=True)
        n = len(names)
        return pa.table(
            {
                "rig_id": pa.repeat(lines.column("rig_id")[0], n),
                "file_id": pa.repeat(lines.column("file_id")[0], n),
                "channel": pa.array(names, pa.string()),
                "readings": np.full(n, len(values)),
                "missing": np.isnan(values).sum(axis=0),
                "outliers": (np.abs(values - middle) >= threshold).sum(axis=0),
                "compared": (~np.isnan(offset)).sum(axis=0),
                "offset": np.nansum(offset, axis=0),
            }
        )

    schema = "rig_id long, file_id long, channel string, " + ", ".join(f"{c} long" for c in COUNTS) + ", offset double"
    judged = blocks.groupBy("file_id", BLK).applyInArrow(judge, schema).filter("readings > 0")
    by_file = judged.groupBy("rig_id", "channel", "file_id").agg(*[F.sum(c).alias(c) for c in [*COUNTS, "offset"]])
    return by_file.groupBy("rig_id", "channel").agg(
        F.count("file_id").alias("files"),
        *[F.sum(c).alias(c) for c in COUNTS[:3]],
        F.try_divide(F.sum("offset"), F.sum("compared")).alias("mean_offset"),
    )
