"""Heat-ups of a test, found as peaks in the heating rate."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from soakrun.operators.blocks import BLK, Arrays, blocked_arrays
from soakrun.operators.peaks import local_maxima, prominences, spaced_peaks
from soakrun.operators.series import KEYS
from soakrun.operators.windows import first_difference, frame_mean, trailing_reach
from soakrun.plans.common import series
from soakrun.plans.plateaus import masked_and_smoothed
from soakrun.plans.series import GRADIENT_SMOOTH
from soakrun.session import block_rows, persisted, written

LEAST_RATE = 0.08
LEAST_PROMINENCE = 0.05
PEAK_DISTANCE = 300
START_ROWS = 50


def heating_rates(samples: DataFrame, block: int) -> DataFrame:
    """The smoothed change of coated_a per sample (``rate``), outliers masked, and
    the sample number ``START_ROWS`` rows earlier (``start_index``)."""
    cols, smooth, (before, after) = masked_and_smoothed(["coated_a_temp"])
    reach = trailing_reach(GRADIENT_SMOOTH)

    def fn(x: Arrays) -> Arrays:
        rate = frame_mean(first_difference(smooth(x)["coated_a_temp"]), reach)
        earlier = np.maximum(np.arange(len(rate)) - START_ROWS, 0)
        return {"rate": rate, "start_index": x["index_sample"][earlier]}

    columns = samples.select(*KEYS, "seq", "index_sample", "coated_a_temp")
    return blocked_arrays(
        columns, KEYS, "seq", block, max(before + GRADIENT_SMOOTH, START_ROWS), after, [*cols, "index_sample"], fn,
        {"rate": DoubleType(), "start_index": LongType()},
    ).drop(BLK, "coated_a_temp")


def heat_up_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per heat-up: where the heating rate peaks, where it started and how
    far the peak stands out."""
    block = block_rows(spark)
    rates = heating_rates(series(spark, folder), block)
    with persisted(rates):
        peaks = spaced_peaks(local_maxima(rates, KEYS, "seq", "rate", LEAST_RATE, block), KEYS, PEAK_DISTANCE, block)
        peaks = written(spark, peaks, "heating-peaks")
        peaks = prominences(peaks, rates, KEYS, "seq", "rate", block).filter(F.col("prominence") >= LEAST_PROMINENCE)
        located = peaks.withColumnRenamed("peak", "seq").join(rates, [*KEYS, "seq"])
        return written(spark, located.select(
            "rig_id", F.col("index_sample").alias("peak_index"), "start_index", F.col("rate").alias("peak_rate"), "prominence"
        ), "heat_up_peaks")
