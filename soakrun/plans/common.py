"""Shared plumbing for jobs: table loading and the master series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soakrun.operators.series import master_series as build_series
from soakrun.session import block_rows
from soakrun.sources.tables import table


def series(spark: SparkSession, folder: str, block: int | None = None) -> DataFrame:
    """The master series of the master table in ``folder``."""
    return build_series(table(spark, folder, "master_samples"), block_rows(spark, block))


# The master series in SQL: NaN and infinities as NULL, one copy per
# (rig_id, index_sample) chosen by the stated sort, seq = rank in the rig.
MASTER_SERIES_SQL = """
WITH clean AS (
  SELECT rig_id, index_sample, source_file, time,
    CASE WHEN isnan(coated_a_temp) OR isinf(coated_a_temp) THEN NULL ELSE coated_a_temp END AS coated_a_temp,
    CASE WHEN isnan(coated_b_temp) OR isinf(coated_b_temp) THEN NULL ELSE coated_b_temp END AS coated_b_temp,
    CASE WHEN isnan(bare_a_temp) OR isinf(bare_a_temp) THEN NULL ELSE bare_a_temp END AS bare_a_temp,
    CASE WHEN isnan(bare_b_temp) OR isinf(bare_b_temp) THEN NULL ELSE bare_b_temp END AS bare_b_temp
  FROM master_samples
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rig_id, index_sample ORDER BY source_file NULLS LAST,
    coated_b_temp NULLS LAST, coated_a_temp NULLS LAST, bare_a_temp NULLS LAST, bare_b_temp NULLS LAST) AS rn
  FROM clean
)
SELECT rig_id, row_number() OVER (PARTITION BY rig_id ORDER BY index_sample) - 1 AS seq, index_sample,
  source_file, time, coated_a_temp, coated_b_temp, bare_a_temp, bare_b_temp
FROM ranked WHERE rn = 1
"""


def over_series(sql: str) -> str:
    """Prefix a query with the master series as the view ``series``."""
    return f"WITH series AS ({MASTER_SERIES_SQL})\n{sql}"
