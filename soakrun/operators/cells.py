"""Readings of whole logger lines as matrices, for Arrow functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from soakrun.functions.columns import DECIMAL_PATTERN


def readings(cells: pa.ListArray, columns: int) -> np.ndarray:
    """The first ``columns`` cells of every line as numbers, by the rules of
    :func:`soakrun.functions.columns.parse_reading`; NaN where a line has no
    reading."""
    text = pc.utf8_trim(cells.flatten(), " ")
    is_number = pc.match_substring_regex(text, DECIMAL_PATTERN).fill_null(False)
    value = np.asarray(pc.if_else(is_number, text, "nan").to_pylist(), dtype=object).astype(float)
    sizes = np.asarray(pc.list_value_length(cells).fill_null(0))
    line = np.repeat(np.arange(len(cells)), sizes)
    place = np.arange(len(value)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.full((len(cells), columns), np.nan)
    bound = place < columns
    out[line[bound], place[bound]] = np.where(np.isfinite(value), value, np.nan)[bound]
    return out
