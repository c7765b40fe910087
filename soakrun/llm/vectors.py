"""Vectors of whole numbers from Arrow list columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Components are cut to this size after scaling, so that the squared distance
#: of two vectors of up to 64 components fits a long.
LARGEST = 1 << 27


def whole_matrix(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a list column are complete, and these as a matrix of
    ``floor(scale * x)``.

    A vector is left out if it is null or holds a null or non-finite component.
    Shorter vectors are filled up with zeros to ``width``; none may be longer.
    """
    sizes = np.asarray(pc.list_value_length(column).fill_null(0))
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(column), width))
    matrix[row, place] = flat
    complete = np.asarray(column.is_valid()) & np.isfinite(matrix).all(axis=1)
    whole = np.floor(matrix[complete] * scale).clip(-LARGEST, LARGEST)
    return np.flatnonzero(complete), whole.astype(np.int64)


def floor_means(sums: list[int], count: int) -> list[int]:
    """Componentwise means, rounded down exactly."""
    return [total // count for total in sums]
