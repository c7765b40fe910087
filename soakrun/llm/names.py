"""Names for working columns beside a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
