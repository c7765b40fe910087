"""Scalar column functions: reading cleanup, clocks, rounding, p-values."""
