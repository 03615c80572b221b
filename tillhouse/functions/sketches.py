"""HyperLogLog distinct-count sketches, which are compact, mergeable and duplicate-insensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KiB per sketch and a standard error of about 0.8%.
LOG2_REGISTERS = 14


def hash_for_sketch(column: str) -> Column:
    """Hash non-null values so a sketch accepts any type and does not skip empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(hash_for_sketch(column), LOG2_REGISTERS)


def estimate_distinct_from_sketches(sketch: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))
