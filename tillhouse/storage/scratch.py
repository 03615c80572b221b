"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import HadoopFileSystem

MaterializeFn = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to storage and reads it back, like `materialize`."""


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_shared_scratch_dir(spark)}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back, truncating their lineage."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a `materialize` function whose output is deleted when the block exits."""
    scratch_dir = _get_shared_scratch_dir(spark)
    with HadoopFileSystem(spark, scratch_dir).draft(scratch_dir) as temp_dir:
        yield lambda rows: _write_and_read(rows, f"{temp_dir}/rows-{uuid4().hex}")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
