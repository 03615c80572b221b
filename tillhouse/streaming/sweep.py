"""Run a streaming query until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillhouse.jobs.handover import append_and_publish_changes
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.spec import TableSpec

Result = TypeVar("Result")

# PySpark starts its callback server on first use, and that initialization is not thread-safe.
_QUERY_START_LOCK = Lock()


def process_available_batches(
    lake: Lakehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], Result],
) -> list[Result]:
    """Call `process_batch` on each pending micro-batch of the stream and return the results.

    An interrupted batch is replayed with the same rows and the same *load ID*, the second argument
    of `process_batch`, which tables use as an idempotency key to detect duplicate writes. An
    exception raised by `process_batch` stops the stream and is re-raised here unwrapped.
    """
    checkpoint_dir = lake.checkpoint_folder(stream_name)
    checkpoint_id = _get_checkpoint_id(lake, checkpoint_dir)
    results: list[Result] = []
    failures: list[Exception] = []

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            results.append(
                process_batch(batch_df, f"{stream_name}-{checkpoint_id}-{batch_id:08d}")
            )
        except Exception as error:
            failures.append(error)
            raise

    with _QUERY_START_LOCK:
        writer = stream_df.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not failures:
            raise
    finally:
        query.stop()
    if failures:
        raise failures[0]
    return results


def append_stream_to_table(
    lake: Lakehouse,
    stream_df: DataFrame,
    spec: TableSpec,
    refresh_downstream: Callable[[], object],
) -> None:
    """Append each batch to a versioned table exactly once, calling `refresh_downstream` after each.

    `refresh_downstream` brings a derived result up to date with that table. It is also called when
    no batches are pending, because another consumer may have appended to the table in the meantime.
    """

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        table = lake.table(spec)
        if table.notes.get("last_load") != load_id:
            append_and_publish_changes(table, batch_df, {"last_load": load_id})
        refresh_downstream()

    if not process_available_batches(lake, spec.name, stream_df, append_batch):
        refresh_downstream()


def _get_checkpoint_id(lake: Lakehouse, checkpoint_dir: str) -> str:
    """Get or create the checkpoint's ID, which keeps load IDs unique when batch IDs restart."""
    fs = HadoopFileSystem(lake.spark, checkpoint_dir)
    path = f"{checkpoint_dir}/identity.json"
    if not fs.exists(path):
        fs.write_json(path, uuid4().hex[:12])
    return fs.read_json(path)
