"""Run a DAG of tasks concurrently in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """A callable and the names of the upstream tasks that must succeed before it starts."""

    run: Callable[[], Any]
    needs: Sequence[str] = ()


class WorkflowError(RuntimeError):
    """Raised when tasks fail. `failed` holds their errors; `blocked` lists skipped downstream tasks."""

    def __init__(
        self, failed: Mapping[str, BaseException], blocked: Iterable[str]
    ) -> None:
        self.failed = dict(failed)
        self.blocked = sorted(blocked)
        causes = "; ".join(f"{name}: {error}" for name, error in failed.items())
        super().__init__(
            f"Failed: {causes}. Blocked: {', '.join(self.blocked) or 'nothing'}"
        )


class _UpstreamFailedError(Exception):
    pass


def run_tasks(
    spark: SparkSession, tasks: Mapping[str, Task], targets: Sequence[str]
) -> dict[str, Any]:
    """Run the `targets` and their dependencies, each as soon as its upstream tasks succeed.

    Returns each task's result. On failure, raises `WorkflowError` after all runnable tasks finish.
    """
    if unknown := [name for name in targets if name not in tasks]:
        raise ValueError(
            f"Unknown tasks: {', '.join(unknown)}. Choose from {', '.join(tasks)}"
        )
    futures: dict[str, Future] = {}

    def run_when_ready(name: str, upstream_futures: list[Future]) -> Any:
        if any(future.exception() for future in upstream_futures):
            raise _UpstreamFailedError(name)
        spark.sparkContext.setJobDescription(name)
        result = tasks[name].run()
        log.info("%s: %s", name, "done" if result is None else result)
        return result

    def submit_task(name: str) -> Future:
        if name not in futures:
            upstream_futures = [
                submit_task(dependency) for dependency in tasks[name].needs
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), name, upstream_futures
            )
        return futures[name]

    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for target in targets:
            submit_task(target)

    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    failed = {
        name: error
        for name, error in errors.items()
        if not isinstance(error, _UpstreamFailedError)
    }
    if failed:
        raise WorkflowError(failed, errors.keys() - failed.keys()) from next(
            iter(failed.values())
        )
    return {name: future.result() for name, future in futures.items()}
