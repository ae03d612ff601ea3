"""DataFrame helpers for running several independent writes at once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions from several threads and return their results.

    Spark schedules jobs submitted from different threads side by side, so small
    writes that do not depend on each other share the cluster instead of queueing.
    The first failure is raised after all tasks have finished.
    """
    if len(tasks) == 1:
        name, fn = next(iter(tasks.items()))
        return {name: fn()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
