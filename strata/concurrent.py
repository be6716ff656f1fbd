"""Running independent Spark jobs side by side from driver threads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

log = logging.getLogger(__name__)

T = TypeVar("T")


class TasksFailedError(RuntimeError):
    """Some of a set of independent tasks failed; the others ran to the end."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(f"failed: {sorted(failures)}")
        self.failures = dict(failures)


def run_side_by_side(tasks: Mapping[str, Callable[[], T]], max_parallel: int = 4) -> dict[str, T]:
    """Run independent tasks, each submitting its own Spark jobs, on a thread pool.

    Spark schedules jobs submitted from different threads of one session
    concurrently, so small jobs fill the cluster together instead of one
    after another.  Every task runs to its end even when another fails.  A
    single failure is then raised unchanged, so callers can catch its own
    type; several are raised together as :class:`TasksFailedError`.
    """
    results: dict[str, T] = {}
    failures: dict[str, BaseException] = {}
    workers = max(1, min(max_parallel, len(tasks)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {pool.submit(fn): name for name, fn in tasks.items()}
        for future in as_completed(futures):
            name = futures[future]
            exc = future.exception()
            if exc is None:
                results[name] = future.result()
            else:
                log.error("%s failed: %s", name, exc)
                failures[name] = exc
    if len(failures) == 1:
        raise next(iter(failures.values()))
    if failures:
        raise TasksFailedError(failures) from next(iter(failures.values()))
    return results
