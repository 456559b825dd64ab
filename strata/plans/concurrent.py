"""Run independent Spark jobs at the same time from driver threads."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run each task in its own thread; return per name its result or the exception it raised.

    Spark schedules jobs submitted from several threads concurrently, so
    small independent jobs fill cores a large job leaves idle.
    """
    results: dict[str, object] = {}
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:  # the caller decides, in its own order
                results[name] = exc
    return results


def results_or_raise(results: dict[str, object]) -> dict[str, object]:
    for value in results.values():
        if isinstance(value, BaseException):
            raise value
    return results
