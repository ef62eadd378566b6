"""Submit independent Spark actions concurrently, so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `task` on a small number of items, one thread each, and return the results keyed by item."""
    items = list(items)
    if len(items) < 2:
        return {item: task(item) for item in items}
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(task), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


class OnceCache(Generic[Result]):
    """Thread-safe cache that computes each key's value once, on first access."""

    def __init__(
        self,
        compute: Callable[..., Result],
        initial_values: Mapping[str, Result] | None = None,
    ) -> None:
        self._compute = compute
        self._values = dict(initial_values or {})
        self._locks: dict[Hashable, Lock] = {}

    def __call__(self, key: Hashable) -> Result:
        with self._locks.setdefault(key, Lock()):
            if key not in self._values:
                self._values[key] = self._compute(key)
            return self._values[key]
