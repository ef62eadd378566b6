"""Job discovery. A job is a public function whose first two parameters are `spark` and `source`."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "warehouse",
    "sources",
    "quality",
    "incremental",
    "streaming",
    "reports",
    "models",
    "steps",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job defined in `JOB_PACKAGES`, keyed by name."""
    packages = [import_module(f"starforge.{name}") for name in JOB_PACKAGES]
    modules = [
        import_module(module.name)
        for package in packages
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
        and not name.startswith("_")
    }
