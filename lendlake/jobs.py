"""Registry of jobs that can be run by name.

A job is a public function whose first two parameters are `spark` and `source`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "streaming",
    "networks",
    "estimates",
    "models",
)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by name, in package order."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"lendlake.{package_name}")
        for mod_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(mod_info.name)
            jobs |= {
                name: job
                for name, job in vars(module).items()
                if _is_job(job, mod_info.name)
            }
    return jobs


def _is_job(candidate: object, module_name: str) -> bool:
    return (
        inspect.isfunction(candidate)
        and candidate.__module__ == module_name
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "source"]
    )
