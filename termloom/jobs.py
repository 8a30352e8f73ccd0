"""Discovery of batch and streaming jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from termloom import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def whole_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that require no arguments besides ``spark`` and ``data_dir``."""

    def has_defaults(job: Callable[..., DataFrame]) -> bool:
        params = list(inspect.signature(job).parameters.values())[2:]
        return all(param.default is not param.empty for param in params)

    return {name: job for name, job in all_jobs().items() if has_defaults(job)}
