"""Discovery of jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmill import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Find all `name(spark, data_dir, ...)` entry points in `plans` and `streaming` that return a DataFrame."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if module.name.endswith("_sql"):
                continue
            members = vars(importlib.import_module(module.name)).items()
            registry |= {
                name: job
                for name, job in members
                if _is_job(job, module.name) and not name.startswith("_")
            }
    return registry


def options(job: Job) -> dict[str, object]:
    """Return the job's parameters after `spark` and `data_dir`, mapped to their defaults."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
        and inspect.Parameter.empty not in options(member).values()
    )
