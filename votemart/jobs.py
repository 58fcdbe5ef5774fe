"""Discover the package's jobs: public functions whose first two parameters are ``spark`` and ``input_dir``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from votemart import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, member: object, module_name: str) -> bool:
    if (
        name.startswith("_")
        or not inspect.isfunction(member)
        or member.__module__ != module_name
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs keyed by name, in module order."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: member
        for module_name in module_names
        for name, member in vars(import_module(module_name)).items()
        if _is_job(name, member, module_name)
    }
