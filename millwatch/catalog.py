"""Job discovery. A job is a public function whose first two parameters are ``spark`` and an input path."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from millwatch import plans, streaming

Job = Callable[..., DataFrame]


def jobs(
    inputs: tuple[str, ...] = ("data_dir", "csv_path"),
    packages: Iterable[ModuleType] = (plans, streaming),
) -> dict[str, Job]:
    """Return the jobs in ``packages`` whose input parameter is listed in ``inputs``, keyed by job name."""
    registry = {}
    for package in packages:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and leading_params in (
                    ["spark", input_param] for input_param in inputs
                ):
                    registry[name] = function
    return registry
