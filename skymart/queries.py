"""Query discovery for the command line."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from skymart import plans, streaming


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries in ``plans`` and ``streaming``, keyed by name.

    A query is a public function that requires only ``spark`` and ``source`` and returns a DataFrame.
    """
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries
