"""Discover the library's queries and tables so that the CLI can look them up by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from linernotes import plans, streaming
from linernotes.schemas import Table


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions with the signature `(spark, data_dir, ...) -> DataFrame`, keyed by name."""
    queries = {}
    for name, member in _iter_module_members():
        if inspect.isfunction(member):
            signature = inspect.signature(member)
            if (
                list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
            ):
                queries[name] = member
    return dict(sorted(queries.items()))


def all_tables() -> dict[str, Table]:
    """Return all tables that a job declares or imports, keyed by name."""
    return {
        member.name: member
        for _, member in _iter_module_members()
        if isinstance(member, Table)
    }


def _iter_module_members() -> Iterator[tuple[str, object]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            yield from (
                item
                for item in vars(import_module(module.name)).items()
                if not item[0].startswith("_")
            )
