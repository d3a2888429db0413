"""Discovery of the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentlens import plans

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "tables"]
        and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Return, by name, every public function in this package that takes `(spark, tables)` and returns a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, "rentlens.plans.")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }
