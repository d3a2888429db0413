"""Helpers for literals and let-bindings in column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal. Unlike `lit`, this needs one JVM call regardless of length and supports structs."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def map_literal(values: dict, value_type: str) -> Column:
    """Build a string-keyed map literal, like `array_literal`. Spark map lookups are linear, so keep it small."""
    return from_json(lit(json.dumps(values)), f"map<string,{value_type}>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once per row however often `func` references it."""
    return transform(array(value), func)[0]
