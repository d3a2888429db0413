"""Evaluation of long formulas as a chain of named intermediate columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def derive_columns(
    rows: DataFrame, *steps: Mapping[str, str], **constants: float
) -> DataFrame:
    """Add each step's columns in order, from SQL expressions that may reference the columns of earlier steps.

    Naming the intermediate values keeps the plan size linear in the length of the formula, whereas inlining them
    would grow it exponentially. A `{name}` placeholder is replaced by the constant of that name, as a double literal.
    """
    literals = {name: f"({float(value)!r}D)" for name, value in constants.items()}
    for step in steps:
        rows = rows.withColumns(
            {name: expr(sql.format(**literals)) for name, sql in step.items()}
        )
    return rows
