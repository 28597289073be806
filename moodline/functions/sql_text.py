"""Helpers for rendering large lists of literals as Spark SQL strings.

``Column.isin`` sends its values to the JVM one at a time, which takes seconds for a lexicon.
The equivalent SQL predicate needs one JVM call and compiles to the same hash-set lookup.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr

_ESCAPES = {code: f"\\u{code:04x}" for code in range(128) if not chr(code).isalnum()}


def literal(value: str) -> str:
    """Build a SQL string literal. Escaping ASCII symbols also prevents ``${...}`` substitution."""
    return f"'{value.translate(_ESCAPES)}'"


def is_in_sql(name: str, values: Iterable[str]) -> str:
    """Build a SQL predicate testing if the column or lambda variable ``name`` is in ``values``."""
    in_list = ", ".join(map(literal, values))
    return f"({name} IN ({in_list}))" if in_list else "false"


def filter_array(array: Column | str, predicate: str) -> Column:
    """Filter an array with a ``predicate`` written as a SQL lambda function."""
    return call_function("filter", array, expr(predicate))


def double_array_sql(values: Iterable[float]) -> str:
    """Build a SQL array literal of doubles. All values must be finite."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
