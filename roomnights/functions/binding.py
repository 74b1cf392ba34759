"""Let-binding for reusing a computed value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]
