"""Let-bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every reference, and for every element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]
