"""Column expression helpers for processing entire texts inside the JVM."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum the integer expression ``term`` over an array, returning 0 if the array is empty."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + term(value)
    )


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    Arrays are immutable, so appending one total at a time would take quadratic time. A
    Hillis-Steele scan doubles the stride instead, taking a logarithmic number of linear passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values, scan)


def integer_array_literal(values: np.ndarray) -> Column:
    """Build a literal lookup array, encoded as one string so it reaches the JVM in one call."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast("array<int>")
