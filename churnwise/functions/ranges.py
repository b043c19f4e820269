"""Finding the range that a value falls in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(bounds: Column, most: int, value: Column) -> Column:
    """How many of up to ``most`` ascending ``bounds`` lie strictly below a value, by binary search.

    A row takes about log2(most) comparisons, so more ranges cost next to nothing.
    """
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, most.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(bounds, low + step - 1) < value, low + step).otherwise(low))
