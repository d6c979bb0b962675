"""Building blocks for expressions over arrays, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a ``value`` that is computed once, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. The distance looked back doubles, so no array takes quadratic time."""
    doublings = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(values) - 1, F.lit(1)))).cast("int")
    )
    distances = F.transform(doublings, lambda power: F.pow(2, power).cast("int"))

    def doubled(so_far: Column, distance: Column) -> Column:
        def extended(value: Column, place: Column) -> Column:
            return F.when(place < distance, value).otherwise(
                combine(F.get(so_far, place - distance), value)
            )

        return F.transform(so_far, extended)

    return F.aggregate(distances, values, doubled)
