"""Arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column | str, data_type: str = "double") -> Column:
    """Return the sum of the array's elements as ``data_type``."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def suffix_sums(values: Column | str) -> Column:
    """Return the suffix sum at each position, followed by a zero. Intended for short arrays."""
    return F.aggregate(
        F.reverse(values),
        F.array(F.lit(0.0)),
        lambda acc, x: F.concat(F.array(acc[0] + x), acc),
    )
