"""Ratio and rate expressions used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide, when


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` rounded half to even at two decimal places.

    Scaling before dividing keeps ties exactly representable in floating point: 57.5 is exact, but 0.575 is not.
    """
    return rint(try_divide(numerator * 100, denominator)) / 100


def per_100k(cases: Column, population: Column) -> Column:
    """Return cases per 100,000 residents, or null if the population is not positive."""
    return when(population > 0, cases * 100_000 / population)
