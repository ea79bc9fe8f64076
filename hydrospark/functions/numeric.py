"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(x: Column, decimals: int) -> Column:
    """Round half to even at ``decimals`` places, like NumPy's ``round``.

    Spark's ``round`` rounds half up; ``rint`` on the scaled value rounds ties
    to even. Adding 0.0 turns a negative zero into a positive one.
    """
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ramp(start: float, end: float, k: Column, n: Column) -> Column:
    """The k-th of n evenly spaced values from ``start`` to ``end``.

    A one-point ramp takes its start value, as ``numpy.linspace`` does.
    """
    frac = F.coalesce(F.try_divide(k.cast("double"), (n - 1).cast("double")), F.lit(0.0))
    return F.lit(float(start)) + F.lit(float(end - start)) * frac
