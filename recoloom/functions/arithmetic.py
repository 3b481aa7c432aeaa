"""Arithmetic helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, least, lit, pmod


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return greatest(lit(low), least(lit(high), value))
