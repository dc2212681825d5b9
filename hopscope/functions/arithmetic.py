"""Integer arithmetic and rounding with well-defined semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, rint, when


def round_half_away(value: Column) -> Column:
    """Round a double to the nearest bigint, half away from zero, avoiding the decimal conversion in ``round``."""
    truncated = value.cast("long")
    return truncated + ((value - truncated) * 2).cast("long")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Spark's ``div`` truncates toward zero instead."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def divide_and_round(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide an integer by a positive integer, rounding once to ``decimals`` places, half away from zero."""
    scale = 10**decimals
    scaled_numerator = F.abs(numerator).cast("decimal(28,0)") * (2 * scale)
    scaled_quotient = call_function(
        "div", scaled_numerator + denominator, denominator * 2
    )
    return when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient) / float(
        scale
    )


def round_to_hundredths(value: Column) -> Column:
    """Round a double to two decimal places, half to even."""
    return rint(value * 100) / 100


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null integers in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
