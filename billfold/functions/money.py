"""Exact arithmetic on monetary amounts.

Amounts are decimals with a scale of 10, so totals never depend on row order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, try_divide, when
from pyspark.sql.types import DecimalType

SCALE = 10
MONEY_TYPE = f"decimal(28,{SCALE})"
# Two digits below Spark's maximum precision, at which adding two totals would lose a decimal place.
TOTAL_TYPE = f"decimal(36,{SCALE})"

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"


def parse_amount(text: Column) -> Column:
    """Parse a decimal, rounding half up to ten places. Return null for invalid input or magnitudes >= 1e18."""
    amount = text.try_cast(MONEY_TYPE)
    # Rescaling a number such as 1e-999999999 digit by digit would stall the task.
    rounds_to_zero = F.abs(text.try_cast("double")) < 10.0 ** -(SCALE + 1)
    return when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), amount).when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}[eE][+-]?\d+\z"),
        when(rounds_to_zero, 0).otherwise(amount),
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, or zero if there are none."""
    return or_zero(total(amount))


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero or either operand is null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return `amount * weight / total_weight`, rounded half up to ten decimal places.

    Weights must be integers with `0 <= weight <= total_weight`. Spark keeps only six decimal places when
    dividing high-precision decimals, so the calculation uses unscaled integers.
    """
    unscaled_amount = (F.abs(amount) * 10**SCALE).cast(_INTEGER_DECIMAL_TYPE)
    remainder_share = _floor_divide(
        unscaled_amount % total_weight * weight * 2 + total_weight, total_weight * 2
    )
    unscaled_share = (
        _floor_divide(unscaled_amount, total_weight) * weight + remainder_share
    )
    share = concat(unscaled_share.cast("string"), lit(f"E-{SCALE}")).cast(MONEY_TYPE)
    return (
        when(weight == total_weight, amount).when(amount < 0, -share).otherwise(share)
    )


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return ((dividend - dividend % divisor) / divisor).cast(_INTEGER_DECIMAL_TYPE)


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final result to double, the type that charting tools expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
