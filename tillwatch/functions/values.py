"""Missing values, guarded arithmetic and calendar days."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillwatch.schema import LABEL, TRANSACTIONS

MICROS_PER_DAY = 86_400_000_000


def finite_or_null(value: Column) -> Column:
    """`value`, with NaN and both infinities turned into null. NaN sorts above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def number(name: str, if_missing: float | None = None) -> Column:
    """A column as a double, flags as 1 and 0. Null, NaN and infinite values are missing."""
    value = f"double(`{name}`)"
    fallback = "NULL" if if_missing is None else f"{if_missing}D"
    return F.expr(f"if(abs({value}) < double('inf'), {value}, {fallback})")


def stored_value(name: str) -> Column:
    """A transaction column in its stored type, null when missing."""
    can_be_nan = isinstance(TRANSACTIONS[name].dataType, DoubleType)
    return number(name).alias(name) if can_be_nan else F.col(name)


def is_fraud() -> Column:
    """Whether the row is fraud; every label other than 1 is the legitimate class."""
    return F.col(LABEL) == 1


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """A ratio that is 0 where it would be undefined, as classification reports have it."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(ratio: Fraction, decimals: int) -> float:
    """A ratio rounded half up, without the error of rounding a binary fraction."""
    return math.floor(ratio * 10**decimals + Fraction(1, 2)) / 10**decimals


def null_as_false(condition: Column) -> Column:
    """`condition`, with unknown taken as false."""
    return F.coalesce(condition, F.lit(False))


def sum_or_zero(count: Column | str) -> Column:
    """The sum of a count column; 0 rather than null for an empty group."""
    return F.coalesce(F.sum(count), F.lit(0))


def sigmoid(margin: Column) -> Column:
    """Log-odds as a probability."""
    return 1 / (1 + F.exp(-margin))


def utc_day(name: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    micros = f"unix_micros(`{name}`)"
    midnight = f"({micros} - pmod({micros}, {MICROS_PER_DAY}))"
    return F.expr(f"date_from_unix_date(int({midnight} div {MICROS_PER_DAY}))")
