"""Exact money arithmetic as Column expressions.

Amounts are decimals end to end; rounding is half away from zero (Spark's decimal
``round``), and ratios are computed in decimal so cents never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstack.schema import AVG_AMOUNT, LINE_AMOUNT, TOTAL_AMOUNT


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity × unit_price, exact, rounded half away from zero to the cent.

    NULL when a factor is NULL or when the result does not fit decimal(12,2).
    """
    return F.round(quantity.cast("decimal(10,0)") * unit_price, 2).try_cast(LINE_AMOUNT)


def money_sum(col: Column | str) -> Column:
    """Exact sum of cent amounts as decimal(14,2); a sum that does not fit raises an error."""
    total = F.sum(col)
    fitting = total.try_cast(TOTAL_AMOUNT)
    too_large = F.raise_error(F.lit("an amount total does not fit decimal(14,2)")).cast(TOTAL_AMOUNT)
    return F.when(total.isNotNull() & fitting.isNull(), too_large).otherwise(fitting)


def per_unit_to_cent(total: Column, count: Column) -> Column:
    """total / count rounded half up to the cent; NULL when count is 0 or NULL."""
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), 2).cast(AVG_AMOUNT)


def mean_to_cent(col: Column | str, dtype=TOTAL_AMOUNT) -> Column:
    """Aggregate: exact mean of a decimal column, rounded half up to the cent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.try_divide(F.sum(c), F.count(c).cast("decimal(20,0)")), 2).cast(dtype)


def _hundredths(part: Column, whole: Column) -> Column:
    """100 × part / whole for whole numbers, half away from zero to 2 decimals, in one exact division."""
    part, whole = part.cast("decimal(28,0)"), whole.cast("decimal(28,0)")
    size = F.call_function("div", F.abs(part) * 20000 + F.abs(whole), F.nullif(F.abs(whole), F.lit(0)) * 2)
    signed = F.when((part < 0) != (whole < 0), -size).otherwise(size)
    return F.coalesce(signed, F.lit(0)).cast("double") / 100


def percent(part: Column, whole: Column) -> Column:
    """100 × part / whole of two counts, half away from zero to 2 decimals, as double; 0 when whole is 0."""
    return _hundredths(part, whole)


def share_percent(part: Column, whole: Column) -> Column:
    """The same for amounts of money, compared in cents."""
    return _hundredths(part * 100, whole * 100)
