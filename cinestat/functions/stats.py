"""Means computed from the decimal value of each double.

A double such as 9.6 is stored as 9.5999999...; summing the binary values and
rounding the mean half up would turn 9.225 into 9.22. Casting each value to a
wide decimal first keeps its shortest decimal form, so the sum and mean are
exact and ``round`` (half up on decimals) gives the expected 9.23. The decimal
keeps 18 fractional digits and 20 integral digits; NaN is treated as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,18)"


def as_decimal(col: Column | str) -> Column:
    """The column as decimal(38,18) from its shortest decimal form; NaN becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c).cast(EXACT_DECIMAL)


def exact_mean(col: Column | str) -> Column:
    """Mean of the decimal values, as a double; NULL when no value is present."""
    return F.avg(as_decimal(col)).cast("double")


def rounded_mean(col: Column | str, digits: int = 2) -> Column:
    """Mean rounded half up to ``digits`` places from the exact decimal mean."""
    return F.round(F.avg(as_decimal(col)), digits).cast("double")


def whole_mean(col: Column | str) -> Column:
    """Mean of whole numbers of any size, as a double: their exact sum over their count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c.cast("decimal(28,0)")).cast("double"), F.count(c))
