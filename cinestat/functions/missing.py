"""What counts as a missing value.

A value is missing when it is NULL, or NaN in a floating-point column. Raw text
feeds also spell missing values as tokens; the loader of the catalogue treats
the tokens below (the default missing-value spellings of pandas' CSV reader) as
missing when a field equals one exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Missing-value tokens of pandas.read_csv, matched exactly and case-sensitively.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def is_missing(col: Column | str, data_type: DataType | None = None) -> Column:
    """True when ``col`` is NULL, or NaN for float and double columns."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_if_token(col: Column | str, tokens: list[str] = NA_TOKENS) -> Column:
    """NULL where the whole value equals a missing-value token, else the value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def present_text(col: Column | str, tokens: list[str] = NA_TOKENS) -> Column:
    """True when a raw text field is neither NULL nor, once trimmed, a token."""
    from cinestat.functions.text import strip_ws

    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~strip_ws(c).isin(*tokens)
