"""Whitespace tokens and delimiter splits.

Java's ``\\s`` knows six whitespace characters; Python's ``str.split()`` splits
on 29. The class below lists those 29 code points: U+0009-U+000D,
U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
U+202F, U+205F and U+3000 (the ideographic space of Chinese text).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
#: The same 29 characters as a string.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of all 29 kinds."""
    return F.btrim(_col(col), F.lit(WHITESPACE))


def tokens(col: Column | str) -> Column:
    """Array of the whitespace tokens of ``col``; empty tokens are removed.

    Case and punctuation are kept. NULL text gives a NULL array, which
    ``explode`` turns into no rows.
    """
    return F.filter(F.split(_col(col), WHITESPACE_RUN), lambda t: t != F.lit(""))


def split_on(col: Column | str, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, keeping empty pieces.

    ``split`` takes a regular expression, so the delimiter is quoted; ``a//b/``
    gives ``[a, "", b, ""]``, ``""`` gives ``[""]`` and NULL gives NULL.
    """
    return F.split(_col(col), re.escape(delimiter), -1)
