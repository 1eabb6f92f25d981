"""Text and number coercions used when staging raw fields into typed columns.

ANSI mode makes ``cast('' as int)`` throw, so text is cleaned with ``nullif`` and parsed with
``try_cast``; callers that must reject unparsable values compare the parsed value with the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: Column | str, dtype: str = "int") -> Column:
    """A user id written as digits; ``''`` (logged out) becomes NULL."""
    return F.nullif(_col(c), F.lit("")).try_cast(dtype)




def text_to_bigint(c: Column | str) -> Column:
    """A decimal number in text, scientific notation allowed, truncated to a whole number.

    ``'1.76714E+12'`` gives 1767140000000.  The text is parsed as an exact decimal, not a double.
    """
    return _col(c).try_cast("decimal(38,10)").try_cast("bigint")


def whole(c: Column | str) -> Column:
    """A fraction coerced to scale 0, rounding half away from zero: ``decimal(18,0)``."""
    return _col(c).cast("decimal(18,0)")


def exact(c: Column | str) -> Column:
    """A fraction with up to five decimals, kept exactly: ``decimal(18,5)``."""
    return _col(c).cast("decimal(18,5)")
