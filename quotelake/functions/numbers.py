"""Strict parsing of numeric text from vendor payloads.

Spark's own string-to-double cast is more lenient than a decimal number: it
also takes Java suffixes (``1d``) and hexadecimal floats (``0x1p3``). Vendor
text is therefore matched against a decimal pattern first and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), an optional exponent; white space around it is allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Not-a-number and infinity words, in any case, with an optional sign.
SPECIAL_PATTERN = r"^\s*[+-]?([nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"
# An integer: optional sign and digits, white space around it allowed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def decimal_text_to_double(text: Column) -> Column:
    """Decimal text to double; NULL when the text is not a decimal number.

    ``NaN`` and ``Infinity``/``inf`` are accepted in any case, with a sign.
    """
    trimmed = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    lowered = F.lower(trimmed)
    special = (
        F.when(F.regexp_replace(lowered, r"^[+-]", "") == "nan", F.lit(float("nan")))
        .when(F.startswith(lowered, F.lit("-")), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(text.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
        .when(text.rlike(SPECIAL_PATTERN), special)
        .otherwise(F.lit(None).cast("double"))
    )


def integer_text_to_long(text: Column) -> Column:
    """Integer text to long; NULL when not an integer or out of range."""
    trimmed = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    return F.when(text.rlike(INTEGER_PATTERN), trimmed.try_cast("long")).otherwise(
        F.lit(None).cast("long")
    )
