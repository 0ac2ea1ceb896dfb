"""Column expressions used across the library; all are built-in Spark
expressions, so they stay in the JVM and inside whole-stage code generation."""

from quotelake.functions.classify import (
    alert_class,
    movement_class,
    quality_score,
    volatility_percent,
)
from quotelake.functions.numbers import decimal_text_to_double, integer_text_to_long
from quotelake.functions.timeutil import (
    lag_seconds,
    utc_date,
    utc_date_of,
    utc_minute,
    utc_seconds_text,
)

__all__ = [
    "alert_class",
    "decimal_text_to_double",
    "integer_text_to_long",
    "lag_seconds",
    "movement_class",
    "quality_score",
    "utc_date",
    "utc_date_of",
    "utc_minute",
    "utc_seconds_text",
    "volatility_percent",
]
