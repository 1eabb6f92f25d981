"""Column expressions used across the library, all JVM-side built-ins (no Python UDFs)."""

from starmart.functions.casts import digits_to_int, text_to_bigint, whole, exact
from starmart.functions.time import (
    calendar_parts, epoch_ms_to_timestamp, epoch_ms_to_second, utc_date, utc_day_start, weekday,
)

__all__ = [
    "calendar_parts", "digits_to_int", "epoch_ms_to_second", "epoch_ms_to_timestamp", "exact",
    "text_to_bigint", "utc_date", "utc_day_start", "weekday", "whole",
]
