"""Row filters (pushed down to the Parquet scan where the predicate allows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def is_play(page: str = "page") -> Column:
    """A play is an event whose page is exactly ``NextSong``; case and spaces matter."""
    return F.col(page) == F.lit(PLAY_PAGE)


def plays(events: DataFrame, page: str = "page") -> DataFrame:
    return events.where(is_play(page))


def has_user(user_id: str = "userId") -> Column:
    """Logged-in rows: the user id is set and not empty."""
    return F.col(user_id).isNotNull() & (F.col(user_id) != F.lit(""))


def nonempty(column: str) -> Column:
    """Value is neither NULL nor the empty string; a blank ``' '`` is kept (no trimming)."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


def by_key(**values) -> Column:
    """Conjunction of equalities ``column = value``."""
    cond = F.lit(True)
    for column, value in values.items():
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def is_null(column: str) -> Column:
    return F.col(column).isNull()
