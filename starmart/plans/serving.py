"""Serving tables: a play extract of the daily CSV log and three keyed lookup tables built from it.

Each keyed table answers one question by key: which song sat at a position of a session; a listener's
session in play order; who played a title.  A table is unique on its primary key (the last row per key
wins, by file path) and laid out bucketed on its partition key and sorted by the whole key, so a
lookup reads one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedup import last_per_key
from starmart.operators.filters import nonempty
from starmart.operators.sinks import has_key
from starmart.schemas import CSV_LOG_COLUMNS
from starmart.sources.staging import is_header_row

EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
                   "sessionId", "song", "userId"]

# Primary key (partition key, clustering key) and other columns of each keyed table.
SESSION_ITEM = {"partition": ["sessionId"], "clustering": ["itemInSession"], "values": ["artist", "song", "length"]}
USER_SESSION = {"partition": ["userId", "sessionId"], "clustering": ["itemInSession"],
                "values": ["artist", "song", "firstName", "lastName"]}
SONG_LISTENER = {"partition": ["song"], "clustering": ["sessionId", "itemInSession"],
                 "values": ["firstName", "lastName"]}
KEYED_TABLES = {"session_item": SESSION_ITEM, "user_session": USER_SESSION, "song_listener": SONG_LISTENER}

_CASTS = {"sessionId": "int", "itemInSession": "int", "userId": "int", "length": "float"}


def play_extract(csv_rows: DataFrame, keep_path: bool = True) -> DataFrame:
    """Rows with a non-empty artist (a blank ``' '`` stays; the page is not looked at), without repeated
    header lines; the eleven extract columns as text (plus ``file_path`` when ``keep_path``)."""
    rows = csv_rows.where(nonempty("artist") & ~is_header_row(CSV_LOG_COLUMNS))
    return rows.select(*(["file_path"] if keep_path else []), *EXTRACT_COLUMNS)


PLAY_EXTRACT_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM csv_log_rows
WHERE artist IS NOT NULL AND artist <> '' AND NOT (""" + " AND ".join(
    f"coalesce({c} = '{c}', false)" for c in CSV_LOG_COLUMNS) + ")"


def _cast_failed():
    """True when a non-NULL number field of the extract does not parse as its target type."""
    failed = F.lit(False)
    for c, dtype in _CASTS.items():
        failed = failed | (F.col(c).isNotNull() & F.col(c).try_cast(dtype).isNull())
    return failed


def typed_extract(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers cast (ids to int, length to 32-bit float); rows whose casts fail are returned apart."""
    tagged = extract.withColumn("__failed", _cast_failed())
    typed = tagged.where(~F.col("__failed")).select(
        *[F.col(c).try_cast(_CASTS[c]).alias(c) if c in _CASTS else F.col(c) for c in extract.columns])
    failed_rows = tagged.where(F.col("__failed")).drop("__failed").withColumn("reason", F.lit("cast"))
    return typed, failed_rows


def keyed_table(extract: DataFrame, spec: dict) -> DataFrame:
    """One row per primary key: the row of the greatest file path wins (then the greatest values)."""
    typed, _ = typed_extract(extract)
    keys = spec["partition"] + spec["clustering"]
    rows = last_per_key(typed, keys, ["file_path", *spec["values"]], spec["values"])
    return rows.select(*keys, *spec["values"])


def _keyed_sql(spec: dict) -> str:
    keys = spec["partition"] + spec["clustering"]
    casts = ", ".join(f"TRY_CAST({c} AS {'FLOAT' if t == 'float' else 'INTEGER'}) AS {c}" for c, t in _CASTS.items())
    ok = " AND ".join(f"({c} IS NULL OR TRY_CAST({c} AS {'FLOAT' if t == 'float' else 'INTEGER'}) IS NOT NULL)"
                      for c, t in _CASTS.items())
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["file_path", *spec["values"]])
    header = " AND ".join(f"coalesce({c} = '{c}', false)" for c in CSV_LOG_COLUMNS)
    return f"""
WITH x AS (SELECT file_path, artist, firstName, gender, lastName, level, location, song, {casts}
           FROM csv_log_rows WHERE artist IS NOT NULL AND artist <> '' AND NOT ({header}) AND {ok}),
r AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rn FROM x)
SELECT {', '.join(keys + spec['values'])} FROM r WHERE rn = 1"""


SESSION_ITEM_TABLE_SQL = _keyed_sql(SESSION_ITEM)
USER_SESSION_TABLE_SQL = _keyed_sql(USER_SESSION)
SONG_LISTENER_TABLE_SQL = _keyed_sql(SONG_LISTENER)


def song_by_session_item(table: DataFrame, session: int, item: int) -> DataFrame:
    """artist, song, length at one (session, item); at most one row."""
    return table.where((F.col("sessionId") == session) & (F.col("itemInSession") == item)).select(
        "artist", "song", "length")


def songs_by_user_session(table: DataFrame, user: int, session: int) -> DataFrame:
    """A listener's session in play order."""
    return table.where(has_key(table, userId=user, sessionId=session)).select(
        "itemInSession", "artist", "song", "firstName", "lastName").orderBy("itemInSession")


def listeners_by_song(table: DataFrame, title: str) -> DataFrame:
    """Every play of a title: one row per (session, item), names may repeat."""
    return table.where(F.col("song") == F.lit(title)).select(
        "sessionId", "itemInSession", "firstName", "lastName").orderBy("sessionId", "itemInSession")


# Default lookup keys when none is given: the first key of the session-item table, the listener session
# with the most plays, and the title with the most plays (ties to the smallest key).

def default_session_item(table: DataFrame) -> tuple[int, int]:
    row = table.select("sessionId", "itemInSession").orderBy("sessionId", "itemInSession").first()
    return (row["sessionId"], row["itemInSession"]) if row else (0, 0)


def default_user_session(table: DataFrame) -> tuple[int, int]:
    row = (table.where(F.col("userId").isNotNull()).groupBy("userId", "sessionId").count()
           .orderBy(F.col("count").desc(), "userId", "sessionId").first())
    return (row["userId"], row["sessionId"]) if row else (0, 0)


def default_title(table: DataFrame) -> str:
    row = (table.where(F.col("song").isNotNull()).groupBy("song").count()
           .orderBy(F.col("count").desc(), "song").first())
    return row["song"] if row else ""


SONG_BY_SESSION_ITEM_SQL = f"""
WITH t AS ({SESSION_ITEM_TABLE_SQL}),
k AS (SELECT sessionId, itemInSession FROM t ORDER BY sessionId, itemInSession LIMIT 1)
SELECT t.artist, t.song, t.length FROM t JOIN k ON t.sessionId = k.sessionId AND t.itemInSession = k.itemInSession
"""

SONGS_BY_USER_SESSION_SQL = f"""
WITH t AS ({USER_SESSION_TABLE_SQL}),
k AS (SELECT userId, sessionId FROM t WHERE userId IS NOT NULL GROUP BY userId, sessionId
      ORDER BY count(*) DESC, userId, sessionId LIMIT 1)
SELECT t.itemInSession, t.artist, t.song, t.firstName, t.lastName
FROM t JOIN k ON t.userId = k.userId AND t.sessionId = k.sessionId ORDER BY t.itemInSession
"""

LISTENERS_BY_SONG_SQL = f"""
WITH t AS ({SONG_LISTENER_TABLE_SQL}),
k AS (SELECT song FROM t WHERE song IS NOT NULL GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT t.sessionId, t.itemInSession, t.firstName, t.lastName FROM t JOIN k ON t.song = k.song
ORDER BY t.sessionId, t.itemInSession
"""


KEYED_REJECTIONS_SQL = """
SELECT file_path, artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       userId, 'cast' AS reason
FROM csv_log_rows
WHERE artist IS NOT NULL AND artist <> '' AND NOT (""" + " AND ".join(
    f"coalesce({c} = '{c}', false)" for c in CSV_LOG_COLUMNS) + """)
  AND (""" + " OR ".join(
    f"({c} IS NOT NULL AND TRY_CAST({c} AS {'FLOAT' if t == 'float' else 'INTEGER'}) IS NULL)"
    for c, t in _CASTS.items()) + ")"
