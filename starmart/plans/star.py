"""Star-schema builders: songs, artists, users and time dimensions and the songplays fact.

Four load profiles build the same five tables with different rules; each rule is a separate builder
here rather than a flag buried in one function:

============  ===============================  ==========================  ============================
profile       fact input and song match        play id                     start_time grain
============  ===============================  ==========================  ============================
relational    plays; first match (songs x      serial 1..N                 millisecond
              artists tables), never multiplies
warehouse     every event; inner join at whole serial from 0               day
              seconds, staged tables
lake          plays; left join, exact, raw     row number by time          millisecond
              catalog
gated         plays; left join at whole        MD5(session, second)        second
              seconds, staged tables
============  ===============================  ==========================  ============================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import digits_to_int, exact, whole
from starmart.functions.keys import play_hash
from starmart.functions.numbering import number_rows
from starmart.functions.time import (
    calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp, utc_day_start,
)
from starmart.operators.dedup import first_per_key
from starmart.operators.filters import has_user, plays
from starmart.operators.joins import catalog_keys, first_match, match_records, song_artist_lookup
from starmart.plans.common import SQL_HAS_USER, SQL_PLAY, SQL_TS

# Column limits and coded values of the constrained (relational) star.
SONG_TITLE_MAX = 100
FACT_TEXT_MAX = 200
LEVELS = ["free", "paid"]
GENDERS = ["M", "F"]

# Songs -------------------------------------------------------------------------------------------


def songs_raw(catalog: DataFrame) -> DataFrame:
    """One row per catalog record, raw types, no deduplication."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration")


DIM_SONGS_LAKE_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"


def songs_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct song rows after staging types: int year, whole-second decimal duration."""
    return catalog.select("song_id", "title", "artist_id", F.col("year").try_cast("int").alias("year"),
                          whole("duration").alias("duration")).distinct()


DIM_SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM song_catalog
"""


def song_rejections(catalog: DataFrame) -> DataFrame:
    """Catalog records that break the song table's constraints, with the broken constraint."""
    reason = (F.when(F.col("title").isNull(), F.lit("not_null:title"))
              .when(F.col("duration").isNull(), F.lit("not_null:duration"))
              .when(F.char_length("title") > SONG_TITLE_MAX, F.lit(f"max_length:title:{SONG_TITLE_MAX}")))
    return catalog.withColumn("reason", reason).where(F.col("reason").isNotNull())


def songs_first_per_key(catalog: DataFrame) -> DataFrame:
    """One song per song_id from the record with the first file path; constraint breakers left out."""
    valid = catalog.where(F.col("title").isNotNull() & F.col("duration").isNotNull()
                          & (F.char_length("title") <= SONG_TITLE_MAX))
    first = first_per_key(valid, ["song_id"], ["file_path"], ["title", "artist_id", "year", "duration"])
    return first.select("song_id", "title", "artist_id", F.col("year").try_cast("int").alias("year"),
                        exact("duration").alias("duration"))


DIM_SONGS_FIRST_PER_KEY_SQL = """
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, CAST(duration AS DECIMAL(18,5)) AS duration
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog
      WHERE title IS NOT NULL AND duration IS NOT NULL AND length(title) <= 100)
WHERE rn = 1
"""

# Artists -----------------------------------------------------------------------------------------


def artists_raw_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows with the catalog's own column names and double coordinates."""
    return catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                          "artist_longitude").distinct()


DIM_ARTISTS_LAKE_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
"""


def artists_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows after staging types: coordinates rounded to whole degrees."""
    return catalog.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                          whole("artist_latitude").alias("latitude"),
                          whole("artist_longitude").alias("longitude")).distinct()


DIM_ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM song_catalog
"""


def artists_first_per_key(catalog: DataFrame, decimals: bool = True) -> DataFrame:
    """One artist per artist_id from its record with the smallest song_id (then file path)."""
    first = first_per_key(catalog, ["artist_id"], ["song_id", "file_path"],
                          ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    lat, lon = F.col("artist_latitude"), F.col("artist_longitude")
    if decimals:
        lat, lon = exact(lat), exact(lon)
    return first.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                        lat.alias("latitude"), lon.alias("longitude"))


DIM_ARTISTS_FIRST_PER_KEY_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(18,5)) AS latitude, CAST(artist_longitude AS DECIMAL(18,5)) AS longitude
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id, file_path) AS rn FROM song_catalog)
WHERE rn = 1
"""

# Users -------------------------------------------------------------------------------------------


def _user_plays(events: DataFrame, id_type: str = "int") -> DataFrame:
    return plays(events).where(has_user()).withColumn("user_id", digits_to_int("userId", id_type))


def users_distinct(events: DataFrame) -> DataFrame:
    """Distinct listener rows on plays; a listener at two levels gets two rows."""
    return _user_plays(events).select("user_id", F.col("firstName").alias("first_name"),
                                      F.col("lastName").alias("last_name"), "gender", "level").distinct()


DIM_USERS_DISTINCT_SQL = f"""
SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_events WHERE {SQL_PLAY} AND {SQL_HAS_USER}
"""

PLAY_ORDER = ["ts", "sessionId", "itemInSession"]


def users_current(events: DataFrame, id_type: str = "int") -> DataFrame:
    """One row per listener: names and gender of the first play, level of the last play."""
    p = _user_plays(events, id_type)
    first_key = F.struct(*[F.col(c) for c in PLAY_ORDER], "firstName", "lastName", "gender")
    last_key = F.struct(*[F.col(c) for c in PLAY_ORDER], "level")
    agg = p.groupBy("user_id").agg(
        F.min_by(F.struct("firstName", "lastName", "gender"), first_key).alias("f"),
        F.max_by(F.col("level"), last_key).alias("level"))
    return agg.select("user_id", F.col("f.firstName").alias("first_name"), F.col("f.lastName").alias("last_name"),
                      F.col("f.gender").alias("gender"), "level")


DIM_USERS_CURRENT_SQL = f"""
WITH p AS (SELECT * FROM log_events WHERE {SQL_PLAY} AND {SQL_HAS_USER}),
f AS (SELECT userId, firstName, lastName, gender, row_number() OVER (PARTITION BY userId
        ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS rn
      FROM p),
l AS (SELECT userId, level, row_number() OVER (PARTITION BY userId
        ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST) AS rn FROM p)
SELECT CAST(f.userId AS INTEGER) AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM f JOIN l ON f.userId = l.userId AND f.rn = 1 AND l.rn = 1
"""

# Time --------------------------------------------------------------------------------------------

TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]


def time_from_plays(events: DataFrame, weekday_numbering: str) -> DataFrame:
    """One row per distinct play timestamp (milliseconds kept) with its calendar parts.

    Timestamps are deduplicated before the parts are derived.
    """
    starts = plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return starts.select("start_time", *calendar_parts(F.col("start_time"), weekday_numbering))


def _time_sql(weekday_expr: str, source: str) -> str:
    return f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST({weekday_expr} AS INTEGER) AS weekday
FROM ({source})
"""


_PLAY_TIMES = f"SELECT DISTINCT {SQL_TS} AS start_time FROM log_events WHERE {SQL_PLAY}"
DIM_TIME_RELATIONAL_SQL = _time_sql("isodow(start_time) - 1", _PLAY_TIMES)
DIM_TIME_LAKE_SQL = _time_sql("dayofweek(start_time) + 1", _PLAY_TIMES)


def time_daily(events: DataFrame) -> DataFrame:
    """One row per UTC day with any event (any page): midnight, hour 0, weekday Sunday=0."""
    days = events.select(utc_day_start("ts").alias("start_time")).distinct()
    return days.select("start_time", *calendar_parts(F.col("start_time"), "sunday0", hour=F.lit(0)))


DIM_TIME_DAILY_SQL = _time_sql(
    "dayofweek(start_time)",
    "SELECT DISTINCT make_timestamp(CAST(floor(ts / 86400000) AS BIGINT) * 86400000000) AS start_time FROM log_events",
).replace("CAST(hour(start_time) AS INTEGER)", "0")


def time_from_fact(fact: DataFrame) -> DataFrame:
    """Time rows from every fact row (no deduplication); month and weekday (Sunday=0) as text."""
    t = F.col("start_time")
    return fact.select("start_time", F.hour(t).alias("hour"), F.dayofmonth(t).alias("day"),
                       F.weekofyear(t).alias("week"), F.month(t).cast("string").alias("month"),
                       F.year(t).alias("year"), (F.dayofweek(t) - 1).cast("string").alias("weekday"))


# Facts -------------------------------------------------------------------------------------------

LAKE_FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                     "artist_location", "user_agent", "year", "month"]


def fact_lake(events: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every play left-joined to every exact catalog match, numbered 1..N by time; ``keep`` names further event columns.

    The number is assigned in (start_time, session, item, then every other column) order, a total order,
    so a rerun over the same input numbers the rows the same way.
    """
    records = catalog_keys(catalog, rounded=False, columns={
        "song_id": F.col("song_id"), "artist_id": F.col("artist_id"), "artist_location": F.col("artist_location")})
    matched = match_records(plays(events), records, rounded=False, how="left")
    rows = matched.select(epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"),
                          "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"),
                          "artist_location", F.col("userAgent").alias("user_agent"), "itemInSession", *keep)
    order = ["start_time", "session_id", "itemInSession", "song_id", "artist_id", "user_id", "level",
             "artist_location", "user_agent"]
    numbered = number_rows(rows, order, "songplay_id", start=1)
    return numbered.select(*LAKE_FACT_COLUMNS[:-2], F.year("start_time").alias("year"),
                           F.month("start_time").alias("month"), *keep)


FACT_LAKE_SQL = f"""
WITH p AS (SELECT * FROM log_events WHERE {SQL_PLAY}),
j AS (SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
             p.sessionId AS session_id, c.artist_location, p.userAgent AS user_agent, p.itemInSession
      FROM p LEFT JOIN song_catalog c ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length)
SELECT CAST(row_number() OVER (ORDER BY start_time, session_id, itemInSession, song_id NULLS FIRST,
         artist_id NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, artist_location NULLS FIRST,
         user_agent NULLS FIRST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, artist_location, user_agent,
       CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM j
"""

RELATIONAL_FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                           "location", "user_agent"]


def relational_lookup(catalog: DataFrame, songs: DataFrame | None = None, artists: DataFrame | None = None
                      ) -> DataFrame:
    """Natural key -> (song_id, artist_id) through the constrained songs and artists tables.

    Durations are compared as the catalog's doubles (the decimal column holds the same value exactly).
    """
    valid = catalog.where(F.col("title").isNotNull() & F.col("duration").isNotNull()
                          & (F.char_length("title") <= SONG_TITLE_MAX))
    songs = songs if songs is not None else first_per_key(valid, ["song_id"], ["file_path"],
                                                          ["title", "artist_id", "duration"])
    artists = artists if artists is not None else artists_first_per_key(catalog, decimals=False)
    return song_artist_lookup(songs.select("song_id", "title", "artist_id", F.col("duration").cast("double")),
                              artists)


def accepted_plays(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plays that satisfy the fact table's NOT NULL, domain and length rules, and the rejected rest."""
    reason = (F.when(F.col("user_id").isNull(), F.lit("not_null:user_id"))
              .when(F.col("location").isNull(), F.lit("not_null:location"))
              .when(F.col("userAgent").isNull(), F.lit("not_null:user_agent"))
              .when(F.col("ts").isNull(), F.lit("not_null:start_time"))
              .when(F.col("sessionId").isNull(), F.lit("not_null:session_id"))
              .when(F.col("level").isNull() | ~F.col("level").isin(*LEVELS), F.lit("domain:level"))
              .when(F.char_length("location") > FACT_TEXT_MAX, F.lit(f"max_length:location:{FACT_TEXT_MAX}"))
              .when(F.char_length("userAgent") > FACT_TEXT_MAX, F.lit(f"max_length:user_agent:{FACT_TEXT_MAX}")))
    tagged = plays(events).withColumn("user_id", digits_to_int("userId")).withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def fact_relational_rows(events: DataFrame, lookup: DataFrame, id_type: str = "int") -> DataFrame:
    """Accepted plays with their first-match song (unnumbered)."""
    accepted, _ = accepted_plays(events)
    matched = first_match(accepted, lookup)
    return matched.select(epoch_ms_to_timestamp("ts").alias("start_time"),
                          digits_to_int("userId", id_type).alias("user_id"), "level", "song_id", "artist_id",
                          F.col("sessionId").try_cast(id_type).alias("session_id"), "location",
                          F.col("userAgent").alias("user_agent"), "itemInSession")


RELATIONAL_ORDER = ["start_time", "session_id", "itemInSession", "user_id", "level", "song_id", "artist_id",
                    "location", "user_agent"]


def fact_relational(events: DataFrame, catalog: DataFrame, start: int = 1) -> DataFrame:
    """Exactly one row per accepted play, first-match song lookup, serial ids from ``start``."""
    rows = fact_relational_rows(events, relational_lookup(catalog))
    return number_rows(rows, RELATIONAL_ORDER, "songplay_id", start=start).select(*RELATIONAL_FACT_COLUMNS)


_RELATIONAL_TABLES_SQL = """
songs AS (SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path) AS rn FROM song_catalog
    WHERE title IS NOT NULL AND duration IS NOT NULL AND length(title) <= 100) WHERE rn = 1),
artists AS (SELECT artist_id, artist_name AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id, file_path) AS rn FROM song_catalog)
    WHERE rn = 1),
lk AS (SELECT s.title, a.name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
       FROM songs s JOIN artists a ON a.artist_id = s.artist_id GROUP BY s.title, a.name, s.duration)"""

_ACCEPTED_PLAYS_SQL = f"""
p AS (SELECT * FROM log_events WHERE {SQL_PLAY} AND TRY_CAST(NULLIF(userId, '') AS INTEGER) IS NOT NULL
      AND location IS NOT NULL AND userAgent IS NOT NULL AND level IN ('free', 'paid')
      AND length(location) <= 200 AND length(userAgent) <= 200)"""

_RELATIONAL_ROWS_SQL = f"""
WITH {_RELATIONAL_TABLES_SQL},
{_ACCEPTED_PLAYS_SQL},
f AS (SELECT make_timestamp(p.ts * 1000) AS start_time, CAST(p.userId AS INTEGER) AS user_id, p.level,
             lk.song_id, lk.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
             p.userAgent AS user_agent, p.itemInSession
      FROM p LEFT JOIN lk ON lk.title = p.song AND lk.name = p.artist AND lk.duration = p.length),
fact AS (SELECT CAST(row_number() OVER (ORDER BY start_time, session_id, itemInSession, user_id, level,
           song_id NULLS FIRST, artist_id NULLS FIRST, location, user_agent) AS BIGINT) AS songplay_id,
         start_time, user_id, level, song_id, artist_id, session_id, location, user_agent FROM f)"""

FACT_RELATIONAL_SQL = _RELATIONAL_ROWS_SQL + "\nSELECT * FROM fact"

PLAY_DETAILS_SQL = _RELATIONAL_ROWS_SQL + f""",
users AS (SELECT userId, firstName, lastName FROM (SELECT *, row_number() OVER (PARTITION BY userId
    ORDER BY ts, sessionId, itemInSession, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) AS rn
    FROM log_events WHERE {SQL_PLAY} AND {SQL_HAS_USER}) WHERE rn = 1)
SELECT f.songplay_id, f.start_time, f.user_id, u.firstName AS first_name, u.lastName AS last_name, f.level,
       f.song_id, s.title, CAST(s.year AS INTEGER) AS year, CAST(s.duration AS DECIMAL(18,5)) AS duration,
       f.artist_id, a.name AS artist_name, CAST(hour(f.start_time) AS INTEGER) AS hour,
       CAST(isodow(f.start_time) - 1 AS INTEGER) AS weekday
FROM fact f LEFT JOIN songs s ON s.song_id = f.song_id LEFT JOIN artists a ON a.artist_id = f.artist_id
LEFT JOIN users u ON CAST(u.userId AS INTEGER) = f.user_id
"""

DISTINCT_SONG_PAIRS_SQL = f"""
WITH c AS (SELECT * FROM song_catalog WHERE title IS NOT NULL AND duration IS NOT NULL AND length(title) <= 100),
lk AS (SELECT title, artist_name, duration, min(song_id) AS song_id, arg_min(artist_id, song_id) AS artist_id
       FROM c GROUP BY title, artist_name, duration)
SELECT DISTINCT lk.artist_id, lk.song_id
FROM log_events p LEFT JOIN lk ON lk.title = p.song AND lk.artist_name = p.artist AND lk.duration = p.length
WHERE p.{SQL_PLAY}
"""


def distinct_song_pairs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (artist_id, song_id) of the relational first match over all plays, incl. (NULL, NULL)."""
    valid = catalog.where(F.col("title").isNotNull() & F.col("duration").isNotNull()
                          & (F.char_length("title") <= SONG_TITLE_MAX))
    keyed = catalog_keys(valid, rounded=False, columns={"song_id": F.col("song_id"), "artist_id": F.col("artist_id")})
    matched = first_match(plays(events).select("song", "artist", "length"), keyed)
    return matched.select("artist_id", "song_id").distinct()


WAREHOUSE_FACT_COLUMNS = RELATIONAL_FACT_COLUMNS


def fact_warehouse(staged_events: DataFrame, staged_songs: DataFrame, start=0) -> DataFrame:
    """Every staged event (any page) inner-joined to every staged song at whole-second durations.

    Day grain; the artist's location; serial ids from ``start`` in a total order.
    """
    records = staged_songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                                 & F.col("duration").isNotNull()).select(
        F.col("title").alias("k_title"), F.col("artist_name").alias("k_artist"), F.col("duration").alias("k_duration"),
        "song_id", "artist_id", "artist_location")
    matched = match_records(staged_events, records, rounded=False, how="inner")
    rows = matched.select(F.date_trunc("day", "ts").alias("start_time"), "user_id", "level", "song_id",
                          "artist_id", "session_id", F.col("artist_location").alias("location"), "user_agent",
                          "item_in_session")
    order = ["start_time", "session_id", "item_in_session", "user_id", "level", "song_id", "artist_id",
             "location", "user_agent"]
    return number_rows(rows, order, "songplay_id", start=start).select(*WAREHOUSE_FACT_COLUMNS)


FACT_WAREHOUSE_SQL = """
WITH s AS (SELECT * FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL),
j AS (SELECT make_timestamp(CAST(floor(e.ts / 86400000) AS BIGINT) * 86400000000) AS start_time,
             TRY_CAST(NULLIF(e.userId, '') AS INTEGER) AS user_id, e.level, s.song_id, s.artist_id,
             CAST(e.sessionId AS INTEGER) AS session_id, s.artist_location AS location, e.userAgent AS user_agent,
             CAST(e.itemInSession AS INTEGER) AS item
      FROM log_events e JOIN s ON s.title = e.song AND s.artist_name = e.artist
       AND CAST(round(s.duration) AS DECIMAL(18,0)) = CAST(round(e.length) AS DECIMAL(18,0)))
SELECT CAST(row_number() OVER (ORDER BY start_time, session_id, item, user_id NULLS FIRST, level, song_id,
         artist_id, location, user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM j
"""

GATED_FACT_COLUMNS = ["playid", "start_time", "userid", "level", "songid", "artistid", "sessionid", "location",
                      "user_agent"]


def fact_gated(staged_events: DataFrame, staged_songs: DataFrame, keep: list[str] | None = None, together: list[str] | None = None) -> DataFrame:
    """Plays left-joined to every staged song at whole-second durations; MD5 play id; second grain.

    ``keep`` names further columns of the plays to carry along.  Rows with equal ``together`` columns, which must be among
    them, are brought together; play ids are made after that, as their random digits would take a third of the shuffle.
    ``staged_events`` is the by-position staging (lower-case names, ``ts`` in epoch milliseconds).
    """
    records = staged_songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                                 & F.col("duration").isNotNull()).select(
        F.col("title").alias("k_title"), F.col("artist_name").alias("k_artist"), F.col("duration").alias("k_duration"),
        F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"))
    matched = match_records(plays(staged_events), records, rounded=False, how="left")
    if together:
        matched = matched.select("ts", "userid", "level", "songid", "artistid", "sessionid", "location", "useragent", *(keep or [])).hint(
            "rebalance", *together)
    start = epoch_ms_to_second("ts")
    return matched.select(play_hash(F.col("sessionid"), start).alias("playid"), start.alias("start_time"),
                          "userid", "level", "songid", "artistid", "sessionid", "location",
                          F.col("useragent").alias("user_agent"), *(keep or []))


_GATED_FACT_BODY = f"""
WITH s AS (SELECT * FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL),
p AS (SELECT *, make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS st FROM log_events WHERE {SQL_PLAY}),
fact AS (
SELECT md5(CAST(CAST(p.sessionId AS INTEGER) AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.st AS start_time, TRY_CAST(NULLIF(p.userId, '') AS INTEGER) AS userid, p.level, s.song_id AS songid,
       s.artist_id AS artistid, CAST(p.sessionId AS INTEGER) AS sessionid, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN s ON s.title = p.song AND s.artist_name = p.artist
 AND CAST(round(s.duration) AS DECIMAL(18,0)) = CAST(round(p.length) AS DECIMAL(18,0)))"""

FACT_GATED_SQL = _GATED_FACT_BODY + "\nSELECT * FROM fact"

DIM_TIME_FROM_FACT_SQL = _GATED_FACT_BODY + """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM fact
"""


def play_details(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each relational fact row with its song, artist, listener and calendar attributes."""
    fact = fact_relational(events, catalog)
    songs = songs_first_per_key(catalog)
    artists = artists_first_per_key(catalog)
    users = users_current(events)
    t = F.col("start_time")
    return (fact.join(songs.select("song_id", "title", "year", "duration"), "song_id", "left")
            .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
            .join(users.select("user_id", "first_name", "last_name"), "user_id", "left")
            .select("songplay_id", "start_time", "user_id", "first_name", "last_name", "level", "song_id", "title",
                    "year", "duration", "artist_id", "artist_name", F.hour(t).alias("hour"),
                    F.weekday(t).alias("weekday")))



SONG_LOOKUP_SQL = f"""
WITH {_RELATIONAL_TABLES_SQL},
k AS (SELECT s.title, a.name, s.duration FROM songs s JOIN artists a ON a.artist_id = s.artist_id
      ORDER BY s.song_id LIMIT 1)
SELECT s.song_id, s.artist_id FROM songs s JOIN artists a ON a.artist_id = s.artist_id
JOIN k ON s.title = k.title AND a.name = k.name AND s.duration = k.duration
"""


SONG_REJECTIONS_SQL = """
SELECT *, CASE WHEN title IS NULL THEN 'not_null:title' WHEN duration IS NULL THEN 'not_null:duration'
               ELSE 'max_length:title:100' END AS reason
FROM song_catalog WHERE title IS NULL OR duration IS NULL OR length(title) > 100
"""
