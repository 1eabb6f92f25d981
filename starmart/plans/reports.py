"""Listening reports over the activity log (and the catalog, for match rates).

All of them are aggregations with map-side combine; distinct counts run as a two-level aggregation;
rankings use the two-stage top-k; ordered comparisons use time buckets.  None of them gathers one
listener, song or day into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp, utc_date
from starmart.operators.dedup import distinct_rows
from starmart.operators.filters import has_user, is_play, plays
from starmart.operators.joins import catalog_keys, has_match, play_key
from starmart.operators.ordered import with_previous
from starmart.operators.topk import top_k_with_ties
from starmart.plans.common import SQL_HAS_USER, SQL_PLAY, SQL_TS, SQL_UTC_DATE



def _listener():
    """The listener id, with the logged-out ``''`` as NULL so distinct counts skip it."""
    return F.nullif(F.col("userId"), F.lit(""))


def top_songs_daily(log_events: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (title, artist) pairs per UTC day; tied pairs share a rank and are all kept."""
    p = plays(log_events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    counted = p.groupBy(utc_date("ts").alias("play_date"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    ranked = top_k_with_ties(counted, ["play_date"], "plays", k, ["song", "artist"])
    return ranked.select("play_date", "song", "artist", "plays", "rank")


TOP_SONGS_DAILY_SQL = f"""
WITH c AS (
  SELECT {SQL_UTC_DATE} AS play_date, song, artist, count(*) AS plays
  FROM log_events WHERE {SQL_PLAY} AND song IS NOT NULL AND artist IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY play_date ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT play_date, song, artist, plays, rank FROM r WHERE rank <= 10
"""


def plays_by_hour_weekday(log_events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC weekday (1 = Sunday .. 7 = Saturday) and hour."""
    t = epoch_ms_to_timestamp("ts")
    return plays(log_events).groupBy(F.dayofweek(t).alias("weekday"), F.hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))


PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({SQL_TS}) + 1 AS INTEGER) AS weekday, CAST(hour({SQL_TS}) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM log_events WHERE {SQL_PLAY} GROUP BY 1, 2
"""


def daily_active_users_by_level(log_events: DataFrame) -> DataFrame:
    """Per UTC day and level: distinct active listeners (any event) and plays."""
    return log_events.where(has_user()).groupBy(utc_date("ts").alias("activity_date"), "level").agg(
        F.count_distinct("userId").alias("active_users"), F.count_if(is_play()).alias("plays"))


DAILY_ACTIVE_USERS_BY_LEVEL_SQL = f"""
SELECT {SQL_UTC_DATE} AS activity_date, level, count(DISTINCT userId) AS active_users,
       count(*) FILTER (WHERE {SQL_PLAY}) AS plays
FROM log_events WHERE {SQL_HAS_USER} GROUP BY 1, 2
"""


def session_summary(log_events: DataFrame) -> DataFrame:
    """One row per session after removing exact repeated lines."""
    d = distinct_rows(log_events)
    play = is_play()
    return d.groupBy("sessionId").agg(
        F.min(_listener()).alias("user_id"),
        epoch_ms_to_timestamp(F.min("ts")).alias("start_ts"),
        epoch_ms_to_timestamp(F.max("ts")).alias("end_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(play).alias("n_plays"),
        F.count_distinct(F.when(play, F.col("song")), F.when(play, F.col("artist"))).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listening_seconds"),
    )


SESSION_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM log_events)
SELECT sessionId, min(NULLIF(userId, '')) AS user_id, make_timestamp(min(ts) * 1000) AS start_ts,
       make_timestamp(max(ts) * 1000) AS end_ts, count(*) AS n_events,
       count(*) FILTER (WHERE {SQL_PLAY}) AS n_plays,
       count(DISTINCT struct_pack(s := song, a := artist))
         FILTER (WHERE {SQL_PLAY} AND song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
       CAST(coalesce(sum(length) FILTER (WHERE {SQL_PLAY}), 0) AS DOUBLE) AS listening_seconds
FROM d GROUP BY sessionId
"""


def user_level_history(log_events: DataFrame) -> DataFrame:
    """Each change of a listener's level: the event whose level differs from the listener's previous event.

    Exact repeated lines need no removal: a repeat follows its original in the order and has its level,
    so it is never a change.  That saves a shuffle of the whole log.
    """
    events = log_events.where(has_user()).select("userId", "ts", "sessionId", "itemInSession", "level")
    compared = with_previous(events, ["userId"], ["ts", "sessionId", "itemInSession", "level"], ["level"], "ts")
    changes = compared.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    return changes.select(F.col("userId").alias("user_id"), epoch_ms_to_timestamp("ts").alias("change_ts"),
                          F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"))


USER_LEVEL_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM log_events WHERE {SQL_HAS_USER}),
l AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev FROM e)
SELECT userId AS user_id, {SQL_TS} AS change_ts, prev AS from_level, level AS to_level
FROM l WHERE prev IS NOT NULL AND prev <> level
"""


def listening_time_per_user(log_events: DataFrame) -> DataFrame:
    """Per listener: plays, distinct songs, listening seconds, first and last play."""
    return plays(log_events).where(has_user()).groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song", "artist").alias("distinct_songs"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listening_seconds"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
    )


LISTENING_TIME_PER_USER_SQL = f"""
SELECT userId AS user_id, count(*) AS plays,
       count(DISTINCT struct_pack(s := song, a := artist))
         FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL) AS distinct_songs,
       CAST(coalesce(sum(length), 0) AS DOUBLE) AS listening_seconds,
       make_timestamp(min(ts) * 1000) AS first_play, make_timestamp(max(ts) * 1000) AS last_play
FROM log_events WHERE {SQL_PLAY} AND {SQL_HAS_USER} GROUP BY userId
"""


def catalog_match_rate_daily(log_events: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays with an exact catalog match, and with a whole-second match."""
    p = plays(log_events).select(utc_date("ts").alias("play_date"), "song", "artist", "length")
    p = has_match(p, catalog_keys(song_catalog, rounded=False), rounded=False, flag="exact")
    p = has_match(p, catalog_keys(song_catalog, rounded=True), rounded=True, flag="rounded")
    return p.groupBy("play_date").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("exact").alias("exact_matched"),
        F.count_if("rounded").alias("rounded_matched"),
    ).select("*", (F.col("exact_matched") / F.col("plays")).alias("exact_rate"),
             (F.col("rounded_matched") / F.col("plays")).alias("rounded_rate"))


_EXACT_KEYS_SQL = """SELECT DISTINCT title, artist_name, duration FROM song_catalog
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL"""

CATALOG_MATCH_RATE_DAILY_SQL = f"""
WITH p AS (SELECT {SQL_UTC_DATE} AS play_date, song, artist, length FROM log_events WHERE {SQL_PLAY}),
ek AS ({_EXACT_KEYS_SQL}),
rk AS (SELECT DISTINCT title, artist_name, round(duration) AS d FROM song_catalog
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL),
f AS (SELECT play_date,
  EXISTS (SELECT 1 FROM ek WHERE ek.title = p.song AND ek.artist_name = p.artist AND ek.duration = p.length) AS em,
  EXISTS (SELECT 1 FROM rk WHERE rk.title = p.song AND rk.artist_name = p.artist AND rk.d = round(p.length)) AS rm
  FROM p)
SELECT play_date, count(*) AS plays, count(*) FILTER (WHERE em) AS exact_matched,
       count(*) FILTER (WHERE rm) AS rounded_matched,
       CAST(count(*) FILTER (WHERE em) AS DOUBLE) / count(*) AS exact_rate,
       CAST(count(*) FILTER (WHERE rm) AS DOUBLE) / count(*) AS rounded_rate
FROM f GROUP BY play_date
"""


def unmatched_songs_top(log_events: DataFrame, song_catalog: DataFrame, k: int = 20) -> DataFrame:
    """The most played (title, artist) pairs whose plays find no exact catalog record (ties kept)."""
    p = plays(log_events).select("song", "artist", "length", "userId")
    keys = catalog_keys(song_catalog, rounded=False).select("k_title", "k_artist", "k_duration").distinct()
    keyed = p.select("*", *play_key(False))
    unmatched = keyed.join(keys, (keyed["p_title"] == keys["k_title"]) & (keyed["p_artist"] == keys["k_artist"])
                           & (keyed["p_duration"] == keys["k_duration"]), "left_anti")
    counted = unmatched.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"),
                                                      F.count_distinct(_listener()).alias("listeners"))
    return top_k_with_ties(counted, [], "plays", k, ["song", "artist"]).select(
        "song", "artist", "plays", "listeners", "rank")


UNMATCHED_SONGS_TOP_SQL = f"""
WITH p AS (SELECT song, artist, length, userId FROM log_events WHERE {SQL_PLAY}),
ek AS ({_EXACT_KEYS_SQL}),
u AS (SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM ek WHERE ek.title = p.song AND ek.artist_name = p.artist AND ek.duration = p.length)),
c AS (SELECT song, artist, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
  FROM u GROUP BY song, artist),
r AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT song, artist, plays, listeners, rank FROM r WHERE rank <= 20
"""


def plays_by_listener_state(log_events: DataFrame) -> DataFrame:
    """Plays and listeners by the text after the last comma of the listener's location."""
    loc = F.col("location")
    state = F.when(loc.contains(","), F.trim(F.substring_index(loc, ",", -1)))
    return plays(log_events).groupBy(state.alias("state")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))


PLAYS_BY_LISTENER_STATE_SQL = f"""
SELECT CASE WHEN strpos(location, ',') > 0 THEN trim(regexp_extract(location, ',([^,]*)$', 1)) END AS state,
       count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
FROM log_events WHERE {SQL_PLAY} GROUP BY 1
"""


def repeat_listens(log_events: DataFrame, min_plays: int = 3) -> DataFrame:
    """Listener-song pairs played at least ``min_plays`` times, with first and last play."""
    p = plays(log_events).where(has_user() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    return p.groupBy(F.col("userId").alias("user_id"), "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_play")).where(F.col("plays") >= min_plays)


REPEAT_LISTENS_SQL = f"""
SELECT userId AS user_id, song, artist, count(*) AS plays, make_timestamp(min(ts) * 1000) AS first_play,
       make_timestamp(max(ts) * 1000) AS last_play
FROM log_events WHERE {SQL_PLAY} AND {SQL_HAS_USER} AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY userId, song, artist HAVING count(*) >= 3
"""


def weekly_retention(log_events: DataFrame) -> DataFrame:
    """Per ISO week (Monday start): active listeners and how many of them play again the next week.

    Listener-weeks are deduplicated first (one row per listener and week), so the self-join handles at
    most one row per listener per week however much one listener plays.
    """
    active = plays(log_events).where(has_user()).select(
        F.col("userId").alias("user_id"),
        F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))).alias("week_start")).distinct()
    following = active.select(F.col("user_id").alias("u2"), F.date_sub("week_start", 7).alias("w2"),
                              F.lit(True).alias("again"))
    joined = active.join(following, (active["user_id"] == following["u2"]) & (active["week_start"] == following["w2"]),
                         "left")
    return joined.groupBy("week_start").agg(F.count(F.lit(1)).alias("active"),
                                            F.count_if(F.col("again").isNotNull()).alias("retained")).select(
        "week_start", "active", "retained", (F.col("retained") / F.col("active")).alias("retention"))


WEEKLY_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', {SQL_TS}) AS DATE) AS week_start
  FROM log_events WHERE {SQL_PLAY} AND {SQL_HAS_USER})
SELECT a.week_start, count(*) AS active, count(b.userId) AS retained,
       CAST(count(b.userId) AS DOUBLE) / count(*) AS retention
FROM a LEFT JOIN a AS b ON b.userId = a.userId AND b.week_start = a.week_start + 7
GROUP BY a.week_start
"""


def plays_by_release_year(log_events: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Plays and listeners by the smallest release year among each play's exact catalog matches."""
    years = catalog_keys(song_catalog, rounded=False, columns={"year": F.col("year")}).groupBy(
        "k_title", "k_artist", "k_duration").agg(F.min("year").alias("release_year"))
    keyed = plays(log_events).select("userId", *play_key(False))
    joined = keyed.join(years, (keyed["p_title"] == years["k_title"]) & (keyed["p_artist"] == years["k_artist"])
                        & (keyed["p_duration"] == years["k_duration"]), "left")
    return joined.groupBy("release_year").agg(F.count(F.lit(1)).alias("plays"),
                                              F.count_distinct(_listener()).alias("listeners"))


PLAYS_BY_RELEASE_YEAR_SQL = f"""
WITH p AS (SELECT song, artist, length, userId FROM log_events WHERE {SQL_PLAY}),
ky AS (SELECT title, artist_name, duration, min(year) AS y FROM song_catalog
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL GROUP BY title, artist_name, duration)
SELECT ky.y AS release_year, count(*) AS plays, count(DISTINCT NULLIF(p.userId, '')) AS listeners
FROM p LEFT JOIN ky ON ky.title = p.song AND ky.artist_name = p.artist AND ky.duration = p.length
GROUP BY 1
"""


def artist_plays_weekly(log_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and listeners per catalog artist and ISO week, with the change against the week directly before."""
    records = catalog.where("artist_id IS NOT NULL").select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"), "artist_id").distinct()
    week = F.date_trunc("week", epoch_ms_to_timestamp("ts")).cast("date")
    weekly = plays(log_events).join(records, ["song", "artist", "length"]).groupBy("artist_id", week.alias("week_start")).agg(
        F.min("artist").alias("artist_name"), F.count(F.lit(1)).alias("plays"), F.count_distinct(_listener()).alias("listeners"))
    earliest = weekly.agg(F.min("week_start").alias("week_start")).withColumn("earliest", F.lit(True))
    by_week = Window.partitionBy("artist_id").orderBy("week_start")  # one row per week, however many plays

    def change(count: str):
        follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
        before = F.when(follows, F.lag(count).over(by_week)).otherwise(0)
        return F.when(F.col("earliest").isNull(), F.col(count) - before).alias(f"{count}_change")

    return weekly.join(earliest, "week_start", "left").select(
        "artist_id", "week_start", "artist_name", "plays", "listeners", change("plays"), change("listeners"))


ARTIST_PLAYS_WEEKLY_SQL = f"""
WITH m AS (SELECT DISTINCT title, artist_name, duration, artist_id FROM song_catalog WHERE artist_id IS NOT NULL),
w AS (SELECT m.artist_id, CAST(date_trunc('week', {SQL_TS}) AS DATE) AS week_start, min(artist) AS artist_name,
             count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners
      FROM log_events JOIN m ON song = m.title AND artist = m.artist_name AND length = m.duration
      WHERE {SQL_PLAY} GROUP BY 1, 2)
SELECT w.artist_id, w.week_start, w.artist_name, w.plays, w.listeners,
       CASE WHEN w.week_start > (SELECT min(week_start) FROM w) THEN w.plays - coalesce(b.plays, 0) END AS plays_change,
       CASE WHEN w.week_start > (SELECT min(week_start) FROM w) THEN w.listeners - coalesce(b.listeners, 0) END AS listeners_change
FROM w LEFT JOIN w b ON b.artist_id = w.artist_id AND b.week_start = w.week_start - 7
"""


def catalog_match_repair(log_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The nearest catalog song of played (song, artist, length) that match none exactly, but one up to case, outer
    spaces and a second of duration."""
    played = plays(log_events).where("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL").groupBy(
        "song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    plain = lambda c: F.lower(F.trim(F.col(c)))
    records = catalog.select(plain("title").alias("song_key"), plain("artist_name").alias("artist_key"), "duration", "song_id", "artist_id")
    off = F.abs(F.col("duration") - F.col("length"))
    near = played.join(exact, ["song", "artist", "length"], "left_anti").withColumns(
        {"song_key": plain("song"), "artist_key": plain("artist")}).join(records, ["song_key", "artist_key"]).where(off <= 1)
    best = F.min(F.struct(off.alias("off"), "song_id", "artist_id")).alias("best")
    return near.groupBy("song", "artist", "length").agg(F.first("plays").alias("plays"), best).select(
        "song", "artist", "length", "plays", "best.song_id", "best.artist_id", F.col("best.off").alias("seconds_off"))


CATALOG_MATCH_REPAIR_SQL = f"""
WITH p AS (SELECT song, artist, length, count(*) AS plays FROM log_events
           WHERE {SQL_PLAY} AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL),
r AS (SELECT p.*, song_id, artist_id, abs(duration - length) AS seconds_off,
             row_number() OVER (PARTITION BY song, artist, length ORDER BY abs(duration - length), song_id, artist_id) AS n
      FROM p JOIN song_catalog ON lower(trim(song)) = lower(trim(title)) AND lower(trim(artist)) = lower(trim(artist_name))
        AND abs(duration - length) <= 1
      WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = song AND c.artist_name = artist AND c.duration = length))
SELECT song, artist, length, plays, song_id, artist_id, seconds_off FROM r WHERE n = 1
"""
