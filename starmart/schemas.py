"""Declared schemas of the raw inputs and of the stored tables.

Every read uses an explicit schema: inference costs an extra pass over the data and silently turns
values of the wrong JSON type into NULL.
"""

from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Fields of one activity-log line, in file order, with the types the JSON carries.
LOG_EVENT_FIELDS = [
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()), ("gender", StringType()),
    ("itemInSession", LongType()), ("lastName", StringType()), ("length", DoubleType()),
    ("level", StringType()), ("location", StringType()), ("method", StringType()), ("page", StringType()),
    ("registration", DoubleType()), ("sessionId", LongType()), ("song", StringType()),
    ("status", LongType()), ("ts", LongType()), ("userAgent", StringType()), ("userId", StringType()),
]
LOG_EVENT = _schema(*LOG_EVENT_FIELDS)
LOG_EVENTS_TABLE = _schema(("file_path", StringType()), *LOG_EVENT_FIELDS)

# The daily CSV log: the same events without userAgent, every field text.
CSV_LOG_COLUMNS = [name for name, _ in LOG_EVENT_FIELDS if name != "userAgent"]
CSV_LOG_ROW = _schema(*[(name, StringType()) for name in CSV_LOG_COLUMNS])
CSV_LOG_ROWS_TABLE = _schema(("file_path", StringType()), *[(name, StringType()) for name in CSV_LOG_COLUMNS])

# One song record (one JSON object per catalog file).
SONG_RECORD_FIELDS = [
    ("num_songs", LongType()), ("artist_id", StringType()), ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()), ("artist_location", StringType()), ("artist_name", StringType()),
    ("song_id", StringType()), ("title", StringType()), ("duration", DoubleType()), ("year", LongType()),
]
SONG_RECORD = _schema(*SONG_RECORD_FIELDS)
SONG_CATALOG_TABLE = _schema(("file_path", StringType()), *SONG_RECORD_FIELDS)

LOG_FILES_TABLE = _schema(("file_path", StringType()), ("kind", StringType()), ("arrived_at", TimestampType()),
                          ("byte_size", LongType()))

PRIOR_USERS_TABLE = _schema(("user_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
                            ("gender", StringType()), ("level", StringType()), ("level_ts", TimestampType()))
PRIOR_ARTISTS_TABLE = _schema(("artist_id", StringType()), ("name", StringType()), ("location", StringType()),
                              ("latitude", DoubleType()), ("longitude", DoubleType()))
PRIOR_SONGPLAYS_TABLE = _schema(("songplay_id", LongType()), ("start_time", TimestampType()),
                                ("user_id", LongType()), ("level", StringType()), ("song_id", StringType()),
                                ("artist_id", StringType()), ("session_id", LongType()), ("location", StringType()),
                                ("user_agent", StringType()))

PLAY_ARCHIVE_TABLE = _schema(("archive_id", LongType()), ("user_id", LongType()), ("played_at", TimestampType()),
                             ("level", StringType()), ("song", StringType()), ("artist", StringType()))

INPUT_TABLES = {
    "log_events": LOG_EVENTS_TABLE,
    "csv_log_rows": CSV_LOG_ROWS_TABLE,
    "song_catalog": SONG_CATALOG_TABLE,
    "log_files": LOG_FILES_TABLE,
    "prior_users": PRIOR_USERS_TABLE,
    "prior_artists": PRIOR_ARTISTS_TABLE,
    "prior_songplays": PRIOR_SONGPLAYS_TABLE,
    "play_archive": PLAY_ARCHIVE_TABLE,
}

# Staged (typed) events, named in snake case, decimals at scale 0.
WHOLE = DecimalType(18, 0)
EXACT = DecimalType(18, 5)
STAGED_EVENTS = _schema(
    ("artist", StringType()), ("auth", StringType()), ("first_name", StringType()), ("gender", StringType()),
    ("item_in_session", IntegerType()), ("last_name", StringType()), ("length", WHOLE), ("level", StringType()),
    ("location", StringType()), ("method", StringType()), ("page", StringType()), ("registration", WHOLE),
    ("session_id", IntegerType()), ("song", StringType()), ("status", IntegerType()), ("ts", TimestampType()),
    ("user_agent", StringType()), ("user_id", IntegerType()),
)
STAGED_EVENTS_LOWER = _schema(
    ("artist", StringType()), ("auth", StringType()), ("firstname", StringType()), ("gender", StringType()),
    ("iteminsession", IntegerType()), ("lastname", StringType()), ("length", WHOLE), ("level", StringType()),
    ("location", StringType()), ("method", StringType()), ("page", StringType()), ("registration", WHOLE),
    ("sessionid", IntegerType()), ("song", StringType()), ("status", IntegerType()), ("ts", LongType()),
    ("useragent", StringType()), ("userid", IntegerType()),
)
STAGED_SONGS = _schema(
    ("num_songs", IntegerType()), ("artist_id", StringType()), ("artist_name", StringType()),
    ("artist_latitude", WHOLE), ("artist_longitude", WHOLE), ("artist_location", StringType()),
    ("song_id", StringType()), ("title", StringType()), ("duration", WHOLE), ("year", IntegerType()),
)

CHECK_RESULT = _schema(("table_name", StringType()), ("check_name", StringType()), ("observed", LongType()),
                       ("passed", BooleanType()))
