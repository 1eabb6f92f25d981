"""Staging: raw log and catalog fields coerced into typed staging tables.

Two load rules exist.  *By name* matches JSON keys to column names (snake-case targets); *by position*
fills column i from field i (lower-case targets, ``ts`` kept as epoch milliseconds).  Numbers are parsed
with ``try_cast`` so one bad value becomes NULL instead of failing a whole load, decimals are coerced to
scale 0 (half away from zero), and ``userId`` ``''`` becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.casts import digits_to_int, whole
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.tables import create_table
from starmart.schemas import LOG_EVENT_FIELDS, STAGED_EVENTS, STAGED_EVENTS_LOWER, STAGED_SONGS


def stage_events_by_name(events: DataFrame) -> DataFrame:
    """Typed events: snake-case names, ints, decimals at scale 0, ``ts`` as a timestamp with milliseconds."""
    return events.select(
        "artist", "auth", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").try_cast("int").alias("item_in_session"), F.col("lastName").alias("last_name"),
        whole("length").alias("length"), "level", "location", "method", "page",
        whole("registration").alias("registration"), F.col("sessionId").try_cast("int").alias("session_id"),
        "song", F.col("status").try_cast("int").alias("status"), epoch_ms_to_timestamp("ts").alias("ts"),
        F.col("userAgent").alias("user_agent"), digits_to_int("userId").alias("user_id"),
    )


def stage_events_by_position(events: DataFrame) -> DataFrame:
    """Typed events filled by field position into lower-case columns; ``ts`` stays epoch milliseconds."""
    raw = [name for name, _ in LOG_EVENT_FIELDS]
    cols = []
    for source, target in zip(raw, STAGED_EVENTS_LOWER.fields):
        value = F.col(source)
        if target.name == "userid":
            value = digits_to_int(source)
        elif target.name in ("length", "registration"):
            value = whole(source)
        elif target.name == "ts":
            value = value.try_cast("bigint")
        elif target.dataType.simpleString() == "int":
            value = value.try_cast("int")
        cols.append(value.alias(target.name))
    return events.select(*cols)


def stage_songs(catalog: DataFrame) -> DataFrame:
    """Typed song records: ints, coordinates and duration at scale 0, text unchanged."""
    return catalog.select(
        F.col("num_songs").try_cast("int").alias("num_songs"), "artist_id", "artist_name",
        whole("artist_latitude").alias("artist_latitude"), whole("artist_longitude").alias("artist_longitude"),
        "artist_location", "song_id", "title", whole("duration").alias("duration"),
        F.col("year").try_cast("int").alias("year"),
    )


STAGERS = {
    "by_name": (stage_events_by_name, STAGED_EVENTS),
    "by_position": (stage_events_by_position, STAGED_EVENTS_LOWER),
    "songs": (stage_songs, STAGED_SONGS),
}


def stage_table(spark: SparkSession, raw: DataFrame, table: str, rule: str) -> DataFrame:
    """Create the staging table if absent and append the whole input through one load rule.

    A rerun appends the same rows again, as a bulk copy does.  Returns this load's staged rows (not the
    whole table, which also holds earlier loads), so that what a load builds from them is its own.
    """
    transform, schema = STAGERS[rule]
    create_table(spark, table, schema)
    conform_to: StructType = spark.table(table).schema
    staged = transform(raw).select(*[F.col(f.name).cast(f.dataType) for f in conform_to.fields])
    staged.write.insertInto(table)
    return staged


STAGE_LOG_EVENTS_SQL = """
SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(round(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS session_id, song,
       CAST(status AS INTEGER) AS status, make_timestamp(ts * 1000) AS ts, userAgent AS user_agent,
       TRY_CAST(NULLIF(userId, '') AS INTEGER) AS user_id
FROM log_events
"""

STAGE_EVENTS_LOWERCASE_SQL = """
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(round(registration) AS DECIMAL(18,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionid, song,
       CAST(status AS INTEGER) AS status, ts, userAgent AS useragent, TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userid
FROM log_events
"""

STAGE_SONG_CATALOG_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_name,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude, artist_location, song_id, title,
       CAST(round(duration) AS DECIMAL(18,0)) AS duration, CAST(year AS INTEGER) AS year
FROM song_catalog
"""

# Fields of the daily CSV log parsed as integers and as decimal numbers.
CSV_INTEGER_FIELDS = ["itemInSession", "sessionId", "status", "userId"]
CSV_NUMBER_FIELDS = ["length", "registration", "ts"]


def is_header_row(columns: list[str]):
    """A repeated header line: every field equals its own column name."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c) == F.lit(c), F.lit(False))
    return cond


#: Decimal numbers, with an exponent or not; a plain cast would also take NaN, Infinity and 12d.
DECIMAL = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_csv_log(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events from the CSV log text, and the rejected rows with file_path and reason.

    Repeated header lines are rejected, as are rows whose non-NULL numbers do not parse.  ``ts`` and
    ``registration`` are parsed as exact decimals (scientific notation allowed) and truncated.
    """
    from starmart.functions.casts import text_to_bigint
    from starmart.schemas import CSV_LOG_COLUMNS

    reason = F.when(is_header_row(CSV_LOG_COLUMNS), F.lit("header"))
    for c in CSV_INTEGER_FIELDS:
        reason = reason.when(F.col(c).isNotNull() & F.col(c).try_cast("int").isNull(), F.lit(f"not_integer:{c}"))
    for c in CSV_NUMBER_FIELDS:
        reason = reason.when(F.col(c).isNotNull() & ~F.col(c).rlike(DECIMAL), F.lit(f"not_number:{c}"))
    tagged = rows.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull())
    typed = good.select(*[
        F.col(c).try_cast("int").alias(c) if c in CSV_INTEGER_FIELDS
        else F.col(c).try_cast("double").alias(c) if c == "length"
        else text_to_bigint(c).alias(c) if c in ("registration", "ts")
        else F.col(c) for c in CSV_LOG_COLUMNS])
    return typed, tagged.where(F.col("reason").isNotNull()).select("file_path", "reason", *CSV_LOG_COLUMNS)


def _csv_header_sql(columns: list[str]) -> str:
    return " AND ".join(f"coalesce({c} = '{c}', false)" for c in columns)


def parse_csv_log_sql() -> str:
    from starmart.schemas import CSV_LOG_COLUMNS

    ok = " AND ".join([f"({c} IS NULL OR TRY_CAST({c} AS INTEGER) IS NOT NULL)" for c in CSV_INTEGER_FIELDS]
                      + [f"({c} IS NULL OR regexp_full_match({c}, '{DECIMAL[1:-1]}'))" for c in CSV_NUMBER_FIELDS])
    cols = []
    for c in CSV_LOG_COLUMNS:
        if c in CSV_INTEGER_FIELDS:
            cols.append(f"TRY_CAST({c} AS INTEGER) AS {c}")
        elif c == "length":
            cols.append(f"TRY_CAST({c} AS DOUBLE) AS {c}")
        elif c in ("registration", "ts"):
            cols.append(f"CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS BIGINT) AS {c}")
        else:
            cols.append(c)
    return (f"SELECT {', '.join(cols)} FROM csv_log_rows "
            f"WHERE NOT ({_csv_header_sql(CSV_LOG_COLUMNS)}) AND {ok}")


def csv_rejections_sql() -> str:
    from starmart.schemas import CSV_LOG_COLUMNS

    cases = [f"WHEN {_csv_header_sql(CSV_LOG_COLUMNS)} THEN 'header'"]
    cases += [f"WHEN {c} IS NOT NULL AND TRY_CAST({c} AS INTEGER) IS NULL THEN 'not_integer:{c}'"
              for c in CSV_INTEGER_FIELDS]
    cases += [f"WHEN {c} IS NOT NULL AND TRY_CAST({c} AS DOUBLE) IS NULL THEN 'not_number:{c}'"
              for c in CSV_NUMBER_FIELDS]
    reason = "CASE " + " ".join(cases) + " END"
    return (f"SELECT file_path, reason, {', '.join(CSV_LOG_COLUMNS)} FROM "
            f"(SELECT *, {reason} AS reason FROM csv_log_rows) WHERE reason IS NOT NULL")


def stage_json_text_by_paths(lines: DataFrame, paths: list[str], schema: StructType,
                             time_columns: dict[str, str] | None = None) -> DataFrame:
    """Load raw JSON text (one object per row in column ``value``) through a list of JSON paths:
    path i fills column i of ``schema``.

    Each line is parsed once into a variant; every path is read as text and cast to its column's type
    (``try_cast``, so ``""`` becomes NULL instead of failing the load); ``time_columns`` maps timestamp
    columns to a time format for :func:`starmart.functions.time.parse_time`.
    """
    from starmart.functions.time import parse_time

    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} paths for {len(schema.fields)} columns")
    parsed = lines.select(F.try_parse_json("value").alias("__v"))
    cols = []
    for path, field in zip(paths, schema.fields):
        text = F.variant_get("__v", path, "string")
        if time_columns and field.name in time_columns:
            cols.append(parse_time(text, time_columns[field.name]).alias(field.name))
        elif field.dataType.simpleString() == "string":
            cols.append(text.alias(field.name))
        else:
            cols.append(F.nullif(text, F.lit("")).try_cast(field.dataType).alias(field.name))
    return parsed.select(*cols)


# JSON paths of the log's fields in file order (the load-by-position rule).
LOG_JSON_PATHS = [f"$.{name}" for name, _ in LOG_EVENT_FIELDS]


def stage_json_files(spark: SparkSession, path: str, table: str, paths: list[str] = LOG_JSON_PATHS,
                     schema: StructType = STAGED_EVENTS, time_format: str = "epochmillisecs") -> None:
    """Append raw JSON lines to a staging table (created if absent) through an ordered list of paths.

    Every timestamp column is read with ``time_format``.
    """
    times = {f.name: time_format for f in schema.fields if f.dataType.typeName() == "timestamp"}
    create_table(spark, table, schema)
    stage_json_text_by_paths(spark.read.text(path), paths, schema, times).write.insertInto(table)
