"""Small shared pieces of the SQL statements that state query results (DuckDB dialect)."""

# UTC calendar day and timestamp (milliseconds kept) of an epoch-millisecond column ``ts``.
SQL_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER))"
SQL_TS = "make_timestamp(ts * 1000)"
SQL_PLAY = "page = 'NextSong'"
SQL_HAS_USER = "(userId IS NOT NULL AND userId <> '')"
