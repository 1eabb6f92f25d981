"""Named views over DataFrames and user-supplied SQL with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# An example of a user query: plays and listeners per artist for one page, as a parameterised statement.
PLAYS_PER_ARTIST_SQL = """
SELECT l.artist, count(*) AS plays, count(DISTINCT nullif(l.userId, '')) AS listeners,
       count(DISTINCT c.artist_id) AS catalog_artist_ids
FROM log_events l LEFT JOIN (SELECT DISTINCT artist_id, artist_name FROM song_catalog) c
  ON c.artist_name = l.artist
WHERE l.page = :page AND l.artist IS NOT NULL
GROUP BY l.artist
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], text: str, args: dict | None = None
                   ) -> DataFrame:
    """Register ``tables`` as temporary views and run ``text`` with named parameters bound from ``args``."""
    register_views(tables)
    return spark.sql(text, args=args or {})
