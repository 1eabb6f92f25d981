"""Song matching: equi-joins of plays to catalog records on the natural key (title, artist name, duration).

The catalog grows with the data, so no side is forced to broadcast: Spark's adaptive execution measures
the catalog side at runtime and broadcasts it only below ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
otherwise a sort-merge join runs, and the skew-join rule splits the partitions of popular songs.  Wherever
a match must not multiply plays, the catalog side is first reduced to one row per natural key (an
aggregation with map-side combine), so the join key is unique on that side.

Plays and records are joined on 128 bits of hashes of the natural key: titles and names would take a third of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import whole


PLAY_KEY = ["p_title", "p_artist", "p_duration"]
RECORD_KEY = ["k_title", "k_artist", "k_duration"]


def catalog_keys(catalog: DataFrame, rounded: bool, columns: dict | None = None) -> DataFrame:
    """Catalog records keyed by (k_title, k_artist, k_duration); whole seconds when ``rounded``.

    NULL key parts never match, so such records are dropped here (which also keeps NULLs out of the
    join's hash partitions).
    """
    duration = whole("duration") if rounded else F.col("duration")
    extra = [expr.alias(name) for name, expr in (columns or {}).items()]
    return catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                         & F.col("duration").isNotNull()).select(
        F.col("title").alias("k_title"), F.col("artist_name").alias("k_artist"), duration.alias("k_duration"),
        *extra)


def play_key(rounded: bool, song: str = "song", artist: str = "artist", length: str = "length"):
    dur = whole(length) if rounded else F.col(length)
    return F.col(song).alias("p_title"), F.col(artist).alias("p_artist"), dur.alias("p_duration")


def _cond(left: DataFrame, right: DataFrame):
    return ((left["p_title"] == right["k_title"]) & (left["p_artist"] == right["k_artist"])
            & (left["p_duration"] == right["k_duration"]))


def match_records(plays: DataFrame, records: DataFrame, rounded: bool, how: str,
                  song: str = "song", artist: str = "artist", length: str = "length") -> DataFrame:
    """Join plays to every matching record (``how`` is ``left`` or ``inner``): k matches give k rows.

    ``records`` comes from :func:`catalog_keys`.  Key columns (p_*, k_*) are dropped from the result.
    """
    keyed = _with_hashes(plays.select("*", *play_key(rounded, song, artist, length)), PLAY_KEY)
    return keyed.join(_with_hashes(records, RECORD_KEY), _HASHES, how).drop(*_HASHES)


_HASHES = ["__key_a", "__key_b"]


def _with_hashes(df: DataFrame, key: list[str]) -> DataFrame:
    """Replaces the natural key's columns by its hashes, which are NULL and match nothing if any part is NULL."""
    known = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull() & F.col(key[2]).isNotNull()
    return df.withColumns({_HASHES[0]: F.when(known, F.xxhash64(*key)), _HASHES[1]: F.when(known, F.xxhash64(F.lit(1), *key))}).drop(*key)


def has_match(plays: DataFrame, keys: DataFrame, rounded: bool, flag: str,
              song: str = "song", artist: str = "artist", length: str = "length") -> DataFrame:
    """Add a boolean ``flag``: the play matches at least one key.  Never multiplies plays."""
    distinct_keys = keys.select("k_title", "k_artist", "k_duration").distinct().withColumn("__hit", F.lit(True))
    keyed = plays.select("*", *play_key(rounded, song, artist, length))
    joined = keyed.join(distinct_keys, _cond(keyed, distinct_keys), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop(
        "__hit", "p_title", "p_artist", "p_duration", "k_title", "k_artist", "k_duration")


def first_match(plays: DataFrame, keyed_songs: DataFrame, rounded: bool = False,
                song: str = "song", artist: str = "artist", length: str = "length") -> DataFrame:
    """Each play gets at most one match: the smallest song_id with its artist_id, else NULLs.

    ``keyed_songs`` carries k_title, k_artist, k_duration, song_id and artist_id.  It is reduced to one row
    per natural key before the left join, so the play count is kept exactly.
    """
    one_per_key = _with_hashes(keyed_songs, RECORD_KEY).groupBy(*_HASHES).agg(
        F.min_by(F.struct("song_id", "artist_id"), F.col("song_id")).alias("__m"))
    one_per_key = one_per_key.select(*_HASHES, F.col("__m.song_id").alias("song_id"), F.col("__m.artist_id").alias("artist_id"))
    keyed = _with_hashes(plays.select("*", *play_key(rounded, song, artist, length)), PLAY_KEY)
    return keyed.join(one_per_key, _HASHES, "left").drop(*_HASHES)


def song_artist_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to their artist rows: the natural key (title, artist name, duration) with the ids.

    This is the relational lookup: the artist's name comes from the artists table.
    """
    joined = songs.join(artists.select("artist_id", F.col("name").alias("__name")), "artist_id", "inner")
    return joined.where(F.col("title").isNotNull() & F.col("duration").isNotNull()).select(
        F.col("title").alias("k_title"), F.col("__name").alias("k_artist"), F.col("duration").alias("k_duration"),
        "song_id", "artist_id")
