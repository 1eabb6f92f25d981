"""Catalog duplicate clusters: connected components of song ids linked by shared natural keys.

Two song ids are linked when records of each share title, artist name and whole-second duration.  The
graph is never expanded into pairs: each natural key links its songs to the key's smallest song id (a
star), and the components of these links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.casts import whole
from starmart.operators.components import connected_components


def memberships(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, key) pairs; the key is the record's title, artist name and whole-second duration."""
    return catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()
                         & F.col("duration").isNotNull()).select(
        "song_id", F.struct("title", "artist_name", whole("duration").alias("duration")).alias("key")).distinct()


def duplicate_clusters(catalog: DataFrame) -> DataFrame:
    """One row per distinct song_id: cluster_id (smallest song_id of its component) and cluster_size."""
    member = memberships(catalog)
    first = member.groupBy("key").agg(F.min("song_id").alias("first_id"))
    links = member.join(first, "key").select("song_id", "first_id")
    songs = catalog.select("song_id").distinct()
    labels = songs.join(connected_components(links).withColumnRenamed("node", "song_id"), "song_id", "left").select(
        "song_id", F.coalesce("component", "song_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("song_id", "cluster_id", "cluster_size")
