import os

from pyspark.sql import functions as F

from starmart.operators.tables import ensure_namespace, publish_version, read_small_partitions

ROWS = [("s1", 2001, "a/b=c"), ("s2", 2001, "50% +x"), ("s3", 0, "Ünï ço"), ("s4", None, "007"), ("s5", 2001, None), ("s6", 2001, "a/b=c")]


def test_small_partitions_keep_every_value_and_read_alike_in_both_ways(spark, tmp_path):
    songs = spark.createDataFrame(ROWS, "song_id string, year long, artist_id string")
    ensure_namespace(spark, "small_parts", str(tmp_path / "db"))
    path = publish_version(spark, songs, "small_parts.songs", str(tmp_path / "db"), ["year", "artist_id"], small_partitions=True)
    expected = sorted(ROWS, key=str)
    assert sorted(map(tuple, read_small_partitions(spark, "small_parts.songs").collect()), key=str) == expected
    assert sorted(map(tuple, spark.table("small_parts.songs").select(songs.columns).collect()), key=str) == expected
    files = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names]
    assert len(files) == 5  # one data file per partition and nothing else: no checksums, no leftovers


def test_small_partitions_of_an_empty_table_and_a_second_version(spark, tmp_path):
    songs = spark.createDataFrame(ROWS, "song_id string, year long, artist_id string")
    ensure_namespace(spark, "small_parts_twice", str(tmp_path / "db"))
    for rows, n in ((songs, 6), (songs.where(F.lit(False)), 0), (songs.where("year = 0"), 1)):
        publish_version(spark, rows, "small_parts_twice.songs", str(tmp_path / "db"), ["year", "artist_id"], small_partitions=True)
        assert read_small_partitions(spark, "small_parts_twice.songs").count() == n
        assert spark.table("small_parts_twice.songs").count() == n
