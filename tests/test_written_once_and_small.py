"""Stored rows take little room, and a load doesn't write its fact more often than it must."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from starmart.jobs import gated
from starmart.llm.lines import remove_repeated_lines
from starmart.operators.joins import catalog_keys, first_match, match_records
from starmart.operators.sinks import write_colocated
from starmart.operators.tables import ensure_namespace
from starmart.schemas import LOG_EVENTS_TABLE, SONG_CATALOG_TABLE
from starmart.session import checkpoint_dir, local_path


def _codecs(df):
    files = [pq.ParquetFile(local_path(path)).metadata for path in df.inputFiles()]
    return {m.row_group(g).column(0).compression for m in files for g in range(m.num_row_groups)}


def test_gated_fact_is_written_once_unless_the_table_has_earlier_plays(spark, tmp_path):
    blank = dict.fromkeys(LOG_EVENTS_TABLE.fieldNames())
    # Plays made up for this test.
    events = [blank | {"file_path": "a", "page": "NextSong", "userId": "1", "level": "free", "sessionId": 7, "itemInSession": i, "ts": 1_000 * i,
                       "song": "s", "artist": "a", "length": 10.0} for i in range(5)]
    song = dict.fromkeys(SONG_CATALOG_TABLE.fieldNames()) | {"song_id": "S", "title": "s", "artist_id": "A", "artist_name": "a", "duration": 10.0}
    log, catalog = spark.createDataFrame(events, LOG_EVENTS_TABLE), spark.createDataFrame([song], SONG_CATALOG_TABLE)
    copies = lambda: len(glob.glob(f"{local_path(checkpoint_dir(spark))}/starmart-work/gated-fact-*"))
    before = copies()
    assert gated.run(spark, log, catalog, "gated_once", str(tmp_path / "db")).count() == 5
    assert copies() == before and spark.table("gated_once.time").count() == 5
    assert gated.run(spark, log.where("itemInSession < 2"), catalog, "gated_once", str(tmp_path / "db")).count() > 5
    # Every row of the fact has its row in the time table, those of the first load not twice.
    assert spark.table("gated_once.time").count() == spark.table("gated_once.songplays").count()


def test_line_index_is_not_written_before_it_is_shuffled(spark):
    docs = spark.createDataFrame([(1, "a b c d\ne f"), (2, "a b c d\ng h")], "doc_id long, text string")
    left = {row["doc_id"]: row["text"] for row in remove_repeated_lines(docs).collect()}
    assert left == {1: "a b c d\ne f", 2: "g h"}
    assert not glob.glob(f"{local_path(checkpoint_dir(spark))}/starmart-work/line-index-*")


def _shuffles(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_plays_reach_their_songs_without_titles_and_names(spark):
    plays = spark.createDataFrame([(1, "a", "b", 0.0), (2, "a", None, 1.0), (3, None, "a", 1.0), (4, "b", "a", 0.0), (5, "a", "b", float("nan"))],
                                  "play int, song string, artist string, length double")
    catalog = spark.createDataFrame([("a", "b", -0.0, "S2", "A2"), ("a", "b", -0.0, "S1", "A1"), (None, "a", 1.0, "S3", "A3"), ("a", "b", float("nan"), "S4", "A4")],
                                    "title string, artist_name string, duration double, song_id string, artist_id string")
    records = catalog_keys(catalog, False, {c: F.col(c) for c in ("song_id", "artist_id")})
    every, first = match_records(plays, records, False, "left"), first_match(plays, records)
    assert sorted((r.play, r.song_id) for r in every.where("song_id IS NOT NULL").collect()) == [(1, "S1"), (1, "S2"), (5, "S4")]
    assert {r.play: r.artist_id for r in first.collect()} == {1: "A1", 2: None, 3: None, 4: None, 5: "A4"}
    for joined in (every, first):
        shuffles = _shuffles(joined.select("play", "song_id"))
        assert shuffles and not any("title" in line or "artist#" in line for line in shuffles)


def test_colocated_tables_are_stored_compactly(spark, tmp_path):
    ensure_namespace(spark, "compact_test", str(tmp_path / "db"))
    write_colocated(spark.range(20), "compact_test.numbers", "id", buckets=2)
    assert _codecs(spark.table("compact_test.numbers")) == {"ZSTD"}
