"""Rows invented for the tests: text keys with leading zeros, plays of one millisecond, odd numbers."""

from itertools import permutations

from starmart.operators.tables import publish_version
from starmart.plans.merges import merge_users, user_batch
from starmart.schemas import CSV_LOG_COLUMNS
from starmart.session import work_dir
from starmart.sources.staging import parse_csv_log


def test_partition_values_stay_text(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS text_keys")
    rows = spark.createDataFrame([("a", "007"), ("b", "010"), ("c", "7")], "song string, artist_id string")
    publish_version(spark, rows, "text_keys.songs", work_dir(spark, "text-keys"), ["artist_id"])
    assert sorted(map(tuple, spark.table("text_keys.songs").select("song", "artist_id").collect())) == [("a", "007"), ("b", "010"), ("c", "7")]


def test_plays_of_one_millisecond_merge_alike_in_any_order(spark):
    plays = [(5, 1, 0, "Ann", "free"), (5, 2, 0, "Anna", "paid"), (5, 2, 1, "Anne", "free")]
    batches = [user_batch(spark.createDataFrame(
        [(ts, session, item, name, "X", "F", level, "7", "NextSong")],
        "ts long, sessionId long, itemInSession long, firstName string, lastName string, gender string, level string, userId string, page string"))
        for ts, session, item, name, level in plays]
    for order in permutations(batches):
        users = order[0].limit(0)
        for batch in order:
            users = merge_users(users, batch)
        assert users.select("first_name", "level").collect() == [("Ann", "free")]


def test_only_decimal_numbers_parse(spark):
    def row(length):
        return tuple({"length": length, "ts": "1.5E+12", "sessionId": "1", "itemInSession": "0", "status": "200"}.get(c) for c in CSV_LOG_COLUMNS)

    values = ["12.5", "1e2", ".5", "NaN", "Infinity", "12d", "0x1", ""]
    rows = spark.createDataFrame([("f", *row(v)) for v in values], ", ".join(f"{c} string" for c in ["file_path", *[c for c in CSV_LOG_COLUMNS]]) if "file_path" not in CSV_LOG_COLUMNS
                                 else ", ".join(["x string", *(f"{c} string" for c in CSV_LOG_COLUMNS)]))
    good, rejected = parse_csv_log(rows)
    assert sorted(r.length for r in good.collect()) == [0.5, 12.5, 100.0]
    assert {r.reason for r in rejected.collect()} == {"not_number:length"}
