"""Unit tests on small hand-made rows (all names, ids and values below are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.casts import digits_to_int, text_to_bigint, whole
from starmart.functions.numbering import number_rows
from starmart.functions.time import calendar_parts, epoch_ms_to_timestamp, parse_time
from starmart.operators.dedup import first_per_key, insert_ignore, last_per_key, upsert_columns
from starmart.operators.joins import catalog_keys, first_match, has_match, match_records
from starmart.operators.ordered import with_previous
from starmart.operators.project import project_rename, union_all, with_year_month
from starmart.operators.topk import top_k_with_ties, top_n
from starmart.plans import merges
from starmart.schemas import LOG_EVENT, LOG_EVENT_FIELDS
from starmart.sources.staging import LOG_JSON_PATHS, stage_events_by_name, stage_json_text_by_paths

UTC = dt.timezone.utc


def test_time_parts_and_weekdays(spark):
    df = spark.createDataFrame([(1541106106796,), (1546214400000,)], "ts long")
    t = epoch_ms_to_timestamp("ts")
    rows = df.select(t.alias("t"), *calendar_parts(t, "monday0"), F.dayofweek(t).alias("sun1"),
                     (F.dayofweek(t) - 1).alias("sun0")).collect()
    first, second = rows
    assert first.t == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert (first.hour, first.day, first.week, first.month, first.year) == (21, 1, 44, 11, 2018)
    assert (first.weekday, first.sun0, first.sun1) == (3, 4, 5)
    assert (second.week, second.year) == (1, 2018)


def test_casts(spark):
    df = spark.createDataFrame([("", "1.76714E+12", 200.5), ("42", "17", -0.5), (None, "x", None)],
                               "u string, t string, d double")
    rows = df.select(digits_to_int("u").alias("u"), text_to_bigint("t").alias("t"), whole("d").alias("d")).collect()
    assert [r.u for r in rows] == [None, 42, None]
    assert [r.t for r in rows] == [1767140000000, 17, None]
    assert [None if r.d is None else int(r.d) for r in rows] == [201, -1, None]


def test_parse_time_formats(spark):
    df = spark.createDataFrame([("1541106106796",), ("2018-11-01 21:01:46",)], "v string")
    rows = df.select(parse_time("v", "auto").alias("t")).collect()
    assert rows[0].t == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert rows[1].t == dt.datetime(2018, 11, 1, 21, 1, 46)


def _catalog(spark):
    return spark.createDataFrame([
        ("f1", "SO2", "AR1", "Song A", "Band", 200.2, 1999),
        ("f2", "SO1", "AR1", "Song A", "Band", 200.2, 2001),   # second record with the same natural key
        ("f3", "SO3", "AR2", "Song B", "Other", 180.0, 0),
    ], "file_path string, song_id string, artist_id string, title string, artist_name string, duration double, "
       "year long")


def test_song_matching_rules(spark):
    catalog = _catalog(spark)
    plays = spark.createDataFrame([
        (1, "Song A", "Band", 200.2), (2, "Song A", "Band", 200.4), (3, "Nope", "Band", 1.0),
        (4, None, "Band", 200.2)], "id int, song string, artist string, length double")
    cols = {"song_id": F.col("song_id"), "artist_id": F.col("artist_id")}
    exact = match_records(plays, catalog_keys(catalog, False, cols), False, "left").collect()
    assert sorted((r.id, r.song_id) for r in exact) == [(1, "SO1"), (1, "SO2"), (2, None), (3, None), (4, None)]
    rounded = match_records(plays, catalog_keys(catalog, True, cols), True, "inner").collect()
    assert sorted((r.id, r.song_id) for r in rounded) == [(1, "SO1"), (1, "SO2"), (2, "SO1"), (2, "SO2")]
    first = first_match(plays, catalog_keys(catalog, False, cols)).collect()
    assert sorted((r.id, r.song_id) for r in first) == [(1, "SO1"), (2, None), (3, None), (4, None)]
    assert first_match(plays, catalog_keys(catalog, False, cols)).count() == plays.count()
    flags = has_match(plays, catalog_keys(catalog, True), True, "hit").collect()
    assert sorted((r.id, r.hit) for r in flags) == [(1, True), (2, True), (3, False), (4, False)]


def test_first_last_and_merges(spark):
    rows = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("j", 5, "z")], "k string, o int, v string")
    assert sorted(tuple(r) for r in first_per_key(rows, ["k"], ["o"]).collect()) == [("j", 5, "z"), ("k", 1, "a")]
    assert sorted(tuple(r) for r in last_per_key(rows, ["k"], ["o"]).collect()) == [("j", 5, "z"), ("k", 2, "b")]
    stored = spark.createDataFrame([("k", 9, "stored")], "k string, o int, v string")
    merged = insert_ignore(stored, rows, ["k"], ["o"])
    assert sorted(tuple(r) for r in merged.collect()) == [("j", 5, "z"), ("k", 9, "stored")]
    assert sorted(tuple(r) for r in insert_ignore(merged, rows, ["k"], ["o"]).collect()) == \
        sorted(tuple(r) for r in merged.collect())
    users = spark.createDataFrame([("u", "Old", "free", 10)], "id string, name string, level string, v int")
    batch = spark.createDataFrame([("u", "New", "paid", 10), ("w", "W", "free", 3)],
                                  "id string, name string, level string, v int")
    up = {r.id: (r.name, r.level) for r in upsert_columns(users, batch, ["id"], ["name"], ["level"], "v").collect()}
    assert up == {"u": ("Old", "paid"), "w": ("W", "free")}


def _log_rows(spark, rows):
    """Log lines with only the fields a test sets; the rest NULL."""
    names = [n for n, _ in LOG_EVENT_FIELDS]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, LOG_EVENT)


def test_user_merge_is_order_independent(spark):
    def play(user, ts, first, last, level):
        return {"userId": user, "ts": ts, "sessionId": 1, "itemInSession": ts, "firstName": first,
                "lastName": last, "gender": "F", "level": level, "page": "NextSong"}

    early = _log_rows(spark, [play("5", 100, "Ann", "Old", "free")])
    late = _log_rows(spark, [play("5", 200, "Ann", "New", "paid")])
    empty = merges.user_batch(early).limit(0)
    one = merges.merge_users(empty, merges.user_batch(early.unionByName(late)))
    forward = merges.merge_users(merges.merge_users(empty, merges.user_batch(early)), merges.user_batch(late))
    backward = merges.merge_users(merges.merge_users(empty, merges.user_batch(late)), merges.user_batch(early))
    rows = [sorted(tuple(r) for r in df.select(*merges.USER_COLUMNS).collect()) for df in (one, forward, backward)]
    assert rows[0] == rows[1] == rows[2]
    assert rows[0][0][1:5] == ("Ann", "Old", "F", "paid")


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_numbering_is_gapless_and_ordered(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit("x").alias("v")).repartition(5)
    rows = number_rows(df, ["k"], "n", start=11, partitions=partitions).orderBy("n").collect()
    assert [r.n for r in rows] == list(range(11, 1011))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_previous_value_crosses_buckets(spark):
    # one listener with plays hours apart, and a second listener
    rows = [("u", 0, "free"), ("u", 3_600_000, "free"), ("u", 7_300_000, "paid"), ("u", 7_300_001, "paid"),
            ("u", 90_000_000, "free"), ("v", 5, "paid")]
    df = spark.createDataFrame(rows, "user string, ts long, level string")
    got = sorted((r.user, r.ts, r.prev_level) for r in with_previous(df, ["user"], ["ts"], ["level"], "ts").collect())
    assert got == [("u", 0, None), ("u", 3_600_000, "free"), ("u", 7_300_000, "free"), ("u", 7_300_001, "paid"),
                   ("u", 90_000_000, "paid"), ("v", 5, None)]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("d", f"s{i}", n) for i, n in enumerate([9, 9, 8, 7, 7, 7, 1])],
                               "g string, s string, n long")
    got = sorted((r.s, r.rank) for r in top_k_with_ties(df, ["g"], "n", 3, ["s"], buckets=3).collect())
    assert got == [("s0", 1), ("s1", 1), ("s2", 3)]
    assert [r.s for r in top_n(df, "n", 2, ["s"], buckets=3).orderBy(F.col("n").desc(), "s").collect()] == ["s0", "s1"]


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "a", dt.datetime(2025, 12, 31, 23, 0))], "x int, y string, t timestamp")
    assert project_rename(df, {1: "why", "x": "ex"}).columns == ["why", "ex"]
    assert with_year_month(df, "t").select("year", "month").first() == (2025, 12)
    assert union_all([df, df, df]).count() == 3


def test_stage_by_json_paths(spark):
    # one logged-out line: empty user id and missing names
    lines = spark.createDataFrame([('{"artist": null, "auth": "Logged Out", "itemInSession": 3, "level": "free", '
                                    '"page": "Home", "sessionId": 9, "status": 307, "ts": 1541106106796, '
                                    '"userId": "", "userAgent": "\\"quoted\\""}',)], "value string")
    staged = stage_json_text_by_paths(lines, LOG_JSON_PATHS, LOG_EVENT).first()
    assert staged.userId == "" and staged.sessionId == 9 and staged.userAgent == '"quoted"'
    typed = stage_events_by_name(stage_json_text_by_paths(lines, LOG_JSON_PATHS, LOG_EVENT)).first()
    assert typed.user_id is None and typed.ts == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)


def test_report_plans_have_no_python_and_no_single_partition_window(spark, small_dir):
    from starmart import queries

    for name in ("top_songs_daily", "session_summary", "user_level_history", "catalog_match_rate_daily",
                 "fact_lake", "fact_relational"):
        plan = getattr(queries, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "SinglePartition" in line:
                # only the per-partition offsets of the numbering (one row per partition) may meet in one task
                assert "__part" in lines[i + 1], (name, line)


def test_keyed_lookup_reads_one_bucket(spark, small_dir):
    from starmart import queries

    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        table = queries.session_item_table(spark, small_dir)
        key = table.select("sessionId").first()[0]
        plan = table.where(F.col("sessionId") == key)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of" in plan


def test_numbering_of_copies_of_one_row(spark):
    copies = spark.range(0, 4000).select(F.lit(1).alias("k"), F.lit("same").alias("v"))
    numbered = number_rows(copies, ["k", "v"], "n", partitions=4)
    assert sorted(r.n for r in numbered.select("n").collect()) == list(range(1, 4001))
    # the copies were spread over all four range partitions, one written file each
    assert len(numbered.inputFiles()) == 4


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_reports_do_not_depend_on_partitioning(spark, small_dir, partitions):
    from starmart import queries

    names = ("top_songs_daily", "session_summary", "user_level_history", "dim_users_current", "fact_relational")
    baseline = {n: sorted(map(tuple, getattr(queries, n)(spark, small_dir).collect())) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for n in names:
            assert sorted(map(tuple, getattr(queries, n)(spark, small_dir).collect())) == baseline[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_keyed_merges_give_one_table_for_one_or_two_batches(spark):
    from starmart.operators.dedup import upsert_rows

    stored = spark.createDataFrame([("a", 0, "s")], "k string, o int, v string")
    b1 = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, o int, v string")
    b2 = spark.createDataFrame([("a", 2, "z"), ("c", 1, "w")], "k string, o int, v string")
    both = b1.unionByName(b2)
    for merge, order in ((insert_ignore, ["o"]), (upsert_rows, ["o"])):
        once = sorted(map(tuple, merge(stored, both, ["k"], order).collect()))
        twice = sorted(map(tuple, merge(merge(stored, b1, ["k"], order), b2, ["k"], order).collect()))
        assert once == twice, merge.__name__


def test_two_stage_top_k_equals_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(f"g{rng.randrange(3)}", f"item{i}", rng.randrange(6)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, s string, n long")
    got = sorted((r.g, r.s, r.rank) for r in top_k_with_ties(df, ["g"], "n", 5, ["s"], buckets=7).collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        for _, s, n in members:
            rank = 1 + sum(1 for m in members if m[2] > n)
            if rank <= 5:
                expected.append((g, s, rank))
    assert got == sorted(expected)
