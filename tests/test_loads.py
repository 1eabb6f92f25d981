import pytest

from starmart import queries
from starmart.plans import serving, star
from tests.sql_compare import assert_same_rows

DIM_USERS = star.DIM_USERS_DISTINCT_SQL
ORDERED = [
    (queries.songs_by_user_session, serving.SONGS_BY_USER_SESSION_SQL),
    (queries.listeners_by_song, serving.LISTENERS_BY_SONG_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_lookup_in_order(spark, odd_dir, query, sql):
    assert assert_same_rows(query(spark, odd_dir), odd_dir, sql, ordered=True) > 0


def test_colocated_join_has_no_shuffle(spark, small_dir):
    # Small tables would be broadcast; with broadcasts off the bucketed layout must avoid any shuffle.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = queries.colocated_plays_artists(spark, small_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        df.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "ShuffleExchange" not in plan and "hashpartitioning" not in plan


def test_second_runs_follow_each_profile(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from starmart.jobs import gated, relational, warehouse
    from starmart.sources.inputs import Inputs

    i = Inputs(spark, small_dir)
    # warehouse: everything appends again and play ids continue after the largest stored id
    first = warehouse.run(spark, i.log_events, i.song_catalog, "wh_twice", str(tmp_path / "wh")).count()
    fact = warehouse.run(spark, i.log_events, i.song_catalog, "wh_twice", str(tmp_path / "wh"))
    assert fact.count() == 2 * first
    assert fact.agg(F.count_distinct("songplay_id"), F.min("songplay_id"), F.max("songplay_id")).first() == \
        (2 * first, 0, 2 * first - 1)
    # relational: dimensions merge (no new rows), the fact doubles with continuing ids
    rel = relational.run(spark, i.log_events, i.song_catalog, "rel_twice", str(tmp_path / "rel"))
    n, dims = rel.count(), {t: spark.table(f"rel_twice.{t}").count() for t in ("users", "songs", "artists", "time")}
    rel = relational.run(spark, i.log_events, i.song_catalog, "rel_twice", str(tmp_path / "rel"), reset_first=False)
    assert rel.count() == 2 * n and rel.agg(F.max("songplay_id")).first()[0] == 2 * n
    assert {t: spark.table(f"rel_twice.{t}").count() for t in dims} == dims
    # gated: append by default, replace on request
    g = gated.run(spark, i.log_events, i.song_catalog, "gate_twice", str(tmp_path / "g")).count()
    assert gated.run(spark, i.log_events, i.song_catalog, "gate_twice", str(tmp_path / "g")).count() == 2 * g
    assert spark.table("gate_twice.time").count() == 2 * g
    assert gated.run(spark, i.log_events, i.song_catalog, "gate_twice", str(tmp_path / "g"), replace=True).count() == g


@pytest.mark.parametrize("which", ["small", "odd"])
def test_keyed_rejections_match_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(queries.keyed_rejects(spark, data_dir), data_dir, serving.KEYED_REJECTIONS_SQL)


def test_relational_star_keeps_every_listener(spark, odd_dir, tmp_path):
    from starmart.jobs import relational
    from starmart.operators.quality import QualityCheckFailed
    from starmart.sources.inputs import Inputs

    i = Inputs(spark, odd_dir)
    fact = relational.run(spark, i.log_events, i.song_catalog, "rel_parents", str(tmp_path / "rel"))
    assert fact.count() > 0
    assert fact.join(spark.table("rel_parents.users"), "user_id", "left_anti").count() == 0
    assert fact.join(spark.table("rel_parents.time"), "start_time", "left_anti").count() == 0
    with pytest.raises(QualityCheckFailed):
        relational.run(spark, i.log_events, i.song_catalog, "rel_strict", str(tmp_path / "strict"), strict=True)
    assert not spark.catalog.databaseExists("rel_strict")


def test_lookup_by_two_columns_reads_one_bucket(spark, small_dir, tmp_path):
    from starmart.jobs.serving import write_keyed_table
    from starmart.operators.tables import ensure_namespace
    from starmart.sources.inputs import Inputs

    ensure_namespace(spark, "two_keys", str(tmp_path / "db"))
    extract = serving.play_extract(Inputs(spark, small_dir).csv_log_rows)
    table = write_keyed_table(spark, extract, "user_session", "two_keys", buckets=7)
    user, session = serving.default_user_session(table)
    found = serving.songs_by_user_session(table, user, session)
    assert found.count() == table.where(f"userId = {user} AND sessionId = {session}").count() > 0
    # The plan names the buckets only if Spark keeps the bucketed scan.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        plan = serving.songs_by_user_session(table, user, session)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 7" in plan


def test_rejected_load_leaves_nothing_and_blocks_no_later_one(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from starmart.jobs import relational
    from starmart.operators.quality import QualityCheckFailed
    from starmart.sources.inputs import Inputs

    i = Inputs(spark, small_dir)
    location = str(tmp_path / "rel")
    first = relational.run(spark, i.log_events, i.song_catalog, "rel_rejected", location).count()
    tables = {t.name for t in spark.catalog.listTables("rel_rejected")}
    counts = lambda: {name: spark.table(f"rel_rejected.{name}").count() for name in tables}
    before = counts()
    # Made-up catalog: one record lacks its artist.
    broken = i.song_catalog.withColumn("artist_id", F.when(F.col("song_id") != i.song_catalog.orderBy("song_id").first()["song_id"], F.col("artist_id")))
    with pytest.raises(QualityCheckFailed):
        relational.run(spark, i.log_events, broken, "rel_rejected", location, reset_first=False)
    assert counts() == before
    assert relational.run(spark, i.log_events, i.song_catalog, "rel_rejected", location, reset_first=False).count() == 2 * first


def test_append_writes_only_its_own_plays(spark, small_dir, tmp_path):
    from starmart.jobs import relational
    from starmart.sources.inputs import Inputs

    i = Inputs(spark, small_dir)
    stored = {"songplays": i.prior_songplays, "users": i.prior_users, "artists": i.prior_artists}
    one = relational.append_load(spark, i.log_events, i.song_catalog, stored, "rel_append", str(tmp_path / "rel"))
    files, rows = set(one.inputFiles()), one.count()
    stored = {name: spark.table(f"rel_append.{name}") for name in ("users", "artists", "time")} | {"songplays": one}
    two = relational.append_load(spark, i.log_events, i.song_catalog, stored, "rel_append", str(tmp_path / "rel"))
    assert files < set(two.inputFiles())
    assert two.count() == 2 * rows - i.prior_songplays.count() == two.select("songplay_id").distinct().count()
