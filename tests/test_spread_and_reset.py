"""Joins of tables with a heavy key, tables without a declared schema, and table resets."""

import json

from pyspark.sql import functions as F

from starmart import queries
from starmart.operators.spread import SLOT, heavy_keys, join_spread, write_spread
from starmart.operators.tables import ensure_namespace
from tests.sql_compare import assert_same_rows


def test_heavy_key_is_spread_and_joins_without_a_shuffle(spark, tmp_path):
    plays = spark.range(4000).select(F.col("id").alias("play"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, F.lit(None)).otherwise(
        F.concat(F.lit("a"), F.col("id") % 400)).alias("artist"))
    artists = plays.select("artist").distinct().select("artist", F.upper("artist").alias("name"))
    assert heavy_keys(plays, "artist", 8) == {"hot": 3}
    ensure_namespace(spark, "spread_test", str(tmp_path / "db"))
    write_spread(plays, artists, "spread_test.plays", "spread_test.artists", "artist", ["play"], buckets=8)
    stored = spark.table("spread_test.plays")
    assert stored.where("artist = 'hot'").groupBy(SLOT).count().count() == 3
    joined = join_spread(stored, spark.table("spread_test.artists"), "artist")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(joined.collect()) == sorted(plays.join(artists, "artist").select("artist", "play", "name").collect())


def test_reset_empties_only_named_tables(spark, small_dir):
    assert_same_rows(queries.reset_star_tables(spark, small_dir), small_dir, queries.RESET_STAR_TABLES_SQL)
    rows = queries.reset_star_tables(spark, small_dir, ["users"]).collect()
    assert all((r.rows_after == 0) == (r.table_name == "users") and r.rows_before > 0 for r in rows)
