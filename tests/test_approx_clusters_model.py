from collections import defaultdict

import duckdb

from starmart import queries
from starmart.plans import model
from starmart.sources.inputs import Inputs


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW log_events AS SELECT * FROM '{data_dir}/log_events.parquet'")
    return con.execute(sql).fetchall()


def test_approx_distinct_listeners_within_five_percent(spark, odd_dir):
    exact = dict(_duck(odd_dir, """SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER),
        count(DISTINCT userId) FROM log_events WHERE page = 'NextSong' AND userId <> '' GROUP BY 1"""))
    got = {r.play_date: r.approx_listeners for r in queries.approx_distinct_listeners_daily(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    rows = _duck(odd_dir, """WITH d AS (SELECT DISTINCT * FROM log_events)
        SELECT arg_min(level, (ts, itemInSession, level)),
               coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) FROM d GROUP BY sessionId""")
    by_level = defaultdict(list)
    for level, secs in rows:
        by_level[level].append(float(secs))
    got = queries.approx_session_length_quantiles(spark, odd_dir).collect()
    assert {r.level for r in got} == set(by_level)
    for r in got:
        values = sorted(by_level[r.level])
        n = len(values)
        lo = values[max(0, int((r.q - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((r.q + 0.01) * n))]
        assert lo <= r.value <= hi, (r, lo, hi)


def test_approx_top_songs_are_the_heaviest(spark, odd_dir):
    exact = _duck(odd_dir, """SELECT song, artist, count(*) FROM log_events
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC""")
    counts = {(s, a): n for s, a, n in exact}
    got = queries.approx_top_songs(spark, odd_dir).collect()
    assert len(got) == min(20, len(exact))
    twentieth = exact[min(19, len(exact) - 1)][2]
    for r in got:
        assert r.approx_plays == counts[(r.song, r.artist)]
        assert counts[(r.song, r.artist)] >= twentieth


def test_clusters_match_union_find(spark, odd_dir):
    catalog = Inputs(spark, odd_dir).song_catalog.collect()
    parent = {r.song_id: r.song_id for r in catalog}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in catalog:
        if r.title is not None and r.artist_name is not None and r.duration is not None:
            whole = int(abs(r.duration) + 0.5) * (1 if r.duration >= 0 else -1)
            by_key[(r.title, r.artist_name, whole)].append(r.song_id)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for s in parent:
        members[find(s)].append(s)
    expected = {s: (min(ms), len(ms)) for ms in members.values() for s in ms}
    got = {r.song_id: (r.cluster_id, r.cluster_size) for r in queries.catalog_duplicate_clusters(spark, odd_dir).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_upgrade_model_beats_chance_on_held_out_listeners(spark):
    import os

    # The smaller tables have five upgrades among the held-out listeners, too few to measure skill.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored, _ = model.upgrade_scores(Inputs(spark, data_dir).log_events)
    assert scored.where("split = 'test'").count() > 10
    assert model.held_out_auc(scored) > 0.6
