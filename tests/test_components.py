import random

from starmart.operators.components import connected_components
from starmart.plans.clusters import duplicate_clusters


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(7, 7), (None, 3), (9, None)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            lo, hi = sorted((find(a), find(b)))
            parent[hi] = lo
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {n: find(n) for n in range(400) if find(n) != n}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_long_chain_of_songs_is_one_cluster(spark):
    # Made-up catalog: song i shares one record's natural key with song i + 1.
    rows = [(f"S{i:04d}", f"title {k}", "artist", 100.0) for i in range(300) for k in (i, i + 1)]
    got = duplicate_clusters(spark.createDataFrame(rows, "song_id string, title string, artist_name string, duration double"))
    assert {(r.cluster_id, r.cluster_size) for r in got.collect()} == {("S0000", 300)}
    assert got.count() == 300
