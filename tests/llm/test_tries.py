"""The prefix trie of conversations against brute force, on small made-up conversations."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from starmart.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string, depth int, name string"


def brute_force(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, hashed(role or "", text or ""), role or "", text or ""))
    turns = {c: [t[3:] for t in sorted(ts)] for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        h = zlib.crc32(str(c).encode()) % 6
        whole = turns.get(c - c % 100, [])[:h] + turns[c][h:]
        ends[tuple(whole)].append(c)
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append(c)
    result = {}
    for node, own_members in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        result[own_members[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(own_members), sum(len(n) == len(node) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
    return result


def hashed(role, text):
    """Turns at the same place are ordered by this digest."""
    return hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()


def conversations(seed=5):
    """Made-up turns: shared and repeated openings, equal conversations, missing values, one long conversation."""
    rng, rows = random.Random(seed), []
    for c in [*range(0, 40), *range(100, 130), 250, 251, 252, 399]:
        for turn in range(rng.choice([1, 1, 2, 3, 7])):
            rows.append((c, turn, rng.choice(["user", "tool"]), rng.choice(["yes", "no", "é的", "x" * 9])))
    rows += [(c, t, "user", "same") for c in range(500, 540) for t in range(3)]
    rows += [(600, t, "user", f"line {t % 7}") for t in range(60)]
    rows += [(7, None, None, None), (7, 0, "user", None), (7, 0, "user", None), (8, 1, "us", "er"), (9, 1, "use", "r")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("limit", [8, 100_000])
def test_trie_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(tries, "STRETCH", 8)
    monkeypatch.setattr(tries, "ID_CHUNK", 3)
    rows = conversations()
    table = spark.createDataFrame([(*r, 1, "n") for r in rows] + [(None, 1, "user", "no conversation", 1, "n")], SCHEMA)
    got = tries.prefix_trie(tries.shared_openings(tries.first_turns(table)), limit).collect()
    expected = brute_force(rows)
    assert len(got) == len(expected)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == expected


def test_no_conversations_give_no_nodes(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert tries.prefix_trie(tries.shared_openings(tries.first_turns(table))).collect() == []
