"""Ranked search against scores worked out document by document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(items, docs, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    documents, words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, found in counts:
            length = found.total()
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 12 * (75 + 25 * length * documents // words))) for t in terms(text) if found[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        result += [(item_id, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result, key=str)


def collection(seed=2):
    """Texts with frequent and rare words, copies (equal scores), a very long text and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["É", "的", "x,y"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(500)]
    texts += texts[:40] + [None, "", " .,- \n", "W1", "É", "é", " ".join(rng.choice(vocabulary) for _ in range(60_000))]
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(7, "w1 w2"), (7, "w1 w2"), (None, "w1 w2 É")]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 30])))) for i in range(40)]
    return items + [(90, None), (91, ""), (92, "unheardof"), (93, "w1 w1 w1 W2"), (94, "É!é")], docs


@pytest.mark.parametrize("shard, query_bytes", [(8192, 8_000_000), (16, 500)])
def test_best_documents_match_brute_force(spark, documents, monkeypatch, shard, query_bytes):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    items, docs = collection()
    wide = spark.createDataFrame([(*i, 1, 2) for i in items + items[:2]], "item_id long, text string, rank int, score long")
    got = search.search_documents(wide, documents(docs), top=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(items, docs, 5)


def test_blocks_that_cannot_matter_stay_compressed():
    vocabulary = {b"rare": 0, b"often": 1}
    texts = [(i, b"often " * (1 + i % 3) + b"other " * 20 * (i % 50) + (b"rare" if i == 9 else b"")) for i in range(2000)]
    ids, lengths, found, counts, held = (search.array(t) for t in "qqiii")
    for doc_id, text in texts:
        own = Counter(vocabulary[t] for t in search.terms_of(text) if t in vocabulary)
        ids.append(doc_id), lengths.append(len(search.terms_of(text)))
        found.extend(own.keys()), counts.extend(own.values()), held.append(len(own))
    shard = search.Shard(search._shard(ids, lengths, found, counts, held), 2000, sum(lengths))
    doc_ids, scores = shard.search([(0, 7000), (1, 1)], top=1, least=1)
    assert doc_ids[scores.argmax()] == 9
    assert len(shard.read) == 2 < len(shard.blocks)


def test_empty_tables_give_no_results(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search_documents(items, documents([])).collect() == []
    assert search.search_documents(items.limit(0), documents([(1, "a b")])).collect() == []
