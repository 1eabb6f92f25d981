"""Quality scores by held-out accuracy, on made-up documents."""

import random

import numpy as np

from starmart.llm import quality


def labelled(rng, doc_id):
    """Made-up prose is good; the same words in capitals, with marks between them or each many times over are not."""
    words = ["".join(rng.choice(["ta", "ri", "mo", "len", "su"]) for _ in range(rng.choice([1, 2, 3]))) for _ in range(rng.choice([8, 60, 400]))]
    kind = rng.choice(["good", "good", "good", "caps", "marks", "again"])
    if kind == "caps":
        words = [w.upper() + "!!" for w in words]
    elif kind == "marks":
        words = [w + rng.choice(["%%%", "###"]) for w in words]
    elif kind == "again":
        words = [w for w in words[:9] for _ in range(12)]
    return doc_id, " ".join(words), int(kind == "good")


def test_unseen_documents_are_told_apart(spark, documents):
    rng = random.Random(4)
    rows = [labelled(rng, i) for i in range(900)]
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "\x00"), (None, "ta ri mo"), (5, rows[5][1]), (1004, "ta ri mo " * 150_000)]
    docs = documents([r[:2] for r in rows] + odd)
    labels = spark.createDataFrame([(i, q, 1) for i, _, q in rows] + [(3, None, 1), (None, 1, 1), (77777, 0, 1)], "doc_id long, quality int, text int")
    model = quality.train_quality_model(docs, labels.where(~quality.held_out(labels["doc_id"])), rows=500)
    got = quality.score_quality(docs, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    truth = {i: q for i, _, q in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 150 and np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.97
    by_id = {r.doc_id: r for r in got}
    assert by_id[1000].score == by_id[1001].score == by_id[1002].score
    assert by_id[1004].score > 0.7 and not by_id[None].held_out


def test_text_is_scored_whole_and_pieces_keep_words_together(monkeypatch):
    text = "mo ri ta-len\nsu " * 50
    whole = np.bincount(quality.features(text), minlength=quality.FEATURES)
    monkeypatch.setattr(quality, "_CHUNK", 37)
    parts = list(quality.pieces(text))
    assert len(parts) > 10 and "".join(parts) == text
    assert np.array_equal(whole, sum(np.bincount(quality.features(p), minlength=quality.FEATURES) for p in parts if p.strip()))


def test_no_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents([(1, "ta"), (2, None)])
    model = quality.train_quality_model(docs, labels)
    assert [r.score for r in quality.score_quality(docs, model).collect()] and quality.score_quality(docs.limit(0), model).collect() == []
    one_label = quality.train_quality_model(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, one_label).collect())
