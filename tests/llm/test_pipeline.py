"""The stages of the corpus pipeline on small made-up documents."""

import os
import random

import pytest

import corpus_pipeline

SOUNDS = {"aa": ["ka", "lo", "mi", "tan"], "bb": ["sch", "ung", "ei", "wir"]}


def run(spark, tmp_path, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_removed long, n_lines long"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    return corpus_pipeline.run(spark, str(tmp_path)).collect()


def test_documents_pass_all_stages(spark, tmp_path):
    rng = random.Random(8)
    text = lambda lang: "\n".join(" ".join("".join(rng.choices(SOUNDS[lang], k=4)) for _ in range(12)) for _ in range(4))
    rows = [(i, text(lang), lang, "x", 1, 99, 98) for i, lang in enumerate(rng.choices(list(SOUNDS), k=200))]
    rows += [(500 + i, rows[0][1], "aa", "x", 1, 99, 98) for i in range(5)] + [(600, None, "aa", None, None, None, None), (601, "", None, "x", 0, 1, 1)]
    got = {r.doc_id: r.text for r in run(spark, tmp_path, rows)}
    texts = {r[0]: r[1] for r in rows}
    assert len(got) > 190 and all(texts[i] == t for i, t in got.items() if i < 200)
    assert not {600, 601} & got.keys() and len({500, 501, 502, 503, 504, 0} & got.keys()) == 1


def test_callers_columns_stay(spark):
    rows = [(1, "one two three\nfour five six", 99, 98), (2, "one two three\nseven", 97, 96)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed long, n_lines long")
    got = corpus_pipeline.distinct_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [rows[0], (2, "seven", 97, 96)]


@pytest.mark.parametrize("rows", [[], [(1, "some text", None, "x", 9, 0, 1)]], ids=["empty", "no languages"])
def test_nothing_to_learn_from(spark, tmp_path, rows):
    assert run(spark, tmp_path, rows) == []
