"""Language, scoring, tokens, extraction, neighbours and mixing on small made-up tables."""

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import bpe, html, language, mixing, neighbours, ngrams


def test_tokens_equal_the_tokenizers_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    letters = "ab the  \n\t'sllén’漢😀\x85\x1c　​12½<|endoftext|>ǅ\x00"
    texts = [None, "", " ", "<|endoftext|>", "x<|endoftext|> y", "a" * 2000, "the cat's 12 hats,  won't\n\n fit "]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(50))) for _ in range(300)]
    encoded = bpe.encode_documents(documents(list(enumerate(texts))), path)
    reference = Tokenizer.from_file(path)
    digests = {r.doc_id: tuple(r)[1:] for r in bpe.digest_documents(documents(list(enumerate(texts))), path).collect()}
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in bpe.decode_documents(encoded, path).collect():
        expected = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected
        assert digests[r.doc_id] == (len(expected), sha256(",".join(map(str, expected))), sha256(r.text))
        assert r.text == reference.decode(expected, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_counts_and_base_scores_are_exact(documents):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(words, range(40, 0, -1), k=rng.randrange(60)))) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "W1 w1\tunseen"), (None, "w1")]
    held = [i for i in range(1000, 3000) if zlib.crc32(str(i).encode()) % 10 == 0]
    got = {r.doc_id: r for r in ngrams.score_documents(documents(rows + [(held[0], "never")])).collect()}
    counts = Counter()
    for doc_id, text in rows:
        if zlib.crc32(str(doc_id).encode()) % 10 or doc_id is None:
            counts.update([*(text or "").lower().split(), "</end>"])
    total, kinds = sum(counts.values()), len(counts)
    for doc_id, text in rows:
        tokens = [*(text or "").lower().split(), "</end>"]
        r = got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens))
        assert r.score <= 0


def test_probabilities_of_all_texts_add_up_to_one(documents):
    rng = random.Random(2)
    held = (i for i in itertools.count(1000) if zlib.crc32(str(i).encode()) % 10 == 0)
    rows = [(i, rng.choice(["", "", "a", "b", "a b", "b a a"])) for i in range(400)]
    # Texts of up to six words, none of them learned from; all words that were never seen count as one.
    probes = {next(held): " ".join(words) for n in range(7) for words in itertools.product(["a", "b", "unseen"], repeat=n)}
    scores = {r.doc_id: r.score for r in ngrams.score_documents(documents(rows + list(probes.items()))).collect()}
    by_length = Counter()
    for doc_id, text in probes.items():
        by_length[len(text.split())] += 10 ** scores[doc_id]
    total = sum(by_length.values())
    assert total < 1 + 1e-9 and 1 - total < 2 * by_length[6]  # what is left belongs to longer texts


def test_languages_of_unseen_texts(documents):
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ção", "ê", "nh"]}
    rng = random.Random(1)
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(sounds), k=400))]
    train, test = rows[:300], rows[300:] + [(900, None, "aa"), (901, "12 !", "aa"), (902, "", None), (None, text("bb"), "bb")]
    model = language.train_language_model(documents(train))
    got = {r.doc_id: r for r in language.identify_languages(documents(test), model).collect()}
    assert np.mean([got[d].lang_pred == lang for d, _, lang in rows[300:]]) > 0.95
    assert all(got[d].lang_pred == "und" and got[d].score == 0 for d in (900, 901, 902))
    assert got[None].lang_pred == "bb" and 0 <= got[None].score <= 1
    kept = {r.doc_id for r in language.keep_identified(documents(test), model).collect()}
    assert kept == {d for d, r in got.items() if r.accepted}
    assert language.identify_languages(documents(test), language.fit([])).where("lang_pred <> 'und'").count() == 0


def test_texts_in_an_unlearned_language_are_rejected(documents):
    sounds = {"aa": ["ka", "lo", "mi", "tan"], "bb": ["sch", "ung", "ei", "tan"], "cc": ["pre", "ost", "ina", "lo"], "dd": ["дом", "ле", "са"]}
    rng = random.Random(2)
    text = lambda lang, words: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(words))
    for learned in (["aa"], ["aa", "bb"], ["aa", "bb", "cc"]):
        model = language.fit([(text(lang, 30), lang) for lang in rng.choices(learned, k=300)])
        rows = [(i, text(lang, rng.choice([3, 30, 300])), lang) for i, lang in enumerate(rng.choices(list(sounds), k=300))]
        kept = {r.doc_id for r in language.keep_identified(documents(rows), model).collect()}
        assert np.mean([i in kept for i, _, lang in rows if lang in learned]) > 0.98
        assert np.mean([i in kept for i, _, lang in rows if lang not in learned]) < 0.02


def test_articles_without_their_surroundings(spark):
    body = "<h1>Title</h1><p>First, with a <a href=x>link</a> &amp; more,\n of it.<p>Second &eacute;.<br>Next"
    around = "<nav><a>Menu</a></nav><div class='ad'>Buy, buy, buy</div>{}<div id='comments'><p>Nice, very, nice</p></div><footer>End</footer>"
    pages = {1: around.format(f"<article>{body}</article>"), 2: around.format(f"<div class='text'>{body}</div>"), 3: None, 4: "", 5: "<nav>x</nav>"}
    rows = spark.createDataFrame([(k, "u", v, 1) for k, v in pages.items()], "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in html.extract_main_text(rows).collect()}
    expected = "Title First, with a link & more, of it. Second é. Next"
    assert [got[k].text for k in pages] == [expected, expected, "", "", ""]
    assert got[1].n_chars == len(expected)


def test_title_and_short_sections_outside_the_longest_container():
    long = "".join(f"<p>Paragraph {i}, with some words, and more of them, {'so that it is long ' * 8}.</p>" for i in range(10))
    links = "<h3>More</h3><ul><li><a href=a>One story</a></li><li><a href=b>Another story</a></li></ul>"
    told = " ".join(long.replace("<p>", " ").replace("</p>", " ").split())
    pages = {
        f"<div><h1>Title</h1><div class=body>{long}</div></div>": f"Title {told}",
        f"<div><h1><a href=x>Title</a></h1><div>{long}</div><div><h2>Note</h2><p>Short.</p></div>{links}</div>": f"Title {told} Note Short.",
        f"<div>{links}<div><h1>Title</h1></div><div><div><h2>Part</h2>{long}</div></div><div>Short.</div></div>": f"Title Part {told} Short.",
        f"<main><h1>Title</h1><article>{long}</article><article>Short.</article></main>": f"Title {told} Short.",
        f"<div>{links}<p>Aside.</p></div><article><h2>Title</h2>{long}</article><div>{links}</div>": f"Title {told}",
    }
    for page, expected in pages.items():
        assert html.main_text(f"<html><body>{page}</body></html>") == expected


def test_open_head_and_form_around_the_page():
    text, told = "<h1>Title</h1><p>First, of some length.</p><p>Second.</p>", "Title First, of some length. Second."
    search = "<form><p>Find</p><input name=q></form>"
    for page in (
        f"<html><head><title>Tab</title><meta charset=utf-8><body>{text}</body></html>",
        f"<html><head><title>Tab</title>\n{text}",
        f"<head><noscript><p>No script</p><body>{text}",
        f"<body><form id=form class='page form'>{search}{text}</form></body>",
        f"<body><form><p>{'Much text of a notice. ' * 9}</p></form><form><article>{text}</article></form></body>",
        f"<body>{search}<div>{text}{search}</div></body>",
    ):
        assert html.main_text(page) == told
    assert html.main_text("<head><title>Tab</title>Bare <b>text</b>") == "Bare text"


def test_neighbours_recall_and_odd_vectors(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(12, 16))
    vectors = centres[random_.integers(12, size=3000)] + 0.4 * random_.normal(size=(3000, 16))
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] * 8), (5080, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(7, vectors[7].tolist())], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, block_rows=128).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, best in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(best) == 20 and [s for _, s in best] == pytest.approx([scores[v] for v, _ in best])
        hits += len({v for v, _ in best} & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9
    assert neighbours.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_copies_of_a_vector_give_their_smallest_ids(spark):
    random_ = np.random.default_rng(5)
    # Three vectors of different length with many copies each, among 200 others.
    pool = np.concatenate([random_.normal(size=(200, 6)), 3 * random_.normal(size=(3, 6))])
    vectors = pool[np.concatenate([np.arange(200), random_.integers(200, 203, size=700)])][random_.permutation(900)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, top=5, reach=1.0, block_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 900, 20):
        scores = np.round(vectors @ vectors[query], 9)
        assert got[query] == sorted(set(range(900)) - {query}, key=lambda i: (-scores[i], i))[:5]


def test_mix_meets_targets_and_shards_are_disjoint(documents):
    rng = random.Random(9)
    rows = [(i, "w " * rng.choice([0, 1, 30, 500]), None, rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(300)] + [(400, None)]
    plan = {r.doc_id: r for r in mixing.mix_plan(documents(rows), shard_words=4000, block_words=8).collect()}
    again = {r.doc_id: r for r in mixing.mix_plan(documents(rows).repartition(3), shard_words=4000, block_words=8).collect()}
    assert plan == again
    sizes, taken, shards = Counter(), Counter(), Counter()
    for doc_id, text, *rest in rows:
        source = rest[1] if rest else None
        r = plan[doc_id]
        assert r.size == len((text or "").split())
        sizes[source] += r.size
        taken[source] += sum(p.words for p in r.parts)
        covered = Counter(w for p in r.parts for w in range(p.first_word, p.first_word + p.words))
        assert all(0 <= w < r.size and n <= 2 for w, n in covered.items())
        for p in r.parts:
            shards[p.shard] += p.words
    weight, targets, left = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in targets]
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not over:
            targets |= {s: level * weight[s] for s in free}
            break
        targets |= {s: 2.0 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    for source, size in sizes.items():
        assert abs(taken[source] - targets[source]) <= 1
    assert max(shards.values()) - min(shards.values()) <= 8 * len(sizes) + 8
    assert mixing.mixed_documents(documents(rows), shard_words=4000).columns == documents(rows).columns
    assert mixing.mix_plan(documents([])).count() == 0


def test_mix_holds_documents_without_id(documents):
    rows = [(1, "one two"), (None, "three four"), (None, "five six"), (None, ""), (2, "seven eight")]
    mixed = {r.text for r in mixing.mixed_documents(documents(rows), share=2.0).collect()}
    assert mixed == {"one two", "three four", "five six", "seven eight"}
