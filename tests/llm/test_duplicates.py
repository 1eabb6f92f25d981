"""Deduplication operators against brute force, on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash

from starmart.llm import exact, lines, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def collection(seed=3):
    """Random texts with copies, near copies, shared passages, runs of one word and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "的", "x,"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = words(70), []
    for i in range(60):
        text = words(rng.choice([3, 40, 120, 400]))
        if i % 4 == 0:
            cut = rng.randrange(len(text))
            text[cut:cut] = passage[rng.randrange(15):][:rng.choice([49, 50, 55, 70])]
        if i % 7 == 0:
            text += ["same"] * rng.choice([30, 49, 50, 51, 90]) + ["end"] * rng.choice([3, 20, 60])
        if i % 5 == 0 and texts:
            text = texts[rng.randrange(len(texts))].split()
            if i % 10 == 0:
                text[rng.randrange(len(text))] = "changed"
        texts.append("".join(w + (rng.choice(["\n", "\t ", " "]) if rng.random() < 0.08 else " ") for w in text))
    texts += [None, "", "  \n ", "one", "ONE", "One\x1ctwo", " ".join(words(9000)), texts[0], texts[0].upper(), "É", "é"]
    return [(3 * i, t) for i, t in enumerate(texts)]


def test_exact_groups_are_equal_texts(documents):
    rows = collection()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    got = {r.doc_id: r for r in exact.exact_groups(documents(rows), block_bytes=64).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        same, r = groups[lowered(text)], got[doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(lowered(text).encode()).hexdigest()


def test_exact_groups_with_repeated_rows_and_no_ids(documents):
    got = exact.exact_groups(documents([(1, "a"), (1, "a"), (1, "b"), (None, "A"), (None, "c")])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 1, True), ("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)]


def reference_fingerprint(text):
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("segment_count", [2, 3])
def test_simhash_groups_match_brute_force(documents, segment_count):
    rows = collection()
    marks = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in marks}
    for _ in marks:
        for a in marks:
            component[a] = min(component[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4)
    got = simhash.simhash_groups(documents(rows), segment_count=segment_count).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {d: (f"{m:016x}", component[d]) for d, m in marks.items()}
    kept = simhash.drop_near_duplicates(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))
    assert kept.columns == documents(rows).columns


def test_linked_fingerprints_finds_every_pair(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    marks = list({b ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(7))) for b in base for _ in range(12)})
    rows = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)]
    for bits, count in ((4, 3), (4, 2), (4, 1), (3, 4), (1, 3), (0, 3)):
        found = simhash.linked_fingerprints(spark.createDataFrame(rows, "id long, fingerprint long"), bits, count).distinct().collect()
        assert {(r.low, r.high) for r in found} == {(a, b) for b in range(len(marks)) for a in range(b) if (marks[a] ^ marks[b]).bit_count() <= bits}


@pytest.mark.parametrize("window", [50, 20, 4])
def test_repeated_passages_match_brute_force(documents, window):
    rows = collection(window)
    owner = {}
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(documents(rows), window).collect()}
    removed = 0
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        windows = [b" ".join(words[i:i + window]) for i in range(len(words) - window + 1)]
        for i, w in enumerate(windows):
            if owner.setdefault(w, doc_id) != doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        removed += len(gone)
        r = got[doc_id]
        assert (r.n_words, r.n_removed, r.kept, r.kept_sha256) == (len(words), len(gone), kept.decode(), hashlib.sha256(kept).hexdigest())
    assert removed and len(got) == len(rows)


def test_repeated_lines_match_brute_force(documents):
    rng = random.Random(8)
    rows, pool = [], []
    for i in range(50):
        text = []
        for _ in range(rng.randrange(6)):
            line = [f"v{min(rng.randrange(400), rng.randrange(400))}" for _ in range(rng.choice([1, 2, 5, 12, 30]))]
            if pool and rng.random() < 0.5:
                line = list(rng.choice(pool))
                for _ in range(rng.randrange(4)):
                    line[rng.randrange(len(line))] = f"v{rng.randrange(400)}"
            pool.append(line)
            text.append(" ".join(line))
        rows.append((i, "\n".join(text)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[3][1].upper()), (None, rows[4][1])]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(documents(rows)).collect()}
    earlier = []
    for doc_id, text in rows:
        kept = []
        for line in [] if text is None else text.split("\n"):
            words = set(WORD.findall(line.lower()))
            repeats = doc_id is not None and any(len(words & e) >= 0.8 * len(words | e) - 1e-9 for e in earlier if words and e)
            kept += [] if repeats else [line]
            earlier += [words] if doc_id is not None else []
        assert got[doc_id].text == (None if text is None else "\n".join(kept))
        assert got[doc_id].n_removed == (0 if text is None else len(text.split("\n")) - len(kept))
        assert got[doc_id].name == "x"


def test_empty_tables(documents):
    empty = documents([])
    for result in (exact.exact_groups(empty), simhash.simhash_groups(empty), substrings.remove_repeated_passages(empty),
                   lines.remove_repeated_lines(empty)):
        assert result.count() == 0


def test_word_codes_tell_words_apart():
    words = ["a", "aa", "abcdefgh", "abcdefghi", "abcdefgh" * 2, "abcdefgh" * 2 + "i", "x" * 3000, "x" * 3001, "É", "é", "的"]
    text = "\t" + " \n".join(words + [w.upper() if w.isascii() else w for w in words]) + "\r"
    starts, codes = lines.word_codes(text.encode())
    assert [text.encode()[s:].split()[0].decode().lower() for s in starts] == [w.lower() for w in words * 2]
    assert len(set(codes.tolist())) == len(words) and codes[:len(words)].tolist() == codes[len(words):].tolist()
    assert len(lines.word_codes(b"")[0]) == len(lines.word_codes(b" \n ")[0]) == 0


def test_only_sets_of_marked_lines_leave_their_texts(spark):
    ids = [-7, 0, 5, 1 << 40]
    wanted = [(-7, 1), (5, 0), (1 << 40, 2)]
    texts = spark.createDataFrame([(i, b"one two\nthree four five\n\nsix") for i in ids], "doc_id long, text binary")
    marked = lines.marked_lines(spark.createDataFrame([*wanted, wanted[0]], "doc_id long, line int"))
    sets = next(lines._sets_of(marked)(texts.toArrow().to_batches())).to_pylist()
    assert [(r["doc_id"], r["line"], r["size"], len(r["words"])) for r in sets] == [(-7, 1, 3, 3), (5, 0, 2, 2), (1 << 40, 2, 0, 0)]
