"""Ranked lexical search of a document collection for a set of queries, by Block-Max MaxScore.

The documents are indexed in shards of bounded size: for every query term a list of (document, occurrences),
in compressed blocks.  Each block keeps the (occurrences, length) pairs that no other pair of it beats, so its
largest possible score is exact for whatever collection statistics come out later.

A query is answered shard by shard.  Its lists are read from the one with the highest bound down, until all
others together can't lift a new document into the results: those lists are not essential.  In them only
documents already found are looked up, and only in blocks whose maximum could still matter; other blocks are
never decompressed.  Every task keeps the best documents of each query over all its shards, and these short lists
are merged at the end.

A term is a longest run of letters, digits and characters beyond ASCII, with A-Z in lower case.  A document's
score is the sum of its terms' saturating, length-normalised frequencies, weighted by how rare the terms are:
all in whole numbers, so equal scores are equal everywhere.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows, utf8
from starmart.session import materialize

SHARD_DOCUMENTS, SHARD_POSTINGS = 8192, 1 << 20  # a shard ends with the document that reaches either
BLOCK = 128  # postings in a compressed block
QUERY_BYTES = 8_000_000  # of query text that is searched for at once; more queries take more passes
NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id, which sorts last
_KEPT = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_PLAIN = bytes(b if b in _KEPT else 32 for b in range(256)).lower()

SHARD = ("documents long, words long, terms array<int>, sizes array<int>, doc_ids binary, lengths binary, "
         "points binary, point_counts binary, lasts binary, blocks array<binary>")


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return text.translate(_PLAIN).split() if text else []


def _narrow(values: np.ndarray) -> np.ndarray:
    """The values in the smallest unsigned type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max())))


def _compress(places: np.ndarray, counts: np.ndarray) -> bytes:
    gaps, counts = _narrow(np.diff(places, prepend=0)), _narrow(counts)
    return bytes([gaps.itemsize, counts.itemsize]) + gaps.tobytes() + counts.tobytes()


def _decompress(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Documents (by place in the shard, ascending) and occurrences of one block."""
    size = (len(block) - 2) // (block[0] + block[1])
    gaps = np.frombuffer(block, f"u{block[0]}", size, 2)
    return np.cumsum(gaps, dtype=np.int64), np.frombuffer(block, f"u{block[1]}", size, 2 + size * block[0]).astype(np.int64)


def _unbeaten(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The (occurrences, length) pairs of a block to which no other is at least equal in both respects."""
    order = np.lexsort((lengths, -counts))
    least = np.minimum.accumulate(lengths[order])
    new = np.flatnonzero(np.diff(least, prepend=least[0] + 1))
    return np.stack([counts[order][new], lengths[order][new]], 1)


def _shard(ids: array, lengths: array, terms: array, counts: array, held: array) -> tuple:
    """One row of the index from the postings of its documents, document after document."""
    term, count = np.frombuffer(terms, np.int32), np.frombuffer(counts, np.int32)
    size = np.frombuffer(lengths, np.int64)
    place = np.repeat(np.arange(len(ids)), np.frombuffer(held, np.int32))
    order = np.argsort(term, kind="stable")
    term, count, place = term[order], count[order], place[order]
    found, first, sizes = np.unique(term, return_index=True, return_counts=True)
    blocks, points, lasts = [], [], []
    for start, n in zip(first.tolist(), sizes.tolist(), strict=True):
        for at in range(start, start + n, BLOCK):
            part = slice(at, min(at + BLOCK, start + n))
            blocks.append(_compress(place[part], count[part]))
            points.append(_unbeaten(count[part], size[place[part]]))
            lasts.append(place[part][-1])
    joined = np.concatenate(points).astype(np.int64) if points else np.zeros((0, 2), np.int64)
    return (int((size > 0).sum()), int(size.sum()), found.tolist(), sizes.tolist(), ids.tobytes(), lengths.tobytes(),
            joined.tobytes(), np.array([len(p) for p in points], np.int32).tobytes(), np.array(lasts, np.int32).tobytes(), blocks)


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of an index of whole texts that holds the terms of ``vocabulary``, written to the checkpoint folder.

    ``documents`` and ``words`` count all documents with a term and all terms, in the vocabulary or not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        number = shared.value.get
        fresh = lambda: (array("q"), array("q"), array("i"), array("i"), array("i"))
        ids, lengths, terms, counts, held = fresh()
        for doc_id, text in rows:
            words = terms_of(text)
            found = Counter(map(number, words))
            found.pop(None, None)
            ids.append(NO_ID if doc_id is None else doc_id)
            lengths.append(len(words))
            terms.extend(found.keys())
            counts.extend(found.values())
            held.append(len(found))
            if len(ids) >= SHARD_DOCUMENTS or len(terms) >= SHARD_POSTINGS:
                yield _shard(ids, lengths, terms, counts, held)
                ids, lengths, terms, counts, held = fresh()
        if ids:
            yield _shard(ids, lengths, terms, counts, held)

    return materialize(map_rows(docs.select(F.col("doc_id").cast("long"), utf8("text")), run, SHARD, out_rows=1), "search-index")


def frequency_score(counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """A term's part in a document's score before its weight: grows with occurrences, shrinks with length."""
    norm = 75 + (25 * lengths * documents) // words
    return (1_000_000_000 * counts) // (1000 * counts + 12 * norm)


def term_weight(holding: int, documents: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Shard:
    """One shard of the index, ready for queries."""

    def __init__(self, row: tuple, documents: int, words: int) -> None:
        _, _, terms, sizes, ids, lengths, points, point_counts, lasts, self.blocks = row
        self.statistics = documents, words
        self.ids, self.lengths = np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64)
        per_term = -(-np.array(sizes, np.int64) // BLOCK)
        ends = np.cumsum(per_term)
        self.lists = {t: (int(e - n), int(e)) for t, n, e in zip(terms, per_term, ends, strict=True)}
        pairs = np.frombuffer(points, np.int64).reshape(-1, 2)
        starts = np.cumsum(np.frombuffer(point_counts, np.int32)) - np.frombuffer(point_counts, np.int32)
        scores = frequency_score(pairs[:, 0], pairs[:, 1], documents, words)
        self.bounds = np.maximum.reduceat(scores, starts) if len(starts) else scores
        self.lasts = np.frombuffer(lasts, np.int32)  # the last document of each block
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their unweighted scores in a block; decompressed when first asked for."""
        if number not in self.read:
            places, counts = _decompress(self.blocks[number])
            self.read[number] = places, frequency_score(counts, self.lengths[places], *self.statistics)
        return self.read[number]

    def search(self, query: list[tuple[int, int]], top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of all documents here that can be among the ``top`` of a query, given as (term, weight)
        pairs, when ``least`` is the lowest score that still counts."""
        lists = [(weight * int(self.bounds[slice(*self.lists[term])].max()), weight, *self.lists[term])
                 for term, weight in query if weight and term in self.lists]
        lists.sort(reverse=True)
        rest = sum(bound for bound, *_ in lists)
        scores = np.zeros(len(self.ids), np.int64)
        essential = 0
        for bound, weight, start, end in lists:
            if rest < least:
                break
            for number in range(start, end):
                places, parts = self.block(number)
                scores[places] += weight * parts
            rest -= bound
            essential += 1
            # What has been summed up so far is a lower bound of each document's score.
            if np.count_nonzero(scores) >= top:
                least = max(least, int(np.partition(scores, -top)[-top]))
        found = np.flatnonzero(scores)
        found = found[scores[found] + rest >= least]
        for bound, weight, start, end in lists[essential:]:
            rest -= bound
            if not len(found):
                break
            found = self._look_up(found, scores, weight, start, end, rest, least)
        return self.ids[found], scores[found]

    def _look_up(self, found: np.ndarray, scores: np.ndarray, weight: int, start: int, end: int, rest: int, least: int) -> np.ndarray:
        """Add one list's scores to the documents found; returns those that can still reach ``least``."""
        lasts = self.lasts[start:end]
        at = np.searchsorted(lasts, found)  # the block that would hold each document
        inside = at < len(lasts)
        hopes = np.where(inside, weight * self.bounds[start:end][np.minimum(at, len(lasts) - 1)], 0)
        live = scores[found] + hopes + rest >= least
        found, at = found[live], at[live]
        for number in np.unique(at[at < len(lasts)]).tolist():
            places, parts = self.block(start + number)
            own = found[at == number]
            where = np.minimum(np.searchsorted(places, own), len(places) - 1)
            hit = places[where] == own
            scores[own[hit]] += weight * parts[where[hit]]
        return found[scores[found] + rest >= least]


def _best(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def search_documents(items: DataFrame, docs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores for every item: item_id, rank (from 1), doc_id, score.

    ``items`` has item_id and text, ``docs`` doc_id and text; whole texts are read and other columns ignored.
    Equal scores are ranked by doc_id, a missing one last.  Items without a term, and items that no document shares
    a term with, get no row.  Equal item rows count once; rows that share only an item_id are searched as one text.
    Repeated document rows are documents of their own.
    """
    texts = items.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    passes = -(-size // QUERY_BYTES) or 1
    found = None
    for number in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number) if passes > 1 else texts
        hits = _search_part(part, docs, top)
        found = hits if found is None else found.unionByName(hits)
    # Every task sends at most ``top`` rows an item.  They meet in two steps, so that no task ranks all of an item's.
    order = F.col("score").desc(), F.col("doc_id").asc_nulls_last()
    near = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    survivors = found.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= top)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _search_part(texts: DataFrame, docs: DataFrame, top: int) -> DataFrame:
    """The best documents that each task finds for a bounded set of items."""
    asked: dict[object, Counter] = {}
    for item_id, text in texts.select("item_id", utf8("text")).collect():
        asked.setdefault(item_id, Counter()).update(terms_of(bytes(text)))
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in asked.values() for t in terms}))}
    index = index_documents(docs, vocabulary)
    documents, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes"))
    weights = {term: term_weight(n, documents) for term, n in holding.collect()}  # at most one row per query term
    queries = [(item, [(vocabulary[t], n * weights[vocabulary[t]]) for t, n in terms.items() if vocabulary[t] in weights])
               for item, terms in asked.items()]
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(shared.value)
        for row in rows:
            shard = Shard(row, documents, words)
            for i, (_, query) in enumerate(shared.value):
                ids, scores = best[i]
                new_ids, new_scores = shard.search(query, top, int(scores[-1]) if len(scores) == top else 1)
                if len(new_ids):
                    best[i] = _best(np.concatenate([ids, new_ids]), np.concatenate([scores, new_scores]), top)
        for (item, _), (ids, scores) in zip(shared.value, best, strict=True):
            for doc_id, score in zip(ids.tolist(), scores.tolist(), strict=True):
                yield item, None if doc_id == NO_ID else doc_id, score

    kind = texts.schema["item_id"].dataType.simpleString()
    return map_rows(index, run, f"item_id {kind}, doc_id long, score long")


RANKED_SEARCH_SQL = r"""
WITH t AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
q AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
size AS (SELECT doc_id, count(*) AS n FROM t GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM size),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY ALL),
weight AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
           FROM tf, total GROUP BY term),
score AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))))::BIGINT AS score
  FROM q JOIN tf USING (term) JOIN weight USING (term) JOIN size USING (doc_id), total GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM score WHERE score > 0
QUALIFY rank <= 20
"""
