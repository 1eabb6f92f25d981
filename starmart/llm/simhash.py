"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint has a bit set where more than half of its shingles' hashes have it set, so
texts that share most shingles differ in few bits.  To find all fingerprints within ``max_bits`` of each
other, the 64 bits are cut into segments, each with a search radius such that two fingerprints in reach
must agree within the radius in at least one segment.  Every distinct fingerprint enters one table row per
segment; it also enumerates the small Hamming ball around each of its segments and fetches the table rows
found there, and the join keeps those whose complete distance is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.batches import map_rows, utf8
from starmart.operators.components import connected_components
from starmart.session import materialize

SEED = 42
_CHUNK = 1 << 16  # shingle hashes counted at once, so memory does not follow a document's length


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of one text as an unsigned integer; 0 for a text without words.

    A-Z count as a-z; words end at ASCII white space; a text shorter than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))  # one past the space after each word
    size = min(shingle_words, len(words))
    starts = [0, *ends[:-size]]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at:at + _CHUNK], ends[size - 1 + at:size - 1 + at + _CHUNK], strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Rows (doc_id, fingerprint) with the 64 bits as a signed long, one per input row."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (1 << 64) if value >> 63 else value

    return map_rows(docs.select(F.col("doc_id").cast("long"), utf8("text")), run, "doc_id long, fingerprint long")


def segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment.

    The radii plus one add up to ``max_bits + 1``: a pair that is further apart than the radius in every
    segment differs in more than ``max_bits`` bits.  A radius of -1 needs no search.
    """
    count = max(2, min(count, max_bits + 1))
    edges = [64 * i // count for i in range(count + 1)]
    reach = [(max_bits + 1) // count + (i < (max_bits + 1) % count) - 1 for i in range(count)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], reach, strict=False)]


def _segment(bits: Column, number: int, first: int, width: int) -> Column:
    part = F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))
    return part.bitwiseOR(F.lit(number << 58))


def linked_fingerprints(distinct: DataFrame, max_bits: int, segment_count: int) -> DataFrame:
    """Pairs (low, high) of ids in ``distinct`` (id, fingerprint) whose fingerprints differ in 1 to ``max_bits`` bits."""
    parts = segments(max_bits, segment_count)
    rows = F.col("fingerprint")
    table = distinct.select("id", "fingerprint", F.explode(F.array(*(
        _segment(rows, i, first, width) for i, (first, width, _) in enumerate(parts)))).alias("key"))
    ball = [_segment(rows, i, first, width).bitwiseXOR(F.lit(sum(1 << b for b in bits)))
            for i, (first, width, radius) in enumerate(parts)
            for r in range(radius + 1) for bits in combinations(range(width), r)]
    probes = distinct.select(F.col("id").alias("other"), F.col("fingerprint").alias("bits"),
                             F.explode(F.array(*ball)).alias("key"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("bits"))) <= max_bits
    return probes.join(table, (table.key == probes.key) & (F.col("other") < F.col("id")) & near).select(
        F.col("other").alias("low"), F.col("id").alias("high"))


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segment_count: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id
    reachable over links of at most ``max_bits`` differing bits, its own included).  NULL texts and texts
    without words have fingerprint zero and link like any other.  Rows without doc_id keep their
    fingerprint and take the smallest id they reach (NULL if none).  Other columns are not read.

    Equal fingerprints are merged before the search, so a group of copies costs one row however large it
    is.  ``segment_count`` trades index size for candidates: 3 gives 45 look-ups per distinct fingerprint
    over segments of 21 bits; 2 gives 562 over 32 bits, for billions of distinct fingerprints.
    """
    marked = materialize(fingerprints(docs, shingle_words), "simhash")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL")
    groups = connected_components(linked_fingerprints(distinct, max_bits, segment_count))
    labels = distinct.join(groups, distinct.id == groups.node, "left").select(
        F.col("fingerprint").alias("bits"), F.coalesce("component", "id").alias("component_id"))
    return marked.join(labels, marked.fingerprint == labels.bits, "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest doc_id of each group stays.

    All columns are kept.  Rows that share a doc_id stay or go together.
    """
    gone = simhash_groups(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
