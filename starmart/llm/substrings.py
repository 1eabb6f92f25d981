"""Remove long passages that repeat across documents, found by recompression.

Recompression rewrites a sequence in rounds: runs of one token become a symbol, then neighbouring pairs
whose left member falls in one half of the alphabet and whose right member in the other become a symbol.
What is merged depends on the symbols alone, so equal substrings get equal symbols everywhere but at their
ends.  A symbol's name is computed from its parts' names, so every Spark task gives the same name without
exchanging dictionaries.

Every window of ``window`` words picks the symbol with the smallest name well inside it; with the words
around it that makes a symbol of a higher level.  Consecutive windows that pick the same form a stretch, and
Spark groups stretches by symbol.  A symbol that one document alone has
proves its windows unique.  A stretch whose whole content an earlier document has is a repeat.  Where
stretches share a symbol but differ further out, the windows themselves are named and compared.  Each stage
keeps one copy of equal contents, so common passages cost little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.batches import map_rows, utf8
from starmart.session import materialize

WINDOW = 50
LONG_RUN = 4  # a run this long stays apart: its end may lie outside a window
LONGEST = 8  # words under one symbol
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit integers (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def token_names(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rounds_for(window: int) -> tuple[int, int]:
    """(rounds of pairing, margin): symbols at least ``margin`` words inside a window don't depend on what is outside.

    At an end the first symbol may belong to a run or pair that reaches outside, once in every round.
    """
    size, margin, rounds = LONG_RUN - 1, LONG_RUN - 1, 0
    while window - 2 * (margin + size) >= 2 * min(2 * size, LONGEST) and rounds < 8:
        margin, size, rounds = margin + size, min(2 * size, LONGEST), rounds + 1
    return rounds, margin


def symbols(tokens: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, name) of each symbol after ``rounds`` rounds of pairing; long runs have length 0."""
    start = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    length = np.diff(np.r_[start, len(tokens)])
    name = mix(tokens[start] + length.astype(np.uint64) * _BASE)
    length = np.where(length >= LONG_RUN, 0, length)
    for turn in range(rounds):
        left = mix(name + np.uint64(turn)) >> np.uint64(63) == 0
        joined = left[:-1] & ~left[1:] & (length[:-1] > 0) & (length[1:] > 0) & (length[:-1] + length[1:] <= LONGEST)
        first = np.flatnonzero(joined)
        name[first] = mix(name[first] * _INVERSE + mix(name[first + 1]))
        length[first] += length[first + 1]
        keep = np.r_[True, ~joined]
        start, length, name = start[keep], length[keep], name[keep]
    return start, length, name


class Contents:
    """Names of word ranges of one text by their content."""

    def __init__(self, tokens: np.ndarray):
        powers = np.full(len(tokens) + 1, _BASE)
        powers[0] = 1
        self.back = np.full(len(tokens) + 1, _INVERSE)
        self.back[0] = 1
        self.back = np.cumprod(self.back)
        self.sums = np.r_[np.uint64(0), np.cumsum(tokens * np.cumprod(powers)[:-1])]

    def names(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        return mix((self.sums[after] - self.sums[first]) * self.back[first] + (after - first).astype(np.uint64))


def stretches(tokens: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(symbol, content, first window, windows) of each run of windows that pick the same symbol."""
    count = len(tokens) - window + 1
    rounds, margin = rounds_for(window)
    start, length, name = symbols(tokens, rounds)
    plain = length > 0
    start, length, name = start[plain], length[plain], name[plain]
    at = np.arange(count)
    low = np.searchsorted(start, at + margin)
    high = np.searchsorted(start + length, at + window - margin, "right")
    contents = Contents(tokens)
    picked = contents.names(at, at + window)  # a window of long runs has no symbol inside and stands for itself
    width, smallest, reach = high - low, np.arange(len(name)), 1
    while (width >= reach).any():
        fits = np.flatnonzero((width >= reach) & (width < 2 * reach))
        best = start[_smaller(name, smallest[low[fits]], smallest[high[fits] - reach])]
        picked[fits] = contents.names(best - margin, best + margin)
        smallest, reach = _smaller(name, smallest[:-reach], smallest[reach:]), reach * 2
    first = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
    windows = np.diff(np.r_[first, count])
    return picked[first], contents.names(first, first + windows - 1 + window), first, windows


def _smaller(name: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of two symbols each the one with the smaller name, the left one if they are equal."""
    return np.where(name[right] < name[left], right, left)


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def _find_stretches(window: int):
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = (text or b"").split()
            if doc_id is not None and len(words) >= window:
                symbol, content, first, windows = stretches(token_names(words), window)
                yield from zip([doc_id] * len(first), _signed(symbol), _signed(content), first.tolist(), windows.tolist(), strict=True)
    return run


def _pack(rows: Iterator[tuple]) -> Iterator[tuple]:
    press = zstandard.ZstdCompressor(3)
    for doc_id, text in rows:
        yield doc_id, press.compress(text or b"")


def _name_windows(window: int):
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, packed, found in rows:
            tokens = token_names(zstandard.decompress(packed).split())
            contents = Contents(tokens)
            for part in found:
                at = np.arange(part["first"], min(part["first"] + part["windows"], len(tokens) - window + 1))
                for place, content in zip(at.tolist(), _signed(contents.names(at, at + window)), strict=True):
                    yield doc_id, part["symbol"], content, place
    return run


def _remove(window: int):
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, packed, found in rows:
            words = zstandard.decompress(packed).split()
            change = np.zeros(len(words) + 1, np.int64)
            for part in found or ():
                if part["first"] < len(words):
                    change[part["first"]] += 1
                    change[min(part["first"] + part["windows"] - 1 + window, len(words))] -= 1
            stays = np.cumsum(change)[:-1] == 0
            kept = b" ".join([w for w, stay in zip(words, stays.tolist(), strict=True) if stay])
            yield doc_id, len(words), int(len(words) - stays.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()
    return run


def repeated_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows (doc_id, first, windows): runs of windows whose words an earlier document has as well."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    every = materialize(map_rows(texts, _find_stretches(window),
                                 "doc_id long, symbol long, content long, first int, windows int"), "stretches")
    shared = every.groupBy("symbol").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    common = materialize(every.join(shared, "symbol", "left_semi"), "shared")
    owners = materialize(common.groupBy("symbol", "content").agg(F.min("doc_id").alias("owner")), "owners")
    mixed = owners.groupBy("symbol").agg(F.count(F.lit(1)).alias("contents")).where("contents > 1")
    owned = common.join(owners, ["symbol", "content"])
    whole = owned.where("owner < doc_id").select("doc_id", "first", "windows")

    unsure = owned.where("owner = doc_id").join(mixed, "symbol", "left_semi").groupBy("doc_id").agg(
        F.collect_list(F.struct("symbol", "first", "windows")).alias("found"))
    named = materialize(map_rows(_packed(texts).join(unsure, "doc_id"), _name_windows(window),
                                 "doc_id long, symbol long, content long, first int"), "windows")
    earliest = named.groupBy("symbol", "content").agg(F.min("doc_id").alias("owner"))
    single = named.join(earliest, ["symbol", "content"]).where("owner < doc_id").select(
        "doc_id", "first", F.lit(1).alias("windows"))
    return whole.union(single)


def _packed(texts: DataFrame) -> DataFrame:
    """Texts compressed, for joins that move them."""
    return map_rows(texts, _pack, "doc_id long, packed binary")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that a document with a smaller doc_id has too.

    Returns one row per input row: doc_id, n_words, n_removed, kept (the other words, joined by one space)
    and kept_sha256.  Words end at ASCII white space and are compared unchanged; a NULL text has none.
    Repeats are judged on the input, not on what is left, and repeats inside one document stay.  Rows
    without doc_id stay whole; rows that share one are taken as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    found = repeated_stretches(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("found"))
    return map_rows(_packed(texts).join(found, "doc_id", "left"), _remove(window),
                    "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
