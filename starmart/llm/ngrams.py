"""Language-model scores by deleted interpolation of n-gram estimates.

The probability of a word mixes three estimates: how often it follows the word before, how often it occurs,
and one share for every word.  How much each weighs depends on how often the word before was seen.  The
weights are learned by expectation-maximisation on held-out counts: every training text is scored with its
own counts deleted.

Documents are packed into chunks of about 260,000 words.  A chunk sends each of its distinct n-grams once,
as one sorted block per range of hash values; Spark groups the blocks by range, sums the counts and sends
the totals back to the chunk in the same order.  So a frequent n-gram costs one entry per chunk, tasks have
the same size whatever the words' frequencies, and the gathered counts grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows, utf8
from starmart.llm.substrings import mix, token_names
from starmart.session import materialize

CHUNK_WORDS = 1 << 18
RANGE_ENTRIES = 1 << 21
BEGIN, END = np.uint64(0x6265_67696E), np.uint64(0x656E64)
KEY_BITS = 57  # 56 of the hash and one for the order; unequal n-grams share a key once in 10^16 pairs
PER_DOUBLING = 4  # steps of the estimates' logarithms in the held-out counts
CONTEXTS = 48  # buckets of context frequency, one per doubling
ROUNDS = 60


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a tenth of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte by byte, high bytes first, as these are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
    ids, held, texts, words, number = [], [], [], 0, 0
    part = TaskContext.get().partitionId() << 32

    def chunk() -> tuple:
        return part + number, words, ids, held, zstandard.compress(b"\n".join(texts), 3)

    for doc_id, out, text in rows:
        tokens = (text or b"").lower().split()
        ids.append(doc_id)
        held.append(out)
        texts.append(b" ".join(tokens))
        words += len(tokens) + 1
        if words >= CHUNK_WORDS:
            yield chunk()
            ids, held, texts, words, number = [], [], [], 0, number + 1
    if ids:
        yield chunk()


class Chunk:
    """The n-grams of a chunk's documents: one token a position, each document with a begin and an end."""

    def __init__(self, held: list[bool], packed: bytes):
        texts = [t.split() for t in zstandard.decompress(packed).split(b"\n")]
        self.sizes = np.array([len(t) + 1 for t in texts])
        starts = np.r_[0, np.cumsum(self.sizes + 1)]
        tokens = np.empty(starts[-1], np.uint64)
        inner = np.ones(len(tokens), bool)
        inner[starts[:-1]] = inner[starts[1:] - 1] = False
        tokens[starts[:-1]], tokens[starts[1:] - 1] = BEGIN, END
        tokens[inner] = token_names([w for t in texts for w in t])
        self.doc = np.repeat(np.arange(len(texts)), self.sizes + 1)
        self.train = ~np.array(held)[self.doc]
        single = mix(tokens) >> np.uint64(8) << np.uint64(1)
        self.scored = np.ones(len(tokens), bool)
        self.scored[starts[:-1]] = False
        after = np.flatnonzero(self.scored)
        double = mix(tokens[after - 1] * np.uint64(0x9E3779B97F4A7C15) + tokens[after]) >> np.uint64(8) << np.uint64(1) | np.uint64(1)
        self.keys, index = np.unique(np.concatenate([single, double]), return_inverse=True)
        self.single, self.double = index[:len(tokens)], index[len(tokens):]
        self.after = after

    def counts(self) -> np.ndarray:
        """Occurrences of each key in the chunk's training documents."""
        own = np.concatenate([self.single[self.train], self.double[self.train[self.after]]])
        return np.bincount(own, minlength=len(self.keys)).astype(np.uint32)

    def own_counts(self, places: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """At each place, how often its key occurs in the same document."""
        _, index, count = np.unique(docs * len(self.keys) + places, return_inverse=True, return_counts=True)
        return count[index]


def _send_blocks(bits: int):
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk, held, packed in rows:
            grams = Chunk(held, packed)
            counts = grams.counts()
            cuts = np.searchsorted(grams.keys >> np.uint64(KEY_BITS - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    yield chunk, part, pack(np.diff(grams.keys[a:b], prepend=np.uint64(0))), pack(counts[a:b])
    return run


def _sum_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Totals for every block; rows come as one list of blocks per range."""
    begin = mix(np.array([BEGIN])) >> np.uint64(8) << np.uint64(1)
    for part, blocks in rows:
        keys = [np.cumsum(unpack(b["keys"], np.uint64), dtype=np.uint64) for b in blocks]
        distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(index, np.concatenate([unpack(b["counts"], np.uint32) for b in blocks])).astype(np.uint64)
        words = total[(distinct & np.uint64(1) == 0) & (distinct != begin[0])]
        tokens, kinds = int(words.sum()), int((words > 0).sum())
        for block, places in zip(blocks, np.split(index, np.cumsum([len(k) for k in keys])[:-1]), strict=True):
            yield block["chunk"], part, pack(total[places]), tokens, kinds
            tokens = kinds = 0


@dataclass
class Weights:
    """Size of the training text and the mixture weights (follows, occurs, any word) per bucket of context frequency."""

    tokens: int
    kinds: int
    mixture: np.ndarray | None = None


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one more per doubling."""
    return np.minimum(np.where(context < 1, 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1), CONTEXTS - 1)


def _totals(grams: Chunk, parts: list) -> np.ndarray:
    return np.concatenate([unpack(p["totals"], np.uint64) for p in sorted(parts, key=lambda p: p["part"])]).astype(np.float64)


def _held_out_counts(size: Weights):
    """Count positions of training texts by bucket and by both estimates, the text's own counts deleted."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, held, packed, parts in rows:
            grams = Chunk(held, packed)
            total = _totals(grams, parts)
            at = grams.after[grams.train[grams.after]]
            if not len(at):
                continue
            pair = grams.double[grams.train[grams.after]]
            doc = grams.doc[at]
            own = grams.own_counts(grams.single, grams.doc)
            context = total[grams.single[at - 1]] - own[at - 1]
            follows = (total[pair] - grams.own_counts(pair, doc)) / np.maximum(context, 1)
            occurs = (total[grams.single[at]] - own[at]) / np.maximum(size.tokens - grams.sizes[doc], 1)
            steps = [np.where(p > 0, np.rint(PER_DOUBLING * np.log2(np.maximum(p, 1e-300) * (size.kinds + 1))), -999).astype(np.int64)
                     for p in (follows, occurs)]
            code, count = np.unique((bucket(context) * 4096 + steps[0] + 1024) * 4096 + steps[1] + 1024, return_counts=True)
            yield from zip(code.tolist(), count.tolist(), strict=True)
    return run


def learn_weights(code: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation; rare buckets lean on the weights of all."""
    steps = np.stack([code // 4096 % 4096 - 1024, code % 4096 - 1024], 1)
    chance = np.c_[np.where(steps == -999, 0, 2.0 ** (steps / PER_DOUBLING)), np.ones(len(code))]
    groups = code // 4096 // 4096
    everywhere = np.full(3, 1 / 3)
    for _ in range(ROUNDS):
        share = chance * everywhere
        everywhere = (share / share.sum(1, keepdims=True) * count[:, None]).sum(0) / max(count.sum(), 1) if len(code) else everywhere
    mixture = np.tile(everywhere, (CONTEXTS, 1))
    for _ in range(ROUNDS):
        share = chance * mixture[groups]
        share *= (count / share.sum(1))[:, None]
        new = np.stack([np.bincount(groups, share[:, i], CONTEXTS) for i in range(3)], 1) + 10 * everywhere + 1e-6
        mixture = new / new.sum(1, keepdims=True)
    mixture[0, 1:] /= mixture[0, 1:].sum()  # a context never seen says nothing
    mixture[0, 0] = 0
    return mixture


def _score(model: Weights):
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids, held, packed, parts in rows:
            grams = Chunk(held, packed)
            total = _totals(grams, parts)
            at, doc = grams.after, grams.doc[grams.after]
            count, context = total[grams.single[at]], total[grams.single[at - 1]]
            weight = model.mixture[bucket(context)]
            chance = (weight[:, 0] * total[grams.double] / np.maximum(context, 1) + weight[:, 1] * count / max(model.tokens, 1)
                      + weight[:, 2] / (model.kinds + 1))
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.kinds + 1)))
            sums = [np.bincount(doc, x, len(ids)) for x in (count > 0, base, np.log10(chance))]
            for i, doc_id in enumerate(ids):
                yield doc_id, held[i], int(grams.sizes[i]), int(sums[0][i]), model.tokens, float(sums[1][i]), float(sums[2][i])
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Log probabilities of every whole text under a model of the corpus.

    Returns one row per input row: doc_id, held_out (not learned from), n_tokens (words and one end),
    n_known (tokens that training texts have), train_tokens, base_score (smoothed word frequencies alone) and
    score (the mixture), both log10.  A-Z count as a-z; words end at ASCII white space; a NULL text is empty.
    All words that training texts lack count as one word.  Only doc_id and text are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")), utf8("text"))
    chunks = materialize(map_rows(rows, _pack_chunks, "chunk long, words long, ids array<long>, held array<boolean>, packed binary"), "chunks")
    words = chunks.agg(F.sum("words")).first()[0] or 0
    blocks = map_rows(chunks.select("chunk", "held", "packed"), _send_blocks(max(0, 2 * words // RANGE_ENTRIES).bit_length()),
                      "chunk long, part int, keys binary, counts binary")
    ranges = blocks.groupBy("part").agg(F.collect_list(F.struct("chunk", "keys", "counts")).alias("blocks"))
    totals = materialize(map_rows(ranges, _sum_blocks, "chunk long, part int, totals binary, tokens long, kinds long"), "totals")
    size = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    model = Weights(*size)

    counted = chunks.join(totals.groupBy("chunk").agg(F.collect_list(F.struct("part", "totals")).alias("parts")), "chunk").select(
        "ids", "held", "packed", "parts")
    # The table of held-out counts is bounded by the buckets and steps.
    deleted = map_rows(counted, _held_out_counts(model), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    model.mixture = learn_weights(np.array([r["code"] for r in deleted], np.int64), np.array([r["n"] for r in deleted], np.float64))
    return map_rows(counted, _score(model), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                            "base_score double, score double")
