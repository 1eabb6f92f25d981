"""Byte-pair encoding by backtracking, and decoding by an offset table.

A text's pieces are encoded without replaying merges.  An Aho-Corasick automaton finds the longest token at
every byte; tokens are laid one after the other, and a neighbour pair is accepted only if merging would
leave a boundary there.  That depends on the pair alone and is kept in a table.  If no token fits, the last
one is replaced by its next shorter prefix.  Dead ends are remembered, so the work is linear in the piece.

Decoding copies each token's bytes out of one buffer by offsets, for a whole text at once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows, send_few_texts
from starmart.session import ship_library

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space as the pattern above means it, for the faster standard module.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that no piece reaches across: a word with its marks and the space before, or white space.
STRETCHES = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
KEPT, KEPT_SIZE = 300_000, 40  # stretches whose tokens a task remembers, and the most characters of one
_NONE = -1


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder for one byte-level vocabulary, given as the JSON of a tokenizers file."""

    def __init__(self, settings: str):
        config = json.loads(settings)
        model = config["model"]
        letters = byte_letters()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

        # Tokens by rank: bytes first, then merges in order.
        names = [letter for letter in letters if letter in vocab]
        parts: list[tuple[int, int]] = [(i, i) for i in range(len(names))]
        rank = {name: i for i, name in enumerate(names)}
        self.pairs: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            if a + b not in rank:
                rank[a + b] = len(names)
                names.append(a + b)
                parts.append((rank[a], rank[b]))
            self.pairs.setdefault((rank[a], rank[b]), rank[a + b])
        self.parts = parts
        self.ids = [np.int32(vocab[n]).tobytes() for n in names]
        raw = ["".join(chr(letters[c]) for c in n) for n in names]
        self.sizes = [len(r) for r in raw]
        self.finder = ahocorasick.Automaton()
        by_text = {r: i for i, r in enumerate(raw)}
        for text, i in by_text.items():
            self.finder.add_word(text, (len(text) - 1, i))
        self.finder.make_automaton()
        self.by_text = by_text
        self.shorter = [next((by_text[r[:k]] for k in range(len(r) - 1, 0, -1) if r[:k] in by_text), _NONE) for r in raw]
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

        table = {vocab[n]: r.encode("latin-1") for n, r in zip(names, raw, strict=True)} | {
            i: text.encode() for text, i in self.special.items()}
        size = max(table) + 1
        lengths = np.fromiter((len(table.get(i, b"")) for i in range(size)), np.int64, size)
        self.offsets = np.r_[0, np.cumsum(lengths)]
        self.decimals = [str(i) for i in range(size)]
        self.buffer = np.frombuffer(b"".join(table.get(i, b"") for i in range(size)), np.uint8)

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between two neighbouring tokens.

        Takes the later merge of the two apart again and again; if the parts that touch have a merge of
        their own that would have come first, the boundary could not have stayed.
        """
        key = left, right
        if (known := self.fits.get(key)) is not None:
            return known
        before = len(self.parts)  # merges of this rank or later can't have crossed the boundary
        result = None
        while result is None:
            crossing = self.pairs.get((left, right))
            if crossing is not None and crossing < before:
                result = False
                break
            whole_left, whole_right = self.parts[left][1] == left, self.parts[right][0] == right
            if whole_left and whole_right:
                result = True
            elif whole_right or not whole_left and left > right:
                before, left = left, self.parts[left][1]
            else:
                before, right = right + 1, self.parts[right][0]
        self.fits[key] = result
        return result

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece as packed 32-bit integers."""
        text = piece.encode("utf-8").decode("latin-1")
        if (token := self.by_text.get(text)) is not None:
            return self.ids[token]
        size, sizes, shorter, fits = len(text), self.sizes, self.shorter, self.fits
        longest = [_NONE] * size
        for end, (back, token) in self.finder.iter(text):  # by end, so the longest token from a byte comes last
            longest[end - back] = token
        tokens: list[int] = []
        closed: set[int] = set()  # places that no valid sequence of tokens reaches
        at, last, token = 0, _NONE, longest[0]
        while at < size:
            while token != _NONE:
                if at + sizes[token] not in closed:
                    if last == _NONE or (fit := fits.get((last, token))) or fit is None and self.compatible(last, token):
                        break
                token = shorter[token]
            if token != _NONE:
                tokens.append(token)
                at += sizes[token]
                last, token = token, longest[at] if at < size else _NONE
            else:
                closed.add(at)
                at -= sizes[last]
                token = shorter[tokens.pop()]
                last = tokens[-1] if tokens else _NONE
        return b"".join([self.ids[t] for t in tokens])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the vocabulary's special tokens are recognised where their strings occur."""
        out = []
        for i, part in enumerate(self.special_split.split(text) if self.special_split else [text]):
            if i % 2:
                out.append(np.array([self.special[part]], np.int32).tobytes())
                continue
            found = STRETCHES.findall(part)
            known = self.known
            if len(known) > KEPT:
                known.clear()
            new = {stretch: b"".join(map(self.encode_piece, PIECES.findall(stretch))) for stretch in set(found).difference(known)}
            known.update(new)
            out.extend(map(known.__getitem__, found))
            for stretch in new:
                if len(stretch) > KEPT_SIZE:  # long ones hardly come again and would fill the memory
                    del known[stretch]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's bytes in UTF-8; bytes that are no valid character become the replacement character."""
        out = []
        for at in range(0, len(ids), 1 << 18):
            some = ids[at:at + (1 << 18)]
            starts, sizes = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            ends = np.cumsum(sizes)
            out.append(self.buffer[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", "replace").encode("utf-8")


@functools.lru_cache(2)
def codec(settings: str) -> Codec:
    """One codec per Python worker and vocabulary."""
    return Codec(settings)


def _settings(vocabulary: str) -> str:
    """The vocabulary file's text, so that executors need no access to its path."""
    with open(vocabulary, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (doc_id, ids) with the token ids of every whole text; a NULL text is empty.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library.  One row per input row;
    only doc_id and text are read.
    """
    ship_library(docs.sparkSession)
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_settings(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [coder.encode(text or "") for text in part.column(1).to_pylist()]
                offsets = pa.array(np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (doc_id, ids, text) from rows (doc_id, ids)."""
    ship_library(encoded.sparkSession)
    send_few_texts(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(_settings(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = part.column(1)
                values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
                texts = [coder.decode(values[a:b]).decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def digest_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count and digests of every whole text's token ids, and the digest of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256 (ids in decimal, joined by commas), decoded_sha256.  Texts are encoded and decoded
    where they are read, so no ids leave the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_settings(vocabulary))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        coder = codec(shared.value)
        for doc_id, text in rows:
            ids = coder.encode(text or "")
            listed = ",".join(map(coder.decimals.__getitem__, ids.tolist())).encode()
            yield doc_id, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return map_rows(docs.select(*columns), run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
