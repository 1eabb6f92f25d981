"""Quality scores of documents by supervised subword embeddings.

Features of a text are its words, their character sequences of 2 to 4 characters, case and punctuation kept, and pairs
of equal words in a row, which are one feature whatever the word.  Each is hashed to a learned vector.  A document is the average of its vectors; a linear layer and a softmax give the probability
of good quality.  Vectors and layer are trained together by stochastic gradient descent.

As averaging and the linear layer are linear, scoring needs only one number per feature: how far it moves a document
towards good quality.  A temperature, set on labelled documents that took no part in the training, makes the scores
probabilities; as both labels are trained on alike, their real shares are put back in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows

FEATURES = 1 << 16
SIZES = (2, 3, 4)  # characters in a sequence
WIDTH = 12
TRAINING_ROWS = 4000  # labelled documents that the model is fitted on, half of each label if there are enough
THRESHOLD = 0.7
AGAIN = 0  # the feature of a word that repeats the one before
_SPACES = " \t\n\r\v\f"
_CHUNK = 1 << 20  # characters that are turned into features at once
_POWERS = np.cumprod(np.full(256, 0x01000193, np.uint32), dtype=np.uint32)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread hash values over the numbers of the features."""
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (values ^ (values >> np.uint32(12))) * np.uint32(0x297A2D39) >> np.uint32(16)


def features(text: str) -> np.ndarray:
    """Feature numbers of a piece of text: words, repeated words, and character sequences with no space inside.

    Sequences may begin or end with one space, so that word ends count.
    """
    chars = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (chars == 32) | ((chars < 14) & (chars > 8))
    chars = np.where(space, np.uint32(32), chars)
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    found = []
    if len(starts):
        place = np.arange(len(chars)) - starts[np.maximum(np.searchsorted(starts, np.arange(len(chars)), "right") - 1, 0)]
        parts = np.where(space, np.uint32(0), (chars + np.uint32(7)) * _POWERS[place & 255])
        words = _mix(np.add.reduceat(parts, starts, dtype=np.uint32))
        found += [words, np.full(np.count_nonzero(words[1:] == words[:-1]), AGAIN, np.uint32)]
    value, inner = chars * np.uint32(0x9E3779B1), np.zeros(len(chars), bool)
    for size in SIZES:
        count = len(chars) - size + 1
        if size > 2:
            inner = inner[:count] | space[size - 2:size - 2 + count]
        value = value[:count] * np.uint32(0x01000193) + chars[size - 1:] + np.uint32(size)
        found.append(_mix(value[~(inner[:count] | (space[:count] & space[size - 1:]))]))
    return np.concatenate(found)


def pieces(text: str) -> Iterator[str]:
    """A text in pieces of about ``_CHUNK`` characters that end at white space, so that no word is cut."""
    at = 0
    while len(text) - at > _CHUNK:
        end = next((i for i in range(at + _CHUNK, len(text)) if text[i] in _SPACES), len(text))
        yield text[at:end]
        at = end
    yield text[at:]


@dataclass
class QualityModel:
    """How far each feature moves a document towards good quality, the start value, the temperature, and the log
    odds by which good documents are more frequent in the collection than in the training."""

    weights: np.ndarray
    bias: float = 0.0
    temperature: float = 1.0
    odds: float = 0.0

    def score(self, text: str | None) -> float:
        """Probability of good quality; an empty text has only the start value."""
        total, count = 0.0, 0
        for piece in pieces(text or ""):
            if piece and not piece.isspace():
                found = features(piece)
                total += self.weights[found].sum(dtype=np.float64)
                count += len(found)
        return float(_chance((total / max(count, 1) + self.bias) / self.temperature + self.odds))


def _chance(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max())
    return powers / powers.sum()


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 0.3, seed: int = 1) -> QualityModel:
    """Train on (features, their counts, label 0 or 1); every fifth example is held back to set the temperature.

    With examples of one label only there is nothing to tell apart, and every text scores near that label.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (FEATURES, WIDTH)).astype(np.float32)
    layer, bias = random.normal(0, 0.1, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    shares = [(found, (counts / counts.sum()).astype(np.float32), label) for found, counts, label in examples if len(found)]
    train = [x for i, x in enumerate(shares) if i % 5]
    held = [x for i, x in enumerate(shares) if not i % 5]
    order = np.concatenate([random.permutation(len(train)) for _ in range(epochs)]).astype(int) if train else []
    for step, at in enumerate(order):
        found, share, label = train[at]
        mean = share @ vectors[found]
        error = _softmax(mean @ layer + bias)
        error[label] -= 1
        pace = np.float32(rate * (1 - step / len(order)))
        back = layer @ error
        layer -= pace * np.outer(mean, error)
        bias -= pace * error
        # Each vector's gradient is its share of the average; the larger pace makes up for averaging many of them.
        vectors[found] -= pace * np.sqrt(np.float32(len(found))) * np.outer(share, back)
    weights, start = vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])
    model = QualityModel(np.ascontiguousarray(weights), start)
    if held:
        logits = np.array([share @ weights[found] for found, share, _ in held]) + start
        truth = np.array([label for *_, label in held])
        # Two more examples that are half of either label keep answers that are all right from sharpening without end.
        loss = lambda t: -(np.log(_chance(np.where(truth == 1, logits, -logits) / t) + 1e-12).sum() + 2 * np.log(0.5 * np.exp(-np.abs(logits).mean() / t) + 1e-12))
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on the whole texts of at most ``rows`` labelled documents, as many of each label as there are, up to half.

    ``labels`` has doc_id and quality (0 or 1; rows with another value are left out).  Documents are picked by a hash of
    their id, so reruns pick the same.  ``rows`` is the only limit; it bounds what the driver holds.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", F.col("quality").cast("int").alias("quality"), F.xxhash64("doc_id", F.lit(11)).alias("pick")).distinct()
    known = marked.join(docs.where("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
    counts = dict(known.groupBy("quality").count().collect())
    # Thin out by hash first, so that what tasks send does not grow with their number.
    share = F.lit(0)
    for label, count in counts.items():
        share = F.when(F.col("quality") == label, F.lit(int(min(1.0, 1.5 * rows / 2 / count) * (1 << 30)))).otherwise(share)
    thin = known.where(F.pmod("pick", F.lit(1 << 30)) <= share)
    picked = [r for label in sorted(counts) for r in thin.where(F.col("quality") == label).orderBy("pick", "doc_id").limit(rows // 2).collect()]
    spark = docs.sparkSession
    chosen = spark.createDataFrame([(r["doc_id"], r["quality"], r["pick"]) for r in picked], thin.select("doc_id", "quality", "pick").schema)
    texts = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        for pick, label, text in found:
            parts = [features(piece) for piece in pieces(text) if piece and not piece.isspace()]
            numbers, sizes = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint32), return_counts=True)
            yield pick, label, numbers.astype(np.uint16).tobytes(), sizes.astype(np.uint32).tobytes()

    examples = sorted(map(tuple, map_rows(texts.select("pick", "quality", "text"), run, "pick long, label int, numbers binary, sizes binary").collect()))
    model = fit([(np.frombuffer(numbers, np.uint16), np.frombuffer(sizes, np.uint32), label) for _, label, numbers, sizes in examples])
    if len(counts) == 2:
        used = np.bincount([label for _, label, *_ in examples], minlength=2)
        model.odds = float(np.log(counts[1] / counts[0]) - np.log(used[1] / used[0]))
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score (0 to 1, higher is better), predicted (1 from ``threshold``).

    One row per input row.  A NULL text counts as empty; empty texts get the score that no feature has changed.  Only
    doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, held, text in rows:
            score = shared.value.score(text)
            yield doc_id, held, score, int(score >= threshold)

    columns = F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string").alias("text")
    return map_rows(docs.select(*columns), run, "doc_id long, held_out boolean, score double, predicted int")
