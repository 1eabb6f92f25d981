"""Language identification by averaged subword embeddings and a linear softmax.

Features are the hashed character sequences of 1 to 4 bytes inside words, word ends included.  A text is the
mean of their embeddings; a linear layer and a softmax turn it into probabilities.  Both layers are trained
by stochastic gradient descent on whole labelled texts.  As everything before the softmax is
linear, the layers are multiplied into one table of scores per feature, so a whole text is one pass of
table look-ups.

The probabilities are calibrated by a temperature, and texts below a threshold are rejected; both come
from labelled texts that took no part in training.  As the probabilities only compare the learned languages,
a text in another one can still be sure of its answer.  So its features must also be about as common as in
texts of the language found; how common is set between those texts and texts that are not in the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows, send_few_texts
from starmart.session import ship_library

FEATURES = 1 << 16
SIZES = (1, 2, 3, 4)
WIDTH = 16
TRAINING_ROWS = 4000  # labelled texts that the model is fitted on, in equal shares for all languages
TYPICAL = 20  # features of the usual kind that every text is credited with, so that a few odd words reject none
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_CHUNK = 1 << 20


def features(text: str) -> np.ndarray:
    """Feature numbers of a piece of text: its letters' byte sequences that do not cross a word's end."""
    data = np.frombuffer(_NOT_LETTERS.sub(" ", f" {text} ".lower()).encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    space = data == 32
    found, value = [], np.zeros(len(data), np.uint32)
    inner = np.zeros(len(data), bool)  # whether a sequence has a space after its first byte and before its last
    for size in SIZES:
        count = len(data) - size + 1
        if count <= 0:
            break
        if size > 2:
            inner = inner[:count] | space[size - 2:size - 2 + count]
        value = value[:count] * np.uint32(0x01000193) + data[size - 1:] + np.uint32(size)
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found.append((mixed >> np.uint32(16))[~inner[:count]] if size > 1 else (mixed >> np.uint32(16))[~space])
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class LanguageModel:
    """Languages, a score of each per feature, and the calibration.

    ``habits`` are the log frequencies of the features per language, ``usual`` their mean in a text of the
    language, and ``least`` the mean below which a text is in none of the languages.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    habits: np.ndarray
    usual: np.ndarray
    least: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def measure(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Logits of the languages, and how common the text's features are in each."""
        total, common, count = np.zeros(len(self.languages)), TYPICAL * self.usual, 0
        for at in range(0, len(text), _CHUNK):
            found = features(text[at:at + _CHUNK])
            for language in range(len(self.languages)):
                total[language] += self.scores[language][found].sum(dtype=np.float64)
                common[language] += self.habits[language][found].sum(dtype=np.float64)
            count += len(found)
        return total / max(count, 1) + self.bias, common / (count + TYPICAL)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, accepted); a text without a letter is unknown with probability 0."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        logits, common = self.measure(text)
        chances = softmax(logits / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.threshold and common[best] >= self.least[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


Counted = tuple[np.ndarray, np.ndarray]  # feature numbers of a text and how often each occurs


def counted(text: str) -> Counted:
    """The features of a whole text with their counts."""
    parts = [features(text[at:at + _CHUNK]) for at in range(0, len(text), _CHUNK)]
    numbers, counts = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint32), return_counts=True)
    return numbers.astype(np.uint16), counts.astype(np.uint32)


def _means(table: np.ndarray, texts: list[Counted]) -> np.ndarray:
    """The average of each row of ``table`` over the features of each text."""
    return np.array([table[:, numbers] @ (counts / counts.sum()) for numbers, counts in texts])


def _habits(rows: list[tuple[Counted, int]], languages: int) -> np.ndarray:
    """Log frequency of every feature in the texts of each language; unseen ones count as half a sight."""
    counts = np.full((languages, FEATURES), 0.5)
    for (numbers, found), language in rows:
        counts[language][numbers] += found
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _least_common(common: np.ndarray, backwards: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``usual`` and ``least`` of every language from held-back texts.

    Strangers to a language are the texts in all others, and its own texts read backwards, as a new language
    may be nearer than all learned ones.  The limit is half way from its usual texts to the nearer of both
    kinds; medians keep mixed texts from moving it.
    """
    usual, least = np.zeros(common.shape[1]), np.full(common.shape[1], -np.inf)
    for language in np.unique(truth):
        own = truth == language
        usual[language], nearest = np.median(common[own, language]), np.median(backwards[own, language])
        if not own.all():
            nearest = max(nearest, np.median(common[~own, language]))
        least[language] = (usual[language] + nearest) / 2
    return usual, least


def fit(examples: list[tuple[str, str]]) -> LanguageModel:
    """Train on (text, language) pairs."""
    return fit_counted([(counted(text), counted(text[::-1]), language) for text, language in examples])


def fit_counted(examples: list[tuple[Counted, Counted, str]], epochs: int = 4, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """Train on texts given as their features, the features of the text read backwards, and the language.

    Every fifth text is held back for the calibration.
    """
    examples = [x for x in examples if len(x[0][0])]
    languages = sorted({language for *_, language in examples})
    number = {language: i for i, language in enumerate(languages)}
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (FEATURES, WIDTH)).astype(np.float32)
    weights, bias = random.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    train = [(text, number[language]) for i, (text, _, language) in enumerate(examples) if i % 5]
    held = [(text, turned, number[language]) for i, (text, turned, language) in enumerate(examples) if not i % 5]
    steps = epochs * len(train)
    for step, at in enumerate(np.concatenate([random.permutation(len(train)) for _ in range(epochs)]) if train else []):
        (found, counts), language = train[at]
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ embeddings[found]
        error = softmax(mean @ weights + bias)
        error[language] -= 1
        pace = np.float32(rate * (1 - step / steps))
        back = weights @ error
        weights -= pace * np.outer(mean, error)
        bias -= pace * np.float32(0.1) * error
        # Each embedding's gradient is its share of the mean; the larger pace makes up for averaging many of them.
        embeddings[found] -= pace * np.sqrt(np.float32(len(found))) * np.outer(share, back)
    habits = _habits(train, len(languages))
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), bias, habits,
                          np.zeros(len(languages)), np.full(len(languages), -np.inf))
    if held:
        logits = _means(model.scores, [text for text, *_ in held]) + bias
        truth = np.array([language for *_, language in held])
        # One more text, of no language, is counted in; else answers that are all right would sharpen without end.
        aims = (np.eye(len(languages))[truth] * len(held) + 1 / len(languages)) / (len(held) + 1)
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=lambda t: -(aims * np.log(softmax(logits / t) + 1e-12)).sum(1).mean()))
        chances = softmax(logits / model.temperature)
        # Half of what the least certain right answers reach, so that sound texts of a known language pass.
        good = chances.max(1)[chances.argmax(1) == truth]
        model.threshold = float(np.quantile(good, 0.001) / 2) if len(good) else 0.0
        common, backwards = (_means(habits, texts) for texts in ([text for text, *_ in held], [turned for _, turned, _ in held]))
        model.usual, model.least = _least_common(common, backwards, truth)
    return model


def train_language_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on the whole texts of at most ``rows`` documents with a language, as many of each as there are, up to its share.

    Documents are picked by a hash of their id.  ``rows`` is the only limit; it bounds what the driver holds.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(
        F.xxhash64("doc_id", F.lit(3)).alias("pick"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    sizes = dict(labelled.groupBy("lang").count().collect())  # one row per language
    quota = max(1, rows // max(1, len(sizes)))
    # Thin out by hash first, so that what the tasks send to the driver does not grow with their number.
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, 1.5 * quota / n) * (1 << 30)))]) if sizes else None
    thin = labelled.where(F.pmod("pick", F.lit(1 << 30)) <= share[F.col("lang")]) if sizes else labelled

    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        for pick, lang, text in found:
            yield pick, lang, *(part.tobytes() for way in (text, text[::-1]) for part in counted(way))

    picked: dict[str, list[tuple]] = {}
    for row in sorted(map(tuple, map_rows(thin, run, "pick long, lang string, a binary, b binary, c binary, d binary").collect())):
        if len(own := picked.setdefault(row[1], [])) < quota:
            own.append(row)
    pair = lambda numbers, counts: (np.frombuffer(numbers, np.uint16), np.frombuffer(counts, np.uint32))
    return fit_counted([(pair(a, b), pair(c, d), lang) for _, lang, a, b, c, d in sorted(row for own in picked.values() for row in own)])


def held_out(docs_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(docs_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, held_out, lang_pred, score (0 to 1), accepted.

    One row per input row; NULL texts and texts without a letter are ``und`` with score 0 and not accepted.
    Only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, held, text in rows:
            yield doc_id, held, *shared.value.predict(text)

    columns = F.col("doc_id").cast("long"), held_out(F.col("doc_id")), F.col("text").cast("string")
    return map_rows(docs.select(*columns), run, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model accepts, with all their columns; none if it has learned no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ship_library(docs.sparkSession)
    send_few_texts(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield part.filter(pa.array([shared.value.predict(text)[2] for text in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
