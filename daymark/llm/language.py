"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained with stochastic gradient descent on a bounded sample, has a fixed size of a few megabytes,
and is applied to full texts without a shuffle.

A fifth of the sample is held out for calibration. It is used to fit a length-dependent temperature,
so that a score approximates the probability of a correct prediction, and to choose the score
threshold below which a text is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daymark.functions.columns import alias_columns
from daymark.llm.arrays import lengths_to_offsets
from daymark.llm.words import chunk_slices
from daymark.session import ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_GRAM_LENGTHS = 3
_SLOT_BITS = 16
_DIMENSIONS = 16
_GRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_PER_BATCH = 1 << 13
_MIN_STEPS = 3_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. For ``n`` letters, logits scale by ``sharpness * n / (n + half_length)``."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    threshold: float = 0.0

    def logits(self, subwords: np.ndarray) -> np.ndarray:
        """Return the unscaled logit of each language for one text."""
        total = np.zeros(_DIMENSIONS)
        buckets = subwords.ravel()
        for start in range(0, len(buckets), _LETTERS_PER_BATCH):
            vectors = self.embeddings.take(
                buckets[start : start + _LETTERS_PER_BATCH], axis=0
            )
            total += np.ones(len(vectors), np.float32) @ vectors
        return self.weights @ (total / max(len(buckets), 1))

    def predict(self, texts: Sequence[str | None]) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text."""
        features = extract_subwords(texts)
        valid_idx = np.flatnonzero(
            [len(subwords) > 0 and len(self.languages) > 0 for subwords in features]
        )
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if len(valid_idx):
            logits = np.array([self.logits(features[i]) for i in valid_idx])
            lengths = np.array([len(features[i]) for i in valid_idx])
            probs = _temperature_softmax(
                logits, lengths, self.sharpness, self.half_length
            )
            labels[valid_idx], scores[valid_idx] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(labels)
        rejected = (scores == 0) | (scores < self.threshold)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores, rejected], ["lang_pred", "score", "rejected"]
        )


def train(
    labelled: DataFrame,
    max_examples: int = 4_000,
    example_chars: int = 1_000,
    epochs: int = 3,
    min_score: float = 0.8,
    max_rejected: float = 0.005,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    Uses at most ``max_examples`` distinct excerpts of up to ``example_chars`` characters, sampled
    by hash and roughly balanced across languages. Scores below ``min_score`` are rejected, but the
    threshold is lowered until the rejection rate on the calibration set is at most
    ``max_rejected``. If there are no usable rows, the model has no languages and rejects all texts.
    """
    rows = _sample_examples(labelled, max_examples, example_chars, seed)
    examples = zip(
        extract_subwords([row.text for row in rows]),
        (row.lang for row in rows),
        strict=True,
    )
    examples = [(subwords, lang) for subwords, lang in examples if len(subwords)]
    languages = sorted({lang for _, lang in examples})
    train_set, holdout_set = [], []
    for label, language in enumerate(languages):
        lang_examples = [
            (subwords, label) for subwords, lang in examples if lang == language
        ]
        holdout_set += lang_examples[4::5]
        del lang_examples[4::5]
        train_set += lang_examples
    rng = np.random.default_rng(seed)
    model = _fit_sgd(languages, train_set, epochs, rng)
    return (
        _calibrate(model, holdout_set or train_set, min_score, max_rejected, rng)
        if examples
        else model
    )


def with_language(
    docs: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Add or replace ``output``, a struct column of ``lang_pred``, ``score`` and ``rejected``.

    Predictions depend only on the full ``text``, and all rows are kept, including duplicates. A
    text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Any other
    text gets the most probable trained language, even if it is rejected. Ties are broken by name.
    """
    return docs.withColumn(output, _predict_language(docs, model))


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows of ``docs`` that the model rejects, leaving the rest unchanged."""
    return docs.filter(~_predict_language(docs, model)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [texts[rows] for rows in chunk_slices(texts, 128 << 10)] or [texts]
            yield pa.concat_arrays(
                [broadcast_model.value.predict(chunk.to_pylist()) for chunk in chunks]
            )

    return predict_batches(F.make_valid_utf8(F.col("text").cast("string")))


@cache
def _lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all others to zero."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    table = np.zeros(len(characters), np.uint32)
    table[is_letter] = np.strings.lower(characters[is_letter]).view(np.uint32)
    return table


def extract_subwords(texts: Sequence[str | None]) -> list[np.ndarray]:
    """Return an array per text, with one row of 2-, 3- and 4-gram hash buckets for each letter.

    Each n-gram starts one character before its letter. Any non-letter is a word boundary, and
    n-grams do not cross word boundaries.
    """
    texts = [text or "" for text in texts]
    joined = f" {' '.join(texts)}  ".encode("utf-32-le", "surrogatepass")
    letters = _lowercase_table().take(np.frombuffer(joined, np.uint32))
    positions = np.flatnonzero(letters)
    next_letters = letters[1:].take(positions)
    ngram_chars = (
        letters.take(positions),
        next_letters,
        letters[2:].take(positions) * (next_letters > 0),
    )
    buckets = np.empty((len(positions), _GRAM_LENGTHS), np.uint16)
    ngram_hash = letters.take(positions - 1) * _GRAM_HASH_MULTIPLIER
    for column, character in enumerate(ngram_chars):
        ngram_hash = (ngram_hash + character) * _GRAM_HASH_MULTIPLIER
        buckets[:, column] = ngram_hash >> (32 - _SLOT_BITS)
    offsets = np.searchsorted(
        positions, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return [buckets[start:end] for start, end in pairwise(offsets.tolist())]


def _sample_examples(
    labelled: DataFrame, max_examples: int, example_chars: int, seed: int
) -> list[Row]:
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    lang_counts = (
        rows.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not lang_counts:
        return []
    lang_count = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
        F.col("lang")
    ]
    text_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 11)
    start = text_hash % F.greatest(F.length("text") - example_chars + 1, F.lit(1)) + 1
    excerpt = F.make_valid_utf8(
        F.substring("text", start.cast("int"), F.lit(example_chars))
    )
    # About ``quota`` rows per language rank below the quota, and only those are shuffled.
    rank = text_hash / 2.0**53 * lang_count
    quota = 1
    counts = np.array([count for _, count in lang_counts])
    while quota < counts.max() and np.minimum(counts, quota).sum() < 2 * max_examples:
        quota *= 2
    ranked = (
        rows.dropna()
        .filter(rank < quota)
        .select(*alias_columns(rank=rank, lang="lang", text=excerpt))
    )
    return ranked.distinct().orderBy("rank", "lang").limit(max_examples).collect()


def _sample_snippet(
    subwords: np.ndarray, max_length: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random span with a log-uniform length from 4 to ``max_length``, capped to fit."""
    length = min(len(subwords), int(4 * (max_length / 4) ** rng.random()))
    start = int(rng.random() * (len(subwords) - length + 1))
    return subwords[start : start + length]


def _fit_sgd(languages: list, examples: list, epochs: int, rng) -> LanguageModel:
    """Minimise cross-entropy with SGD, one snippet per step, decaying the learning rate to zero."""
    embeddings = np.zeros((1 << _SLOT_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (len(languages), _DIMENSIONS)).astype(np.float32)
    steps = max(epochs * len(examples), _MIN_STEPS) if examples else 0
    for step, example_idx in enumerate(rng.integers(0, max(len(examples), 1), steps)):
        subwords, label = examples[example_idx]
        buckets, counts = np.unique(
            _sample_snippet(subwords, 160, rng), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        error = _softmax(weights @ mean_embedding)
        error[label] -= 1
        error *= 1 - step / steps
        embeddings[buckets] -= np.outer(frequencies, 0.5 * error @ weights)
        weights -= np.outer(0.05 * error, mean_embedding)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: list, min_score: float, max_rejected: float, rng
) -> LanguageModel:
    augmented = examples + [
        (_sample_snippet(subwords, 64, rng), label) for subwords, label in examples
    ]
    logits = np.array([model.logits(subwords) for subwords, _ in augmented])
    lengths, labels = np.array(
        [(len(subwords), label) for subwords, label in augmented]
    ).T

    def log_loss(temperature: tuple[float, float]) -> float:
        true_label_probs = _temperature_softmax(logits, lengths, *temperature)[
            np.arange(len(augmented)), labels
        ]
        return -np.log(true_label_probs + 1e-12).mean()

    temperatures = product(np.geomspace(0.25, 32, 22), [2, 5, 12, 30, 80])
    sharpness, half_length = min(temperatures, key=log_loss)
    scores = _temperature_softmax(logits, lengths, sharpness, half_length)[
        : len(examples)
    ].max(axis=1)
    threshold = min(min_score, np.quantile(scores, max_rejected, method="lower"))
    return replace(
        model, sharpness=sharpness, half_length=half_length, threshold=threshold
    )


def _temperature_softmax(
    logits: np.ndarray, lengths: np.ndarray, sharpness: float, half_length: float
):
    return _softmax(logits * (sharpness * lengths / (lengths + half_length))[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
