"""A document quality classifier: logistic regression over hashed word n-grams, trained by FTRL.

Words are runs of letters and digits, or runs of punctuation, so that markup debris, separators
and shouting count as words of their own. Single words and pairs of neighbours are hashed into a
fixed number of weights. Training follows the regularised leader (FTRL-Proximal): each weight
has its own learning rate and stays at exactly 0 until its evidence outgrows the L1 penalty. A
document's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import find_words, hash_words, map_arrow, shingle_hashes, text_slices
from weft.llm.labelled import is_held_out, training_sample

BITS = 18
#: Labelled documents of each class that the classifier learns from, at most.
SAMPLE_PER_CLASS = 2500

_KINDS = np.array([0 if c <= 32 else 1 if chr(c).isalnum() and c < 128 or c >= 128 else 2 for c in range(256)], np.uint8)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, row after the last, row of each feature, weight number of each feature)`` by slice."""
    for first, last, data, offsets in text_slices(texts):
        starts, ends = find_words(data, offsets, _KINDS)
        words = hash_words(data, starts, ends)
        row = np.searchsorted(offsets, starts, "right") - 1
        pairs = shingle_hashes(words, 2)
        together = row[:-1] == row[1:] if len(row) else row.astype(bool)
        yield (first, last, np.concatenate([row, row[:-1][together]]),
               (np.concatenate([words, pairs[together]]) >> np.uint64(64 - BITS)).astype(np.int32))


def train(texts: pa.Array, labels: np.ndarray, passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.5, l2: float = 1.0) -> np.ndarray:
    """Weights (the last is the bias) fitted to labels 0 and 1; all 0 without rows."""
    examples = []
    for first, last, row, number in features(texts):
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(last - first + 1))
        for i in range(last - first):
            number_i, count = np.unique(number[order[cuts[i]:cuts[i + 1]]], return_counts=True)
            value = count / np.sqrt(max(1, count.sum()))
            examples.append((np.append(number_i, 1 << BITS), np.append(value, 1.0), labels[first + i]))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            number, value, label = examples[i]
            w = weights(z[number], n[number])
            gradient = (_sigmoid(w @ value) - label) * value
            step = (np.sqrt(n[number] + gradient ** 2) - np.sqrt(n[number])) / alpha
            z[number] += gradient - step * w
            n[number] += gradient ** 2
    return weights(z, n).astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def predict(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 of a column of texts."""
    out = np.zeros(len(texts))
    for first, last, row, number in features(texts):
        total = np.bincount(row, weights[number], last - first)
        out[first:last] = total / np.sqrt(np.maximum(1, np.bincount(row, minlength=last - first)))
    return _sigmoid(out + weights[-1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> np.ndarray:
    """Learn weights from ``labels`` (``doc_id`` and ``label``) of documents outside the test fold.

    Classes are sampled apart, so the bias is moved back to their shares among those labels.
    """
    sample = training_sample(docs, labels, label, per_class)
    truth = sample.column("label").to_numpy()
    weights = train(sample.column("text").combine_chunks(), truth)
    counts = {r[0]: r[1] for r in labels.where(F.col(label).isin(0, 1) & ~is_held_out()).groupBy(F.col(label)).count().collect()}
    ones, zeros = int(truth.sum()), int(len(truth) - truth.sum())
    if ones and zeros:
        weights[-1] += np.log(counts[1] / counts[0]) - np.log(ones / zeros)
    return weights


def with_scores(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score",
                at_least: float | None = None) -> DataFrame:
    """``docs`` with a double column ``name`` from 0 to 1, replacing one of that name.

    With ``at_least``, only documents that score so much remain. Empty and null texts get the
    score of a text without words.
    """
    docs = docs.drop(name)
    place = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = predict(weights, batch.column(place))
            scored = pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])
            yield scored if at_least is None else scored.filter(pa.array(scores >= at_least))

    return map_arrow(docs, work, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def drop_low_quality(docs: DataFrame, weights: np.ndarray, at_least: float) -> DataFrame:
    """``docs`` without the rows that score less than ``at_least``; all columns are kept."""
    columns = docs.columns
    own = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    return with_scores(own, weights, f"c{columns.index('text')}", at_least=at_least).drop("score").toDF(*columns)
