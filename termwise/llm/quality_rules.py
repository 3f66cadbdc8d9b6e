"""Quality rules: counts of symbols, repeated lines and repeated phrases, and a trained verdict on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.labelled import labelled_sample
from termwise.llm.texts import TextBlock, gram_frequencies, mix, text_blocks, window_hashes, window_starts

BUCKETS = 2048
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
PHRASE_WORDS = 8
KEEP_FROM = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on n-gram frequencies with a sigmoid map from its margin to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * (x @ self.weights[:-1] + self.weights[-1]) + self.offset)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Weighted logistic regression with an L2 penalty by accelerated gradient descent; the last weight is the bias."""
    x = np.column_stack((x, np.ones(len(x), dtype=x.dtype)))
    weight = (weight / weight.sum()).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    rate = x.dtype.type(1 / (0.25 * (weight * (x**2).sum(axis=1)).sum() + penalty))
    keep = np.append(np.full(x.shape[1] - 1, penalty), 0).astype(x.dtype)
    y = y.astype(x.dtype)
    for k in range(steps):
        slope = x.T @ (weight * (1 / (1 + np.exp(-(x @ ahead))) - y)) + keep * ahead
        w, last = ahead - rate * slope, w
        ahead = w + x.dtype.type(k / (k + 3)) * (w - last)
    return w


def fit_quality(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit on three of four rows, and the probability map on the rest."""
    if len(np.unique(y)) < 2:  # one known label, or none: always that label, or one half
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        return QualityModel(np.zeros(2 * BUCKETS + 1), 1.0, float(np.log(share / (1 - share))))
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    held = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[held])) < 2:
        held = np.ones(len(y), dtype=bool)
    train = ~held if not held.all() else held
    w = fit_logistic(x[train], y[train], weight[train], penalty=1e-4)
    margin = x[held] @ w[:-1] + w[-1]
    slope, offset = fit_logistic(margin[:, None] / 10, y[held], weight[held], penalty=1e-4, steps=2000)
    return QualityModel(w, float(slope) / 10, float(offset))


def _text_features(block: TextBlock) -> np.ndarray:
    return gram_frequencies(block, np.append(block.text_start, len(block.data)), block.first_word, BUCKETS)


def _distinct_in_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the index of its first equal in the same text, and how often it occurs there."""
    keys = mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, back, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[back], counts[back]


def base_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Per text of a block: words, characters in words, symbols, repeated lines, and words in repeated phrases."""
    texts, data = block.high - block.low, block.data
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[block.word_start] += 1
    in_word[block.word_end] -= 1
    starts_character = (data & 0xC0) != 0x80
    symbols = np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8))

    ends = np.union1d(np.flatnonzero(data == 10), block.text_end)
    starts = np.concatenate(([0], ends[:-1] + 1))
    has_word = np.searchsorted(block.word_start, ends) > np.searchsorted(block.word_start, starts)
    starts, ends = starts[has_word], ends[has_word]
    line_text = np.searchsorted(block.text_start, starts, side="right") - 1
    first, _ = _distinct_in_text(block.hashes(starts, ends), line_text)
    repeated_lines = line_text[first != np.arange(len(first))]

    phrases = window_starts(block.first_word, PHRASE_WORDS)
    word_text = block.word_text
    _, times = _distinct_in_text(window_hashes(block.word_hashes(), PHRASE_WORDS)[phrases], word_text[phrases])
    steps = np.zeros(len(word_text) + 1, dtype=np.int64)
    steps[phrases[times > 1]] += 1
    steps[phrases[times > 1] + PHRASE_WORDS] -= 1
    covered = np.cumsum(steps)[:-1] > 0
    return {
        "n_words": np.diff(block.first_word),
        "word_chars": block.totals((np.cumsum(in_word[:-1]) > 0) & starts_character),
        "n_symbols": block.totals(symbols),
        "n_dup_lines": np.bincount(repeated_lines, minlength=texts),
        "n_repeat_words": np.bincount(word_text[covered], minlength=texts),
    }


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Fit the verdict on at most ``sample_rows`` rows that ``labels.quality`` marks 1 (good) or 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = pa.array([x.astype(np.float16).tobytes() for x in _text_features(block)], pa.binary())
                part = batch.slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), rows], ["doc_id", "label", "x"])

    schema = "doc_id long, label int, x binary"
    rows = labelled_sample(docs, labels, "quality", sample_rows).mapInArrow(scan, schema).toArrow().sort_by("doc_id")
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float16).astype(np.float32).reshape(-1, 2 * BUCKETS)
    return fit_quality(x, rows["label"].to_numpy().astype(np.float64))


def judge_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the counts, ``base_failed``, ``probability`` of good quality and ``kept``.

    A text fails the base rules with fewer than 20 words, or with over 30 percent of its words in phrases of eight
    words that occur twice or more in it. Other texts are kept from a probability of 0.5 on. Null and empty texts have
    zero counts and fail. Equal texts get equal results, and columns besides the two named are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                counts = base_counts(block)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
                )
                p = known.value.probability(_text_features(block)).astype(np.float64)
                ids = batch.column(0).slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c.astype(np.int64)) for c in counts.values()), *map(pa.array, (failed, p, ~failed & (p >= KEEP_FROM)))],
                    schema.names,
                )

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType())]
        + [T.StructField(n, T.LongType()) for n in names]
        + [
            T.StructField("base_failed", T.BooleanType()),
            T.StructField("probability", T.DoubleType()),
            T.StructField("kept", T.BooleanType()),
        ]
    )
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
