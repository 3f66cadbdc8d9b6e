"""Document quality by attention over passages: multiple-instance learning from labels of whole documents.

A text is cut into passages. Each passage's hashed n-grams are encoded to a short vector, a gate learned from the
document labels weighs the vectors, and the weighted mean gives the score. A few bad passages can so decide about a
long text, although no passage was ever labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.labelled import labelled_sample
from termwise.llm.texts import TextBlock, gram_frequencies, text_blocks

BUCKETS = 1024
PASSAGE_WORDS = 100
ENCODED = 16
GATE = 8
BLOCK_BYTES = 1 << 19

Weights = dict[str, np.ndarray]


def passages(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """n-gram frequencies of every passage, and the first passage of each text with one closing entry.

    A text without words is one empty passage.
    """
    per_text = np.maximum(-(-np.diff(block.first_word) // PASSAGE_WORDS), 1)
    first = np.concatenate(([0], np.cumsum(per_text)))
    within = np.arange(first[-1]) - np.repeat(first[:-1], per_text)
    words = np.append(np.repeat(block.first_word[:-1], per_text) + within * PASSAGE_WORDS, len(block.word_start))
    bounds = np.append(block.word_start, len(block.data))[words]
    bounds[first[:-1]] = block.text_start
    bounds[-1] = len(block.data)
    return gram_frequencies(block, bounds, words, BUCKETS), first


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def forward(w: Weights, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Scores between 0 and 1 for texts whose passages are rows of ``x``, and what the gradient needs."""
    starts, sizes = first[:-1], np.diff(first)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    a, b = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
    e = (a * b) @ w["attend"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
    share = e / np.repeat(np.add.reduceat(e, starts), sizes)
    pooled = np.add.reduceat(share[:, None] * h, starts, axis=0)
    return _sigmoid(pooled @ w["score"] + w["score_bias"]), (h, a, b, share, pooled)


def gradients(w: Weights, x: np.ndarray, first: np.ndarray, kept: tuple, error: np.ndarray) -> Weights:
    """Slopes of the log loss; ``error`` is the weighted difference of score and label per text."""
    h, a, b, share, pooled = kept
    starts, sizes = first[:-1], np.diff(first)
    d_pooled = np.repeat(error[:, None] * w["score"], sizes, axis=0)
    d_share = (d_pooled * h).sum(axis=1)
    d_e = share * (d_share - np.repeat(np.add.reduceat(share * d_share, starts), sizes))
    d_a = d_e[:, None] * w["attend"] * b * (1 - a**2)
    d_b = d_e[:, None] * w["attend"] * a * b * (1 - b)
    d_h = share[:, None] * d_pooled + d_a @ w["look"].T + d_b @ w["gate"].T
    d_z = d_h * (1 - h**2)
    return {
        "encode": x.T @ d_z, "encode_bias": d_z.sum(axis=0), "look": h.T @ d_a, "gate": h.T @ d_b,
        "attend": (a * b).T @ d_e, "score": pooled.T @ error, "score_bias": error.sum(),
    }


def fit_attention(texts: list[np.ndarray], y: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 7) -> Weights:
    """Fit by Adam on texts given as passage rows; both labels weigh the same. The seed makes the result repeatable."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w: Weights = {
        "encode": draw(2 * BUCKETS, ENCODED) * 3, "encode_bias": np.zeros(ENCODED, np.float32),
        "look": draw(ENCODED, GATE), "gate": draw(ENCODED, GATE), "attend": draw(GATE),
        "score": draw(ENCODED), "score_bias": np.zeros((), np.float32),
    }
    if len(np.unique(y)) < 2:
        return w
    weight = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean())
    mean, square, step = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(3))
    t = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            x = np.concatenate([texts[i] for i in chosen]).astype(np.float32)
            first = np.concatenate(([0], np.cumsum([len(texts[i]) for i in chosen])))
            score, kept = forward(w, x, first)
            error = ((score - y[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
            t += 1
            for k, g in gradients(w, x, first, kept, error).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g**2
                step[k] = mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
                w[k] = (w[k] - np.float32(0.01) * step[k]).astype(np.float32)
    return w


def train_passage_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, sample_characters: int = 1 << 24) -> Weights:
    """Fit on at most ``sample_rows`` rows of ``labels.quality``; pass only the labels that may be learned from.

    Passages are encoded by the tasks, and the driver fits on all passages of the sampled rows. Their texts have at most
    ``sample_characters`` characters together: a row that would exceed this is not learned from.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                x, first = passages(block)
                rows = []
                for i, j in zip(first[:-1], first[1:]):
                    rows.append(x[i:j].astype(np.float16).tobytes())
                part = batch.slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(rows, pa.binary())], ["doc_id", "label", "x"]
                )

    schema = "doc_id long, label int, x binary"
    rows = labelled_sample(docs, labels, "quality", sample_rows, sample_characters).mapInArrow(scan, schema).toArrow().sort_by("doc_id")
    texts = [np.frombuffer(b, dtype=np.float16).reshape(-1, 2 * BUCKETS) for b in rows["x"].to_pylist()]
    return fit_attention(texts, rows["label"].to_numpy())


def score_passage_quality(docs: DataFrame, weights: Weights, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``passages``, the number weighed.

    Null and empty texts are one empty passage and get its score. Equal texts get equal scores. Only the text enters.
    """
    known = docs.sparkSession.sparkContext.broadcast(weights)  # a fixed number of weights

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                x, first = passages(block)
                score, _ = forward(known.value, x, first)
                ids = batch.column(0).slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays([ids, pa.array(score.astype(np.float64)), pa.array(np.diff(first))], schema.names)

    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("passages", T.LongType())]
    )
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
