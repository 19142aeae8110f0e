"""Quality scores for documents: histogram gradient-boosted trees over document statistics.

Statistics of whole texts are computed where the texts are read. The trees are fitted on a
bounded sample of labelled documents and then flattened into arrays, so that a batch of
documents passes through all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.rules import STOP_WORDS
from farpoint.llm.text import fold, read_documents, slices, text_bytes
from farpoint.session import ship_package

#: Labelled documents used for fitting.
SAMPLE_ROWS = 20_000

_STOP = {w.encode() for w in STOP_WORDS}
_SYMBOLS = list(b"#*$%&<>")


def document_statistics(text: bytes) -> list[float]:
    """Statistics of a text that tell running prose from junk; all are finite, also for an empty text."""
    bytes_found = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) if text else np.zeros(256)
    words = text.split()
    distinct = set(words)
    lines = [line for line in text.split(b"\n") if line]
    n_words, n_lines, size = max(len(words), 1), max(len(lines), 1), max(len(text), 1)
    upper, lower = bytes_found[65:91].sum(), bytes_found[97:123].sum()
    high = bytes_found[192:].sum()
    letters = max(upper + lower + high, 1)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / n_words,
        upper / letters,
        bytes_found[48:58].sum() / size,
        high / letters,
        bytes_found[_SYMBOLS].sum() / n_words,
        bytes_found[33] / n_words,
        bytes_found[124] / n_words,
        (bytes_found[44] + bytes_found[46]) / n_words,
        bytes_found[[34, 39, 40, 41, 43, 45, 47, 58, 59, 61, 63, 64, 91, 92, 93, 94, 95, 96, 123, 125, 126]].sum() / n_words,
        len(distinct) / n_words,
        len(distinct) / n_words**0.8,
        len(words) / n_lines,
        len(set(lines)) / n_lines,
        len(_STOP & distinct) / np.log2(n_words + 1),
        max(map(len, distinct), default=0),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth, flattened: row t of each array is a tree, stored level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``, all trees in step."""
        tree = np.arange(len(self.feature))[None, :]
        row = np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.feature)), dtype=np.int64)
        for _ in range(self.leaf.shape[1].bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.leaf[tree, node - self.feature.shape[1]].sum(axis=1) + self.base
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 1.0, least: int = 5) -> Trees:
    """Gradient boosting for log loss, on histograms of at most ``bins`` quantile bins per statistic."""
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    mean = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(mean / (1 - mean)))
    if not len(y) or y.min() == y.max():
        return Trees(feature, threshold, leaf, base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.zeros(width)
            for f, cuts in enumerate(edges):
                if not len(cuts):
                    continue
                at = (node - first) * bins + binned[:, f]
                g, h, n = (np.bincount(at, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (gradient, hessian, None))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = np.where((n >= least) & (n[:, -1:] - n >= least), gain, 0)[:, : len(cuts)]
                cut = gain.argmax(axis=1)
                better = gain[np.arange(width), cut] > best + 1e-9
                best = np.where(better, gain[np.arange(width), cut], best)
                feature[t, first : first + width][better] = f
                threshold[t, first : first + width][better] = cuts[cut][better]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, w, leaves) for w in (gradient, hessian))
        leaf[t] = -rate * g / (h + ridge)
        total += leaf[t, node - inner]
    return Trees(feature, threshold, leaf, base)


def fit_quality_model(docs: DataFrame, labels: DataFrame, learn: Column, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fits on ``labels`` (``doc_id``, ``quality``) where ``learn`` holds, by the texts of ``docs``.

    At most ``sample_rows`` labels are used, chosen by a hash of their id; only their
    statistics reach the driver. Null labels are left out. Without labels, every score is the prior.
    """
    ship_package(docs.sparkSession)
    chosen = labels.filter(learn & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    # The sample is bounded by a parameter, so it can be sent to every task.
    rows = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array([document_statistics(t) for t in texts], pa.list_(pa.float64()))], names=["quality", "x"])

    rows = sorted((r["x"], r["quality"]) for r in rows.mapInArrow(measure, "quality int, x array<double>").collect())
    x = np.array([r[0] for r in rows]).reshape(len(rows), len(document_statistics(b"")))
    return fit_trees(x, np.array([r[1] for r in rows], dtype=np.float64))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) per row of ``docs``; a null text scores as an empty one."""
    ship_package(docs.sparkSession)
    given = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            x = np.array([document_statistics(t) for t in texts])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(given.value.score(x), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores all documents for quality; a fifth of them by id is held out from learning."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality_model(docs, labels, ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
