"""Shared text helpers: reading documents, words and hashes over Arrow batches.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``; lower-casing
touches only A-Z. Both are byte-wise, so they agree with the same rules on code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word, as a regular expression for Spark's functions.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handled in slices of about this many bytes, so arrays stay small in a worker.
SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds), F.lit(0)).cast("int")


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, null as empty: what the batch operators read."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts batches into runs of rows whose texts hold about ``limit`` bytes, at least one row each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part, part.column(column).to_pylist()
            start = stop


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``starts`` to ``ends`` of a byte array, each by its bytes alone.

    A polynomial over random byte values, for all spans at once from running sums. A span's
    sum holds the factor ODD**start; dividing by it makes the hash free of the span's place.
    """
    with np.errstate(over="ignore"):
        powers = np.full(len(data) + 1, _ODD, dtype=np.uint64)
        inverse = np.full(len(data) + 1, np.uint64(pow(int(_ODD), -1, 1 << 64)), dtype=np.uint64)
        powers[0] = inverse[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(inverse, out=inverse)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words of ``texts``, and where each text's words start.

    The second array has one entry more than there are texts.
    """
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return span_hashes(LOWER[data], starts, ends), np.searchsorted(starts, first)
