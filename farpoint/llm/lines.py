"""Removing lines that many documents share, with an index that documents can leave again.

The index counts, exactly, in how many documents each line occurs. It is cut into shards
by a hash of the line. Each shard holds its common lines in a cuckoo filter, which turns
down nearly every other line at once, and their exact keys, which confirm the rest. Both
take insertions and deletions, so adding documents and then deleting them restores the index.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.text import mix64, read_documents, slices, text_bytes
from farpoint.session import ship_package, work_dir

#: Lines of documents that one shard's task looks up at a time, on average.
SHARD_LINES = 200_000

#: Line counts that a task gathers before it passes them on.
GATHERED = 300_000

SLOTS = 4
COUNTS = "key binary, documents long"
SHARDS = "shard long, filter binary, keys binary"


class CuckooFilter:
    """A set of 64-bit values as 16-bit fingerprints in buckets of four, with deletion.

    A value lies in one of two buckets, each found from the other and the fingerprint, so
    fingerprints can move when a bucket is full. Absent values pass about once in 8000.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def holding(cls, values: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(int(np.ceil(np.log2(max(len(values), 1) / (SLOTS * 0.8)))), 1)
        while True:
            made = cls(np.zeros((buckets, SLOTS), dtype="<u2"))
            if all(made.insert(int(v)) for v in values):
                return made
            buckets *= 2

    def _places(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        mark = (values >> np.uint64(48)).astype("<u2") | np.uint16(1)
        first = values & mask
        return mark, first, first ^ (mix64(mark.astype(np.uint64)) & mask)

    def contains(self, values: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(values)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def insert(self, value: int) -> bool:
        """Adds a value that is not there yet; False if no room could be made, which leaves the filter unusable."""
        mark, first, second = (x[0] for x in self._places(np.array([value], dtype=np.uint64)))
        at = first
        for kick in range(500):
            for bucket in (first, second) if kick == 0 else (at,):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    return True
            slot = kick % SLOTS
            mark, self.table[at, slot] = self.table[at, slot], mark
            at = at ^ (mix64(np.array([mark], dtype=np.uint64))[0] & np.uint64(len(self.table) - 1))
        return False

    def delete(self, value: int) -> None:
        """Removes a value that was inserted."""
        mark, first, second = (x[0] for x in self._places(np.array([value], dtype=np.uint64)))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return


def line_keys(text: bytes) -> list[bytes | None]:
    """A 16-byte key per line, of the line without outer white space and with A-Z lower-cased; None for blank lines."""
    import xxhash

    stripped = [line.strip().lower() for line in text.split(b"\n")]
    return [xxhash.xxh3_128_digest(line) if line else None for line in stripped]


def _values(keys: np.ndarray) -> np.ndarray:
    """The 64-bit values that stand for 16-byte keys in the filter."""
    return keys.view("<u8").reshape(-1, 2)[:, 0]


def count_lines(docs: DataFrame) -> DataFrame:
    """In how many rows of ``docs`` each line occurs (``key``, ``documents``); blank lines don't count."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def told() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["key", "documents"])
            found.clear()
            return out

        for _, texts in slices(batches, "text"):
            for text in texts:
                found.update({k for k in line_keys(text) if k})
            if len(found) > GATHERED:
                yield told()
        yield told()

    return docs.select(text_bytes().alias("text")).mapInArrow(count, COUNTS).groupBy("key").agg(F.sum("documents").alias("documents"))


def update_counts(counts: DataFrame, docs: DataFrame, deleted: bool = False) -> DataFrame:
    """The counts after ``docs`` were added to the index, or deleted from it; lines that are gone leave no row."""
    change = count_lines(docs).withColumn("documents", F.col("documents") * (-1 if deleted else 1))
    return counts.unionByName(change).groupBy("key").agg(F.sum("documents").alias("documents")).filter(F.col("documents") != 0)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards))


def build_shards(counts: DataFrame, least: int, shards: int) -> DataFrame:
    """One row per shard that has lines found in ``least`` documents or more: its filter and their sorted keys."""
    ship_package(counts.sparkSession)

    def build(table: pa.Table) -> pa.Table:
        keys = _sorted(table.column("key").to_pylist())
        made = CuckooFilter.holding(_values(keys))
        return pa.table({"shard": table.column("shard")[:1], "filter": pa.array([made.table.tobytes()], pa.binary()), "keys": pa.array([keys.tobytes()], pa.binary())})

    common = counts.filter(F.col("documents") >= least).select("key", _shard(shards).alias("shard"))
    return common.groupBy("shard").applyInArrow(build, SHARDS)


def update_shards(shards: DataFrame, before: DataFrame, after: DataFrame, least: int, count: int) -> DataFrame:
    """The ``count`` shards after the index went from counts ``before`` to ``after``: only lines that crossed ``least`` move."""
    ship_package(shards.sparkSession)
    was = before.filter(F.col("documents") >= least).select("key", F.lit(-1).alias("by"))
    now = after.filter(F.col("documents") >= least).select("key", F.lit(1).alias("by"))
    moved = was.unionByName(now).groupBy("key").agg(F.sum("by").alias("by")).filter(F.col("by") != 0).select("key", "by", _shard(count).alias("shard"))

    def move(key: tuple, held: pa.Table, changes: pa.Table) -> pa.Table:
        filled = held.num_rows > 0
        keys = set(np.frombuffer(held.column("keys")[0].as_py(), "V16").tolist()) if filled else set()
        by = dict(zip(changes.column("key").to_pylist(), changes.column("by").to_pylist(), strict=True))
        made = CuckooFilter(np.frombuffer(held.column("filter")[0].as_py(), "<u2").reshape(-1, SLOTS).copy()) if filled else None
        fits = made is not None
        for k, step in by.items():
            value = int(_values(_sorted([k]))[0])
            if step < 0:
                keys.discard(k)
                if fits:
                    made.delete(value)
            else:
                keys.add(k)
                fits = fits and made.insert(value)
        rest = _sorted(list(keys))
        made = made if fits else CuckooFilter.holding(_values(rest))
        rows = 1 if len(rest) else 0
        return pa.table({"shard": pa.array([key[0].as_py()] * rows, pa.int64()), "filter": pa.array([made.table.tobytes()] * rows, pa.binary()), "keys": pa.array([rest.tobytes()] * rows, pa.binary())})

    return shards.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(move, SHARDS)


def _sorted(keys: list[bytes]) -> np.ndarray:
    """16-byte keys as a sorted array of raw records."""
    return np.frombuffer(b"".join(sorted(keys)), dtype="V16")


def common_lines(docs: DataFrame, shards: DataFrame, count: int, salts: int) -> DataFrame:
    """The lines of ``docs`` that the ``count`` shards hold: ``row`` (see ``row_key``), ``doc_id`` and the line numbers, from 0.

    Lines go to the task of their shard. Each shard is looked up in ``salts`` tasks, over
    which the documents spread, so a line that a third of all documents hold fills no task.
    """
    ship_package(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            keys = [line_keys(t) for t in texts]
            at = [(i, n) for i, ks in enumerate(keys) for n, k in enumerate(ks) if k]
            taken = pa.array([i for i, _ in at], pa.int64())
            flat = pa.array([keys[i][n] for i, n in at], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("row").take(taken), pa.array([n for _, n in at], pa.int32()), flat], names=["row", "line", "key"])

    rows = docs.select(row_key().alias("row"), text_bytes().alias("text")).mapInArrow(split, "row long, line int, key binary")
    rows = rows.select("row", "line", "key", _shard(count).alias("shard"), F.pmod("row", F.lit(salts)).alias("salt"))
    copies = shards.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<long>")))

    def look_up(lines: pa.Table, shard: pa.Table) -> pa.Table:
        out = lines.select(["row", "line"])
        if not (shard.num_rows and lines.num_rows):
            return out.slice(0, 0)
        keys = np.frombuffer(b"".join(lines.column("key").to_pylist()), dtype="V16")
        held = CuckooFilter(np.frombuffer(shard.column("filter")[0].as_py(), dtype="<u2").reshape(-1, SLOTS))
        maybe = np.flatnonzero(held.contains(_values(keys)))
        exact = set(np.frombuffer(shard.column("keys")[0].as_py(), dtype="V16").tolist())
        found = [i for i in maybe.tolist() if keys[i].tobytes() in exact]
        return out.take(pa.array(found, pa.int64()))

    found = rows.groupBy("shard", "salt").cogroup(copies.groupBy("shard", "salt")).applyInArrow(look_up, "row long, line int")
    return found.groupBy("row").agg(F.collect_set("line").alias("lines"))


def row_key() -> Column:
    """Names a row by its id and text, so that repeated ids with different texts are kept apart."""
    return F.xxhash64("doc_id", "text")


def drop_common_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the lines found in ``least`` or more of its rows.

    Lines are compared without outer white space and with A-Z lower-cased; blank lines always
    stay. All columns of ``docs`` are kept, ``text`` with the remaining lines; ``__n_lines`` and
    ``__n_dropped`` count the lines before, and those dropped. A null or empty text is one blank
    line and becomes empty. Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "lines")
    count_lines(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    total = counts.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    size = counts.filter(F.col("documents") >= least).count()
    shards = 1 + size // SHARD_LINES
    salts = 1 + total // (SHARD_LINES * shards)
    drops = common_lines(docs, build_shards(counts, least, shards), shards, salts)
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    joined = docs.withColumn("__row", row_key()).join(drops.select(F.col("row").alias("__row"), F.col("lines").alias("__drop")), "__row", "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__drop"), lambda i: F.get(F.col("__all"), i))
    joined = joined.withColumn("__all", lines)
    text = F.when(F.col("__drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    others = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*others, F.size("__all").cast("long").alias("__n_lines"), F.coalesce(F.size("__drop"), F.lit(0)).cast("long").alias("__n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drops lines found in at least 10 documents; reports counts and a checksum of what stays."""
    cleaned = drop_common_lines(read_documents(spark, root).select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("__n_lines").alias("n_lines"), F.col("__n_dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))
