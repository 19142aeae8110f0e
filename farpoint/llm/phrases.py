"""Phrases whose words belong together, from exact counts of all phrases that occur often enough.

A phrase can only be frequent if the two phrases one word shorter inside it are. A sample of
the documents proposes frequent phrases at a lowered threshold. One pass over all documents
then counts every phrase whose shorter phrases were proposed: the proposals and their
negative border. If a phrase turns out frequent that was not proposed, longer ones may have
been left out, and a further pass counts those, until no such phrase is left. So the sample
decides how many passes there are, never the result.

These passes count 64-bit hashes, which cannot miss a frequent phrase. The last one counts
the texts of the phrases found, which makes the counts exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.text import LOWER, mix64, read_documents, slices, span_hashes, text_bytes
from farpoint.operators.joins import top_k_per_group
from farpoint.session import ship_package, shuffle_partitions, work_dir

#: Characters that end a phrase, and those between its words.
IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[*b".,;:!?", *range(10, 14)]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[32, 9]] = True

#: One document in this many is in the sample.
SAMPLE_ONE_IN = 4
#: A set of hashes as bits: a phrase not in the set may pass, which only costs time.
SET_BITS = 27
#: Hashes, or phrases, that a task holds before it sums up or hands on what it has.
HELD = 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)
COUNTED = "words int, hash long"


class Phrases:
    """Where the phrases of a run of texts are, by number of words, with hashes that depend on the language too."""

    def __init__(self, texts: list[bytes], languages: np.ndarray):
        data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~IS_GAP[data]
        edges = np.flatnonzero(np.diff(inside))
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.document = np.searchsorted(first, self.starts, side="right") - 1
        breaks = np.cumsum(IS_BREAK[data])
        self.joined = breaks[self.starts[1:]] == breaks[self.ends[:-1] - 1] if len(self.starts) else np.zeros(0, dtype=bool)
        with np.errstate(over="ignore"):
            self.words = mix64(span_hashes(LOWER[data], self.starts, self.ends) + languages[self.document])

    def levels(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: the phrase hash from each word on, and whether there is such a phrase."""
        hashes, there = self.words, np.ones(len(self.words), dtype=bool)
        yield 1, hashes, there
        for n in range(2, longest + 1):
            with np.errstate(over="ignore"):
                hashes = mix64(hashes[:-1] * _ODD + self.words[n - 1 :])
            there = there[:-1] & self.joined[n - 2 :]
            yield n, hashes, there

    def texts(self, at: np.ndarray, words: int) -> list[bytes]:
        """The phrases of so many words from the words ``at`` on, lower-cased, with one space between words."""
        gap = np.ones(len(self.data) + 1, dtype=bool)
        gap[:-1] = IS_GAP[self.data]
        kept = ~gap
        kept[self.ends] = True
        place = np.cumsum(kept) - kept
        text = np.where(gap[:-1], np.uint8(32), LOWER[self.data])[kept[:-1]].tobytes()
        return [text[a:b] for a, b in zip(place[self.starts[at]].tolist(), place[self.ends[at + words - 1]].tolist(), strict=True)]


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are in a set made by ``hash_set``."""
    bit = hashes >> np.uint64(64 - SET_BITS)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def hash_set(hashes: DataFrame) -> Broadcast:
    """The column ``hash`` as a set of fixed size that every task gets."""
    bit = F.shiftrightunsigned("hash", 64 - SET_BITS)
    parts = hashes.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - SET_BITS}) & 63 AS int))").alias("bit"))
    found = parts.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (SET_BITS - 6), dtype=np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def _summed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, in order, with the sum of its counts."""
    found = np.concatenate(hashes)
    order = np.argsort(found)
    found = found[order]
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, dtype=np.int64)
    return found[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, dtype=np.int64)


def count_hashes(docs: DataFrame, least: int, longest: int, known: Broadcast | None = None, fresh: Broadcast | None = None) -> DataFrame:
    """Phrases of ``docs`` (``language``, ``text``) that occur ``least`` times or more: ``words, hash``.

    With ``known``, phrases are counted only if both shorter ones inside them are in it; with
    ``fresh``, only if one of these is in that set as well. Tasks sum up their counts and hand
    them on in blocks, by ranges of hashes.
    """
    ranges = 4 * shuffle_partitions(docs.sparkSession)
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {n: ([], []) for n in range(1, longest + 1)}
        size = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for words, (hashes, counts) in held.items():
                if hashes:
                    found, n = _summed(hashes, counts)
                    at = [0, *np.searchsorted(found, edges).tolist(), len(found)]
                    rows = [(i, a, b) for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([words] * len(rows), pa.int32()), pa.array([r[0] for r in rows], pa.int32()),
                         pa.array([found[a:b].tobytes() for _, a, b in rows], pa.binary()), pa.array([n[a:b].tobytes() for _, a, b in rows], pa.binary())],
                        names=["words", "range", "hashes", "counts"],
                    )
                    hashes.clear()
                    counts.clear()

        for part, texts in slices(batches, "text"):
            phrases, before = Phrases(texts, part.column("language").to_numpy().view(np.uint64)), None
            for words, hashes, there in phrases.levels(longest):
                wanted = there
                if before is not None and known is not None:
                    wanted = wanted & before[0][:-1] & before[0][1:]
                if fresh is not None:
                    wanted = wanted & (before[1][:-1] | before[1][1:]) if before is not None else np.zeros_like(there)
                found, n = np.unique(hashes[wanted], return_counts=True)
                held[words][0].append(found)
                held[words][1].append(n)
                size += len(found)
                if words < longest and known is not None:
                    before = holds(known.value, hashes), holds(fresh.value, hashes) if fresh is not None else None
            if size > HELD:
                yield from blocks()
                size = 0
        yield from blocks()

    def total(blocks: pa.Table) -> pa.Table:
        found, n = _summed(
            [np.frombuffer(b, dtype=np.uint64) for b in blocks.column("hashes").to_pylist()],
            [np.frombuffer(b, dtype=np.int64) for b in blocks.column("counts").to_pylist()],
        )
        found = found[n >= least].view(np.int64)
        return pa.table({"words": pa.array(np.full(len(found), blocks.column("words")[0].as_py()), pa.int32()), "hash": pa.array(found)})

    counted = docs.select("language", "text").mapInArrow(count, "words int, range int, hashes binary, counts binary")
    return counted.groupBy("words", "range").applyInArrow(total, COUNTED)


def frequent_hashes(docs: DataFrame, least: int, longest: int, one_in: int) -> DataFrame:
    """Hashes of all phrases of up to ``longest`` words that occur ``least`` times or more, and perhaps of a few others."""
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")

    def kept(found: DataFrame, name: str) -> DataFrame:
        found.write.parquet(f"{folder}/{name}")
        return spark.read.schema(COUNTED).parquet(f"{folder}/{name}")

    shorter = max(longest - 1, 1)
    sample = docs.filter(F.pmod(F.xxhash64("language", "text"), F.lit(one_in)) == 0)
    known = kept(count_hashes(sample, -(-least // (2 * one_in)), shorter), "proposed")
    bits = hash_set(known)
    found = [kept(count_hashes(docs, least, longest, bits), "counted")]
    while True:
        fresh = kept(found[-1].filter(F.col("words") <= shorter).join(known, "hash", "left_anti").select("words", "hash"), f"missed-{len(found)}")
        if longest == 1 or fresh.isEmpty():
            break
        known = known.unionByName(fresh)
        found.append(kept(count_hashes(docs, least, longest, hash_set(known), hash_set(fresh)), f"added-{len(found)}"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def frequent_phrases(docs: DataFrame, least: int = 10, longest: int = 3, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words found ``least`` times or more in a language.

    Returns ``lang, phrase, words, count``, with a row of 0 words for all words of a language.
    A null ``lang`` is ``und``, null texts are empty, other columns are ignored, repeated rows
    count each. A phrase lies between punctuation or line breaks; its letters A-Z are lower-cased.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text")).withColumn("language", F.xxhash64("lang"))
    wanted = hash_set(frequent_hashes(texts, least, longest, one_in))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, words), counts in held.items():
                keys = pa.array(counts.keys(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), keys, pa.array([words] * len(keys), pa.int32()), pa.array(counts.values(), pa.int64())],
                    names=["lang", "phrase", "words", "count"],
                )
            held.clear()

        for part, texts in slices(batches, "text"):
            langs = part.column("lang").to_pylist()
            phrases = Phrases(texts, part.column("language").to_numpy().view(np.uint64))
            for lang, n in zip(langs, np.bincount(phrases.document, minlength=len(texts)).tolist(), strict=True):
                held[lang, 0][b""] += n
            for words, hashes, there in phrases.levels(longest):
                at = np.flatnonzero(there & holds(wanted.value, hashes))
                found, ends = phrases.texts(at, words), np.searchsorted(phrases.document[at], np.arange(len(texts)), side="right").tolist()
                for lang, a, b in zip(langs, [0, *ends[:-1]], ends, strict=True):
                    held[lang, words].update(found[a:b])
            if sum(map(len, held.values())) > HELD // 4:
                yield from rows()
        yield from rows()

    counted = texts.mapInArrow(count, "lang string, phrase binary, words int, count long")
    return (
        counted.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
        .filter((F.col("words") == 0) | (F.col("count") >= least))
        .select("lang", F.col("phrase").cast("string").alias("phrase"), "words", "count")
    )


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, covered: int = 50, one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """The ``top`` phrases of two or more words per language that hold together best.

    Of a phrase found ``a`` times, cut in two parts found ``l`` and ``r`` times, the score is
    ``a * a / (l * r)`` in whole millionths, at the cut where it is lowest (the first of equal
    ones). A phrase goes if a longer one that contains it is found ``covered`` percent as often
    or more. Ties rank by ``a``, then by the phrase. Returns ``lang, rank, phrase, a, l, r, n,
    score`` with ``n`` words in the language. See ``frequent_phrases`` for nulls and repeated rows.
    """
    spark = docs.sparkSession
    table = f"{work_dir(spark, 'phrase-counts')}/counts"
    frequent_phrases(docs, least, longest, one_in).write.parquet(table)
    counts = spark.read.schema("lang string, phrase string, words int, count long").parquet(table)
    candidates = counts.filter(F.col("words") >= 2).withColumnRenamed("count", "a")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest")
    )
    part = counts.filter(F.col("words").between(1, longest - 1))
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    # Products of counts may pass 64 bits.
    score = F.expr("(1000000BD * cast(a AS decimal(15, 0)) * cast(a AS decimal(15, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = "transform(sequence(2, words - 1), w -> transform(sequence(1, words - w + 1), s -> array_join(slice(split(phrase, ' '), s, w), ' ')))"
    longer = candidates.filter(F.col("words") > 2).select("lang", "a", F.explode(F.flatten(F.expr(inner))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    ranked = top_k_per_group(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], F.lit(top))
    totals = counts.filter(F.col("words") == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of two and three words in each language of the documents."""
    return collocations(read_documents(spark, root))
