"""Near-duplicate documents: min-max hashing finds candidates, whole shingle sets confirm them.

Each hash function of a document's shingles gives two signature values, its minimum and
its maximum, which halves the hash evaluations. Documents that agree on a band of values
are candidates. Copies with equal sets are merged first, and within a band every set is
compared with one pivot, so a group of thousands costs thousands of comparisons, not
millions. Sets that this leaves apart meet other pivots, and those still apart are compared
with each other only if they share one of their rarest shingles, as similar sets must, and
if their parity sketches (Mitzenmacher, Pagh and Pham, 2014) don't prove that they differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.llm.text import mix64, read_documents, slices, text_bytes, word_hashes
from farpoint.operators.joins import join_small
from farpoint.session import ship_package, work_dir

#: Values per band and bands: of pairs at similarity 0.8, one in two million shares no band and is not compared; of more similar ones, fewer.
BAND_VALUES, BANDS = 6, 48

#: How often sets that are still apart from others in their band meet another pivot.
TURNS = 2

#: Bits of a set's parity sketch. It tells sets of up to about as many shingles apart; longer ones meet in full.
PARITY_BITS = 1024

_FUNCTIONS = BAND_VALUES * BANDS // 2
_RANDOM = np.random.Generator(np.random.PCG64(6))
_FLIP = _RANDOM.integers(0, 1 << 32, _FUNCTIONS, dtype=np.uint32)
_SCALE = _RANDOM.integers(0, 1 << 32, _FUNCTIONS, dtype=np.uint32) | np.uint32(1)
_WEIGHTS = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 2048


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashed runs of ``size`` words, sorted; fewer words form one run, none an empty set."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    hashed = np.full(runs, np.uint64(size))
    for i in range(size):
        hashed = mix64(hashed + words[i : i + runs])
    return np.unique(hashed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per band, from the minimum and the maximum of each hash function over a non-empty set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(_FUNCTIONS, 2**32 - 1, dtype=np.uint32), np.zeros(_FUNCTIONS, dtype=np.uint32)
    for at in range(0, len(short), _BLOCK):
        hashed = (short[at : at + _BLOCK, None] ^ _FLIP) * _SCALE
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(low, hashed.min(axis=0), out=low)
        np.maximum(high, hashed.max(axis=0), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, BAND_VALUES).astype(np.uint64)
    return mix64((values * _WEIGHTS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``PARITY_BITS`` classes of shingles holds an odd number of the set's, as 64-bit integers.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    classes = (shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(classes, minlength=PARITY_BITS) & 1).astype(bool)).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    """Names a set: equal sets, and only they, have the same signed 64-bit name. The empty set has no name."""
    return int(mix64(np.array([mix64(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(docs: DataFrame, size: int, signed: bool) -> DataFrame:
    """Per row: ``doc_id``, ``node``, ``n`` (set size) and its signature (``bands``), or the set itself (``shingles``) and its ``parity``."""
    ship_package(docs.sparkSession)
    column = "bands" if signed else "shingles"

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            words, first = word_hashes(texts)
            found = [shingle_set(words[a:b], size) for a, b in zip(first[:-1], first[1:], strict=True)]
            lists = [(signature(s) if signed else s).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in found]
            ends = np.cumsum([0, *map(len, lists)])
            columns = {
                "doc_id": part.column("doc_id"),
                "node": pa.array([_node(s) if len(s) else None for s in found], pa.int64()),
                "n": pa.array([len(s) for s in found], pa.int64()),
                column: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists), pa.int64())),
            }
            if not signed:
                columns["parity"] = pa.array([parity(s) for s in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    fields = f"doc_id long, node long, n long, {column} array<long>" + ("" if signed else ", parity array<long>")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(make, fields)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back, which ends its lineage and survives lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``), as ``node`` and ``label``.

    Alternates two steps until nothing changes: link a node's larger neighbours to the
    smallest one around it, then link its smaller ones and itself. Every step keeps
    components whole, and their trees become stars in about log(nodes) turns.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), f"{folder}/links-0")
    seen, turn = None, 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        edges = saved(small, f"{folder}/links-{turn}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen:
            break
        seen = tuple(state)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("label"))).distinct()


def merged(labels: DataFrame | None, links: DataFrame, folder: str) -> DataFrame:
    """``labels`` (``node``, ``label``) after ``links`` (``a``, ``b``) have joined some of its groups, and nodes new to it.

    Only whole groups are linked here, so the work follows the new links, not the nodes grouped before.
    """
    if labels is None:
        return connected(links, folder)
    if links.isEmpty():
        return labels
    a, b = (labels.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in "ab")
    between = links.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("a_label", "a").alias("a"), F.coalesce("b_label", "b").alias("b"))
    found = connected(between, folder)
    moved = labels.join(found.select(F.col("node").alias("label"), F.col("label").alias("to")), "label", "left")
    new = found.join(labels, "node", "left_anti")
    return saved(moved.select("node", F.coalesce("to", "label").alias("label")).unionByName(new), f"{folder}/labels")


def _similar(percent: int) -> Column:
    """Whether ``x`` and ``y`` are sets with 100 * intersection >= percent * union."""
    both = F.size(F.array_intersect("x", "y"))
    return 100 * both >= percent * (F.size("x") + F.size("y") - both)


def sharing_rare(sets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (``node``, ``n``, ``other``, ``m``) of ``sets`` with different labels that may be ``percent`` alike; none that are is missing.

    A set that is so like another lacks less than a fixed part of it. So of each set's
    shingles, taken from the rarest on, the first such part and one more must hold a common one.
    And two sets can't have more in common than either has of shingles found elsewhere (``held``),
    nor differ in fewer shingles than their ``parity`` does in bits (``sketches``: ``node``, ``parity``).
    """
    each = sets.select("node", "n", "label", F.explode("shingles").alias("shingle"))
    found = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.min("label").alias("low"), F.max("label").alias("high"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("times", "shingle"))
    held = F.sum((F.col("times") > 1).cast("long")).over(Window.partitionBy("node"))
    first = each.join(found, "shingle").withColumn("held", held).withColumn("rank", rank).filter(f"rank <= n - ceil({int(percent)} * n / 100) + 1 and low != high")
    first = first.select("node", "n", "label", "held", "shingle").join(sketches, "node")
    other = first.select(F.col("node").alias("other"), F.col("n").alias("m"), F.col("label").alias("other_label"), F.col("held").alias("other_held"), F.col("parity").alias("other_parity"), "shingle")
    possible = f"100 * least(held, other_held) >= {int(percent)} * (n + m - least(held, other_held))"
    differ = " + ".join(f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_BITS // 64))
    possible += f" and {100 + int(percent)} * ({differ}) <= {100 - int(percent)} * (n + m)"
    return first.join(other, "shingle").filter(f"node > other and label != other_label and {possible}").select("node", "n", "other", "m")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups the rows of ``docs`` (``doc_id``, ``text``) whose sets of word runs are similar, directly or through others.

    One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of
    the group, which may be its own) and ``kept`` (whether it is that one). Words are runs
    of non-space bytes with A-Z lower-cased. Texts without words are linked with nothing, and
    neither are rows without an id, whose component is null and which are kept. Where an id is
    repeated, each row is linked by its own text. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    rows = saved(_sets(docs, shingle_words, signed=True), f"{folder}/signatures")
    named = rows.filter(F.col("node").isNotNull() & F.col("doc_id").isNotNull())
    sets = named.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    banded = sets.select("node", "doc_id", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min(F.struct("node", "n", "doc_id")).alias("pivot"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = saved(banded.join(shared, "band").select("band", "node", "n", "doc_id", "pivot"), f"{folder}/members")

    lengths = f"100 * least(n, m) >= {int(percent)} * greatest(n, m)"
    pairs = members.filter("node != pivot.node").select(F.col("node").alias("a"), "n", F.col("pivot.node").alias("b"), F.col("pivot.n").alias("m")).filter(lengths)
    pairs = saved(pairs.select("a", "b").distinct(), f"{folder}/pairs")
    wanted = members.select("doc_id").distinct()
    shingles = _sets(join_small(docs.select("doc_id", "text"), wanted, "doc_id", "left_semi"), shingle_words, signed=False)
    shingles = saved(shingles.filter("node is not null").select("node", "shingles", "parity").dropDuplicates(["node"]), f"{folder}/sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        # Few pairs need few sets, and only those are moved.
        x, y = (join_small(shingles.select(F.col("node").alias(c), F.col("shingles").alias(s)), pairs.select(c).distinct(), c, "left_semi") for c, s in ("ax", "by"))
        return pairs.join(x, "a").join(y, "b").filter(_similar(percent)).select("a", "b")

    tried = pairs
    labels = merged(None, confirmed(pairs), f"{folder}/groups-0")
    for turn in range(1, TURNS + 2):
        # Only bands whose sets are in several groups can still hold a link that joins groups.
        grouped = members.join(labels, "node", "left").select("band", "node", "n", F.coalesce("label", "node").alias("label"))
        pivot = F.min_by(F.struct("node", "n", "label"), F.xxhash64("node", "band", F.lit(turn)))
        mixed = grouped.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), pivot.alias("p"))
        grouped = grouped.join(mixed.filter("low != high").select("band", "p"), "band")
        if turn <= TURNS:
            across = grouped.filter("label != p.label").select("node", "n", F.col("p.node").alias("other"), F.col("p.n").alias("m")).filter(lengths)
        else:
            across = sharing_rare(join_small(shingles.drop("parity"), grouped.select("node", "n", "label").distinct(), "node"), shingles.select("node", "parity"), percent).filter(lengths)
        across = across.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct()
        across = saved(across.join(tried, ["a", "b"], "left_anti"), f"{folder}/pairs-{turn}")
        labels = merged(labels, saved(confirmed(across), f"{folder}/links-{turn}"), f"{folder}/groups-{turn}")
        tried = tried.unionByName(across)

    grouped = named.select("node", "doc_id").join(labels, "node")
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    alone = sets.select("node", F.col("doc_id").alias("own"))
    found = alone.join(labels.join(smallest, "label"), "node", "left").select("node", F.coalesce("component_id", "own").alias("component_id"))
    out = rows.select("doc_id", F.col("n").alias("n_shingles"), "node").join(found, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups all documents whose sets of 2-word runs are at least 80% alike."""
    return near_duplicates(read_documents(spark, root), shingle_words=2, percent=80)
