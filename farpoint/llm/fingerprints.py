"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors,
lane by lane, modulo powers of two. So the order of paragraphs doesn't matter, and a
paragraph enters or leaves a fingerprint by adding or subtracting its own. The ``exact``
lanes sum hashes of whole paragraphs and decide equality. The ``pairs`` lanes count, bit by
bit, the hashes of a paragraph's word pairs; texts that share most pairs have counts that
lean the same way, which measures likeness.

All of it is Spark expressions and one aggregation, combined where the texts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes summed for equality; each gives two lanes modulo 2**32.
EXACT_HASHES = 4

#: Hashes of a word pair for likeness; each gives 62 counters modulo 2**31, two to a sum.
PAIR_HASHES = 1

_LOW = (1 << 31) - 1
_BITS = 1 | 1 << 31


def _exact(paragraphs: Column) -> Column:
    """The exact lanes of an array of paragraphs."""

    def lane(seed: int, shift: int) -> Column:
        parts = F.transform(paragraphs, lambda p: F.shiftrightunsigned(F.xxhash64(F.lit(seed), p), shift).bitwiseAND(F.lit((1 << 32) - 1)))
        return F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: (total + x) % F.lit(1 << 32))

    return F.array(*[lane(seed, shift) for seed in range(EXACT_HASHES) for shift in (0, 32)])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` and the fingerprint of each row of ``docs``: ``exact``, ``pairs`` (arrays of lanes) and ``n_pairs``.

    ``keep`` must name the rows: equal rows count once each only if it tells them apart.
    Paragraphs end at line breaks. A null text counts as an empty one, which is one empty
    paragraph. Null values in ``keep`` and other columns of any name do no harm.
    """
    # Each line break both ends a paragraph and starts the next, so a paragraph's pairs depend on it alone.
    body = F.coalesce(F.col(text), F.lit(""))
    marked = F.concat(F.lit("\n "), F.replace(body, F.lit("\n"), F.lit(" \n ")), F.lit(" \n"))
    staged = docs.select(*keep, _exact(F.split(body, "\n")).alias("exact"), F.split(marked, "[ \t\r\f\x0b]+").alias("__words"))
    after = F.slice("__words", 2, F.size("__words") - 1)
    before = F.slice("__words", 1, F.size("__words") - 1)
    hashed = staged.select(*keep, "exact", F.explode(F.zip_with(before, after, lambda a, b: F.xxhash64(a, b))).alias("__h"))
    sums = []
    for seed in range(PAIR_HASHES):
        h = F.col("__h") if not seed else F.xxhash64(F.lit(seed), F.col("__h"))
        sums += [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_BITS))) for k in range(31)]
    names = [f"__s{i}" for i in range(len(sums))]
    total = hashed.groupBy(*keep, "exact").agg(F.count(F.lit(1)).alias("n_pairs"), *[s.alias(n) for s, n in zip(sums, names, strict=True)])
    return total.select(*keep, "exact", F.array(*names).alias("pairs"), "n_pairs")


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint (a struct of ``exact``, ``pairs``, ``n_pairs``) of ``a`` with ``b``'s paragraphs added, or taken out with ``sign`` -1."""
    exact = F.zip_with(a["exact"], b["exact"], lambda x, y: F.pmod(x + sign * y, F.lit(1 << 32)))
    pairs = F.zip_with(a["pairs"], b["pairs"], lambda x, y: x + sign * y)
    return F.struct(exact.alias("exact"), pairs.alias("pairs"), (a["n_pairs"] + sign * b["n_pairs"]).alias("n_pairs"))


def as_text(exact: Column, pairs: Column) -> Column:
    """A fingerprint as hexadecimal digits: eight per exact lane, then sixteen per pair of counters."""
    return F.concat(
        F.array_join(F.transform(exact, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), ""),
        F.array_join(F.transform(pairs, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), ""),
    )


def leaning(pairs: Column, n_pairs: Column) -> Column:
    """How far each counter lies above or below half the pairs: a vector that points the same way for texts that share pairs."""
    counts = F.concat(F.transform(pairs, lambda x: x.bitwiseAND(F.lit(_LOW))), F.transform(pairs, lambda x: F.shiftrightunsigned(x, 31)))
    return F.transform(counts, lambda c: (2 * c - n_pairs).cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """The cosine of two ``leaning`` vectors, from 0 (nothing shared) to 1; two without direction are alike only if equal."""
    size = F.sqrt(_dot(a, a) * _dot(b, b))
    return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), _dot(a, b) / size))).otherwise((a == b).cast("double"))
