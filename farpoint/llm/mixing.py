"""Mixing document sources to target weights, with a training position for every copy taken.

A time-varying curriculum: each source has a weight schedule that runs linearly over
the training run. Its integral is the source's share of all words; inverting a source's
cumulative demand gives the moment at which each of its documents is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.llm.text import WORD, read_documents
from farpoint.session import work_dir

#: Documents of a source are numbered in buckets of about this many.
BUCKET_DOCS = 20_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """How many words each source gives: ``weights`` repeat over the sources by code point, null last.

    ``sizes`` has one row per source (``source``, ``source_size``). Targets are proportional
    to the weights and add up to ``share`` of all words, but none exceeds ``most`` times its
    source; the excess goes to the others by weight. In the order in which sources reach
    their limit as the common level rises, the first one still below it sets the level; those
    after it would only see lower ones.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("__rank", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
    ranked = ranked.withColumn("__weight", F.element_at(cycle, (F.col("__rank") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("__limit", F.lit(float(most)) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("__limit") / F.col("__weight"), "__rank")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("__limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("__weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    ranked = ranked.withColumn("__level", (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / weight_left)
    below = F.when(F.col("__level") * F.col("__weight") <= F.col("__limit"), F.col("__level"))
    level = F.coalesce(F.max(below).over(everything), F.lit(float("inf")))
    return ranked.withColumn("__common", level).select(
        "source", "source_size", "__rank", F.least("__limit", F.col("__common") * F.col("__weight")).alias("target")
    )


def due(part: Column, start: Column, end: Column) -> Column:
    """When a source has given ``part`` (0 to 1) of its target, as its rate runs from ``start`` to ``end`` over time 0 to 1."""
    return part * (start + end) / (start + F.sqrt(start * start + (end * end - start * start) * part))


def mix_sources(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, ramps: list[tuple[float, float]] | None = None
) -> DataFrame:
    """Plans a mix of ``docs`` (``doc_id``, ``source``, ``text``): how often each document is taken, and when.

    One row per input row: ``doc_id``, ``source``, ``size`` (words; null text: 0), ``source_size``,
    ``target``, ``taken`` (words taken, repeats counted) and ``positions`` (for each copy taken,
    its moment in the training run, 0 to 1). A source gives all its documents as often as the
    target allows, and then once more those that come first by a hash of their id, up to the
    target to within half a document. ``ramps`` cycles over the sources like ``weights`` and holds
    each rate at the start and end of the run, relative to its mean. Null sources are a source;
    an empty table gives no rows; other columns are ignored.

    Running sums use buckets of a source, so that no task gets a whole source.
    """
    ramps = ramps or [(1.25, 0.75), (0.75, 1.25), (1.0, 1.0)]
    # ``__key`` stands for the source in joins, where null would match nothing.
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "mixing")
    sized = docs.select(
        F.col("doc_id"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("__key"), F.xxhash64("doc_id", "text").alias("__hash"),
    )
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.schema(sized.schema).parquet(f"{folder}/sizes")
    buckets = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(BUCKET_DOCS))).cast("long")
    by_source = sized.groupBy("__key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"), buckets.alias("__buckets"))
    targets = source_targets(by_source.select("source", "source_size"), weights, share, most).withColumn(
        "__key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    plan = targets.join(by_source.select("__key", "__buckets"), "__key").drop("source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("__passes", passes).withColumn("__more", F.col("target") - F.col("__passes") * F.col("source_size"))
    starts, ends = (F.array(*[F.lit(float(r[i])) for r in ramps]) for i in (0, 1))
    turn = (F.col("__rank") % len(ramps) + 1).cast("int")
    plan = plan.withColumn("__start", F.element_at(starts, turn)).withColumn("__end", F.element_at(ends, turn)).drop("__rank")

    # Written, the plan has a known size, by which Spark decides whether to broadcast it.
    plan.write.parquet(f"{folder}/plan")
    plan = spark.read.schema(plan.schema).parquet(f"{folder}/plan")
    placed = sized.join(plan, "__key").withColumn("__bucket", F.pmod("__hash", F.col("__buckets"))).repartition("__key", "__bucket")
    in_bucket = placed.groupBy("__key", "__bucket").agg(F.sum("size").alias("__words"))
    earlier = Window.partitionBy("__key").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = in_bucket.select("__key", "__bucket", F.coalesce(F.sum("__words").over(earlier), F.lit(0)).alias("__offset"))
    running = Window.partitionBy("__key", "__bucket").orderBy("__hash", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.join(offsets, ["__key", "__bucket"]).withColumn("__begin", F.col("__offset") + F.sum("size").over(running) - F.col("size"))
    extra = (F.col("__passes") < most) & (F.col("__more") > 0) & (F.col("__begin") + F.col("size") / 2 <= F.col("__more"))
    copies = (F.col("__passes") + extra.cast("int")).cast("int")
    part = lambda i: F.least(F.lit(1.0), (i * F.col("source_size") + F.col("__begin") + F.col("size") / 2) / F.col("target"))
    moments = F.transform(F.sequence(F.lit(0), F.col("__copies") - 1), lambda i: due(part(i), F.col("__start"), F.col("__end")))
    empty = F.array().cast("array<double>")
    return placed.withColumn("__copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("__copies")).alias("taken"),
        F.when((F.col("__copies") > 0) & (F.col("target") > 0), moments).otherwise(empty).alias("positions"),
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mixes all documents to 150% of their words, with source weights 3, 1, 2 repeating, in order of first use."""
    mix = mix_sources(read_documents(spark, root), [3, 1, 2])
    first = F.element_at(F.when(F.size("positions") > 0, F.col("positions")), 1)
    return mix.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_position"), "positions").orderBy(
        F.col("first_position").asc_nulls_last(), "doc_id"
    )
