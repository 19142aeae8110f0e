"""Cleans, mixes and packs a corpus of documents for training, stage by stage.

Each stage takes the documents that the one before it kept, as a table with the columns of
``documents``, and returns the next such table; the last returns the packed pieces. ``run``
writes every stage's result to shared storage and reads it back, so a stage that fails can
be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.language import UNKNOWN, fit_language_model, identify_languages
from farpoint.llm.lines import drop_common_lines
from farpoint.llm.mixing import mix_sources
from farpoint.llm.near_duplicates import near_duplicates
from farpoint.llm.packing import packed_pieces
from farpoint.llm.text import read_documents
from farpoint.session import work_dir

#: Predictions less probable than this count as no language.
LEAST_LANGUAGE_SCORE = 0.5
#: Tokens of documents that may change places when they are packed.
PACKED_TOGETHER = 1 << 20


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` made to fit the text, in the order of ``columns``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else docs.select(*columns)


def _row_key(docs: DataFrame) -> Column:
    """Names a row by all it holds. Only rows that are equal as a whole, and so can stand for each other, share a name."""
    return F.xxhash64(*[x for c in docs.columns for x in (F.col(c), F.col(c).isNull())])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with; the rest go.

    Null and empty texts have no language. Repeated rows stay or go together.
    """
    model = fit_language_model(docs, F.lit(True))
    found = identify_languages(docs.select("text", F.struct(*docs.columns).alias("__row")), model, ["__row"])
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("__row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; those left without words go.

    So do null and empty texts. Repeated rows count as documents of their own.
    """
    cleaned = _with_text(drop_common_lines(docs, least=10), docs.columns)
    return cleaned.filter(F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")) > 0)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Repeated rows are a group too. Documents without an id are grouped like others, but one with an id goes first.
    """
    keyed = docs.withColumn("__row", _row_key(docs))
    groups = near_duplicates(keyed.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    ids = keyed.select("__row", "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = groups.distinct().join(ids, "__row").groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return keyed.dropDuplicates(["__row"]).join(kept, "__row", "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order. Repeated rows are taken each for itself."""
    keyed = docs.withColumn("__row", _row_key(docs))
    mix = mix_sources(keyed.select(F.col("__row").alias("doc_id"), "source", "text"), [3, 1, 2])
    taken = mix.select(F.col("doc_id").alias("__row"), F.explode("positions").alias("__position"))
    return keyed.dropDuplicates(["__row"]).join(taken, "__row").orderBy("__position", "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix cut into training sequences of at most 2048 tokens, which are numbered in training order.

    That order is the one in which the mix was written. Documents only change places within a
    pool of some hundred sequences. A null or empty text is its end token, repeated rows are
    packed each for itself.
    """
    if docs.inputFiles():
        name = F.col("_metadata.file_name")
        place = docs.select("doc_id", "text", F.length(name).alias("__digits"), name.alias("__file"), F.col("_metadata.row_index").alias("__row"))
        docs = place.repartitionByRange("__digits", "__file", "__row").sortWithinPartitions("__digits", "__file", "__row")
    return packed_pieces(docs, PACKED_TOGETHER)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir`` and returns the last one's result."""
    docs, folder = read_documents(spark, sf_dir), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
