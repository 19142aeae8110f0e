"""Byte-pair encoding of whole corpora through a table of distinct words, and decoding.

A word is cut before the white space that leads to it, where byte-level tokenizers never
merge. Spark counts the words of all texts, and those that make up most of them are encoded
once, in a table of bounded size that every task gets. Tasks put its ids in the words'
places. Rarer words are encoded where they occur: joining them would move every document.

Decoding joins ids with the vocabulary's pieces and puts their bytes together again.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farpoint.llm.text import read_documents, slices, text_bytes
from farpoint.session import ship_package, work_dir

#: White space as tokenizers see it, for a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Words in the table that every task gets, at most.
TABLE_WORDS = 1 << 19
#: Longer words, in characters, stay out of the table, which bounds its bytes.
LONGEST_WORD = 48
#: Ids that a task decodes at once, but for a longer document.
DECODED_IDS = 1 << 19
#: Words that a task counts before it hands them on.
COUNTED_WORDS = 1 << 19
#: Rare words that a task keeps encoded before it starts anew.
RARE_WORDS = 1 << 18


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str):
    """A tokenizer without truncation and padding; a worker keeps the last one."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer_json: str, words: list[str]) -> list[bytes]:
    """Ids of each word as 32-bit integers."""
    found = load_tokenizer(tokenizer_json).encode_batch_fast(words, add_special_tokens=False)
    return [np.array(x.ids, dtype=np.int32).tobytes() for x in found]


def count_words(docs: DataFrame) -> DataFrame:
    """How often the words of ``text`` occur: ``word, n``. Words are left out where a task met them only once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            kept = {w: n for w, n in found.items() if n > 1 and len(w) <= LONGEST_WORD}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for _, texts in slices(batches, "text"):
            for text in texts:
                found.update(WORDS.findall(text.decode("utf-8", "replace")))
            if len(found) > COUNTED_WORDS:
                yield rows()
        yield rows()

    counted = docs.select(text_bytes().alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def word_table(docs: DataFrame, tokenizer: Broadcast, size: int = TABLE_WORDS) -> DataFrame:
    """The most frequent words of ``docs``, at most ``size`` of them, each encoded once: ``word, ids``.

    The count that a word needs comes from a small histogram, so words are not sorted.
    """
    path = f"{work_dir(docs.sparkSession, 'words')}/counts"
    count_words(docs).select("word", F.floor(F.log2("n") * 16).cast("int").alias("level")).write.parquet(path)
    counts = docs.sparkSession.read.schema("word string, level int").parquet(path)
    room, least = size, 1 << 30
    for level, words in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        room -= words
        if room < 0:
            break
        least = level

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _encode(tokenizer.value, batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary())], names=["word", "ids"])

    return counts.filter(F.col("level") >= least).select("word").mapInArrow(encode, "word string, ids binary")


def encode_texts(docs: DataFrame, tokenizer_path: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """Token ids of ``docs`` (``doc_id``, ``text``) as its byte-level tokenizer gives them: ``doc_id, ids``.

    Special tokens in a text become their ids; none are added. A null or empty text has no ids.
    Repeated rows come back each for itself, null ids stay null, other columns are ignored. The
    tokenizer file is read on the driver. ``table_words`` only decides what is encoded where.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    words = word_table(docs, tokenizer, table_words).toArrow()
    table = spark.sparkContext.broadcast(dict(zip(words.column("word").to_pylist(), words.column("ids").to_pylist(), strict=True)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rare = table.value, {}
        for part, texts in slices(batches, "text"):
            split = [WORDS.findall(text.decode("utf-8", "replace")) for text in texts]
            new = list(set(chain.from_iterable(split)).difference(known).difference(rare))
            if len(rare) > RARE_WORDS:
                rare, new = {}, list(set(chain.from_iterable(split)).difference(known))
            rare.update(zip(new, _encode(tokenizer.value, new), strict=True))
            ids = [b"".join([known.get(w) or rare[w] for w in text]) for text in split]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def vocabulary_pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of each token id of a byte-level tokenizer.

    Such vocabularies write a byte as the printable Latin-1 character with its number, and the
    others, in order, as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    tokenizer = load_tokenizer(tokenizer_json)
    pieces = [b""] * (1 + max(tokenizer.get_vocab().values()))
    for token, i in tokenizer.get_vocab().items():
        pieces[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return pieces


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds to ``encoded`` the ``text`` that its ``ids`` stand for, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD, null or empty ``ids`` an empty text. Other columns
    are kept, but for one named ``text``. Every task gets the vocabulary, whose size is fixed.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        pieces = spark.sparkContext.broadcast(vocabulary_pieces(f.read()))
    kept = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = pa.array(pieces.value, pa.large_binary())
        for batch in batches:
            ends, start = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy()), 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + DECODED_IDS, side="right")))
                part = batch.slice(start, stop - start)
                bounds = np.concatenate([[0], ends[start:stop] - before]).astype(np.int64)
                joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds), by_id.take(part.column("ids").flatten())), pa.scalar(b"", pa.large_binary()))
                texts = [t.decode("utf-8", "replace") for t in joined.to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])
                start = stop

    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("text", StringType())]))


def document_subwords(spark: SparkSession, root: str) -> DataFrame:
    """Number and checksum of every document's token ids, with the checksum of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_documents(spark, root), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
