"""Packing tokenized documents into training sequences of a fixed length, with little padding.

Best-fit decreasing: a document longer than a sequence is first cut into full
sequences, and what remains goes, longest first, into the open sequence with the least
room that still holds it. Every Spark task packs the documents it reads, so no document
is shuffled; a task's last few sequences are its only poorly filled ones.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.text import read_documents, slices, text_bytes
from farpoint.session import ship_package

#: Remainders are packed together in pools of about this many tokens, which bounds a task's memory.
POOL_TOKENS = 16 << 20

#: Encoded words that a worker keeps at most.
CACHED_WORDS = 800_000

#: How special tokens start.
MARK = b"<|"

_PUNCTUATION = string.punctuation.encode()

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by their room, in a segment tree over 0..capacity that counts those of each room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.held: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.held[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the sequence with the least room of at least ``need``, with that room."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.held[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Places pieces of 1 to ``capacity`` tokens: their sequence numbers, offsets, and how many sequences."""
    where, offsets = [0] * len(lengths), [0] * len(lengths)
    free, used = OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found, used = (used, capacity), used + 1
        where[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > lengths[i]:
            free.put(found[0], found[1] - lengths[i])
    return where, offsets, used


class WordEncoder:
    """Token ids of texts, word by word, as little-endian 32-bit integers.

    For tokenizers that drop white space and never merge across it or between letters and
    punctuation, the ids of a text are those of its parts in turn. Words repeat, so each is
    encoded once and then looked up.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        words = text.lower().split()
        if MARK in text:  # special tokens count in their own letter case only
            words = [w if MARK in w else w.lower() for w in text.split()]
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self._learn({w for w in words if w not in self.known})
            return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        """Encodes new words: letters all at once, then other parts one by one, then words made of both."""
        made = {}
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            if _letters(stem):
                made[word] = (stem, word[len(stem) :])
        parts = {part for pair in made.values() for part in pair if part and part not in self.known}
        self._encode_letters([part for part in parts if _letters(part)])
        rest = [part for part in parts | (words - made.keys()) if part not in self.known]
        for part, found in zip(rest, self.tokenizer.encode_batch([r.decode("utf-8", "replace") for r in rest], add_special_tokens=False), strict=True):
            self.known[part] = np.array(found.ids, dtype="<u4").tobytes()
        for word, (stem, tail) in made.items():
            if tail:
                self.known[word] = self.known[stem] + self.known[tail]

    def _encode_letters(self, words: list[bytes]) -> None:
        """Encodes words of letters in one text, where each ends with the only token that closes a word.

        Without such tokens, the words are left to be encoded one by one.
        """
        ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, dtype="<u4")
        stops = np.flatnonzero(self.ends[ids]) + 1 if len(ids) else []
        if len(stops) == len(words):
            data, at = ids.tobytes(), 0
            for word, stop in zip(words, (4 * np.asarray(stops)).tolist(), strict=True):
                self.known[word] = data[at:stop]
                at = stop


def _letters(word: bytes) -> bool:
    """Whether a lower-cased word has letters only, also once composed and lower-cased as tokenizers do."""
    if word.isalpha():
        return True
    try:
        return unicodedata.normalize("NFC", word.decode()).lower().isalpha()
    except UnicodeDecodeError:
        return False


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for this tokenizer: workers are reused, and so are their encoded words."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Packs the tokens of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    One row per piece of a document: ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` (its place there, without gaps). Every document ends with
    ``end_id``; a null or empty text is that token alone. Repeated rows are packed each for
    itself, null ids stay null, other columns are ignored. The tokenizer file is read on the
    driver; it must drop white space, as word-level ones do. Documents are packed in pools of
    about ``pool_tokens`` in the order of the rows, and sequence numbers rise from pool to pool.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        full, rest, tokens = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first, full, rest, tokens
            where, offsets, used = best_fit_decreasing([len(p[2]) // 4 for p in rest], capacity)
            rows = [(*p, first + i, 0) for i, p in enumerate(full)]
            rows += [(*p, first + len(full) + w, o) for p, w, o in zip(rest, where, offsets, strict=True)]
            first, full, rest, tokens = first + len(full) + used, [], [], 0
            for at in range(0, len(rows), 4096):
                doc, start, ids, total, sequence, offset = zip(*rows[at : at + 4096], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

        for part, texts in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = (doc_id, start, ids[4 * start : 4 * (start + capacity)], total)
                    (full if len(piece[2]) == 4 * capacity else rest).append(piece)
                tokens += total
                if tokens >= pool_tokens:
                    yield from packed()
        yield from packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")).mapInArrow(pack, SCHEMA)


def packed_pieces(docs: DataFrame, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids instead of the ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, pool_tokens=pool_tokens).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    return packed_pieces(read_documents(spark, root))
