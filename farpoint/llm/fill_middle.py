"""Fill-in-the-middle texts: a document's middle is moved to its end, behind marks, to train models to fill gaps.

Texts travel as pieces of a bounded number of characters, keyed by document and numbered
in output order. Spark brings a document's pieces together and sorts them (a secondary
sort), so a task reads one document after the other and never holds more than a piece.
Sorting the same partitions by each piece's place in the text restores the texts again,
without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.text import read_documents, slices, text_bytes
from farpoint.session import ship_package

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: The place in the text of the part behind each mark.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Order of the marks by form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

#: Characters in a piece, at most.
PIECE_CHARS = 1 << 16

_HEAD = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"key binary, at int, {_HEAD}, piece string"
PLACED = f"key binary, place int, at int, {_HEAD}, copies long, output_sha256 string, piece string"
RESTORED = f"{_HEAD}, output_sha256 string, restored_sha256 string"


def choose_form(text: str, doc_id: int | None, seed: int, plain: int, spm: int) -> tuple[str, int, int]:
    """Form of a document's output and where its middle starts and ends, drawn from its id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or h3 % 100 >= 100 - plain:
        return "plain", 0, 0
    start, end = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    return "spm" if h4 % 100 < spm else "psm", start, end


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _batches(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded length and size; ``columns`` are declared as for Spark, the last one holds text."""
    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= 8192 or chars >= 1 << 21:
            yield _batch(schema, held)
            held, chars = [], 0
    yield _batch(schema, held)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def middle_pieces(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """The output texts of ``docs`` (``doc_id``, ``text``) in pieces, each document's together and in order.

    ``plain`` percent of the texts stay as they are, and so do empty ones and those that hold a
    mark. Of the others, ``spm`` percent have the suffix first. ``key`` names a document, ``at``
    numbers its pieces from 0, ``piece`` is their text; the other columns are filled in piece 0.
    A null text counts as empty, a null id draws like an id without digits, other columns are
    ignored. Equal rows of a partition share a key, so each of their pieces comes once per row.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()

        def pieces() -> Iterator[tuple]:
            for part, texts in slices(batches, "text"):
                for doc_id, raw in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    text = raw.decode("utf-8", "replace")
                    form, start, end = choose_form(text, doc_id, seed, plain, spm)
                    key = hashlib.blake2b(f"{task}:{doc_id}:".encode(), digest_size=16)
                    key.update(raw)
                    known = (start, end - start) if form in FORMS else (None, None)
                    head, at = (doc_id, len(text), form, *known), 0
                    parts = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
                    for mark, whole in [(m, parts[m]) for m in FORMS[form]] if form in FORMS else [("", text)]:
                        for i in range(0, len(whole) or 1, PIECE_CHARS):
                            yield (key.digest(), at, *head, ("" if i else mark) + whole[i : i + PIECE_CHARS])
                            head, at = (None,) * 5, at + 1

        yield from _batches(pieces(), PIECES)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return texts.mapInArrow(cut, PIECES).repartition("key").sortWithinPartitions("key", "at")


def place_pieces(pieces: DataFrame) -> DataFrame:
    """Reads output texts piece by piece and gives each piece its place in the text that it was made from.

    Places follow from the form and the marks alone. A row at place -1 stands for the document,
    with the SHA-256 of its output and how many equal rows it stands for.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed() -> Iterator[tuple]:
            key, last, head, copies, place, digest = None, -1, (), 0, 0, hashlib.sha256()
            for row in _rows(batches):
                new, at, piece = row[0], row[1], row[-1]
                if new != key:
                    if key is not None:
                        yield (key, -1, 0, *head, copies, digest.hexdigest(), None)
                    key, last, head, copies, place, digest = new, -1, row[2:7], 0, 0, hashlib.sha256()
                copies += at == 0
                if at == last:
                    continue
                last = at
                digest.update(piece.encode())
                if head[2] in FORMS and piece[:3] in PLACES:
                    place, piece = PLACES[piece[:3]], piece[3:]
                yield (key, place, at, *(None,) * 7, piece)
            if key is not None:
                yield (key, -1, 0, *head, copies, digest.hexdigest(), None)

        yield from _batches(placed(), PLACED)

    return pieces.mapInArrow(read, PLACED)


def restored_digests(placed: DataFrame) -> DataFrame:
    """One row per document with the SHA-256 of its output and of the text restored from it.

    ``placed`` comes from ``place_pieces``, whose partitions are sorted again but not shuffled.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def restored() -> Iterator[tuple]:
            head, copies, digest = (), 0, hashlib.sha256()
            for _, place, _, *rest, count, output, piece in _rows(batches):
                if place >= 0:
                    digest.update(piece.encode())
                    continue
                yield from [(*head, digest.hexdigest())] * copies
                head, copies, digest = (*rest, output), count, hashlib.sha256()
            yield from [(*head, digest.hexdigest())] * copies

        yield from _batches(restored(), RESTORED)

    return placed.sortWithinPartitions("key", "place", "at").mapInArrow(read, RESTORED)


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Whole output texts of ``middle_pieces``: ``doc_id, form, output``. Equal rows of a partition give one."""
    parts = F.array_sort(F.collect_set(F.struct("at", "piece")))
    return pieces.groupBy("key").agg(F.max("doc_id").alias("doc_id"), F.max("form").alias("form"), F.array_join(F.transform(parts, lambda p: p["piece"]), "").alias("output")).drop("key")


def document_fill_middle(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of its output and of the text restored from it."""
    return restored_digests(place_pieces(middle_pieces(read_documents(spark, root))))
