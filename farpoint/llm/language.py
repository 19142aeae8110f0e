"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Texts become hashed counts of 1 to 3 character n-grams. Document frequencies come from
every document that may be learned from; the weights are fitted on a bounded sample of
labelled ones with follow-the-regularised-leader, whose L1 and L2 penalties keep them
sparse and small, and a temperature then makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.text import fold, read_documents, slices, text_bytes
from farpoint.session import ship_package

#: N-grams are hashed to this many features.
FEATURES = 1 << 16

#: Labelled documents used for fitting, per language.
SAMPLE_PER_LANGUAGE = 1500

#: What is predicted for a null text or one without letters.
UNKNOWN = "und"

_PIECE = 1 << 20
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 characters occurs; runs of ASCII non-letters count as one space."""
    total = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(text), _PIECE):
        chars = np.frombuffer(text[at : at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        chars = np.where(chars < 128, _ASCII[np.minimum(chars, 127)], chars)
        gap = chars == 32
        chars = chars[~(gap & np.concatenate([[False], gap[:-1]]))]
        one = chars * np.uint32(0x9E3779B1)
        two = one[:-1] * np.uint32(0x85EBCA6B) + chars[1:] * np.uint32(0xC2B2AE35)
        three = two[:-1] * np.uint32(0x27D4EB2F) + chars[2:] * np.uint32(0x165667B1)
        total += np.bincount(np.concatenate([one, two, three]) >> np.uint32(16), minlength=FEATURES)
    return total


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-zero features and their values, scaled to length 1."""
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters or a model without languages."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, values = tf_idf(ngram_counts(text), self.idf)
        p = softmax(values @ self.weights[at] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    samples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 1.0, l1: float = 0.02, l2: float = 0.02, passes: int = 3
) -> np.ndarray:
    """Weights (features x classes) by FTRL-proximal over ``samples`` of (features, values, class)."""
    z = np.zeros((FEATURES, classes))
    squares = np.zeros((FEATURES, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for at, values, label in samples:
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes held-back ``labels`` likeliest."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.05, 20, 61), key=loss))


def fit_language_model(docs: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fits on the rows of ``docs`` (``doc_id``, ``text``, ``lang``) where ``learn`` holds.

    Document frequencies count all those rows. At most about ``per_language`` rows of each
    language, chosen by a hash, train the weights; each reaches the driver as its features only.
    """
    ship_package(docs.sparkSession)
    rows = docs.filter(learn).select("lang", text_bytes().alias("text"), F.xxhash64("doc_id", "text").alias("pick"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, dtype=np.int64)
        for _, texts in slices(batches, "text"):
            for text in texts:
                found[:-1] += ngram_counts(text.decode("utf-8", "replace")) > 0
                found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at], pa.int64())], names=["feature", "n"])

    counted = rows.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(FEATURES + 1)
    found[counted["feature"].to_numpy(dtype=np.int64)] = counted["n"]
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1

    sizes = {r["lang"]: r["n"] for r in rows.filter(F.col("lang").isNotNull()).groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)))
    parts = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(int(min(1.0, per_language / sizes[k]) * 1_000_000)))])
    sample = rows.filter(F.col("lang").isNotNull() & (F.pmod("pick", F.lit(1_000_000)) < parts[F.col("lang")]))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "text"):
            made = [tf_idf(ngram_counts(t.decode("utf-8", "replace")), idf) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), part.column("pick"), pa.array([a.astype("<u2").tobytes() for a, _ in made], pa.binary()), pa.array([v.astype("<f4").tobytes() for _, v in made], pa.binary())],
                names=["lang", "pick", "at", "value"],
            )

    drawn = sample.mapInArrow(features, "lang string, pick long, at binary, value binary").collect()
    drawn = sorted(drawn, key=lambda r: (r["pick"], r["lang"]))
    samples = [(np.frombuffer(r["at"], "<u2").astype(np.int64), np.frombuffer(r["value"], "<f4").astype(np.float64), languages.index(r["lang"])) for r in drawn]
    samples = [s for s in samples if len(s[0])]
    back, train = samples[: len(samples) // 10], samples[len(samples) // 10 :]
    weights = fit_ftrl(train, len(languages))
    logits = np.array([v @ weights[a] for a, v, _ in back]).reshape(len(back), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(logits, np.array([k for *_, k in back], dtype=np.int64)))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (by default ``doc_id``), ``lang_pred`` and ``score`` (the prediction's probability) per row of ``docs``.

    A null text or one without letters is ``und`` with score 0. Only ``text`` is looked at;
    repeated rows are predicted each for itself.
    """
    ship_package(docs.sparkSession)
    keep = keep or ["doc_id"]
    given = docs.sparkSession.sparkContext.broadcast(model)
    fields = docs.select(*keep).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, "__text"):
            found = [given.value.predict(t.decode("utf-8", "replace")) for t in texts]
            kept = [part.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=[*keep, "lang_pred", "score"])

    out = fields.add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, text_bytes().alias("__text")).mapInArrow(predict, out)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the language of all documents; a third of them by id is held out from learning."""
    docs = read_documents(spark, root)
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_language_model(docs, ~held_out)
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
