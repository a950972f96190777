"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents, in Spark. The weights are learned
by follow-the-regularised-leader with elastic-net penalties from a bounded sample, and a
temperature then makes the probabilities honest on a part of the sample that was not learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm.batches import text_slices
from slaboard.llm.samples import balanced_sample, is_held_out
from slaboard.session import ship_package
from slaboard.sources.tables import read_table

BUCKETS = 1 << 14
UNDETERMINED = "und"
SAMPLE_SIZE = 3_000
_LETTER = regex.compile(r"\p{L}")


def gram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the buckets of its lower-case character 1- to 3-grams and their counts."""
    for part in text_slices(texts):
        lowered = [text.lower() for text in part.to_pylist()]
        ends = np.cumsum([len(text) for text in lowered])
        letters = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
        two = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + letters[2:]
        grams = [(x * np.uint32(0xC2B2AE35 + 2 * n) >> np.uint32(18)).astype(np.int32) for n, x in enumerate((letters, two, three))]
        start = 0
        for end in ends.tolist():
            counts = sum(np.bincount(x[start : max(start, end - n)], minlength=BUCKETS) for n, x in enumerate(grams))
            used = np.flatnonzero(counts)
            yield used, counts[used]
            start = end


@dataclass
class LanguageModel:
    """Languages in order, the weight of each bucket's gram, and a row of class weights for each."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[used]
        return x / max(np.sqrt(x @ x), 1e-12)

    def logits(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.vector(used, counts) @ self.weights[used] + self.bias


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text: str) -> tuple[int, np.ndarray]:
    """How many texts there are, and in how many each bucket's n-grams occur. Tasks add up their
    own texts, so one row for each task and bucket is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for used, _ in gram_counts(batch.column(0)):
                total[used] += 1
                total[BUCKETS] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    sums = docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in sums.collect():
        found[bucket] = n
    return int(found[BUCKETS]), found[:BUCKETS]


def train(
    model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.002, seed: int = 7,
) -> None:
    """Follow the regularised leader, example by example. ``l1`` leaves weights without evidence
    at exactly zero; ``l2`` shrinks the rest."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(seed)
    vectors = [(used, model.vector(used, counts), label) for used, counts, label in examples]
    for _ in range(epochs):
        for k in order.permutation(len(vectors)):
            used, x, label = vectors[k]
            zs, ns = z[used], n[used]
            weights = np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2), 0)
            error = softmax(x @ weights + model.bias)
            error[label] -= 1
            gradient = x[:, None] * error
            z[used] = zs + gradient - (np.sqrt(ns + gradient**2) - np.sqrt(ns)) / alpha * weights
            n[used] = ns + gradient**2
            model.bias -= 0.01 * error
    model.weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)


def calibrate(model: LanguageModel, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Choose the temperature under which the true languages of ``examples`` are likeliest."""
    if examples:
        logits = np.stack([model.logits(used, counts) for used, counts, _ in examples])
        right = np.array([label for *_, label in examples])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-9).mean()
        model.temperature = float(min(np.geomspace(0.05, 10, 80), key=loss))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_size: int = SAMPLE_SIZE) -> LanguageModel:
    """Learn from the rows of ``docs`` whose language is known. ``sample_size`` bounds the rows
    that the weights are learned from; document frequencies cover all rows. Without any row, the
    model knows no language."""
    ship_package(docs.sparkSession)
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    total, frequencies = document_frequencies(known, text)

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [{"used": used.astype(np.int32), "counts": counts.astype(np.int32)} for used, counts in gram_counts(texts)]
            yield pa.array(rows, pa.struct([("used", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    sample = balanced_sample(known, lang, key, sample_size)
    rows = sample.select(lang, key, F.arrow_udf(features, "struct<used: array<int>, counts: array<int>>")(text).alias("x")).toArrow()
    rows = rows.sort_by([(key, "ascending")]).combine_chunks()
    names = sorted(set(rows.column(lang).to_pylist()))
    model = LanguageModel(names, np.log((1 + total) / (1 + frequencies)) + 1, np.zeros((BUCKETS, len(names))), np.zeros(len(names)))
    examples = [
        (x["used"].values.to_numpy(), x["counts"].values.to_numpy(), names.index(name.as_py()))
        for name, x in zip(rows.column(lang), rows.column("x"), strict=True) if len(x["used"].values)
    ]
    train(model, [e for k, e in enumerate(examples) if k % 5])
    calibrate(model, examples[::5])
    model.weights = model.weights.astype(np.float32)
    return model


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct for each text: ``lang``, the likeliest language, and ``score``, its probability.
    A text that is null or has no letter is ``und`` with score 0, as is any text if the model
    knows no language; between equally likely languages the first by name is taken."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for part in text_slices(texts):
                for text, (used, counts) in zip(part.to_pylist(), gram_counts(part), strict=True):
                    if model.languages and _LETTER.search(text):
                        odds = softmax(model.logits(used, counts) / model.temperature)
                        names.append(model.languages[odds.argmax()])
                        scores.append(float(odds.max()))
                    else:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(run, "struct<lang: string, score: double>")(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language and its probability, learned from three quarters of the
    documents; ``held_out`` marks the others, on which accuracy can be measured."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), predict_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
