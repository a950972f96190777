"""Quality classifier: a factorisation machine over hashed words, text structure and metadata.

Each word occurrence, each binned measure of a text's structure and each metadata value is a
feature with a weight and a short vector. A pair of features adds the product of their vectors;
the sum over all pairs comes in linear time from the square of the sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm.batches import text_bytes, text_slices, word_hashes
from slaboard.llm.samples import balanced_sample, is_held_out
from slaboard.session import ship_package
from slaboard.sources.tables import read_table

WORD_BUCKETS = 1 << 15
FACTORS = 8
SAMPLE_SIZE = 6_000
KEEP_SCORE = 0.7

# What a byte counts as for the structure measures; the rest are other symbols.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "|", "'\"()-"]
OTHER, NON_ASCII = len(CLASSES), len(CLASSES) + 1
_CLASS_OF = np.full(256, OTHER, np.int64)
_CLASS_OF[0x80:] = NON_ASCII
for _number, _letters in enumerate(CLASSES):
    _CLASS_OF[list(_letters.encode())] = _number
BINS = 12
MEASURES = NON_ASCII + 4  # the share of each class, repeated words, word length, text length
METADATA = 1  # the recorded length
FEATURES = WORD_BUCKETS + (MEASURES + METADATA) * BINS


def halvings(share: np.ndarray) -> np.ndarray:
    """Bins of a share of 0 to 1: one for each halving, and the last for nothing."""
    return np.clip(-np.log2(np.maximum(share, 2.0**-BINS)), 0, BINS - 1).astype(np.int64)


def features(texts: pa.Array, recorded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word features of a slice of texts, the offsets of each text's words in them, and a row of
    structure and metadata features for each text."""
    data, ends = text_bytes(texts)
    words, starts = word_hashes(texts)
    n, size, count = len(texts), np.maximum(np.diff(ends), 1), np.diff(starts)
    owner = np.repeat(np.arange(n) * (NON_ASCII + 1), np.diff(ends))
    shares = np.bincount(owner + _CLASS_OF[data], minlength=n * (NON_ASCII + 1)).reshape(n, -1) / size[:, None]
    buckets = (words >> np.uint64(49)).astype(np.int64)
    of = np.repeat(np.arange(n, dtype=np.uint64), count)
    distinct = np.unique((words >> np.uint64(24)) | (of << np.uint64(40)))
    repeated = 1 - np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n) / np.maximum(count, 1)
    length = lambda x: np.clip(np.log2(np.maximum(x, 1)) * 0.6, 0, BINS - 1).astype(np.int64)
    bins = np.column_stack([
        halvings(shares), halvings(np.where(count > 0, repeated, 0)), length(size / np.maximum(count, 1) * 8), length(count), length(recorded),
    ])
    return buckets, starts, WORD_BUCKETS + np.arange(MEASURES + METADATA) * BINS + bins


@dataclass
class FactorisationMachine:
    """A bias, and for each feature its weight in column 0 and its vector in the others."""

    bias: float
    table: np.ndarray

    def sums(self, words: np.ndarray, starts: np.ndarray, structure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, sums of its features' rows and of their squares, each word occurrence
        counting by one over their number."""
        rows = np.zeros((len(words) + 1, self.table.shape[1]))
        np.cumsum(self.table[words], axis=0, out=rows[1:])
        squares = np.zeros_like(rows)
        np.cumsum(self.table[words] ** 2, axis=0, out=squares[1:])
        n = np.maximum(np.diff(starts), 1)[:, None]
        of = self.table[structure]
        return (
            (rows[starts[1:]] - rows[starts[:-1]]) / n + of.sum(1),
            (squares[starts[1:]] - squares[starts[:-1]]) / n**2 + (of**2).sum(1),
        )

    def score(self, words: np.ndarray, starts: np.ndarray, structure: np.ndarray) -> np.ndarray:
        total, squares = self.sums(words, starts, structure)
        pairs = (total[:, 1:] ** 2 - squares[:, 1:]).sum(1) / 2
        # Rounded, as running sums leave a trace of the texts before.
        return np.round(1 / (1 + np.exp(-np.clip(self.bias + total[:, 0] + pairs, -30, 30))), 9)


def train(examples: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by stochastic gradients of the log loss with a step for each coordinate (AdaGrad).
    ``examples`` are (distinct word features, their counts, structure features, label 0 or 1)."""
    order = np.random.default_rng(seed)
    table = order.normal(0, 0.02, (FEATURES, FACTORS + 1))
    table[:, 0] = 0
    rate_of = np.full(table.shape, 1e-3)
    share = np.clip(np.mean([label for *_, label in examples]), 0.01, 0.99) if examples else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), table)
    merged = []
    for words, counts, structure, label in examples:
        merged.append((np.concatenate([words, structure]), np.concatenate([counts / max(counts.sum(), 1), np.ones(len(structure))])[:, None], label))
    for _ in range(epochs):
        for k in order.permutation(len(merged)):
            used, x, label = merged[k]
            rows = table[used]
            weighted = rows * x
            total = weighted.sum(0)
            pairs = (total[1:] ** 2 - (weighted[:, 1:] ** 2).sum(0)).sum() / 2
            error = 1 / (1 + np.exp(-np.clip(model.bias + total[0] + pairs, -30, 30))) - label
            gradient = x * (total - weighted)
            gradient[:, :1] = x
            gradient = error * gradient + decay * rows
            rate_of[used] += gradient**2
            table[used] -= rate * gradient / np.sqrt(rate_of[used])
            model.bias -= 0.01 * error
    model.table = table.astype(np.float32)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", length: str = "n_chars", sample_size: int = SAMPLE_SIZE) -> FactorisationMachine:
    """Learn ``labels.quality`` (0 or 1) by ``doc_id`` from at most about ``sample_size`` labelled
    documents. Rows without a label or a text teach nothing; where an id repeats, one row counts.
    Without any example every text scores one half."""
    ship_package(docs.sparkSession)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = balanced_sample(known, "quality", "doc_id", sample_size)

    def extract(texts: pa.Array, recorded: pa.Array) -> pa.Array:
        rows, done = [], 0
        for part in text_slices(texts):
            words, starts, structure = features(part, recorded_lengths(recorded.slice(done, len(part))))
            for a, b, s in zip(starts, starts[1:], structure, strict=False):
                used, counts = np.unique(words[a:b], return_counts=True)  # bounded, however long the text
                rows.append({"words": used, "counts": counts, "structure": s})
            done += len(part)
        return pa.array(rows, pa.struct([(name, pa.list_(pa.int32())) for name in ("words", "counts", "structure")]))

    found = (
        docs.where(F.col(text).isNotNull()).select("doc_id", F.col(text).alias("text"), F.col(length).cast("double").alias("length"))
        .join(F.broadcast(sample), "doc_id")  # the sample's size is bounded
        .select("doc_id", "quality", F.arrow_udf(extract, "struct<words: array<int>, counts: array<int>, structure: array<int>>")("text", "length").alias("x"))
        .toArrow().sort_by([("doc_id", "ascending")])
    )
    return train([
        (x["words"].values.to_numpy(), x["counts"].values.to_numpy(), x["structure"].values.to_numpy(), label.as_py())
        for label, x in zip(found.column("quality"), found.column("x"), strict=True)
    ])


def recorded_lengths(lengths: pa.Array) -> np.ndarray:
    """Recorded lengths as numbers, 0 where there is none."""
    return np.nan_to_num(lengths.cast(pa.float64()).to_numpy(zero_copy_only=False))


def score_quality(text: Column, length: Column, model: FactorisationMachine) -> Column:
    """For each text the chance that it is a good one. Null texts score as empty ones, by their
    structure and metadata alone; a missing length counts as 0."""

    def run(texts: pa.Array, recorded: pa.Array) -> pa.Array:
        scores, done = [np.zeros(0)], 0
        for part in text_slices(texts):
            scores.append(model.score(*features(part, recorded_lengths(recorded.slice(done, len(part))))))
            done += len(part)
        return pa.array(np.concatenate(scores), pa.float64())

    return F.arrow_udf(run, "double")(text, length.cast("double"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality score and whether it is kept, learned from labels in three
    quarters of the documents; ``held_out`` marks the others, on which accuracy can be measured."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels").where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), score_quality(F.col("text"), F.col("n_chars"), model).alias("score")).select(
        "*", F.when(F.col("score") >= KEEP_SCORE, 1).otherwise(0).alias("predicted")
    )
