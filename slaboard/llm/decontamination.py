"""Benchmark decontamination by the q-gram lemma.

A passage that is within k edits of a benchmark text of length m shares at least m - q + 1 - kq of
its q-grams, and they lie on neighbouring diagonals (place in the document less place in the
benchmark text). Tasks count shared q-grams in overlapping bands of diagonals; a region that meets
the bound is verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm.batches import plain_words, text_slices
from slaboard.session import ship_package
from slaboard.sources.tables import read_table

Q = 8  # bytes; eight fit one machine word
EDITS = 0.08  # of a benchmark text's length
BLOCK_BYTES = 4 << 20  # benchmark texts that are searched in one pass
_FILTER_BITS = 20
_PASSAGES = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))


def folded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words end to end, and n+1 offsets of the texts in these bytes."""
    plain = [plain_words(text) for text in texts]
    return np.frombuffer(b"".join(plain), np.uint8), np.cumsum([0, *map(len, plain)])


def q_grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return four[:-4] | four[4:] << np.uint64(32)


def edit_distance(item: np.ndarray, region: np.ndarray, most: int) -> int:
    """Edits between ``item`` and the likest part of ``region``, whose diagonals are the band; more
    than ``most`` if there is no such part."""
    width = len(region) - len(item) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        change = row + (region[i : i + width] != letter)
        drop = np.append(row[1:], most + 1) + 1
        row = np.minimum(change, drop)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > most:
            return most + 1
    return int(row.min())


class Searcher:
    """Finds a block of benchmark texts in documents."""

    def __init__(self, ids: list[int], texts: list[str], edits: float):
        data, ends = folded(texts)
        self.ids = ids
        self.items = [data[a:b] for a, b in pairwise(ends)]
        self.sizes = np.array([len(x) for x in self.items])
        self.most = np.minimum((self.sizes * edits).astype(int), (self.sizes - Q) // Q)
        self.least = np.maximum(self.sizes - Q + 1 - self.most * Q, 1)
        self.bands = np.maximum(self.most, 1)  # widths
        grams = [q_grams(x) for x in self.items]
        item = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
        place = np.concatenate([np.arange(len(x)) for x in grams])
        order = np.argsort(np.concatenate(grams), kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.times = np.unique(np.concatenate(grams)[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def search(self, texts: pa.Array) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        data, ends = folded(texts.to_pylist())
        grams = q_grams(data)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        which = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        true = self.grams[which] == grams[at]
        at, which = at[true], which[true]
        times = self.times[which]
        row = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, at = self.item[row], np.repeat(at, times)
        diagonal = at - self.place[row] + self.sizes.max()
        # A band spans twice the item's edit budget and starts every budget's width: any alignment lies in one.
        lower = diagonal // self.bands[item]
        bands = len(data) + 2 * int(self.sizes.max()) + 2
        group = (np.searchsorted(ends, at, "right") - 1) * len(self.items) + item  # of a document and an item
        keys, counts = np.unique(np.concatenate([group * bands + lower + 1, group * bands + lower]), return_counts=True)
        group, band = keys // bands, keys % bands - 1
        enough = counts >= self.least[group % len(self.items)]
        done = set()
        for g, b in zip(group[enough].tolist(), band[enough].tolist(), strict=True):
            doc, i = divmod(g, len(self.items))
            width = int(self.bands[i])
            start = b * width - int(self.sizes.max())
            if g in done:
                continue
            low, high = int(ends[doc]), int(ends[doc + 1])
            start, stop = start - width, start + 3 * width + int(self.sizes[i])
            region = np.concatenate([np.zeros(max(0, low - start), np.uint8), data[max(start, low) : min(stop, high)], np.zeros(max(0, stop - high), np.uint8)])
            if self.items[i].tobytes() in region.tobytes():
                edits = 0  # the passage as it is needs no alignment
            else:
                edits = edit_distance(self.items[i], region, int(self.most[i]))
            if edits <= self.most[i]:
                done.add(g)
                found[doc].append({"item_id": self.ids[i], "edits": edits})
        return found


def find_passages(text: Column, ids: list[int], texts: list[str], edits: float = EDITS) -> Column:
    """For each text the benchmark items (of one block) found in it, with their edits."""
    searcher = Searcher(ids, texts, edits)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([found for part in text_slices(batch) for found in searcher.search(part)], _PASSAGES)

    return F.arrow_udf(run, "array<struct<item_id: bigint, edits: int>>")(text)


def blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark's texts in blocks of bounded size. Texts of fewer than 2q bytes are too short
    to tell a leak from chance and are left out, as are null ones."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").where(F.octet_length(F.trim("text")) >= 2 * Q).distinct().toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``docs`` with ``passages``: the benchmark items that a text contains, up to ``edits`` edits
    for each byte of the item; case, punctuation and line breaks do not count. Null and empty
    texts contain none, and neither does any text if the benchmark is empty. The documents are
    read once for each block of a large benchmark. A column called ``passages`` is replaced."""
    ship_package(docs.sparkSession)
    found = [find_passages(F.col("text"), *block, edits) for block in blocks(benchmark)]
    nothing = F.array().cast("array<struct<item_id: bigint, edits: int>>")
    return docs.withColumn("passages", F.concat(nothing, *found))


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """A row for each document and benchmark item that it contains, with the number of edits."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return contaminated(docs, read_table(spark, root, "benchmark")).select("doc_id", F.inline("passages"))
