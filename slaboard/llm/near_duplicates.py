"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles.

A shingle is five words in a row. Its weight grows, but little, with how often the text has it and
with how rare its words are in the corpus. Improved consistent weighted sampling picks one shingle
of a text for each of many random orders, so that two texts agree on a pick with a probability
equal to their weighted Jaccard similarity. Picks are banded; documents that share a band are
compared by the similarity itself.

Groups of copies may be huge, so pairs within a group are never listed. Equal texts count as one.
In each band's group the documents are compared with one leader, the one that meets most others.
These links join most of a group. Its other pairs are then compared inside tasks, in blocks, which
give back only links; pairs that are joined already, directly or through others, are passed over,
since a further link would change no class. So any two documents that share a band are compared or
joined. All links together make the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm.batches import mix, text_slices, word_hashes
from slaboard.session import materialize, run_dir, ship_package
from slaboard.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 20, 5  # at the threshold, one pair in 3,000 shares no band
BLOCK = 256  # documents of a group that a task compares with as many others
BUCKETS = 1 << 16  # of words, for their document frequencies
SIEVE_BITS = 1 << 25
_TABLE = 4096

_random = np.random.default_rng(5)
_R = _random.gamma(2, 1, _TABLE).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, _TABLE)).astype(np.float32)
_BETA = _random.random(_TABLE, np.float32)
_ORDERS = _random.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_frequencies(texts: DataFrame) -> np.ndarray:
    """For each bucket of words a factor from 1 (in every text of the one column of ``texts``) to 2
    (in one). Tasks add up their own texts, so one row for each task and bucket is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words, starts = word_hashes(part)
                of = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(starts))
                total[:-1] += np.bincount((np.unique(of << np.uint64(16) | words >> np.uint64(48)) & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
                total[-1] += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    found = np.zeros(BUCKETS + 1)
    for bucket, n in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return (1 + np.log((found[-1] + 1) / (np.minimum(found[:-1], found[-1]) + 1)) / np.log(found[-1] + 2)).astype(np.float32)


def shingles(texts: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, their weights, and n+1 offsets of the texts in them. A
    text of fewer than five words has one shingle, of all its words; one without words has none."""
    words, starts = word_hashes(texts)
    count = np.diff(starts)
    of = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words)) + (SHINGLE - 1) * of  # four empty words follow each text
    hashes = np.zeros(len(words) + SHINGLE * len(count), np.uint64)
    rare, filled = np.zeros(len(hashes), np.float32), np.zeros(len(hashes), np.float32)
    hashes[place], rare[place], filled[place] = words, rarity[(words >> np.uint64(48)).astype(np.int64)], 1
    first = np.flatnonzero((np.arange(len(words)) + SHINGLE <= starts[1:][of]) | (np.arange(len(words)) == starts[:-1][of]))
    place, of = place[first], of[first]
    whole, weight, size = np.zeros(len(place), np.uint64), np.zeros(len(place), np.float32), np.zeros(len(place), np.float32)
    for step in range(SHINGLE):
        whole = whole * np.uint64(0x9E3779B97F4A7C15) + hashes[place + step]
        weight += rare[place + step]
        size += filled[place + step]
    _, at, times = np.unique(mix(whole) + of.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), return_index=True, return_counts=True)
    order = np.argsort(of[at], kind="stable")
    at, times = at[order], times[order]
    # Repeats saturate: from 1 for one occurrence towards 1.2.
    return mix(whole[at]), weight[at] / size[at] * (1.2 * times / (times + 0.2)).astype(np.float32), np.searchsorted(of[at], np.arange(len(count) + 1))


def band_keys(texts: pa.Array, rarity: np.ndarray) -> Iterator[np.ndarray]:
    """For each text a key for each band; none for a text without words."""
    found, weights, starts = shingles(texts, rarity)
    some = np.flatnonzero(np.diff(starts))
    picks = np.empty((BANDS * ROWS, len(some)), np.uint64)
    logs = np.log(weights)
    low = np.uint64(_TABLE - 1)
    for k, order in enumerate(_ORDERS if len(some) else ()):
        draw = found * order
        r = _R[(draw >> np.uint64(52)).astype(np.int32)]
        beta = _BETA[(draw >> np.uint64(40) & low).astype(np.int32)]
        steps = np.floor(logs / r + beta)
        value = _LOG_C[(draw >> np.uint64(28) & low).astype(np.int32)] - r * (steps - beta + 1)
        # The least value tells which shingle, and how much of its weight, was picked.
        picks[k] = np.minimum.reduceat(value, starts[some]).view(np.uint32)
    keys = np.zeros((BANDS, len(some)), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + picks[row::ROWS])
    row = iter(keys.T.view(np.int64))
    return (next(row) if n else np.zeros(0, np.int64) for n in np.diff(starts))


# Six bytes for a shingle: comparisons move these, and 32 bits of hash tell a
# pair's shingles apart. Now and then two shingles of a long text share them; one then counts.
_PACKED = np.dtype([("shingle", "<u4"), ("weight", "<f2")])


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two packed texts (see :func:`pack`)."""
    a, b = np.frombuffer(a, _PACKED), np.frombuffer(b, _PACKED)
    _, i, j = np.intersect1d(a["shingle"], b["shingle"], return_indices=True)
    shared = np.minimum(a["weight"][i], b["weight"][j]).sum(dtype=float)
    return shared / max(a["weight"].sum(dtype=float) + b["weight"].sum(dtype=float) - shared, 1e-9)


def links_in_block(nodes: np.ndarray, packed: list[bytes], threshold: float, roots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a block whose weighted Jaccard similarity is at least ``threshold``, without
    those of one root, if ``roots`` are given. Rows of a frequent root are best put last."""
    roots = np.arange(len(nodes)) if roots is None else roots
    rows = np.frombuffer(b"".join(packed), _PACKED)
    starts = np.cumsum([0, *(len(x) // _PACKED.itemsize for x in packed)])
    known, kind = np.unique(rows["shingle"], return_inverse=True)
    weight = rows["weight"].astype(float)
    total = np.add.reduceat(weight, starts[:-1])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    own = np.zeros(len(known))
    for k, (start, stop) in enumerate(zip(starts, starts[1:-1], strict=False)):
        apart = roots[k + 1 :] != roots[k]
        if not apart.any():
            continue
        own[kind[start:stop]] = weight[start:stop]
        shared = np.add.reduceat(np.minimum(own[kind[stop:]], weight[stop:]), starts[k + 1 : -1] - stop)
        own[kind[start:stop]] = 0
        alike = k + 1 + np.flatnonzero(apart & (shared >= threshold * (total[k] + total[k + 1 :] - shared)))
        found.append((np.full(len(alike), nodes[k]), nodes[alike]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def pack(texts: pa.Array, rarity: np.ndarray) -> Iterator[bytes]:
    """Each text's shingles and weights as bytes."""
    found, weights, starts = shingles(texts, rarity)
    rows = np.zeros(len(found), _PACKED)
    rows["shingle"], rows["weight"] = found >> np.uint64(32), weights
    return (rows[a:b].tobytes() for a, b in zip(starts, starts[1:], strict=False))


def sieve(ids: DataFrame, column: str) -> Column:
    """A condition on ``column`` that holds for all values of ``ids`` (one column of the same name), and
    as long as these are not very many, for few others. It has a fixed size, ``SIEVE_BITS``, and serves
    to keep most rows of a large table out of a join's shuffle."""
    slot = F.pmod(F.xxhash64(column), F.lit(SIEVE_BITS))
    slots = ids.select(slot.alias("slot")).groupBy(F.expr("slot DIV 64").alias("word"))
    bits = np.zeros(SIEVE_BITS // 64, np.int64)
    for word, held in slots.agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))")).collect():
        bits[word] = held

    def passes(slots: pa.Array) -> pa.Array:
        slots = slots.to_numpy(zero_copy_only=False)
        return pa.array((bits[slots // 64] >> slots % 64 & 1).astype(bool))

    return F.arrow_udf(passes, "boolean")(slot)


def linked_pairs(nodes: DataFrame, texts: DataFrame, rarity: np.ndarray, folder: str, threshold: float) -> DataFrame:
    """Links (a, b) between similar texts. ``nodes`` has node and its band keys, ``texts`` node
    and text."""

    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for part in text_slices(batch) for row in pack(part, rarity)], pa.binary())

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(keyed.join(sizes, "key"), f"{folder}/met")
    group = materialize(met.join(met.groupBy("node").agg(F.sum("n").alias("meets")), "node").select("key", "node", "meets"), f"{folder}/group-0")
    nodes = materialize(group.select("node").distinct(), f"{folder}/met-nodes")
    features = materialize(
        texts.where(sieve(nodes, "node")).join(nodes, "node", "left_semi").select("node", F.arrow_udf(packed, "binary")("text").alias("x")), f"{folder}/features"
    )
    leaders = group.groupBy("key").agg(F.max_by("node", F.struct("meets", "node")).alias("leader"))
    pairs = group.join(leaders, "key").where("node <> leader")
    other = features.select(F.col("node").alias("leader"), F.col("x").alias("y"))
    scored = pairs.select("leader", "node").distinct().join(features, "node").join(other, "leader").select("leader", "node", F.arrow_udf(compare, "double")("x", "y").alias("score"))
    alike = materialize(scored.where(F.col("score") >= threshold).select(F.col("leader").alias("a"), F.col("node").alias("b")), f"{folder}/followers")

    # The leaders are done. Of the others, those of a group's most frequent root need no comparison
    # with each other, so only the rest meets the whole group. Bands with the same members count once.
    roots = components(alike, f"{folder}/led")
    left = materialize(pairs.select("key", "node").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")), f"{folder}/left")
    parts = left.groupBy("key", "root").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
    mixed = parts.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"), F.bit_xor("members").alias("members"))
    mixed = mixed.where("n > most").groupBy("n", "members").agg(F.min(F.struct("key", "main", "most")).alias("one")).select("n", "one.*")
    blocks = mixed.select("key", "main", F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("rest"), F.ceil(F.col("most") / BLOCK).cast("int").alias("mains"))

    # Each block of the rest meets itself and each other block in one task.
    main = F.col("root") == F.col("main")
    own = F.when(main, F.col("rest") + F.pmod(F.xxhash64("node"), F.col("mains"))).otherwise(F.pmod(F.xxhash64("node"), F.col("rest"))).cast("int")
    met_blocks = F.col("rest") + F.when(main, 0).otherwise(F.col("mains"))
    dealt = left.join(blocks, "key").select("key", "node", "root", main.alias("in_main"), own.alias("own"), F.explode(F.sequence(F.lit(0), met_blocks - 1)).alias("other"))
    dealt = dealt.select("key", "node", "root", "in_main", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).join(features, "node")

    def compare_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("in_main")
        found = links_in_block(rows["node"].to_numpy(), rows["x"].to_pylist(), threshold, rows["root"].to_numpy())
        return pa.table(dict(zip(["a", "b"], found, strict=True)))

    return alike.union(dealt.groupBy("key", "low", "high").applyInArrow(compare_block, "a bigint, b bigint"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """The least node that each linked node is connected with: node, root. Every round takes the
    least root among the neighbours and then that root's own root, so long chains end soon."""
    both = materialize(links.union(links.select("b", "a")).distinct().toDF("node", "other"), f"{folder}/edges")
    roots = materialize(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), f"{folder}/roots-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(roots.toDF("other", "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        further = roots.toDF("next", "far")
        new = materialize(nearer.join(further, "next").select("node", F.least("next", "far").alias("new"), "root"), f"{folder}/roots-{turn}")
        if new.where("new <> root").isEmpty():
            return new.select("node", F.col("new").alias("root"))
        roots = new.select("node", F.col("new").alias("root"))


def duplicate_classes(docs: DataFrame, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``class_id`` for each document: the least doc_id among those connected with it
    by links of ``threshold`` or more. A document without a like one is its own class. Equal texts
    are one class, and so are all null and empty ones. ``folder`` is a new folder for intermediate
    tables."""
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = word_frequencies(docs.select("text"))

    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for part in text_slices(batch) for row in band_keys(part, rarity)], pa.list_(pa.int64()))

    hashed = materialize(docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("copy"), F.arrow_udf(keys, "array<bigint>")("text").alias("keys")), f"{folder}/hashed")
    nodes = materialize(hashed.groupBy("copy").agg(F.min("doc_id").alias("node"), F.min("keys").alias("keys")), f"{folder}/nodes")
    roots = components(linked_pairs(nodes, docs.withColumnRenamed("doc_id", "node"), rarity, folder, threshold), folder)
    classes = nodes.select("copy", "node").join(roots, "node", "left").select("copy", F.coalesce("root", "node").alias("class_id"))
    return hashed.select("doc_id", "copy").join(classes, "copy").select("doc_id", "class_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near-duplicates."""
    return duplicate_classes(read_table(spark, root, "documents"), run_dir(spark, "near_duplicates"))
