"""Compresses vectors to codes of a few bytes: each part of a vector becomes the number of its
nearest codebook entry.

Codebooks are learned by Lloyd's method with members that stay where they are. Each entry owns the
parts assigned to it, spread by a salt over as many partitions as their number asks for. In every
round the owners look for members that have come nearer to another entry. Only those are shuffled, to
their new owners; of the others an owner sends no more than their sum, which with the newcomers' gives
the new entry. Members are stored once for each move. Whether one has left since then follows from the
codebooks of the rounds between, so nothing is rewritten or deleted.

All arithmetic is on whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.session import materialize, run_dir, ship_package
from slaboard.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096  # a component becomes the whole number below its multiple
LARGEST = 1 << 15  # components have to be smaller, for distances to fit in 64 bits
MEMBERS = 1 << 20  # parts that an owner's partition is meant to hold
_STATE = "part int, entry int, salt int, n long, total array<long>, stays boolean"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and, as doubles, the ``embedding`` of vectors that are not null or empty and
    hold no null or non-finite component."""
    return vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x")).where(
        "size(x) > 0 AND forall(x, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('infinity'))"
    )


def whole_parts(vectors: pa.Array, width: int, parts: int = PARTS) -> np.ndarray:
    """The vectors' parts in whole numbers: vectors x parts x components. A width that is no multiple
    of ``parts`` is filled up with zeros."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), width)
    if len(x) and np.abs(x).max() >= LARGEST:
        raise ValueError(f"a component is not smaller than {LARGEST}")
    x = np.floor(x * SCALE).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -width % parts))).reshape(len(x), parts, -1)


def nearest_entry(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the nearest of ``entries``, ties to the first, and its squared distance."""
    nearest, least = np.zeros(len(x), np.int64), None
    for number, entry in enumerate(entries):
        apart = x - entry
        distance = np.einsum("ij,ij->i", apart, apart)
        if least is None:
            least = distance
        else:
            nearer = distance < least
            nearest[nearer], least[nearer] = number, distance[nearer]
    return nearest, least


def _movers(books: list[np.ndarray], since: int, part: int, entry: int, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which parts that came to an owner in round ``since`` are still there, and where each is nearest
    by the latest of the rounds' codebooks."""
    here = np.ones(len(x), bool)
    for book in books[since:-1]:
        here[here] = nearest_entry(x[here], book[part])[0] == entry
    found = np.full(len(x), entry)
    found[here] = nearest_entry(x[here], books[-1][part])[0]
    return here, found


def learn_codebooks(vectors: DataFrame, folder: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) for ``vectors`` (see :func:`usable`). They start as the
    vectors of least vec_id; with fewer vectors than ``entries``, there are fewer. An entry without
    members stays as it is. Vectors must be equally long. ``folder`` is a new folder for the members."""
    spark = vectors.sparkSession
    first = [row.x for row in vectors.orderBy("vec_id", "x").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    books = [whole_parts(pa.array(first, pa.list_(pa.float64())), width, parts).swapaxes(0, 1)]
    size = books[0].shape[2]
    count = vectors.count()
    owners = max(1, -(-count // MEMBERS))

    def rows(part, entry, salt, n, total, stays) -> pa.RecordBatch:
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(salt, pa.int32()), pa.array(n, pa.int64())]
        lists = pa.ListArray.from_arrays(np.arange(0, len(total) * size + 1, size, dtype=np.int32), pa.array(total.ravel(), pa.int64()))
        return pa.RecordBatch.from_arrays([*columns, lists, pa.array(np.full(len(total), stays))], ["part", "entry", "salt", "n", "total", "stays"])

    def arrive(x: np.ndarray, part: int, entry: np.ndarray, seen: int) -> pa.RecordBatch:
        salt = (seen + np.arange(len(x))) % owners  # in turn, so that equal vectors are spread too
        return rows(np.full(len(x), part), entry, salt, np.ones(len(x), np.int64), x, False)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            x = whole_parts(batch.column(0), width, parts)
            for part in range(parts):
                yield arrive(x[:, part], part, nearest_entry(x[:, part], books[0][part])[0], seen)
            seen += len(x)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stay = np.zeros((*books[0].shape[:2], size), np.int64)
        number = np.zeros(books[0].shape[:2], np.int64)
        seen = 0
        for batch in batches:
            since, part, entry = (batch.column(k).to_numpy() for k in range(3))
            x = batch.column(3).flatten().to_numpy().reshape(-1, size)
            group = (since.astype(np.int64) * parts + part) * entries + entry
            order = np.argsort(group, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else ():
                owner = int(part[at[0]]), int(entry[at[0]])
                here, found = _movers(books, int(since[at[0]]), *owner, x[at])
                staying = x[at][here & (found == owner[1])]
                stay[owner] += staying.sum(axis=0)
                number[owner] += len(staying)
                leaving = here & (found != owner[1])
                if leaving.any():
                    yield arrive(x[at][leaving], owner[0], found[leaving], seen)
                    seen += int(leaving.sum())
        part, entry = np.nonzero(number)
        yield rows(part, entry, np.zeros(len(part)), number[part, entry], stay[part, entry], True)

    for turn in range(rounds):
        if turn:
            members = spark.read.parquet(*[f"{folder}/members-{k}" for k in range(turn)]).where("NOT stays")
            moved = members.select("since", "part", "entry", "total").mapInArrow(move, _STATE)
        else:
            moved = vectors.select("x").mapInArrow(join, _STATE)
        state = materialize(moved.repartition("part", "entry", "salt").withColumn("since", F.lit(turn + 1)), f"{folder}/members-{turn}")
        sums = state.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k]).alias(f"x{k}") for k in range(size)])
        book = books[-1].copy()
        for part, entry, n, *total in sums.collect():  # a row for each entry of a codebook
            book[part, entry] = [x // n for x in total]
        books.append(book)
    return books[-1]


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` (see :func:`usable`) with ``code``, two hex digits for each part, and ``error``, the
    squared distances of the parts from their entries."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = whole_parts(batch, len(batch[0]) if len(batch) else 1, len(books))
            found = [nearest_entry(x[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.StructArray.from_arrays(
                [pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(sum(error for _, error in found), pa.int64())], ["code", "error"]
            )

    return vectors.withColumn("found", F.arrow_udf(run, "code string, error long")("x")).select("vec_id", "label", "found.*")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, written as decimals with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, folder: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """For each usable vector of ``vectors`` (vec_id, label, embedding): vec_id, its code and error,
    the label_error summed over the vectors of its label (those without one count together), and a
    digest of the codebooks. Others take no part, nor do vectors of another length than that of the
    least vec_id. ``folder`` is a new folder for intermediate tables."""
    ship_package(vectors.sparkSession)
    fine = usable(vectors)
    first = fine.orderBy("vec_id", "x").select(F.size("x")).first()
    fine = fine.where(F.size("x") == (first[0] if first else 0))
    books = learn_codebooks(fine, folder, parts, entries, rounds)
    coded = materialize(encode_vectors(fine, books), f"{folder}/codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings' codes, with how much each vector and each label loses by them."""
    return compress(read_table(spark, root, "embeddings"), run_dir(spark, "vector_codes"))
