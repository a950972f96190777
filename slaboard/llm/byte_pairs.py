"""Byte-level BPE encoding and decoding with DuckDB recursive queries inside Spark tasks.

A text is split into words by the tokenizer's pattern. Words that a task has not met lately go
as rows (one for each token position) into a recursive query: it joins neighbouring tokens with
the merge table and contracts the pair of the lowest rank in each word until no pair is left.
Decoding joins token ids with the vocabulary and puts the pieces together in an ordered aggregate.
Words repeat, so each task keeps the tokens of those it has met in tables of bounded size.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm.batches import text_slices
from slaboard.session import ship_package
from slaboard.sources.tables import read_table

# How the rank files' tokenizers split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Tokens are spans [start, stop) of bytes; words lie one apart, so that spans touch only inside a
# word. Each step merges every word's leftmost pair of the lowest rank; a word without one is done.
ENCODE_SQL = """
WITH RECURSIVE state(word, start, stop, token, live) AS (
  SELECT word, start, start + 1, token, true FROM spelled
  UNION ALL (
    WITH pairs AS (
      SELECT a.word, a.stop AS middle, b.stop, m.merged, (m.merged << 32) + a.start AS place
      FROM state a JOIN state b ON b.start = a.stop JOIN merges m ON m.pair = (a.token << 32) + b.token),
    best AS MATERIALIZED (
      SELECT word, min(place) >> 32 AS merged, arg_min(middle, place) AS middle, arg_min(stop, place) AS stop
      FROM pairs GROUP BY word)
    SELECT s.word, s.start, CASE WHEN s.stop = b.middle THEN b.stop ELSE s.stop END,
           CASE WHEN s.stop = b.middle THEN b.merged ELSE s.token END, b.word IS NOT NULL
    FROM state s LEFT JOIN best b ON b.word = s.word
    WHERE s.live AND s.start IS DISTINCT FROM b.middle)
)
SELECT word, token FROM state WHERE NOT live ORDER BY word, start
"""

# Long words would take a step for each merge, so all places of a word's best pair merge in one step,
# every second one where they overlap (as in "aaaa"). Merging them one by one from the left ends the
# same, because a merge never makes a pair of lower rank than its own.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(word, start, stop, token, live) AS (
  SELECT word, start, start + 1, token, true FROM spelled
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT a.word, a.start, a.stop AS middle, b.stop, m.merged
      FROM state a JOIN state b ON b.start = a.stop JOIN merges m ON m.pair = (a.token << 32) + b.token),
    best AS MATERIALIZED (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
    hits AS (
      SELECT pairs.*, row_number() OVER (ORDER BY start) AS i,
             lag(middle, 1, -1) OVER (ORDER BY start) <> start AS apart
      FROM pairs JOIN best USING (word, merged)),
    chosen AS MATERIALIZED (
      SELECT * FROM (SELECT *, i - max(CASE WHEN apart THEN i END) OVER (ORDER BY start) AS k FROM hits)
      WHERE k % 2 = 0)
    SELECT s.word, s.start, coalesce(c.stop, s.stop), coalesce(c.merged, s.token), best.word IS NOT NULL
    FROM state s LEFT JOIN chosen c ON c.start = s.start LEFT JOIN best ON best.word = s.word
         ANTI JOIN chosen gone ON gone.middle = s.start
    WHERE s.live)
)
SELECT word, token FROM state WHERE NOT live ORDER BY word, start
"""

DECODE_SQL = """
SELECT item, string_agg(piece, '' ORDER BY position) AS text
FROM tokens JOIN vocabulary USING (token) GROUP BY item ORDER BY item
"""

WORDS_AT_ONCE = 10_000  # rows of one query follow from this
WORDS_KEPT = 200_000  # words whose tokens a task remembers
LONG_WORD = 64
TOKENS_AT_ONCE = 200_000  # that one query decodes
LONG_TEXT = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """A tokenizer's rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the multilingual tokenizer in ``folder``, or in that named by TOKENIZER_DIR."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def database(name: str, **columns) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one table."""
    db = duckdb.connect(config={"threads": 1, "memory_limit": "120MB"})
    db.register("rows_in", pa.table(columns))
    db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows_in")
    db.unregister("rows_in")
    return db


class Encoder:
    """Turns texts into token ids, and remembers the words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(SPLIT_PATTERN).findall
        pairs = [
            ((ranks[token[:k]] << 32) + ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        ]
        self.db = database("merges", pair=[p for p, _ in pairs], merged=[r for _, r in pairs])
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.encoded: dict[str, bytes] = {}
        self.encoded_before: dict[str, bytes] = {}

    def _encode_words(self, words: list[str], query: str) -> None:
        spelled = [word.encode() for word in words]
        word = np.repeat(np.arange(len(words)), list(map(len, spelled)))
        letters = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        self.db.register("spelled", pa.table({"word": word, "start": np.arange(len(word)) + word, "token": letters}))
        found = self.db.execute(query).fetchnumpy()
        packed = found["token"].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(found["word"], minlength=len(words)))).tolist()
        self.encoded.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def _learn(self, words: list[str]) -> None:
        """Bring ``words`` into the table of encoded ones. A table that has grown large starts anew; words
        that still occur are then taken over from the one before."""
        table, before = self.encoded, self.encoded_before
        if len(table) > WORDS_KEPT:
            before.clear()
            before.update(table)
            table.clear()
        new = set(words).difference(table)
        known = new & before.keys()
        table.update((word, before[word]) for word in known)
        new -= known
        long = [word for word in new if len(word) > LONG_WORD]
        for query, some in ((ENCODE_SQL, list(new.difference(long))), (ENCODE_LONG_SQL, long)):
            for k in range(0, len(some), WORDS_AT_ONCE):
                self._encode_words(some[k : k + WORDS_AT_ONCE], query)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, packed as little-endian unsigned 32-bit integers."""
        if len(texts) == 1 and len(pieces := list(parts(texts[0]))) > 1:
            return [b"".join(ids for piece in pieces for ids in self.encode([piece]))]
        split = [self.split(text) for text in texts]
        self._learn([word for words in split for word in words])
        return [b"".join(map(self.encoded.__getitem__, words)) for words in split]


class Decoder:
    """Turns token ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        # DuckDB joins texts, not bytes, so a byte travels as the character with its number.
        self.db = database("vocabulary", token=list(ranks.values()), piece=[t.decode("latin-1") for t in ranks])
        self.known = np.zeros(max(ranks.values()) + 1, bool)
        self.known[list(ranks.values())] = True

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed ids stand for."""
        tokens = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        if len(tokens) and (tokens.max() >= len(self.known) or not self.known[tokens].all()):
            raise ValueError("a token id is not in the vocabulary")
        item = np.repeat(np.arange(len(packed)), [len(ids) // 4 for ids in packed])
        texts: list[list[bytes]] = [[] for _ in packed]
        for start in range(0, len(tokens), TOKENS_AT_ONCE):
            part = slice(start, start + TOKENS_AT_ONCE)
            self.db.register("tokens", pa.table({"item": item[part], "position": np.arange(len(tokens[part])), "token": tokens[part]}))
            for k, text in self.db.execute(DECODE_SQL).fetchall():
                texts[k].append(text.encode("latin-1"))
        return [b"".join(parts) for parts in texts]


def parts(text: str) -> Iterator[str]:
    """A long text in parts, cut before a single space between words, where no word can span."""
    start = 0
    while len(text) - start > LONG_TEXT and (cut := _SPACE.search(text, start + LONG_TEXT // 2)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


_SPACE = regex.compile(r"\S(?= \S)")


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with binary column ``into``: the ids of ``text``'s tokens as little-endian
    unsigned 32-bit integers. A null or empty text has no tokens; special tokens are ordinary
    text. A column called ``into`` is replaced."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)  # and its memory go when the task ends
        for texts in batches:
            for part in text_slices(texts):  # results leave slice by slice, to keep memory small
                yield pa.array(encoder.encode(part.to_pylist()), pa.binary())

    return docs.withColumn(into, F.arrow_udf(run, "binary")(F.col(text)))


def decode(docs: DataFrame, ranks: dict[bytes, int], tokens: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with binary column ``into``: the bytes that the packed ids in ``tokens`` stand
    for. Null ids give no bytes; an id outside the vocabulary is an error. A column called
    ``into`` is replaced."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(ranks)
        for packed in batches:
            for k in range(0, len(packed), 500):
                yield pa.array(decoder.decode([ids or b"" for ids in packed[k : k + 500].to_pylist()]), pa.binary())

    return docs.withColumn(into, F.arrow_udf(run, "binary")(F.col(tokens)))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document: how many tokens it has, and digests of its ids and of the text decoded
    from them, by which two tokenizations of a corpus can be compared without moving them."""
    ranks = default_ranks(tokenizer_dir)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
