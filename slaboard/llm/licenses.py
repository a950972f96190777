"""Licence scans: notice phrases and identifier tags found by Aho-Corasick, and licence
expressions evaluated after a shunting-yard parse.

Words are compared without the case of A-Z and without what stands between them, so a notice is
found across line breaks and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm.batches import plain_words, text_slices
from slaboard.session import ship_package
from slaboard.sources.tables import read_table

# Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases by which texts state their terms.
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
# Identifiers under which a text may be used for training; a choice to be made by the user.
PERMITTED = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by-4.0", "unlicense"})

_TAG_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_SYMBOL = re.compile(r"\w+(?:[.:+-]+\w+)*\+?|\S")
_BINDS = {"or": 1, "and": 2, "with": 3}

SCAN_TYPE = (
    "struct<n_words: bigint, places: array<struct<label: string, word: bigint, base: boolean>>,"
    " identifiers: array<string>, permitted: boolean>"
)


def to_postfix(expression: str, text_follows: bool = False) -> list[str]:
    """A licence expression in postfix order, in lower case: ``with`` binds before ``and``, and
    that before ``or``. ValueError if it is not well formed. If ``text_follows``, the expression ends
    before the first symbol that cannot continue it."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for symbol in _SYMBOL.findall(expression.lower()):
        if operand_next:
            fits = symbol == "(" or symbol not in _BINDS and symbol[0].isalnum()
        else:
            fits = symbol in _BINDS or symbol == ")" and "(" in waiting
        if not fits and text_follows and not operand_next:
            break
        if not fits:
            raise ValueError(f"misplaced {symbol!r} in {expression!r}")
        if symbol == "(":
            waiting.append(symbol)
        elif symbol == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif symbol in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[symbol]:
                out.append(waiting.pop())
            waiting.append(symbol)
            operand_next = True
        else:
            out.append(symbol)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError(f"{expression!r} is not complete")
    return out + waiting[::-1]


def evaluate(postfix: list[str], permitted: frozenset[str]) -> tuple[bool, list[str]]:
    """Whether the expression can be met by permitted licences, and the licences it names. An
    exception (``with``) only adds permissions, so its licence decides."""
    stack: list[tuple[bool, list[str]]] = []
    for symbol in postfix:
        if symbol not in _BINDS:
            stack.append((symbol.rstrip("+") in permitted, [symbol]))
            continue
        (right, names), (left, others) = stack.pop(), stack.pop()
        if symbol == "with":
            stack.append((left, others))
        else:
            stack.append((left and right if symbol == "and" else left or right, others + names))
    return stack[0]


class Scanner:
    """The automaton of all phrases and the tag."""

    def __init__(self, phrases: dict[str, str], more: dict[str, str], permitted: frozenset[str]):
        self.permitted = permitted
        self.find = ahocorasick.Automaton()
        for phrase, label in more.items():
            self.find.add_word(f" {phrase} ", (len(phrase) + 1, label, False))
        for phrase, label in phrases.items():
            self.find.add_word(f" {phrase} ", (len(phrase) + 1, label, True))
        self.find.add_word(f" {TAG} ", (len(TAG) + 1, "", False))
        self.find.make_automaton()

    def scan(self, text: str) -> dict:
        line = plain_words(text).decode()
        places, tagged, seen, word = [], False, 0, 0
        hits = sorted((end - length, label, base) for end, (length, label, base) in self.find.iter(line))
        for start, label, base in hits:
            word += line.count(" ", seen, start)
            seen = start
            if label:
                places.append({"label": label, "word": word, "base": base})
            else:
                tagged = True
        names, verdicts = [], []
        for expression in _TAG_LINE.findall(text) if tagged else []:
            try:
                allowed, named = evaluate(to_postfix(expression, text_follows=True), self.permitted)
            except ValueError:
                continue
            verdicts.append(allowed)
            names += named
        return {
            "n_words": line.count(" ") - 1 if line.strip(" ") else 0, "places": places, "identifiers": sorted(set(names)),
            "permitted": all(verdicts) if verdicts else None,
        }


def scan_licenses(
    text: Column, phrases: dict[str, str] = PHRASES, more: dict[str, str] = MORE_PHRASES, permitted: frozenset[str] = PERMITTED
) -> Column:
    """A struct for each text: ``n_words``; ``places``, where the words of a phrase stand one
    after the other, with the phrase's label, its first word's number and whether it is one of
    ``phrases``; ``identifiers``, the licences named by well-formed identifier tags; ``permitted``,
    whether all those tags can be met by ``permitted`` licences (null without a tag). Null and
    empty texts have no words; every place counts, also where phrases overlap."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(phrases, more, permitted)
        for texts in batches:
            found = [scanner.scan(text) for part in text_slices(texts) for text in part.to_pylist()]
            yield pa.array(found, _SCAN_ARROW)

    return F.arrow_udf(run, SCAN_TYPE)(text)


_SCAN_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("base", pa.bool_())]))),
    ("identifiers", pa.list_(pa.string())),
    ("permitted", pa.bool_()),
])


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its number of words, how often and where it names one of the four main
    licences, all labels found, and a score of how firmly the text states its terms: 1 with a
    valid identifier tag, else 1 less a half to the power of the number of distinct labels."""
    ship_package(spark)
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", scan_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    base = F.filter("places", lambda p: p.base)
    labels = lambda places: F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label)))
    every = F.array_sort(F.array_union(labels(F.col("places")), F.col("identifiers")))
    return found.select(
        "doc_id", "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p.word)).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p.word)).alias("last_word"),
        F.array_join(labels(base), ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("identifiers") > 0, 1.0).otherwise(1 - F.pow(F.lit(0.5), F.size(every))).alias("score"),
        "permitted",
    )
