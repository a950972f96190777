"""The corpus pipeline: from raw documents to the tokens of a clean training corpus.

Each stage gets the documents that the one before it kept. All but the last return documents with
their columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaboard.llm import byte_pairs, decontamination, languages, near_duplicates, quality
from slaboard.session import materialize, run_dir
from slaboard.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score_quality(F.col("text"), F.col("n_chars"), model) >= quality.KEEP_SCORE)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    model = languages.fit_languages(docs)
    found = docs.withColumn("found language", languages.predict_language(F.col("text"), model))
    return found.where(F.col("found language.score") >= LEAST_LANGUAGE_SCORE).drop("found language")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each class of near-duplicates."""
    classes = near_duplicates.duplicate_classes(docs, run_dir(spark, "near_duplicates"))
    return docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi")


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("passages") == 0).drop("passages")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's packed token ids, their number, and whether they decode to its text."""
    ranks = byte_pairs.default_ranks()
    found = byte_pairs.decode(byte_pairs.encode(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    return found.select(
        "doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"),
    )


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unleaked),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``, each written before the next one reads it."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
