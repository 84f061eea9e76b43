"""Clean a table of documents and pack it into training sequences.

Stages, in order: toxic documents go, documents without a language go, one document of each group of
near-duplicates stays, passages that occur twice are cut out, and what is left is packed. Each stage
takes all rows that the one before it kept, and its result is written before the next one starts, so a
lost executor never costs more than one stage. Between the stages the table keeps the columns that it
came with, extra ones included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodissolve.llm import language, packing, repeats, simhash, toxicity
from geodissolve.llm.common import read, store

# Bytes from which on a repeated passage is cut out: nearly all passages of over fifty words are longer.
REPEATED = 256


def _with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a step that adds columns, under names that no column of ``docs`` can clash with."""
    held = [c if c in ("doc_id", "text") else f"own column {i}" for i, c in enumerate(docs.columns)]
    done = step(docs.toDF(*held))
    return done.select(*[F.col(f"`{h}`").alias(c) for h, c in zip(held, docs.columns, strict=True)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the table ``labels``, does not call toxic."""
    labelled = toxicity.training_rows(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    model = toxicity.fit(labelled)
    return _with_own_columns(docs, lambda d: toxicity.score(d, model).where("predicted = 0"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; null texts and texts without a letter go.

    When no document states its language, none can be told apart, and every text with a letter stays.
    """
    model = language.fit(language.training_rows(read(spark, sf_dir, "documents")))
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _with_own_columns(docs, lambda d: language.identify(d, model).where(F.col("lang_pred") != language.UNKNOWN))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows stay once.

    Rows without an id stay, once for each text.
    """
    grouped = simhash.groups(docs.select("doc_id", "text"))
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()

    def once(rows: DataFrame) -> DataFrame:
        kept = rows.join(first, rows["doc_id"].eqNullSafe(first["first"]), "left_semi")
        return kept.withColumn("digest", F.md5(F.col("text").cast("binary"))).dropDuplicates(["doc_id", "digest"])

    return _with_own_columns(docs, once)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of ``REPEATED`` bytes or more that occur twice; ``n_chars`` is counted anew."""

    def cut(rows: DataFrame) -> DataFrame:
        return repeats.remove_repeats(rows, REPEATED).withColumn("text", F.when(F.col("text").isNotNull(), repeats.as_text("kept")))

    done = _with_own_columns(docs, cut)
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack(packing.cut_into_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
