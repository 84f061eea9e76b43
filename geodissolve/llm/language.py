"""The languages of a document, as proportions of a mixture.

Each language is a distribution over four-byte runs of lower-case words, learned from labelled
documents. A document is cut into short passages; expectation-maximisation finds the proportions of
languages under which its passages are likeliest. Languages that a document can do without are
dropped one by one, as long as the likelihood, less a penalty for each language in the set, does not
fall. What remains is its set of languages; the one with the largest proportion is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, blocks, fold, hash_grams, read, ship_package, word_bytes

GRAM = 4
BITS = 16
PASSAGE = 48
UNKNOWN = "und"
_STEPS = 12


@dataclass
class LanguageModel:
    """Names of the languages, and the log-probability of each bucket in each language."""

    names: list[str]
    logs: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language and bucket, added up over the whole task before the shuffle."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch["lang"].to_pylist(), object)
        for name in set(names):
            texts = [word_bytes(batch["text"][int(i)].as_py()) for i in np.flatnonzero(names == name)]
            total = counts.setdefault(name, np.zeros(1 << BITS, np.int64))
            for data, *_ in blocks(texts, GRAM):
                grams = hash_grams(data, GRAM, BITS)
                total += np.bincount(grams[data[: len(grams)] != 0], minlength=1 << BITS)
    for name, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(total[found])],
            names=["lang", "bucket", "n"],
        )


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from rows (text, lang); rows without either are left out. No row: no language."""
    ship_package(labelled.sparkSession)
    table = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_counts, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most 2**BITS rows for each language
    )
    langs = np.array(table["lang"].to_pylist(), object)
    names = sorted(set(langs))
    counts = np.full((len(names), 1 << BITS), 0.05)
    counts[np.searchsorted(names, langs) if names else [], table["bucket"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _mix(logs: np.ndarray, owner: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood per document, by expectation-maximisation over its passages.

    ``logs`` has a row for each passage, ``allowed`` a row for each document.
    """
    top = logs.max(axis=1, keepdims=True)
    likely = np.exp(logs - top)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    size = np.diff(np.append(starts, len(owner)))[:, None]
    for _ in range(_STEPS):
        weighted = likely * share[owner]
        total = np.maximum(weighted.sum(axis=1, keepdims=True), 1e-300)
        share = np.add.reduceat(weighted / total, starts, axis=0) / size
        share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-300)
    total = np.maximum((likely * share[owner]).sum(axis=1), 1e-300)
    return share, np.add.reduceat(np.log(total) + top[:, 0], starts)


def proportions(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """For each text the proportion of each language; zeros for texts without words."""
    out = np.zeros((len(texts), len(model.names)))
    if not model.names:
        return out
    passages: list[np.ndarray] = []
    owners: list[np.ndarray] = []
    for data, starts, owner, _ in blocks([word_bytes(t) for t in texts], GRAM):
        grams = hash_grams(data, GRAM, BITS)
        ends = np.append(starts[1:], len(data)) - GRAM
        at = [np.arange(s, e, PASSAGE) for s, e in zip(starts, ends, strict=True)]
        cuts = np.concatenate(at)
        if len(cuts):
            values = model.logs[:, grams]
            values[:, data[: len(grams)] == 0] = 0
            passages.append(np.add.reduceat(values, cuts, axis=1).T.astype(np.float64))
            owners.append(np.repeat(owner, [len(a) for a in at]))
    if not passages:
        return out
    logs, owner = np.concatenate(passages), np.concatenate(owners)
    found, starts, owner = np.unique(owner, return_index=True, return_inverse=True)
    allowed = np.ones((len(found), len(model.names)))
    share, best = _mix(logs, owner, starts, allowed)
    penalty = 0.5 * np.log(np.diff(np.append(starts, len(owner))) + 1) + 2
    everyone = np.arange(len(found))
    for _ in range(len(model.names) - 1):
        least = np.where(allowed > 0, share, np.inf).argmin(axis=1)
        fewer = allowed.copy()
        fewer[everyone, least] = 0
        fewer[fewer.sum(axis=1) == 0] = allowed[fewer.sum(axis=1) == 0]
        other, value = _mix(logs, owner, starts, fewer)
        better = (value + penalty >= best) & (allowed.sum(axis=1) > 1)
        if not better.any():
            break
        allowed[better], share[better], best[better] = fewer[better], other[better], value[better]
    out[found] = share
    return out


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its proportion) and ``languages`` (name to proportion) to each row.

    ``lang_pred`` is ``und``, with score 0, for null texts, texts without a letter, and when the
    model knows no language. Ties go to the name that sorts first. All other columns stay; columns
    that have one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 * 2**BITS bytes for each language

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        names = shared.value.names
        texts = [t if t and any(map(str.isalpha, t)) else None for t in batch["text"].to_pylist()]
        share = proportions(texts, shared.value)
        known = share.sum(axis=1) > 0 if names else np.zeros(len(texts), bool)
        best = share.argmax(axis=1) if names else []
        langs = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)] if names else [UNKNOWN] * len(texts)
        score = np.minimum(share.max(axis=1), 1.0) if names else np.zeros(len(texts))
        sets = [[(names[i], float(row[i])) for i in np.flatnonzero(row > 1e-3)] for row in share]
        return [pa.array(langs, pa.string()), pa.array(score), pa.array(sets, pa.map_(pa.string(), pa.float64()))]

    return add_columns(
        docs,
        columns,
        [
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("languages", T.MapType(T.StringType(), T.DoubleType())),
        ],
    )


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents with a stated language, without the held-out quarter."""
    return docs.where(fold("doc_id", 4) != 2).select("text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out from training."""
    docs = read(spark, folder, "documents")
    model = fit(training_rows(docs))
    held_out = (fold("doc_id", 4) == 2).alias("held_out")
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out, "lang_pred", "score", "languages")
