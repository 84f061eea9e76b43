"""Toxicity scores from class-conditional Kneser-Ney models.

Two language models, one of toxic and one of ordinary text, score the same expressions: runs of
seven bytes over lower-case words. As Kneser-Ney smoothing asks, an expression counts once for each
different context it follows, not for each time it occurs, so a passage copied a thousand times
weighs as one. Both models discount their counts and hand the freed mass to one shared backoff, the
contexts of both classes together. An expression that neither class knows says nothing, and one that
only toxic text uses says much.

A text has three figures: its whole log-likelihood ratio, normalised by its length; the highest ratio of
its short passages, so that one insult in a long text is not diluted; and its length, since the more
passages a clean text has, the higher the highest one is by chance. A logistic curve, fitted on labelled
documents that an earlier model has not seen, turns them into a probability.

The tables have a fixed size, by hash, so the model does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, blocks, fold, hash_grams, read, ship_package, slices, word_bytes

GRAM = 7
BITS = 21
PASSAGE = 4
# Labelled documents that the model learns from, at most.
LABELLED = 200_000
DISCOUNT = 0.75
_OVERLAP = GRAM + PASSAGE


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of each bucket, and the weights of a text's figures, a constant last.

    ``share`` is the part of labelled texts that are toxic, the score of a text too short to say anything.
    """

    ratios: np.ndarray
    weights: tuple[float, ...] = (0.0, 1.0, 0.0, -3.0)
    share: float = 0.0


def _distinct(ones: np.ndarray) -> np.ndarray:
    """How many different contexts were hashed into a 64-bit mask with so many ones, by linear counting."""
    return -64 * np.log1p(-np.minimum(ones, 63.5) / 64)


def _ratios(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log ratio of the toxic to the ordinary Kneser-Ney probability, per bucket."""
    shared = toxic + ordinary + 1e-3
    shared /= shared.sum()
    logs = []
    for counts in (toxic, ordinary):
        total = counts.sum() + 1.0
        freed = (DISCOUNT * np.count_nonzero(counts) + 1.0) / total
        logs.append(np.log(np.maximum(counts - DISCOUNT, 0) / total + freed * shared) - np.log(freed))
    return (logs[0] - logs[1]).astype(np.float32)


def figures(texts: list[str | None], ratios: np.ndarray) -> np.ndarray:
    """For each text, its mean log-likelihood ratio, the highest one of its passages, and the logarithm of its length.

    Empty texts have zeros.
    """
    total, places, best = np.zeros(len(texts)), np.zeros(len(texts)), np.full(len(texts), -np.inf)
    for data, starts, owners, _ in blocks([word_bytes(t) for t in texts], _OVERLAP):
        value = ratios[hash_grams(data, GRAM, BITS)]
        whole = np.ones(len(value), bool)
        for k in range(GRAM):
            whole &= (data != 0)[k : k + len(value)]
        value[~whole] = 0
        sums = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
        means = np.zeros(len(data))
        means[: max(0, len(sums) - PASSAGE)] = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
        np.maximum.at(best, owners, np.maximum.reduceat(means, starts))
        inside = np.minimum(np.append(starts, len(data)), len(value))
        np.add.at(total, owners, np.diff(sums[inside]))
        np.add.at(places, owners, np.diff(np.concatenate([[0], np.cumsum(whole)])[inside]))
    return np.stack([total / np.maximum(places, 1), np.where(np.isfinite(best), best, 0.0), np.log1p(places)], axis=1)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts seen per bucket and kind of row, as 64-bit masks, merged over the whole task before the shuffle."""
    masks = np.zeros((4, 1 << BITS), np.uint64)
    for batch in chain.from_iterable(map(slices, batches)):
        kinds = np.array(batch["kind"])
        for kind in range(4):
            texts = [b" " * GRAM + word_bytes(batch["text"][int(i)].as_py()) for i in np.flatnonzero(kinds == kind)]
            for data, *_ in blocks(texts, 2 * GRAM):
                expression = hash_grams(data, GRAM, BITS)[GRAM:]
                context = hash_grams(data, GRAM, 6)[: len(expression)]
                whole = np.ones(len(expression), bool)
                for k in range(2 * GRAM):
                    whole &= data[k : k + len(whole)] != 0
                pairs = np.unique((expression[whole] << np.uint32(6)) | context[whole])
                if len(pairs):
                    buckets = pairs >> np.uint32(6)
                    first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
                    bits = np.uint64(1) << (pairs & np.uint32(63)).astype(np.uint64)
                    masks[kind, buckets[first]] |= np.bitwise_or.reduceat(bits, first)
    for kind in range(4):
        found = np.flatnonzero(masks[kind])
        for at in range(0, len(found), 1 << 17):
            part = found[at : at + (1 << 17)]
            rows = [part.astype(np.int32), np.full(len(part), kind, np.int32), masks[kind][part].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], names=["bucket", "kind", "contexts"])


def _weights(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic curve through labelled rows of figures, by Newton steps with a weak prior.

    Higher ratios may only speak for a toxic text and length only against it. A figure that comes out the other
    way, as when the labelled toxic texts happen to be longer, is left out.
    """
    middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    design = np.column_stack([(rows - middle) / spread, np.ones(len(rows))])
    prior, signs = np.diag([0.5, 0.5, 0.5, 0.05]), np.array([1, 1, -1])
    while True:
        w = np.array([0.0, 1.0, 0.0, -2.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            step = np.linalg.solve((design.T * (p * (1 - p))) @ design + prior, design.T @ (toxic - p) - prior @ w)
            w = w + np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break
        wrong = np.flatnonzero(w[:3] * signs < -1e-9)
        if not len(wrong):
            slopes = w[:3] / spread
            return (*slopes.tolist(), float(w[3] - slopes @ middle))
        design[:, wrong] = 0


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows (doc_id, text, toxic); rows without a text or label are left out.

    A fifth of the documents, by a hash of the id, is kept from the first model to fit the curve;
    the final model holds them too. Without any row, every text gets the same low score.
    """
    ship_package(labelled.sparkSession)
    later = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(5)) == 0
    rows = labelled.where("text is not null and toxic is not null").select(
        "text", F.when(F.col("toxic") > 0, 1).otherwise(0).alias("toxic"), F.when(later, 2).otherwise(0).alias("later")
    )

    def ones(*kinds: int) -> Column:
        masks = F.bit_or(F.when(F.col("kind").isin(*kinds), F.col("contexts")))
        return F.coalesce(F.bit_count(masks), F.lit(0)).cast("byte")

    classes = {"early_ordinary": ones(0), "early_toxic": ones(1), "ordinary": ones(0, 2), "toxic": ones(1, 3)}
    table = (
        rows.select("text", (F.col("toxic") + F.col("later")).alias("kind"))
        .mapInArrow(_contexts, "bucket int, kind int, contexts long")
        .groupBy("bucket")
        .agg(*[column.alias(name) for name, column in classes.items()])
        .toArrow()  # at most 2**BITS rows of eight bytes
    )

    def seen_in(name: str) -> np.ndarray:
        counts = np.zeros(1 << BITS, np.uint8)
        counts[table["bucket"].to_numpy()] = table[name].to_numpy()
        return _distinct(counts)

    early = ToxicityModel(_ratios(seen_in("early_toxic"), seen_in("early_ordinary")))
    # A fifth of the labelled documents, whose number is bounded, with three numbers each.
    seen = _add_figures(rows.where("later > 0"), early).select("figures", "toxic").toArrow()
    model = ToxicityModel(_ratios(seen_in("toxic"), seen_in("ordinary")))
    if len(seen):
        toxic = seen["toxic"].to_numpy().astype(float)
        model.weights = _weights(np.array(seen["figures"].to_pylist()), toxic)
        model.share = min(float(toxic.mean()), 0.49)  # such a text is never called toxic
    return model


def _add_figures(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)  # 4 * 2**BITS bytes

    def column(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(list(figures(batch["text"].to_pylist(), shared.value)), pa.list_(pa.float64()))]

    return add_columns(docs, column, [T.StructField("figures", T.ArrayType(T.DoubleType()))])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (probability that a text is toxic) and ``predicted`` (1 from 0.5 on) to each row.

    Null and empty texts, and ones too short for an expression, get the share of toxic texts in general. All other columns
    stay; columns called figures, score or predicted are replaced. Repeated rows score alike.
    """
    mean, best, length, constant = model.weights
    found = F.col("figures")
    curve = 1 / (1 + F.exp(-(found[0] * mean + found[1] * best + found[2] * length + constant)))
    scored = _add_figures(docs, model).withColumn("score", F.when(found[2] > 0, curve).otherwise(model.share)).drop("figures")
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> DataFrame:
    """Documents with their toxic label, without the held-out fifth.

    Of more than ``limit`` labelled documents, about that many are used, chosen by a hash of the id.
    So the labels are small enough to send to every executor, and texts are read where they lie.
    """
    known = labels.where("toxic is not null").where(fold("doc_id", 5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, limit / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of a fifth of the documents are held out to judge the scores."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit(training_rows(docs, read(spark, folder, "labels")))
    held_out = (fold("doc_id", 5) == 0).alias("held_out")
    return score(docs, model).select("doc_id", held_out, "score", "predicted")
