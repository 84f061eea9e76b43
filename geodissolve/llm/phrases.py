"""Mine phrases whose words keep together, from a weighted de Bruijn graph of the texts.

Nodes are runs of three words and edges are runs of four, weighted by how often they occur. A run counts
once for each place where it starts, so whatever passes a node leaves it by an edge or ends its piece
there. Counting the edges, and the shorter runs at the ends of pieces, therefore gives every shorter
count as well: a node has the sum of what starts with it, a pair of words the sum of its nodes, and so on.

A phrase is at most as frequent as its rarest pair of words. So pairs are counted first, by hash, and
pieces are cut where a pair is too rare. A bitmap of fixed size tells the tasks which pairs may be frequent;
pairs that fall on the same bit only leave more to count, never less.

Rows go to the task of their node, and from there on each level passes up one row for each shorter run
and one for each run frequent enough to matter. A chain of edges that all text follows from end to end
is compacted into one long phrase before phrases are looked up inside longer ones.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodissolve.llm.common import read, ship_package, store

LONGEST = 4
# Different pieces that a task holds before it passes their counts on.
_HELD = 200_000
# Size of the bitmap of frequent pairs, as a power of two.
_BITS = 26
# A-Z in lower case, tabs as spaces, and the signs that end a piece as line feeds.
_SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def _pairs(lang: str, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and a hash of each pair of neighbours in their language.

    Words are hashed by their length and first sixteen bytes. ``data`` begins and ends with blanks.
    """
    blank = (data == 32) | (data == 10)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, length = edges[::2], edges[1::2] - edges[::2]
    words = length.astype(np.uint64) + np.uint64(zlib.crc32(lang.encode()))
    for k in range(16):
        words *= np.uint64(0x9E3779B97F4A7C15)
        words += np.where(k < length, data[np.minimum(starts + k, len(data) - 1)], 0).astype(np.uint64)
        words ^= words >> np.uint64(29)
    return starts, (words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:]) * np.uint64(0xBF58476D1CE4E5B9)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Texts of one language joined to about a megabyte, with their signs replaced."""
    held: defaultdict[str, bytearray] = defaultdict(lambda: bytearray(b"\n"))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            held[lang] += text.as_py().translate(_SIGNS) + b"\n"
            if len(held[lang]) > 1 << 20:
                yield lang, np.frombuffer(held.pop(lang), np.uint8)
    for lang, texts in held.items():
        yield lang, np.frombuffer(texts, np.uint8)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, data in _texts(batches):
        starts, pairs = _pairs(lang, data)
        pieces = np.cumsum(data == 10)[starts]
        found, n = np.unique(pairs[pieces[1:] == pieces[:-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["pair", "n"])


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the pairs of words that may occur ``least`` times in a language."""
    pairs = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pair").bitwiseAND(F.lit(63)).cast("int"))
    place = F.shiftrightunsigned("pair", 64 - _BITS + 6).alias("place")
    rows = pairs.groupBy(place).agg(F.bit_or(bit).alias("bits")).toArrow()  # at most 2**_BITS / 64 rows
    bitmap = np.zeros(1 << (_BITS - 6), np.int64)
    bitmap[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _cut(lang: str, data: np.ndarray, bitmap: np.ndarray) -> bytes:
    """The texts with a line feed between words that are rarely neighbours."""
    starts, pairs = _pairs(lang, data)
    rare = (bitmap[pairs >> np.uint64(64 - _BITS + 6)] >> (pairs & np.uint64(63))) & np.uint64(1) == 0
    data = data.copy()
    data[starts[1:][rare] - 1] = 10
    return data.tobytes()


def _edges(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each run of four words with its count, and the shorter runs that end a piece, by language."""
    held: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, pieces in held.items():
            counts: Counter[bytes] = Counter()
            for piece, n in pieces.items():
                words = piece.split()
                for i in range(len(words)):
                    counts[b" ".join(words[i : i + LONGEST])] += n
            runs = pa.array(list(counts), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(runs)), runs, pa.array(counts.values(), pa.int64())], names=["lang", "run", "n"])
        held.clear()

    for lang, data in _texts(batches):
        held[lang].update(_cut(lang, data, bitmap).split(b"\n"))
        if sum(map(len, held.values())) > _HELD:
            yield from passed_on()
    yield from passed_on()


def _first(run: str, k: int | Column) -> Column:
    """The first ``k`` words of a run, or the last ones if ``k`` is negative."""
    return F.call_function("substring_index", F.col(run), F.lit(" "), k if isinstance(k, Column) else F.lit(k))


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Runs of one to four words that occur at least ``least`` times: (lang, phrase, n), each language's total as phrase ''.

    From (lang, text); a null language is ``und``, and null texts count as empty.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text"))
    texts = texts.where("text is not null")
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))
    rows = texts.mapInArrow(lambda batches: _edges(batches, bitmap.value), "lang string, run string, n long")
    rows = rows.select("lang", _first("run", LONGEST - 1).alias("start"), "run", "n").repartition("lang", "start")
    rows = rows.groupBy("lang", "start", "run").agg(F.sum("n").alias("n")).withColumn("kept", F.lit(None).cast("string"))
    for words in range(LONGEST, 0, -1):
        # What starts alike is summed up in the row that keeps nothing; frequent runs go along as they are.
        frequent = F.col("kept").isNull() & (F.col("n") >= least) & (F.size(F.split("run", " ")) == words)
        kept = F.explode(F.when(frequent, F.array(F.lit(None), "run")).otherwise(F.array("kept"))).alias("kept")
        rows = rows.select("lang", F.col("start").alias("run"), kept, "n").groupBy("lang", "run", "kept").agg(F.sum("n").alias("n"))
        rows = rows.withColumn("start", _first("run", max(0, words - 2)))
    return rows.select("lang", F.coalesce("kept", "run").alias("phrase"), "n")


def compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join edges that follow each other alone into long phrases: (lang, phrase, n), from two tables of that form.

    Two edges are joined if each of them carries all that passes the node between them. Such chains
    have an end, as every text has one. Each round doubles the distance over which an edge knows its chain.
    """
    ends = edges.select("lang", "phrase", "n", _first("phrase", LONGEST - 1).alias("source"), _first("phrase", 1 - LONGEST).alias("target"))
    passing = nodes.select("lang", F.col("phrase").alias("node"), F.col("n"))
    into = ends.select("lang", F.col("target").alias("node"), "n", F.col("phrase").alias("before"))
    joined = into.join(passing, ["lang", "node", "n"]).join(ends.select("lang", F.col("source").alias("node"), "n", "phrase"), ["lang", "node", "n"])
    steps = edges.join(joined.select("lang", "phrase", "before"), ["lang", "phrase"], "left")
    far = F.when(F.col("before").isNull(), 0).otherwise(1)
    steps = store(steps.select("lang", "phrase", "n", F.coalesce("before", "phrase").alias("head"), far.cast("long").alias("far")), "paths")
    total = -1
    while total != (total := steps.agg(F.sum("far")).first()[0]):
        further = steps.select("lang", F.col("phrase").alias("head"), F.col("head").alias("next"), F.col("far").alias("more"))
        steps = steps.join(further, ["lang", "head"]).select("lang", "phrase", "n", F.col("next").alias("head"), (F.col("far") + F.col("more")).alias("far"))
        steps = store(steps, "paths")
    added = F.transform(F.array_sort(F.collect_list(F.when(F.col("far") > 0, F.struct("far", _first("phrase", -1).alias("word"))))), lambda s: s["word"])
    paths = steps.groupBy("lang", "head").agg(F.max("n").alias("n"), added.alias("added"))
    return paths.select("lang", F.array_join(F.concat(F.array("head"), "added"), " ").alias("phrase"), "n")


def _inside(phrases: DataFrame, words: int) -> DataFrame:
    """Every run of so many words inside longer phrases, with their counts."""
    split = phrases.withColumn("words", F.split("phrase", " "))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - words + 1), lambda i: F.array_join(F.slice("words", i, F.lit(words)), " "))
    return split.select("lang", F.explode(runs).alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are split at ``.,;:!?`` and line breaks into pieces, and these at spaces and tabs into words; A-Z count
    as a-z. A phrase occurs ``a`` times, at least ``least``. Of its cuts into two parts, which occur ``l`` and
    ``r`` times, the one with the lowest score ``2000000 * a / (l + r)`` counts. A phrase inside a longer one
    that has at least ``covered`` per cent of its occurrences is left out. ``n`` counts all words of the language.
    Rows of equal score go by ``a``, then by phrase. Null texts and repeated rows count as they stand.
    """
    counts = store(count_phrases(docs.select("lang", "text"), least), "counts")
    sized = counts.withColumn("words", F.when(F.col("phrase") != "", F.size(F.split("phrase", " "))).otherwise(0))
    edges, nodes = (sized.where(F.col("words") == w).drop("words") for w in (LONGEST, LONGEST - 1))
    paths = compact_paths(edges, nodes)
    longer = _inside(paths, 3).union(_inside(paths, 2)).union(_inside(nodes, 2)).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    phrases = sized.where("words > 1").withColumnRenamed("n", "a").join(longer, ["lang", "phrase"], "left")
    phrases = phrases.where(F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)")))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _first("phrase", F.col("k")).alias("left"), _first("phrase", F.col("k") - F.col("words")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand phrases of each language that keep together most, over all documents."""
    return collocations(read(spark, folder, "documents"))
