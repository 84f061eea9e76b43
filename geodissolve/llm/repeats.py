"""Find and remove long passages that occur more than once, by merging Burrows-Wheeler transforms.

A passage, of 400 bytes unless told otherwise, is known by its anchor, the run of an eighth of that
length in it with the smallest hash. Equal
passages have equal anchors at equal places, so the documents fall into stretches, one for each anchor,
and only stretches with the same anchor need comparing. Of equal stretches one goes on, with the number
of its copies, to a task that merges several anchors, in shards. A stretch that has nothing but copies of
itself repeats throughout and needs no merging.

Each shard has its Burrows-Wheeler transform, over symbols as long as an anchor. Merging starts with the shards
one after another and refines the interleaving symbol by symbol: every suffix is dealt to the bucket of
the symbol before it, in the order reached so far. After n rounds the suffixes are in order of their
first n symbols, and those still in one block share a prefix that long. After eight rounds the blocks are
the repeated passages. The suffixes of all shards together are never sorted.

Anchors with very many different surroundings, such as a licence notice, would overload one task. Their
stretches are halved, by how far into a passage the anchor lies. The passages of a half share more bytes than
the anchor, so they are dealt anew by these bytes, and equal halves become one. Groups that are still too
large are halved again, until every group fits a task. A stretch makes at most a few pieces in each step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, read, ship_package, store

SYMBOL = 50
SYMBOLS = 8
LENGTH = SYMBOL * SYMBOLS
# Bytes that one task merges together, and bytes in one shard of them.
MERGED, _SHARD = 1 << 18, 1 << 16
_PART = 1 << 20
# A column name that tables are not expected to have.
_FOUND = "repeats found in the text"
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes that start at each place."""
    n = len(data)
    if n < width:
        return np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_FACTOR, n), out=sums[1:])
    h = (sums[width:] - sums[:-width]) * _powers(_INVERSE, n - width + 1)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def stretches(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """(start, passages, anchor, content) of each run of passages of ``length`` bytes with one anchor.

    ``content`` is a hash of all the bytes that those passages cover.
    """
    symbol = length // SYMBOLS
    for at in range(0, len(text) - length + 1, _PART):
        part = text[at : at + _PART + length - 1]
        hashes = window_hashes(np.frombuffer(part, np.uint8), symbol)
        places = np.arange(len(hashes), dtype=np.uint64)
        least, width, span = (hashes >> np.uint64(23) << np.uint64(23)) | places, length - symbol + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        anchor = (least & np.uint64((1 << 23) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        counts = np.diff(np.append(starts, len(anchor)))
        for start, n, key in zip(starts.tolist(), counts.tolist(), hashes[anchor[starts]].view(np.int64).tolist(), strict=True):
            content = xxhash.xxh3_64_intdigest(part[start : start + n + length - 1])
            yield at + start, n, key, content - (1 << 63)


class Shard:
    """Strings in the order of their suffixes, each place a suffix made of symbols ``width`` bytes apart."""

    def __init__(self, symbols: list[np.ndarray], width: int = SYMBOL):
        """``symbols`` has for each string a number above 0 for every place where a whole symbol starts."""
        ends = [np.concatenate([s, np.zeros(width, s.dtype)]) for s in symbols]
        flat = np.concatenate(ends)
        self.string = np.repeat(np.arange(len(ends)), [len(e) for e in ends])
        self.place = np.concatenate([np.arange(len(e)) for e in ends])
        rank, span = flat.astype(np.int64), width
        while span < width * SYMBOLS:  # ranks by twice as many symbols each time; ends keep rank 0
            later = np.zeros(len(flat), np.int64)
            inside = (self.string[span:] == self.string[:-span]) & (rank[:-span] > 0)
            later[:-span][inside] = rank[span:][inside]
            _, rank = np.unique((rank << 32) | later, return_inverse=True)
            span *= 2
        self.order = np.argsort(rank, kind="stable")
        before = np.zeros(len(flat), flat.dtype)
        before[width:] = flat[:-width]
        before[self.place < width] = 0
        self.transform = before[self.order]
        self.ends = int((flat == 0).sum())


def _deal(symbols: np.ndarray) -> np.ndarray:
    """The order in which places go to the buckets of their symbols, the order within a bucket kept."""
    low = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable")
    if not len(symbols) or symbols.max() <= 0xFFFF:
        return low
    return low[np.argsort((symbols >> 16).astype(np.uint16)[low], kind="stable")]


def merge(shards: list[Shard]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interleave the shards' suffixes by their first eight symbols.

    Returns the shard of each suffix in the merged order, the block of suffixes it shares all these
    symbols with, and the number of symbols it has in common with the suffix before it.
    """
    sizes = [len(s.transform) for s in shards]
    ends = np.repeat(np.arange(len(shards), dtype=np.int32), [s.ends for s in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.int32), sizes)
    block = np.zeros(len(source), np.int32)
    common = np.full(len(source), SYMBOLS, np.int8)
    common[: len(ends)] = 0
    symbols = np.empty(len(source), np.int32)
    for shared in range(SYMBOLS):
        for i, shard in enumerate(shards):
            symbols[source == i] = shard.transform
        inner = np.flatnonzero(symbols)
        dealt = inner[_deal(symbols[inner])]
        letter, origin = symbols[dealt], block[dealt]
        new = np.r_[True, (letter[1:] != letter[:-1]) | (origin[1:] != origin[:-1])][: len(dealt)]
        source = np.concatenate([ends, source[dealt]])
        starts = np.concatenate([np.zeros(len(ends), bool), new])
        common[starts & (common == SYMBOLS)] = shared
        block = np.cumsum(starts, dtype=np.int32)
    return source, block, common


def repeated_places(strings: list[bytes], copies: list[int], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places (string, start) of passages that also start elsewhere in these strings or their copies, in order.

    A symbol that occurs once ends every repeated passage, so only what lies between such symbols is merged.
    """
    symbol = length // SYMBOLS
    sizes = np.array([len(s) - symbol + 1 for s in strings])
    begins = np.cumsum(sizes) - sizes
    inside = np.ones(sizes.sum() + len(sizes) * (symbol - 1), bool)
    inside[(np.cumsum(sizes + symbol - 1)[:, None] - np.arange(1, symbol)).ravel()] = False
    hashes = window_hashes(np.frombuffer(b"".join(strings), np.uint8), symbol)[inside[: 1 - symbol]]
    times = np.repeat(copies, sizes)
    table = (hashes >> np.uint64(44)).astype(np.int64)  # a place alone in its slot has a symbol of its own
    shared = np.flatnonzero(np.bincount(table, times)[table] > 1)
    _, found = np.unique(hashes[shared], return_inverse=True)
    again = np.bincount(found, times[shared]) > 1
    symbols = np.zeros(len(hashes), np.int32)
    symbols[shared] = np.where(again, np.cumsum(again), 0)[found]
    whole, span = symbols > 0, symbol
    while span < length:
        whole = whole[:-span] & whole[span:]
        span *= 2
    for begin, size in zip(begins[1:].tolist(), sizes[:-1].tolist(), strict=True):  # passages lie in one string
        whole[max(begin - min(size, length - symbol), 0) : begin] = False
    starts = np.flatnonzero(whole)
    if not len(starts):
        return starts, starts
    first = np.r_[True, starts[1:] > starts[:-1] + length - symbol]
    froms, tos = starts[first], np.append(starts[:-1][first[1:]], starts[-1]) + length - symbol + 1
    owner = np.searchsorted(begins, froms, side="right") - 1
    lengths = np.cumsum(tos - froms)
    cuts = np.unique(np.searchsorted(lengths, np.arange(0, lengths[-1], _SHARD), side="right")).tolist()
    cuts.append(len(froms))
    shards = [Shard([symbols[a:b] for a, b in zip(froms[i:j], tos[i:j], strict=True)], symbol) for i, j in pairwise(cuts)]
    source, block, _ = merge(shards)
    of, weight = np.array(copies)[owner], np.empty(len(source))
    for i, shard in enumerate(shards):
        weight[source == i] = of[shard.string[shard.order] + cuts[i]]
    repeated = (np.bincount(block, weight)[block] > 1) & (block > 0)  # block 0 has the ends
    hits = [shard.order[repeated[source == i]] for i, shard in enumerate(shards)]
    place = np.concatenate([froms[s.string[h] + cut] + s.place[h] for s, h, cut in zip(shards, hits, cuts, strict=False)])
    place = np.sort(place[place < len(whole)])
    place = place[whole[place]]
    string = np.searchsorted(begins, place, side="right") - 1
    return string, place - begins[string]


def _batch(names: str, *columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=names.split())


def _find_stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = "text_key doc_id start passages anchor content"
    for batch in batches:
        for key, doc_id, text in zip(*(batch[c] for c in ("text_key", "doc_id", "text")), strict=True):
            if rows := list(stretches(text.as_py(), length)):
                for at in range(0, len(rows), 100_000):
                    columns = np.array(rows[at : at + 100_000], np.int64).T
                    n = columns.shape[1]
                    yield _batch(names, pa.repeat(key, n), pa.repeat(doc_id, n), *map(pa.array, columns))


def _cut_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted stretch of a text."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            data, rows = text.as_py(), wanted.as_py()
            for at in range(0, len(rows), 1000):
                part = rows[at : at + 1000]
                strings = [data[r["start"] : r["start"] + r["passages"] + length - 1] for r in part]
                numbers = [pa.array([r[c] for r in part], pa.int64()) for c in ("anchor", "content", "n")]
                yield _batch("core content copies string", *numbers, pa.array(strings, pa.binary()))


def pieces(string: bytes, width: int, length: int = LENGTH) -> Iterator[tuple[int, int, bytes]]:
    """Cut a stretch into (first passage, core, bytes) by the place of the anchor in its passages.

    Places are taken ``width`` at a time. ``core`` is a hash of the bytes that all passages with the anchor
    at one of these places share, so equal passages of two stretches are in pieces with equal cores.
    """
    symbol = length // SYMBOLS
    anchor = int(np.argmin(window_hashes(np.frombuffer(string, np.uint8, length), symbol) >> np.uint64(23)))
    last = len(string) - length
    for least in range((anchor - last) // width * width, anchor + 1, width):
        most = min(least + width, length - symbol + 1) - 1
        core = xxhash.xxh3_64_intdigest(string[anchor - least : anchor - most + length], least)
        first = max(0, anchor - most)
        yield first, core - (1 << 63), string[first : min(last, anchor - least) + length]


def _cut_pieces(width: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for core, content, copies, string in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for first, inner, piece in pieces(string, width, length):
                    rows.append((core, content, copies, first, inner, xxhash.xxh3_64_intdigest(piece) - (1 << 63), piece))
            if rows:
                yield _batch("outer_core outer_content copies shift core content string", *map(pa.array, zip(*rows, strict=True)))

    return run


def _merge_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated passages among strings that come in the order of their cores."""
    rows: list[tuple[int, int, int, bytes]] = []
    group: list[tuple[int, int, int, bytes]] = []
    copied: list[tuple[int, int, int, int]] = []
    size = 0

    def settle() -> pa.RecordBatch:
        string, place = repeated_places([r[3] for r in rows], [r[2] for r in rows], length)
        starts = np.flatnonzero(np.r_[True, (string[1:] != string[:-1]) | (place[1:] != place[:-1] + 1)][: len(string)])
        ends = np.append(starts[1:], len(string)) - 1
        of = string[starts]
        numbers = [np.array([r[c] for r in rows], np.int64)[of] for c in (0, 1)]
        return _batch("core content first last", *map(pa.array, [*numbers, place[starts], place[ends] if len(starts) else place]))

    def close() -> None:
        nonlocal size
        if len(group) > 1:
            rows.extend(group)
            size += sum(len(r[3]) for r in group)
        elif group and group[0][2] > 1:  # nothing to merge with: each passage starts once in every copy
            core, content, _, string = group[0]
            copied.append((core, content, 0, len(string) - length))
        group.clear()

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("core", "content", "copies", "string")), strict=True):
            if group and row[0] != group[0][0]:
                close()
                if size >= MERGED:
                    yield settle()
                    rows, size = [], 0
            group.append(row)
        if copied:
            yield _batch("core content first last", *map(pa.array, zip(*copied, strict=True)))
            copied.clear()
    close()
    if rows:
        yield settle()
    if copied:
        yield _batch("core content first last", *map(pa.array, zip(*copied, strict=True)))


def merged_places(strings: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs (core, content, first, last) of repeated passages in ``strings`` (core, content, copies, string)."""
    found, links, width = [], [], 1 << (length - length // SYMBOLS).bit_length()
    while True:
        size = F.sum(F.octet_length("string"))
        large = store(strings.groupBy("core").agg(size.alias("size")).where(F.col("size") > MERGED).select("core"), "large")
        fitting = strings.join(large, "core", "left_anti").repartition("core").sortWithinPartitions("core")
        found.append(fitting.mapInArrow(partial(_merge_groups, length=length), "core long, content long, first long, last long"))
        if large.isEmpty():
            break
        width //= 2  # passages with the anchor at one place are equal if their cores are, so width 1 is the last
        schema = "outer_core long, outer_content long, copies long, shift long, core long, content long, string binary"
        cut = store(strings.join(large, "core", "left_semi").select(strings.columns).mapInArrow(_cut_pieces(width, length), schema), "pieces")
        links.append(cut.drop("copies", "string"))
        strings = store(cut.groupBy("core", "content").agg(F.sum("copies").alias("copies"), F.first("string").alias("string")), "strings")
    places = found.pop()
    for link in reversed(links):
        moved = [(F.col(c) + F.col("shift")).alias(c) for c in ("first", "last")]
        outer = [F.col("outer_core").alias("core"), F.col("outer_content").alias("content")]
        places = found.pop().union(link.join(places, ["core", "content"]).select(*outer, *moved))
    return places


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where repeated passages start in each different text: (text_key, repeats), from (text_key, doc_id, text).

    ``text`` is binary. ``repeats`` lists structs (first, last) of starts. Texts without any are left out.
    """
    found = texts.where(F.octet_length("text") >= length).mapInArrow(
        partial(_find_stretches, length=length), "text_key binary, doc_id long, start long, passages long, anchor long, content long"
    )
    found = found.groupBy("text_key", "start", "passages", "anchor", "content").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    found = store(found, "stretches")
    example = F.min(F.struct("text_key", "doc_id", "start", "passages")).alias("example")
    kinds = store(found.groupBy("anchor", "content").agg(F.sum("n").alias("n"), example), "kinds")
    shared = kinds.groupBy("anchor").agg(F.sum("n").alias("all")).where("all > 1")
    wanted = (
        kinds.join(shared, "anchor")
        .groupBy("example.text_key", "example.doc_id")
        .agg(F.collect_list(F.struct("example.start", "example.passages", "anchor", "content", "n")).alias("wanted"))
    )
    same = (texts["text_key"] == wanted["text_key"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"])
    strings = texts.join(wanted, same).select("text", "wanted").mapInArrow(partial(_cut_strings, length=length), "core long, content long, copies long, string binary")
    runs = merged_places(store(strings, "strings"), length).withColumnRenamed("core", "anchor")
    # Stored, so that the join below can split a stretch that very many texts share.
    places = store(runs.groupBy("anchor", "content").agg(F.collect_set(F.struct("first", "last")).alias("places")), "places")
    moved = F.transform("places", lambda p: F.struct((p["first"] + F.col("start")).alias("first"), (p["last"] + F.col("start")).alias("last")))
    return (
        found.join(places, ["anchor", "content"]).select("text_key", moved.alias("places")).groupBy("text_key").agg(F.flatten(F.collect_list("places")).alias("repeats"))
    )


def _remove(text: bytes, repeats: list[dict] | None, length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without its repeated passages, and the runs of bytes (start, end) that were removed."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in repeats or ()):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + length))
        else:
            runs.append((first, last + length))
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``kept``, the bytes of ``text`` outside passages of ``length`` bytes that start at two places or more,
    and ``removed``, the runs (start, end) of bytes taken out.

    All occurrences go, in one document or several. Null texts count as empty, ids may be null and
    rows may repeat: every row has its result. Columns called kept, removed or text_key are replaced.
    ``length`` must be a multiple of 8, from 16 on.
    """
    if length <= SYMBOLS or length % SYMBOLS:
        raise ValueError(f"length must be a multiple of {SYMBOLS} and greater")
    ship_package(docs.sparkSession)
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.drop("kept", "removed", "text_key").withColumn("text_key", F.unhex(F.md5(data)))
    repeats = find_repeats(docs.select("text_key", F.col("doc_id").cast("long"), data.alias("text")), length).withColumnRenamed("repeats", _FOUND)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = zip(batch["text"].to_pylist(), batch[_FOUND].to_pylist(), strict=True)
        kept, runs = zip(*(_remove((t or "").encode(), r, length) for t, r in rows), strict=True)
        spans = [[{"start": a, "end": b} for a, b in r] for r in runs]
        return [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    run = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    added = [T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(run))]
    return add_columns(docs.join(repeats, "text_key", "left"), columns, added).drop("text_key", _FOUND)


def as_text(data: str) -> Column:
    """The column ``data`` of bytes as text, without characters that a cut went through."""

    def decode(values: pd.Series) -> pd.Series:
        return values.map(lambda b: bytes(b).decode("utf-8", "ignore"), na_action="ignore")

    return F.pandas_udf(decode, T.StringType())(data)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occur twice are removed."""
    rows = remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    removed: Column = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return rows.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
