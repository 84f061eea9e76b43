"""Encode and decode texts with public tokenizers, by the tokenizers library.

A tokenizer treats the runs of a text that begin with white space and end before the next white space
one by one, so each different run is encoded once per task and looked up from then on. That gives the
same ids as encoding the whole text, several times faster.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections import ChainMap
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, read

# How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Latin letters and general punctuation: characters that composing leaves alone and whose lower case depends on no other.
UNUSUAL = re.compile(r"[^\x00-\u017f\u2010-\u2027\u2030-\u205e]")
# How a tokenizer that drops white space splits such text in lower case.
_LETTERS = "a-z" + "".join(c for c in map(chr, range(0x80, 0x180)) if c.isalpha())
_NUMBERS = "0-9\xb2\xb3\xb9\xbc-\xbe"
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}{_SPACE}]+")
# Runs up to this length are remembered, this many of them in a process: about 60 MB.
_SHORT, _REMEMBERED = 64, 250_000
# Runs that are encoded at once; the library needs several kilobytes for each.
_AT_ONCE = 1000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: printable Latin-1 ones for themselves, others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {b: chr(b) for b in own}
    others = [b for b in range(256) if b not in table]
    return table | {b: chr(0x100 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ids from a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_tokenizer(ranks: dict[bytes, int]) -> tokenizers.Tokenizer:
    """A byte-level BPE tokenizer that merges the pair with the lowest rank first.

    Each pair of tokens that joins to another is a merge, in the order of the joined token's rank.
    """
    signs = byte_characters()
    written = {token: "".join(map(signs.__getitem__, token)) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [c for c in cuts if c[0] in ranks and c[1] in ranks]
        merges += [(written[a], written[b]) for a, b in sorted(known, key=lambda c: (ranks[c[0]], ranks[c[1]]))]
    model = tokenizers.models.BPE(vocab={written[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
    made = tokenizers.Tokenizer(model)
    made.pre_tokenizer = tokenizers.pre_tokenizers.Sequence(
        [
            tokenizers.pre_tokenizers.Split(tokenizers.Regex(SPLIT), "isolated"),
            tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return made


def _remembered(ids: dict[str, bytes], held: int) -> dict[str, bytes]:
    """Short runs to remember beside those held; the ones seen first tend to be the most frequent."""
    return dict(islice(((run, i) for run, i in ids.items() if len(run) <= _SHORT), max(0, _REMEMBERED - held)))


class Encoder:
    """Ids of texts, with the runs seen so far remembered."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def _encode(self, runs: list[str]) -> list[bytes]:
        ids: list[bytes] = []
        for at in range(0, len(runs), _AT_ONCE):
            found = self.tokenizer.encode_batch_fast(runs[at : at + _AT_ONCE], add_special_tokens=False)
            ids += [array("I", e.ids).tobytes() for e in found]
        return ids

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        rows = [RUNS.findall(t or "") for t in texts]
        new = [r for r in set().union(*rows) if r not in self.known]
        ids = dict(zip(new, self._encode(new), strict=True)) if new else {}
        known = ChainMap(self.known, ids) if ids else self.known
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, runs)), np.uint32) for runs in rows]
        self.known.update(_remembered(ids, len(self.known)))
        return encoded


class WordEncoder(Encoder):
    """For lower-case tokenizers whose tokens mark the end of a word and that drop white space.

    Latin texts are split into words here. The words not seen before are encoded together as one text,
    which the tokens at word ends cut apart again. Other texts take the tokenizer's own way.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__(tokenizer)
        parts = json.loads(tokenizer.to_str())
        suffix = parts["model"]["end_of_word_suffix"]
        parts |= {"normalizer": None, "added_tokens": [], "post_processor": None}
        self.by_word = tokenizers.Tokenizer.from_str(json.dumps(parts))
        self.by_word.pre_tokenizer = tokenizers.pre_tokenizers.Sequence(
            [
                tokenizers.pre_tokenizers.WhitespaceSplit(),
                tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        ids = np.array(self.by_word.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        return {w: data[a:b] for w, a, b in zip(words, [0, *ends[:-1]], ends, strict=True)}

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        rows = {i: WORDS.findall(t.lower()) for i, t in enumerate(texts) if t and not UNUSUAL.search(t)}
        new = [w for w in set().union(*rows.values()) if w not in self.words]
        ids: dict[str, bytes] = {}
        for at in range(0, len(new), _AT_ONCE):
            ids |= self._encode_words(new[at : at + _AT_ONCE])
        known = ChainMap(self.words, ids) if ids else self.words
        done = {i: np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for i, words in rows.items()}
        self.words.update(_remembered(ids, len(self.words)))
        others = [i for i in range(len(texts)) if i not in done]
        done.update(zip(others, super().__call__([texts[i] for i in others]), strict=True))
        return [done[i] for i in range(len(texts))]


_ENCODERS: dict[object, Encoder] = {}


def encoder(key: object, make: Callable[[], tokenizers.Tokenizer], kind: type[Encoder] = Encoder) -> Encoder:
    """The encoder of this Python process for a tokenizer, made on first use."""
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        _ENCODERS[key] = kind(make())
    return _ENCODERS[key]


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A column of lists from one array for each row."""
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*parts, []]), kind))


def encode_bytes(docs: DataFrame, ranks_path: str, offsets: bool = False) -> DataFrame:
    """Add ``ids``, the byte-level BPE ids of ``text``, to each row; null texts count as empty.

    With ``offsets``, ``starts`` holds the character in which each token starts; tokens that split a
    character share it. The vocabulary has a fixed size and is sent to the tasks. All other columns
    stay; columns called ids or starts are replaced.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    widths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    for token, rank in ranks.items():
        widths[rank] = len(token)

    def starts(text: str | None, ids: np.ndarray) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(widths[ids]) - widths[ids]]

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = encoder(ranks_path, lambda: byte_tokenizer(shared.value))
        texts = batch["text"].to_pylist()
        ids = encode(texts)
        added = [lists(ids, pa.int32())]
        return [*added, lists([starts(t, i) for t, i in zip(texts, ids, strict=True)], pa.int32())] if offsets else added

    names = ["ids", "starts"] if offsets else ["ids"]
    return add_columns(docs, columns, [T.StructField(n, T.ArrayType(T.IntegerType())) for n in names])


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids`` stand for, to each row.

    Bytes are joined before they are read as UTF-8, so characters split between tokens come back
    whole. Null lists decode to no bytes. A column called decoded is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({r: t for t, r in read_ranks(ranks_path).items()})

    def column(batch: pa.RecordBatch) -> list[pa.Array]:
        token = shared.value.__getitem__
        return [pa.array([b"".join(map(token, ids or ())) for ids in batch["ids"].to_pylist()], pa.binary())]

    return add_columns(encoded, column, [T.StructField("decoded", T.BinaryType())])


def byte_pair_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the bytes that come back."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_bytes(read(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
    return decode_bytes(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
