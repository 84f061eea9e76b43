"""Count the word pieces of texts by longest match, without building the pieces.

The vocabulary becomes a trie. Where no longer match goes on, a failure link leads to the node for
what is left once the longest matches are cut off, and a number says how many pieces those were. So a
word is read once, byte by byte: each byte follows one edge, and links only ever shorten what is held.
Links and numbers are worked out once, breadth first.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from geodissolve.llm.common import add_columns, read
from geodissolve.llm.tokens import RUNS, SPLIT, read_ranks

_WORDS = regex.compile(SPLIT)
_REMEMBERED = 500_000


class PieceCounter(dict):
    """Number of pieces in a run of text; short runs looked up before are remembered.

    Single bytes always count as pieces, so every text can be cut up.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.edges: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in [*pieces, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in piece:
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][byte]
            whole.add(node)
        self.link = [0] * len(self.edges)
        self.popped = [0] * len(self.edges)
        waiting = deque([0])
        while waiting:
            above = waiting.popleft()
            for byte, node in self.edges[above].items():
                waiting.append(node)
                if node in whole:
                    self.popped[node] = 1
                else:
                    rest, n = self._follow(self.link[above], byte)
                    self.link[node], self.popped[node] = rest, self.popped[above] + n

    def _follow(self, node: int, byte: int) -> tuple[int, int]:
        """The node after one more byte, and how many pieces were cut off on the way there."""
        n = 0
        while byte not in self.edges[node]:
            n += self.popped[node]
            node = self.link[node]
        return self.edges[node][byte], n

    def count(self, word: bytes) -> int:
        """Pieces of one word by greedy longest match."""
        node = total = 0
        for byte in word:
            node, n = self._follow(node, byte)
            total += n
        while node:
            total += self.popped[node]
            node = self.link[node]
        return total

    def __missing__(self, run: str) -> int:
        n = sum(self.count(word.encode("utf-8", "replace")) for word in _WORDS.findall(run))
        if len(run) <= 64:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[run] = n
        return n


_COUNTERS: dict[str, PieceCounter] = {}


def count_pieces(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``n_words`` (runs between white space) and ``n_pieces`` to each row.

    Null and empty texts have none. Pieces that begin with a space only match at the start of a word.
    All other columns stay; columns that have one of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(read_ranks(ranks_path)))  # a vocabulary of fixed size

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        if ranks_path not in _COUNTERS:
            _COUNTERS[ranks_path] = PieceCounter(shared.value)
        pieces = _COUNTERS[ranks_path].__getitem__
        runs = [RUNS.findall(t or "") for t in batch["text"].to_pylist()]
        words = [sum(not r.isspace() for r in row) for row in runs]
        return [pa.array(words, pa.int64()), pa.array([sum(map(pieces, row)) for row in runs], pa.int64())]

    return add_columns(docs, columns, [T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())])


def word_piece_counts(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """How many words and word pieces every document has."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_pieces(read(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
