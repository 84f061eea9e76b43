"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of words in which each word equals the one a period earlier, at least two periods
long, that neither neighbour extends. Words are read once into a suffix automaton. The suffixes of the
text read so far lie on one path of its suffix links, cut into segments by the word at which they ended
last. Reading a word moves the whole path to the new end, by the access step of a link-cut tree; a
segment whose earlier end is no farther away than its longest suffix is long ends a square, which is
then extended to its run. That takes n log n steps for n words, however repetitive they are.

The automaton runs in the JVM, one text at a time, so a task never holds more than one.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodissolve.session import register_java_functions

SHORTEST = 12
_SOURCE = Path(__file__).parent / "jvm" / "Repetitions.java"
_FUNCTIONS = [
    ("text_runs", "geodissolve.llm.jvm.Repetitions$Find", "array<bigint>"),
    ("text_collapse", "geodissolve.llm.jvm.Repetitions$Collapse", "string"),
]


def find_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each row of a table with a ``text``.

    ``runs`` lists structs (start, length, period), counted in words from 0, by start, then period:
    runs of at least ``shortest`` words, each with its smallest period. ``collapsed`` holds the words
    that no run covers after its first period, joined by single spaces. Words end at ASCII white space.
    Null and empty texts have no runs and collapse to an empty text; repeated rows are treated alike.
    All other columns stay; columns called runs or collapsed are replaced.
    """
    register_java_functions(docs.sparkSession, _SOURCE, _FUNCTIONS)
    docs = docs.drop("runs", "collapsed")
    text, flat = "whole text", "flat runs"  # beside the row's own columns, which lie in a struct
    found = docs.select(F.struct("*").alias("own columns"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias(text))
    found = found.withColumn(flat, F.call_function("text_runs", text, F.lit(shortest)))
    starts = F.filter(F.sequence(F.lit(0), F.size(flat), F.lit(3)), lambda i: i < F.size(flat))
    runs = F.transform(
        starts, lambda i: F.struct(F.get(flat, i).alias("start"), F.get(flat, i + 1).alias("length"), F.get(flat, i + 2).alias("period"))
    )
    return found.select("own columns.*", F.array_sort(runs).alias("runs"), F.call_function("text_collapse", text, flat).alias("collapsed"))
