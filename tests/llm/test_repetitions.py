"""Runs of repeating words, compared with trying every period, on texts made up for the test."""

import random

import pytest

from geodissolve.llm.repetitions import find_runs


def every_run(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words))]
        for i in range(len(words)):
            if same[i] and (i == 0 or not same[i - 1]):
                length = next(j for j in range(i, len(words)) if not same[j]) + q - i
                if length >= max(shortest, 2 * q):
                    found.setdefault((i, length), q)  # the smallest period comes first
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive_texts(n):
    rng = random.Random(3)
    for _ in range(n):
        words = rng.choices("abcd"[: rng.randrange(1, 5)], k=rng.randrange(60))
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words = [words[min(len(words) - 1, start + (i - start) % period)] if i > start else w for i, w in enumerate(words)]
        yield rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_match_trying_every_period(spark, shortest):
    texts = [*repetitive_texts(300), "same " * 5000, "ab ba " * 3000 + "é" * 50_000]
    for r in find_runs(spark.createDataFrame([(t,) for t in texts], "text string"), shortest).collect():
        words = r.text.split()
        if len(words) < 100:
            assert [tuple(x) for x in r.runs] == every_run(words, shortest)
        else:
            assert len(r.runs) == 1
        inside = {i for start, length, q in r.runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in inside)


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", None), (2, "  a", "y"), (3, "go on " * 6, "z")]
    docs = spark.createDataFrame(rows, "runs int, text string, flat string")
    found = find_runs(docs).collect()
    assert [(r.text, r.flat) for r in found] == [(t, f) for _, t, f in rows]
    assert [len(r.runs) for r in found] == [0, 0, 0, 0, 1]
    assert [r.collapsed for r in found] == ["", "", "", "  a", "go on"]
    assert find_runs(docs.limit(0)).count() == 0
