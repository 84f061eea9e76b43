"""Phrase mining, compared with counting every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from geodissolve.llm import phrases


def brute_force(rows, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], a)
        best = []
        for p, a in frequent.items():
            if 100 * inner[p] < covered * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def check(spark, rows, least, covered=80, top=2000):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = phrases.collocations(docs, least, covered, top).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, least, covered, top)
    return found


def test_phrases_match_counting_all_of_them(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_HELD", 50)
    rng = random.Random(2)
    words = ["the", "The", "old", "mill", "é", "É", "run\x00s", "a b", "x", "y"]
    texts = []
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\r\n", "\x0b"]) for _ in range(rng.randrange(40)))
        texts.append((rng.choice(["en", "fr", None, "und"]), text + rng.choice(["", "All rights of this work are with its makers and nobody else", "ab cd ef"])))
    texts += [("en", None), ("en", ""), (None, " \t"), texts[0], texts[0], ("de", "so so so so " * 200)]
    assert check(spark, texts, 5)
    check(spark, texts, 3, covered=50, top=7)


def test_chains_are_compacted_and_nothing_gives_nothing(spark):
    line = "one two three four five six seven eight nine ten"
    counts = phrases.count_phrases(spark.createDataFrame([("en", line)] * 6 + [("en", "zero " + line)] * 2, "lang string, text string"), 2)
    rows = [r for r in counts.collect() if r.phrase]
    edges, nodes = (spark.createDataFrame([r for r in rows if len(r.phrase.split()) == k]) for k in (4, 3))
    found = {(r.phrase, r.n) for r in phrases.compact_paths(edges, nodes).collect()}
    assert found == {(line, 8), ("zero one two three", 2)}
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
