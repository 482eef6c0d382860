"""Periodic runs against a search of all periods."""

from __future__ import annotations

import random

import numpy as np

from varforge.llm.periodic_runs import longest_run, periodic_runs, runs_of_texts
from varforge.llm.suffix_tree import Extensions


def all_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(min_words, min_repeats * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_full_search():
    rng = random.Random(5)
    for _ in range(800):
        texts = []
        for _ in range(rng.randint(1, 3)):
            size, kinds = rng.randint(0, 50), rng.choice([1, 2, 3, 6])
            words = [b"%d" % rng.randrange(kinds) for _ in range(size)]
            start, period = rng.randint(0, size), rng.randint(1, 9)
            texts.append(words[:start] + (words[start:start + period] * size)[:size - start])
        limits = rng.choice([(6, 4), (2, 2), (5, 3)])
        found = runs_of_texts(texts, *limits)
        for i, words in enumerate(texts):
            assert [tuple(run) for run in found.get(i, np.empty((0, 3), int)).tolist()] == all_runs(words, *limits), words


def test_extensions_of_all_pairs():
    rng = np.random.default_rng(2)
    symbols = rng.integers(1, 4, 60)
    i, j = (a.ravel() for a in np.meshgrid(np.arange(61), np.arange(61)))
    i, j = i[i != j], j[i != j]
    expected = [next((k for k in range(60) if max(a, b) + k >= 60 or symbols[a + k] != symbols[b + k]), 60) for a, b in zip(i, j)]
    assert Extensions(symbols)(i, j).tolist() == expected


def test_documents(spark):
    long = " ".join(f"word{i}" for i in range(30_000)) + " again and" * 20_000
    rows = [(1, "go home  " + "la la la\nla la la end", 0), (1, "go home  " + "la la la\nla la la end", 0), (2, None, 0), (None, "", 0), (3, "a b a b a b", 0), (4, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, runs INT")
    found = periodic_runs(docs)
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    one = (1, [(2, 6, 1)], "go home la end")
    assert got[:5] == [one, one, (2, [], ""), (None, [], ""), (3, [], "a b a b a b")]
    assert got[5][1] == [(30_000, 40_000, 2)] and got[5][2].endswith("word29999 again and")
    assert periodic_runs(docs.limit(0)).count() == 0
    assert [r[0] and r[0].length for r in found.select(longest_run(found.runs)).collect()] == [6, 6, None, None, None, 40_000]
