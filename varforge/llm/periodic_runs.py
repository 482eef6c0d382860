"""Periodic runs of words: stretches of a text that repeat the same few words over and over.

A run is a maximal stretch in which words one period apart are identical. Every run contains its
period's Lyndon rotation, and for one of the two orders of the words that rotation reaches from its
start to the next smaller suffix. So each place of the text offers two candidates, and common
extensions to both sides show how far each one repeats. The extensions come from the suffix trees of
the words and of their reversal.

Trees are grown only where a run can be. After the first period, each word of a run has a copy within
one period before it, and the run is several periods long. Stretches without such close copies are
left out beforehand; that loses no run.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from varforge.llm.suffix_tree import Extensions
from varforge.llm.texts import map_texts

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
# Rounds of narrowing the stretches down. Each costs little; fewer would only leave more to the trees.
ROUNDS = 25


def next_smaller(ranks: list[int]) -> list[int]:
    """For each place, the next one with a smaller rank, or the end."""
    out, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            out[open_.pop()] = i
        open_.append(i)
    return out


def find_runs(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs in a sequence of word numbers, sorted by start and period."""
    symbols, n = np.unique(words, return_inverse=True)[1] + 1, len(words)
    ahead, back = Extensions(symbols), Extensions(symbols[::-1])
    ranks = ahead.rank[:n]
    place = np.arange(n)
    smaller, larger = (np.array(next_smaller(r.tolist())) for r in (ranks, -ranks))
    inner = larger < n  # what reaches the end counts in the first order alone, where the end is the smallest symbol
    period = np.concatenate([smaller - place, (larger - place)[inner]])
    place = np.concatenate([place, place[inner]])
    short = period * min_repeats <= n
    place, period = place[short], period[short]
    before = back(n - place, n - place - period)
    length = before + period + ahead(place, place + period)
    long = length >= np.maximum(min_words, min_repeats * period)
    found = np.stack([place - before, length, period], axis=1)[long]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def dense_stretches(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows ``(first, end)`` of the stretches where each word has a copy so close before it that a run is possible.

    A run without its first period lies in one of them.
    """
    order = np.argsort(words, kind="stable")
    gap = np.full(len(words), len(words) + 1)
    same = words[order[1:]] == words[order[:-1]]
    gap[order[1:][same]] = np.diff(order)[same]
    alive = gap <= len(words)
    least = min_words - min_words // min_repeats
    for _ in range(ROUNDS):
        bounds = np.flatnonzero(np.diff(alive.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        size = bounds[:, 1] - bounds[:, 0]
        most = np.where(size >= least, size // (min_repeats - 1), 0)
        inside = np.flatnonzero(alive)
        far = gap[inside] > np.repeat(most, size)
        if not far.any():
            break
        alive[inside[far]] = False
    bounds = np.flatnonzero(np.diff(alive.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return bounds[bounds[:, 1] - bounds[:, 0] >= least]


def runs_of_texts(texts: list[list[bytes]], min_words: int, min_repeats: int) -> dict[int, np.ndarray]:
    """The runs of each text that has any, by the text's place in the list."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts])
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    found: dict[int, list[np.ndarray]] = {}
    for first, end in dense_stretches(owner * (len(numbers) + 1) + ids, min_words, min_repeats).tolist():
        text = int(owner[first])
        begin = int(begins[text])
        start = max(begin, first - (end - first) // (min_repeats - 1))
        runs = find_runs(ids[start:end], min_words, min_repeats)
        runs[:, 0] += start
        runs = runs[runs[:, 0] + runs[:, 2] >= first]  # others belong to an earlier stretch
        runs[:, 0] -= begin
        if len(runs):
            found.setdefault(text, []).append(runs)
    joined = {text: np.concatenate(parts) for text, parts in found.items()}
    return {text: runs[np.lexsort((runs[:, 2], runs[:, 0]))] for text, runs in joined.items()}


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by one space: each run keeps its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)``, one row per document, repeated rows included.

    ``runs`` lists ``(start, length, period)`` in words from 0, by start and then period: every maximal
    stretch of at least ``min_words`` words and ``min_repeats`` (2 or more) periods. Words are separated
    by ASCII white space. ``collapsed`` has the words joined by one space, without those that a run
    repeats after its first period. Null and empty texts have no runs and an empty ``collapsed``. Other
    columns are ignored. A task holds the trees of one stretch at a time.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least once")

    def work(texts: list[str]) -> dict:
        split = [text.encode().split() for text in texts]
        found = runs_of_texts(split, min_words, min_repeats)
        return {"runs": [[dict(zip(RUN.names, run)) for run in found[i].tolist()] if i in found else [] for i in range(len(texts))],
                "collapsed": [collapse(words, found[i]) if i in found else b" ".join(words) for i, words in enumerate(split)]}

    schema = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return map_texts(docs, schema, lambda: work, id_col, text_col)


def longest_run(runs: Column) -> Column:
    """The longest of a document's runs, the earliest and then the shortest period among equals; null without runs."""
    return F.reduce(runs, F.try_element_at(runs, F.lit(1)), lambda best, run: F.when(run.length > best.length, run).otherwise(best))
