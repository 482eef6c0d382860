"""Toxicity scores by gradient-boosted trees over dense features, calibrated by isotonic regression.

Features are rates, so they do not depend on a text's length: words of a stated list of
insults, words with stems learned from the labelled sample, insults close to a second-person
word, capitals, exclamation and question marks, and words in which digits or symbols
stand for letters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from varforge.llm.labels import label_share, labelled_sample
from varforge.llm.texts import map_texts

# Common English insults.
INSULTS = frozenset(b"""bastard bitch clown coward crap creep cretin disgusting dumb failure fool freak garbage hate idiot
idiotic idiots imbecile jerk kill liar loser losers lunatic moron moronic morons nasty parasite pathetic pig pigs rat
rubbish scum scumbag shut sick stupid trash ugly useless vermin vile worthless wretch""".split())
# Second-person words of English, German, French and Spanish.
YOU = frozenset("you your you're u ur yourself du dich dir dein deine tu toi te ton ta tes vous tú ti usted".encode().split())
NEAR = 5
# Characters written for others, and the characters that words are cut at.
_DISGUISED = bytes.maketrans(b"013457@$!|", b"oieastasii")
_PUNCTUATION = bytes(32 if b in b"\t\n\x0b\x0c\r.,;:?\"()[]{}<>/\\-_=+~`#%^&*|" else b for b in range(256))
_MIXED = b"0123456789@$!"
# Labelled documents of either class that the model is fitted on.
TRAIN_DOCS = 1_500
# Learned stems at most, and their lengths. Stems find inflected forms that the sample lacks.
LEARNED_STEMS = 400
PURITY = 30
STEM_CHARS = (4, 8)
TREES, DEPTH, RATE = 40, 3, 0.3


def describe(text: str, learned: tuple[bytes, ...]) -> list[float]:
    """The dense features of a text; ``learned`` holds stems."""
    heads = {s[:STEM_CHARS[0]] for s in learned}  # in bytes, so never longer than a stem
    raw = text.encode()
    words = raw.lower().translate(_PUNCTUATION).split()
    n = max(1, len(words))
    hits = [i for i, w in enumerate(words) if w in INSULTS]
    close = sum(any(w in YOU for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    own = sum(w[:STEM_CHARS[0]] in heads and w.startswith(learned) for w in words)
    mixed = [w for w in set(words) if not w.isalpha() and w.strip(_MIXED) and w.translate(None, _MIXED) != w]
    disguised = sum(w.translate(_DISGUISED) in INSULTS or w.rstrip(b"!").translate(_DISGUISED) in INSULTS for w in mixed)
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [len(hits) / n, own / n, float(len(hits) + own), close / n, disguised / n, len(mixed) / n,
            capitals / max(1, len(raw)), raw.count(b"!") / n, raw.count(b"?") / n]


@dataclass
class Model:
    """Trees as ``(feature, threshold)`` per inner node and a value per leaf, and the steps of the calibration."""

    learned: tuple[bytes, ...] = ()
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    bias: float = 0.0
    steps: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for features, thresholds, leaves in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > thresholds[node])
            total += leaves[node - (2 ** DEPTH - 1)]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.margins(x), *self.steps)


def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of fixed depth on first and second derivatives; a node that gains nothing sends all rows left."""
    inner = 2 ** DEPTH - 1
    features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(len(x), np.int64)
    for level in range(DEPTH):
        for at in range(2 ** level - 1, 2 ** (level + 1) - 1):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            for f in range(x.shape[1]) if len(rows) > 1 else ():
                order = rows[np.argsort(x[rows, f], kind="stable")]
                g, h, values = np.cumsum(slope[order]), np.cumsum(curve[order]), x[order, f]
                gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                gain[values[:-1] == values[1:]] = 0
                k = int(gain.argmax())
                if gain[k] > best:
                    best, features[at], thresholds[at] = gain[k], f, (values[k] + values[k + 1]) / 2
            node[rows] = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
    leaf = node - inner
    sums = (np.bincount(leaf, w, 2 ** DEPTH) for w in (slope, curve))
    return features, thresholds, -RATE * next(sums) / (next(sums) + 1)


def isotonic(margins: np.ndarray, labels: np.ndarray, weight: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps ``(margin, probability)``: neighbours that fall are pooled until none does. Rows with
    equal margins are one step from the start. A row with label 0 counts ``weight`` times."""
    pools: list[list[float]] = []
    values, place = np.unique(margins, return_inverse=True)
    rows = zip(np.bincount(place, labels).tolist(), np.bincount(place, np.where(labels > 0, 1, weight)).tolist(), values.tolist())
    for ones, count, margin in rows:
        pools.append([ones, count, margin, margin])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, _, last = pools.pop()
            pools[-1][0] += total
            pools[-1][1] += count
            pools[-1][3] = last
    points = [(m, p[0] / p[1]) for p in pools for m in sorted({p[2], p[3]})]
    return np.array([m for m, _ in points]), np.array([p for _, p in points])


def train(x: np.ndarray, y: np.ndarray, learned: tuple[bytes, ...], prior: float = 0.5) -> Model:
    """Boost on four fifths of the rows and calibrate on the rest, for a share ``prior`` of label 1. Without both labels, all scores are the share
    of label 1, or 0 without rows."""
    model = Model(learned)
    if len(set(y.tolist())) < 2:
        model.steps = (np.zeros(1), np.full(1, y.mean() if len(y) else 0.0))
        return model
    held = np.arange(len(y)) % 5 == 4
    own, aim = x[~held], y[~held]
    margins = np.zeros(len(own))
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-margins))
        tree = grow(own, chance - aim, chance * (1 - chance))
        model.trees.append(tree)
        margins = model.margins(own)
    if held.any():
        margins, aim = model.margins(x[held]), y[held]
    model.steps = isotonic(margins, aim, (1 - prior) / prior * aim.sum() / max(1, (1 - aim).sum()))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", use: Column | None = None,
                 rows: int = TRAIN_DOCS) -> Model:
    """Train on at most ``rows`` documents of either label. ``use`` restricts the rows of ``labels``.

    Learned stems begin words of at least five toxic documents of the sample, and of
    :data:`PURITY` times as large a share of them as of the others.
    """
    sample = labelled_sample(docs, labels, label, rows, use)
    plain = F.translate(F.lower("text"), ".,;:!?\"()[]", " " * 11)
    low, high = STEM_CHARS
    stems = F.transform(F.array_distinct(F.split(plain, r"\s+")), lambda w: F.transform(
        F.sequence(F.lit(low), F.greatest(F.lit(low), F.least(F.lit(high), F.char_length(w)))), lambda n: F.left(w, n)))
    words = (sample.select("label", F.explode(F.array_distinct(F.flatten(stems))).alias("stem"))
             .where(F.char_length("stem") >= low))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ranked = (words.groupBy("stem").agg(toxic.alias("toxic"), other.alias("other"))
              .where((F.col("toxic") >= 5)
                     & (F.col("toxic") * sizes.get(0, 0) > (F.col("other") + 1) * PURITY * sizes.get(1, 0)))
              .orderBy(F.desc("toxic"), "stem").limit(LEARNED_STEMS))
    learned = tuple(r["stem"].encode() for r in ranked.collect())
    schema = StructType([StructField("x", ArrayType(DoubleType()))])
    found = map_texts(sample, schema, lambda: lambda texts: {"x": [describe(t, learned) for t in texts]}, carry=(F.col("label"),))
    found = found.orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return train(np.array([r["x"] for r in found], float).reshape(len(found), len(describe("", learned))), np.array([r["label"] for r in found], float), learned,
                 label_share(labels, label, use))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``, one row per document; whole texts are read. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str]) -> dict:
        return {"score": shared.value.scores(np.array([describe(t, shared.value.learned) for t in texts]))}

    return map_texts(docs, StructType([StructField("score", DoubleType())]), lambda: work, id_col, text_col)
