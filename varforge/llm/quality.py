"""Quality scores from learned subword vectors.

Words and their character sequences are hashed to vectors, which are averaged per
document and go through a softmax layer. With two classes, a document's score depends on
the mean of one number per vector only. After training, the vectors are folded to that
number, so scoring is one table lookup per character sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from varforge.llm.labels import label_share, labelled_sample
from varforge.llm.texts import map_texts

BUCKETS = 1 << 16
DIMENSIONS = 8
SIZES = (3, 4, 5)
# Labelled documents of either class that the model is fitted on, and passes over them.
TRAIN_DOCS = 1_000
EPOCHS = 12
# Bytes of text whose features are held at a time.
BLOCK_BYTES = 1 << 20
SPACE = 32
_TO_SPACE = bytes(SPACE if b in b"\t\n\x0b\x0c\r" else b for b in range(256))
_MIX = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> np.uint64(29)) * _MIX[0] >> np.uint64(48)).astype(np.int32)


def features(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's words, of their character sequences, and of a marker wherever a word repeats the one
    before it. Sequences stay within a word and the space at each of its ends."""
    for start in range(0, len(text), BLOCK_BYTES):
        end = start + BLOCK_BYTES
        if start:  # begin behind the word that the last block finished
            start = text.find(b" ", start)
            if start < 0:
                return
        end = text.find(b" ", end) if end < len(text) else len(text)
        raw = np.frombuffer(b" " + text[start:end if end >= 0 else len(text)] + b" ", np.uint8)
        space = raw == SPACE
        spaces = np.cumsum(space)
        wide = raw.astype(np.uint64)
        first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        if not len(first):
            continue
        place = np.arange(len(raw)) - np.maximum.accumulate(np.where(space, np.arange(len(raw)), 0))
        words = np.add.reduceat(np.where(space, 0, wide * _MIX[place & 63]), first)
        yield _bucket(words)
        yield np.zeros(int((words[1:] == words[:-1]).sum()), np.int32)
        for size in SIZES:
            count = len(raw) - size + 1
            if count > 0:
                mixed = sum(wide[i:i + count] * _MIX[size * 8 + i] for i in range(size))
                inside = spaces[size - 2:size - 2 + count] == spaces[:count]
                yield _bucket(mixed[inside])


def histogram(text: str) -> np.ndarray:
    """Shares of the buckets in a text, as ``(bucket, share)`` records; empty without words."""
    counts = np.zeros(BUCKETS, np.int64)
    for found in features(text.encode().translate(_TO_SPACE)):
        counts += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    made = np.empty(len(used), [("bucket", "<i4"), ("share", "<f4")])
    made["bucket"], made["share"] = used, counts[used] / max(1, counts.sum())
    return made


def train(documents: list[tuple[np.ndarray, int]], prior: float) -> np.ndarray:
    """One number per bucket, and the bias last, from histograms with labels 0 or 1.

    Stochastic gradient descent on the softmax loss, one document a step, both classes with
    equal weight. ``prior`` is the share of label 1 that the scores are then shifted to.
    """
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    share = np.mean([label for _, label in documents]) if documents else 0.5
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(documents)):
            found, label = documents[i]
            own = vectors[found["bucket"]]
            mean = found["share"] @ own
            odds = mean @ layer + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[label] -= 1
            error *= rate * 0.5 / max(1e-3, share if label else 1 - share)
            vectors[found["bucket"]] = own - 20 * found["share"][:, None] * (layer @ error)
            layer -= np.outer(mean, error)
            bias -= error
    shift = np.log(prior / (1 - prior))
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0] + shift).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", use: Column | None = None,
                rows: int = TRAIN_DOCS) -> np.ndarray:
    """Train on at most ``rows`` documents of either label, whose histograms are made by Spark tasks. ``use``
    restricts the rows of ``labels``."""
    sample = labelled_sample(docs, labels, label, rows, use)
    schema = StructType([StructField("found", BinaryType())])
    found = map_texts(sample, schema, lambda: lambda texts: {"found": [histogram(t).tobytes() for t in texts]},
                      carry=(F.col("label"),))
    kind = histogram("").dtype
    return train([(np.frombuffer(r["found"], kind), r["label"]) for r in found.orderBy("doc_id").collect()],
                 label_share(labels, label, use))


def score(text: str, model: np.ndarray) -> float:
    """Probability of label 1. A text without words scores what the bias gives."""
    total, count = 0.0, 0
    for found in features(text.encode().translate(_TO_SPACE)):
        total += float(model[found].sum(dtype=np.float64))
        count += len(found)
    return float(1 / (1 + np.exp(-np.clip(total / max(1, count) + model[-1], -50, 50))))


def score_quality(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)``, one row per document; whole texts are read. Null counts as empty."""
    schema = StructType([StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, schema, lambda: lambda texts: {"score": [score(t, shared.value) for t in texts]}, id_col, text_col)
