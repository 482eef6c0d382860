"""Document rules, and retention by the share of content lines.

Lines are labelled content or boilerplate by a linear-chain conditional random field:
each line's features vote for a label, and neighbouring lines prefer equal labels. The
most probable labelling of a document is found by Viterbi decoding.

The model is trained on a bounded sample of documents whose quality is known. All lines of
bad documents count as boilerplate. So do the lines of good documents that other documents
of the sample repeat: notices, menus and the like. The model keeps the hashes of these lines,
so that it knows them again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from varforge.llm.labels import labelled_sample
from varforge.llm.texts import filter_texts, map_texts

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Labelled documents of either quality that the model is fitted on.
TRAIN_DOCS = 500
# Lines in a training chain, and steps of gradient ascent.
CHAIN, STEPS = 32, 400
FEATURES = 13
# Different documents of the sample that a line stands in to count as repeated.
REPEATED_IN = 3


@dataclass(frozen=True)
class LineModel:
    """Weights of the features, scores ``switch[a, b]`` of label ``b`` after ``a``, and hashes of repeated lines."""

    weights: np.ndarray
    switch: np.ndarray
    repeated: frozenset[int] = field(default_factory=frozenset)


def line_key(line: bytes) -> int:
    """Hash of a line without outer white space."""
    return xxhash.xxh64_intdigest(line.strip())


def line_features(line: bytes, words: list[bytes], seen: bool, repeated: bool) -> tuple[int, ...]:
    """Yes-or-no features of a line, the first always 1 and the last ``repeated``."""
    n = len(words)
    if not n:
        return (1, 1, *[0] * (FEATURES - 2))
    marks = len(line) - len(line.translate(None, SYMBOLS))
    letters = line.translate(None, b"0123456789 \t.,;:!?'\"-()" + SYMBOLS)
    capitals = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    distinct = len(set(words))
    return (1, 0, 4 * marks > n, marks > n, 3 * capitals > len(letters), 2 * capitals > len(letters),
            n > 5 and 10 * distinct < 7 * n, n > 5 and 10 * distinct < 3 * n, 5 * line.count(b"!") > n,
            2 * len(letters) < len(line), n < 4, seen, repeated)


def describe(text: str, repeated_lines: frozenset[int] = frozenset()) -> tuple[dict, np.ndarray, np.ndarray]:
    """The base counts of a text, its lines' features, and their lengths in characters."""
    words = text.encode().split()
    triples = list(zip(words, words[1:], words[2:]))
    often = {t for t, n in Counter(triples).items() if n > 1}
    repeated, reach = 0, 0
    for i, triple in enumerate(triples) if often else ():
        if triple in often:
            repeated += i + 3 - max(i, reach)
            reach = i + 3
    lines, seen, features, duplicates = text.split("\n"), set(), [], 0
    for line in lines:
        raw = line.encode()
        own = raw.split()
        again = bool(own) and line in seen
        duplicates += again
        seen.add(line)
        features.append(line_features(raw, own, again, bool(own) and line_key(raw) in repeated_lines))
    base = {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
            "n_symbols": sum(text.count(chr(c)) for c in SYMBOLS), "n_dup_lines": duplicates,
            "n_repeat_words": repeated}
    return base, np.array(features, np.uint8), np.fromiter(map(len, lines), np.int64, len(lines))


def viterbi(scores: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """The best labelling of a chain of lines: 1 for content, 0 for boilerplate.

    ``scores`` holds for each line the score of content less that of boilerplate, and
    ``switch[a, b]`` the score of label ``b`` after ``a``. Ties go to content.
    """
    (s00, s01), (s10, s11) = switch.tolist()
    bad, good, back = 0.0, 0.0, []
    for i, score in enumerate(scores.tolist()):
        if i:
            from_good = (good + s10 >= bad + s00, good + s11 >= bad + s01)
            bad, good = max(good + s10, bad + s00), max(good + s11, bad + s01)
            back.append(from_good)
        good += score
    label = int(good >= bad)
    labels = [label]
    for step in reversed(back):
        label = int(step[label])
        labels.append(label)
    return np.array(labels[::-1], np.int8)


def repeated_lines(documents: list[tuple[np.ndarray, np.ndarray]], least: int = REPEATED_IN) -> frozenset[int]:
    """Hashes of lines that at least ``least`` documents hold, from each one's line hashes and lengths.

    Copies of a document repeat all of it, which makes none of its lines boilerplate. So only
    documents with under half of their characters in shared lines count. Empty lines have hash 0.
    """
    held = Counter(key for keys, _ in documents for key in set(keys.tolist()))
    own = [keys for keys, sizes in documents
           if 2 * sum(n for key, n in zip(keys.tolist(), sizes.tolist()) if held[key] > 1) < sizes.sum()]
    held = Counter(key for keys in own for key in set(keys.tolist()))
    return frozenset(key for key, n in held.items() if key and n >= least)


def train(documents: list[tuple[np.ndarray, np.ndarray | int]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights ``(features, switch)`` that maximise the likelihood of the labelled lines.

    ``documents`` are features of lines with a label for each line, or one for all of them.
    The documents are joined end to end in a shuffled order and cut into chains. Without
    documents all weights are zero, which decodes to content.
    """
    weights, switch = np.zeros(FEATURES), np.zeros((2, 2))
    if not documents:
        return weights, switch
    order = np.random.default_rng(0).permutation(len(documents))
    x = np.concatenate([documents[i][0] for i in order]).astype(float)
    y = np.concatenate([np.full(len(documents[i][0]), documents[i][1]) for i in order])
    fill = -len(y) % CHAIN
    x, y = np.concatenate([x, x[:1].repeat(fill, 0)]).reshape(-1, CHAIN, FEATURES), np.concatenate([y, y[:1].repeat(fill)]).reshape(-1, CHAIN)
    n = len(y)
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1], y[:, 1:]), 1)
    speed = [np.full_like(weights, 1e-8), np.full_like(switch, 1e-8)]
    for _ in range(STEPS):
        local = np.exp(np.stack([np.zeros((n, CHAIN)), np.clip(x @ weights, -30, 30)], 2))
        move = np.exp(switch)
        forward, backward = np.empty((n, CHAIN, 2)), np.ones((n, CHAIN, 2))
        forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, CHAIN):
            forward[:, t] = forward[:, t - 1] @ move * local[:, t]
            forward[:, t] /= forward[:, t].sum(1, keepdims=True)
        for t in range(CHAIN - 2, -1, -1):
            backward[:, t] = (backward[:, t + 1] * local[:, t + 1]) @ move.T
            backward[:, t] /= backward[:, t].sum(1, keepdims=True)
        single = forward * backward
        single /= single.sum(2, keepdims=True)
        double = forward[:, :-1, :, None] * move * (local * backward)[:, 1:, None, :]
        double /= double.sum((2, 3), keepdims=True)
        steps = ((((y - single[:, :, 1])[:, :, None] * x).sum((0, 1)) / y.size - 1e-4 * weights),
                 (pairs - double.sum((0, 1))) / y.size - 1e-4 * switch)
        for value, step, past in zip((weights, switch), steps, speed):
            past += step ** 2
            value += 0.3 * step / np.sqrt(past)
    return weights, switch


def fit_lines(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_DOCS) -> LineModel:
    """Train on at most ``rows`` documents of either label; only features, hashes and lengths of their lines reach the driver."""
    sample = labelled_sample(docs, labels, label, rows)

    def start():
        def work(texts: list[str]) -> dict:
            found = [describe(t) for t in texts]
            return {"lines": [f[1].tobytes() for f in found], "sizes": [f[2].tobytes() for f in found],
                    "keys": [np.array([line_key(r) if r.strip() else 0 for r in t.encode().split(b"\n")], np.uint64).tobytes() for t in texts]}
        return work

    schema = StructType([StructField(name, BinaryType()) for name in ("lines", "sizes", "keys")])
    found = map_texts(sample, schema, start, carry=(F.col("label"),)).orderBy("doc_id").collect()
    features = [np.frombuffer(r["lines"], np.uint8).reshape(-1, FEATURES).copy() for r in found]
    keys = [np.frombuffer(r["keys"], np.uint64) for r in found]
    repeated = repeated_lines([(k, np.frombuffer(r["sizes"], np.int64)) for k, r in zip(keys, found)])
    labelled = []
    for row, lines, own in zip(found, features, keys):
        lines[:, -1] = [key in repeated for key in own.tolist()]
        labelled.append((lines, row["label"] * (1 - lines[:, -1])))
    return LineModel(*train(labelled), repeated)


def label_lines(features: np.ndarray, model: LineModel) -> np.ndarray:
    """1 for content and 0 for boilerplate, for each line of a document."""
    return viterbi(features @ model.weights, model.switch)


SCHEMA = StructType([*(StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                     StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
                     StructField("content_share", DoubleType())])


def judge(texts: list[str], model: LineModel, min_share: float) -> dict:
    """The columns of :data:`SCHEMA` for each text."""
    made = {name: [] for name in SCHEMA.names}
    for text in texts:
        base, features, sizes = describe(text, model.repeated)
        content = label_lines(features, model)
        total = int(sizes.sum())
        share = float(sizes @ content) / total if total else 0.0
        failed = base["n_words"] < 50 or 100 * base["n_repeat_words"] > 50 * base["n_words"]
        for name, value in (base | {"base_failed": failed, "kept": not failed and share >= min_share,
                                    "content_share": share}).items():
            made[name].append(value)
    return made


def judge_documents(docs: DataFrame, model: LineModel, min_share: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, content_share)``.

    ``base_failed`` marks texts with under 50 words, or with over half of their words in
    three-word sequences that occur more than once. Other texts are kept if lines labelled
    content hold at least ``min_share`` of their characters. Null and empty texts fail.
    """
    return map_texts(docs, SCHEMA, lambda: lambda texts: judge(texts, model, min_share), id_col, text_col)


def drop_boilerplate_documents(docs: DataFrame, model: LineModel, min_share: float = 0.5,
                               text_col: str = "text") -> DataFrame:
    """The whole rows of ``docs`` that :func:`judge_documents` keeps."""
    return filter_texts(docs, lambda: lambda texts: judge(texts, model, min_share), "kept", text_col)
