"""Encoding into the pieces of a unigram vocabulary, and back.

Every piece has a log score. A text's encoding is the sequence of pieces with the highest
sum, found by Viterbi over all pieces that match at each position; a double-array trie
gives these matches. A character that no piece covers is written as its UTF-8 bytes. Spaces
are part of the pieces, as a visible mark. Where the vocabulary has no piece that spans the
start of a word, words are encoded one by one and remembered by the worker process.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from varforge.llm.texts import map_texts

SPACE = "▁"
# A character without a piece scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
CACHE_WORDS = 400_000
BYTES = 256
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LATIN = "A-Za-z\u00c0-\u024f"
# Words cut further where Latin letters meet other characters, and such a meeting.
LETTERS = re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+")
MEETING = re.compile(f"[{LATIN}][^{LATIN}{SPACE}]|[^{LATIN}{SPACE}][{LATIN}]")

_encoders: dict[str, Encoder] = {}


@dataclass
class Vocabulary:
    """Pieces by id with their log scores; ``bytes`` maps each byte to the id of its piece, and ``special`` holds
    the ids that no text encodes to."""

    pieces: list[str]
    scores: list[float]
    bytes: list[int]
    special: frozenset[int]


def log_scores(scores: list[float], usable: list[int]) -> list[float]:
    """Log scores of the pieces ``usable``; all others keep what they have.

    A model that merges pairs has no probabilities: its scores are the places of its merges, 0, -1, -2 and
    so on. Merges are made in order of frequency, so by Zipf's law a piece's probability is taken
    as one over its place, and all of them add up to 1.
    """
    places = [-scores[i] for i in usable]
    if len(set(places)) < 2 or any(p < 0 or p != int(p) for p in places):
        return scores
    total = math.log(sum(1 / (p + 1) for p in places))
    out = list(scores)
    for i, place in zip(usable, places):
        out[i] = -math.log(place + 1) - total
    return out


def load_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a model file. Only its vocabulary and scores are used, whatever kind of model it is."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    scores = log_scores([model.get_score(i) for i in ids], [i for i in ids if i not in special])
    return Vocabulary([model.id_to_piece(i) for i in ids], scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], special)


class Trie:
    """Double-array trie over UTF-8: from state ``s``, byte ``b`` leads to ``t = base[s] + b + 1`` if ``check[t] == s``."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for word, value in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        self.base, self.check, self.value = [0], [-2], [-1]
        hole, todo = BYTES + 1, [(0, 0)]
        for node, state in todo:
            self.value[state] = ends.get(node, -1)
            own = children[node]
            if not own:
                continue
            if len(own) == 1:  # fills the holes that wider states leave
                while hole < len(self.check) and self.check[hole] != -1:
                    hole += 1
                base = hole - next(iter(own)) - 1
            else:
                base = len(self.check)
            missing = base + BYTES + 1 - len(self.check)
            for array, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                array.extend([empty] * missing)
            self.base[state] = base
            for byte, child in own.items():
                self.check[base + byte + 1] = state
                todo.append((child, base + byte + 1))


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        usable = {i: p for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.special}
        self.trie = Trie({p.encode(): i for i, p in usable.items()})
        self.unknown = min(vocabulary.scores[i] for i in usable) - UNKNOWN_PENALTY
        # A text may be cut wherever no piece spans the cut: shorter words repeat more often.
        self.split = None
        if not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in usable.values()):
            self.split = WORD if any(map(MEETING.search, usable.values())) else LETTERS
        self.words: dict[str, list[int]] = {}
        special = {i: b"" for i in vocabulary.special} | {i: bytes([b]) for b, i in enumerate(vocabulary.bytes)}
        self.raw = [special.get(i, p.encode()) for i, p in enumerate(vocabulary.pieces)]

    def best_path(self, word: str) -> list[int]:
        """Ids of the sequence of pieces with the highest score. Of equal scores, the one found first stays: with
        the longer last piece."""
        text, scores = word.encode(), self.vocabulary.scores
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        size = len(text)
        best, begin, last = [0.0] + [-math.inf] * size, [0] * (size + 1), [-1] * (size + 1)
        start = 0
        while start < size:
            here, first = best[start], text[start]
            after = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            covered, state = False, 0
            for end in range(start + 1, size + 1):  # every piece that begins here, shortest first
                target = base[state] + text[end - 1] + 1
                if check[target] != state:
                    break
                state = target
                piece = value[state]
                if piece >= 0:
                    covered |= end == after
                    score = here + scores[piece]
                    if score > best[end]:
                        best[end], begin[end], last[end] = score, start, piece
            if not covered and here + self.unknown > best[after]:
                best[after], begin[after], last[after] = here + self.unknown, start, -1
            start = after
        ids, end = [], size
        while end:
            start, piece = begin[end], last[end]
            ids += [piece] if piece >= 0 else [self.vocabulary.bytes[b] for b in reversed(text[start:end])]
            end = start
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text. An empty text has none."""
        if not text:
            return []
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        marked, ids = SPACE + text.replace(" ", SPACE), []
        for word in self.split.findall(marked) if self.split else [marked]:
            known = self.words.get(word)
            if known is None:
                known = self.words[word] = self.best_path(word)
            ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids. Bytes that form no character become U+FFFD; the first space is the encoder's own."""
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ").removeprefix(" ")


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, n_pieces, ids_crc32, round_trip)``, one row per document.

    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers. ``round_trip`` tells
    whether decoding gives the text back, which fails only for texts that hold the space
    mark itself. Null and empty texts have no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def start():
        if model_path not in _encoders:
            _encoders[model_path] = Encoder(shared.value)
        encoder = _encoders[model_path]

        def work(texts: list[str]) -> dict:
            ids = [np.array(encoder.encode(t), "<i4") for t in texts]
            return {"ids": ids, "n_pieces": list(map(len, ids)), "ids_crc32": [crc32(i.tobytes()) for i in ids],
                    "round_trip": [encoder.decode(i.tolist()) == t for i, t in zip(ids, texts)]}

        return work

    schema = StructType([StructField("ids", ArrayType(IntegerType())), StructField("n_pieces", LongType()),
                         StructField("ids_crc32", LongType()), StructField("round_trip", BooleanType())])
    return map_texts(docs, schema, start, id_col, text_col)
