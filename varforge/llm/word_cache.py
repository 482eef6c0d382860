"""Token ids of single words, remembered by the worker process.

Two tokenizers of the same text share no state between words, so the ids of a text
are those of its words in turn. A worker keeps the words it has met. Words in Latin
letters are split into the tokenizer's pre-tokens here and go straight to its merge
model; all other words, and those that may hold a special token, go through the
whole tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import regex

# Words that a worker remembers before it starts again with an empty cache: about 100 MB.
CACHE_WORDS = 500_000
CACHE_PIECES = 300_000
# Up to here, all versions of Unicode agree on what is a letter or a number.
LATIN = regex.compile(r"[\x00-\x84\x86-\x9f¡-ɏ]+")


def byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write each byte as a printable character: itself, or one of those from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


def load_tokenizer(text: str):
    """A tokenizer from its JSON text, kept to the one core that a task has."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(text)


class WordCache:
    """Values of words: ``value`` of a pre-token's ids, and ``join`` of the values of a word's pre-tokens.

    ``pattern`` is the tokenizer's split pattern and ``normalise`` what it does to Latin text before.
    ``frequent`` holds the values of pre-tokens that are known beforehand.
    """

    def __init__(self, tokenizer, pattern: str, value: Callable[[list[int]], Any], join: Callable[[Iterable], Any],
                 normalise: Callable[[str], str] = str, frequent: Mapping[str, Any] | None = None):
        self.tokenizer, self.model, self.pattern = tokenizer, tokenizer.model, regex.compile(pattern)
        self.value, self.join, self.normalise = value, join, normalise
        self.frequent = frequent or {}
        self.letters = byte_letters()
        self.words: dict[Any, Any] = {}
        self.pieces: dict[str, Any] = {}

    def _piece(self, piece: str) -> Any:
        found = self.frequent.get(piece)
        if found is None:
            found = self.pieces.get(piece)
        if found is None:
            plain = piece.isascii() and piece.isalpha()
            letters = piece if plain else piece.encode().decode("latin-1").translate(self.letters)
            found = self.pieces[piece] = self.value([t.id for t in self.model.tokenize(letters)])
        return found

    def learn(self, words: Iterable, text_of: Callable[[Any], str] = str) -> dict:
        """The cache, with all of ``words`` in it; ``text_of`` gives a word's text."""
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        if len(self.pieces) > CACHE_PIECES:
            self.pieces.clear()
        whole = []
        for word in set(words).difference(self.words):
            text = text_of(word)
            if LATIN.fullmatch(text) and "<|" not in text:
                self.words[word] = self.join([self._piece(p) for p in self.pattern.findall(self.normalise(text))])
            else:
                whole.append((word, text))
        for (word, _), made in zip(whole, self.tokenizer.encode_batch_fast([t for _, t in whole], add_special_tokens=False)):
            self.words[word] = self.value(made.ids)
        return self.words
