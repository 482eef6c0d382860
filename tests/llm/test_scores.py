"""Scores and searches on small cases that can be checked by hand or by trying everything."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from varforge.llm import packing, pieces, toxicity


def test_equal_margins_share_a_probability():
    margins, chances = toxicity.isotonic(np.array([0.5] * 10 + [0.9]), np.array([0.0] * 9 + [1.0, 1.0]))
    assert dict(zip(margins.tolist(), chances.tolist())) == {0.5: 0.1, 0.9: 1.0}
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 12, 300) / 4, rng.integers(0, 2, 300).astype(float)
    margins, chances = toxicity.isotonic(x, y)
    assert len(set(margins.tolist())) == len(margins) and (np.diff(chances) >= 0).all()
    values = np.unique(x)
    for i, v in enumerate(values):  # the largest mean of what begins earlier, at least over what ends later
        want = max(min(y[(x >= a) & (x <= b)].mean() for b in values[i:]) for a in values[:i + 1])
        assert math.isclose(np.interp(v, margins, chances), want)


def test_frequent_words_are_single_pieces():
    encoder = pieces.Encoder(pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    names = encoder.vocabulary.pieces
    assert [names[i] for i in encoder.encode("the people of this world")] == ["▁the", "▁people", "▁of", "▁this", "▁world"]
    usable = [s for i, s in enumerate(encoder.vocabulary.scores) if i not in encoder.vocabulary.special]
    assert math.isclose(sum(map(math.exp, usable)), 1)
    assert pieces.log_scores([-0.5, -2.0, 0.0], [0, 1]) == [-0.5, -2.0, 0.0]


@pytest.mark.parametrize("lengths, fewest", [([1] * 5000, 2), ([1] * 3000 + [4000] * 30 + [90] * 10, 31), ([2049] * 10 + [3] * 5000, 10), ([4096], 1), ([], 0)])
def test_many_short_pieces(lengths, fewest):
    counts = np.bincount(np.array(lengths, int), minlength=4097)
    for found in (packing.best_fit(counts, 4096), packing.fill_sequences(counts, 4096)):
        used = np.zeros_like(counts)
        for filling, times in found:
            assert sum(filling) <= 4096
            np.add.at(used, list(filling), times)
        assert (used == counts).all() and sum(times for _, times in found) == fewest


def test_search_without_a_limit_finds_the_fewest():
    rng = np.random.default_rng(3)
    for _ in range(20):
        lengths = rng.integers(2, 10, 9)

        def fewest(left: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
            if not left:
                return len(rooms)
            fits = [i for i, room in enumerate(rooms) if room >= left[0]]
            return min([fewest(left[1:], (*rooms, 12 - left[0]))]
                       + [fewest(left[1:], (*rooms[:i], rooms[i] - left[0], *rooms[i + 1:])) for i in fits])

        packed = packing.fill_sequences(np.bincount(lengths, minlength=13), 12, max_steps=None)
        assert sum(times for _, times in packed) == fewest(tuple(sorted(lengths.tolist(), reverse=True)))
