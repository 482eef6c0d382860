"""Rules, secrets, tokens, pieces, packing and classifiers on small tables. All texts here are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import cache
from itertools import product
from zlib import crc32

import numpy as np
import pytest

from varforge.llm import line_rules, packing, pieces, quality, secrets, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [(1, None), (2, ""), (3, "  a  b \n\n c\xa0 d　　  e"), (4, "it's<|endoftext|>  x <|ENDOFTEXT|> <|startoftext|>\t\n"),
       (5, "é É ́x ΑΣ. İ ½²"), (6, "\x1c a\x1cb \x85\n c"), (7, "long " * 9_000), (None, "same"), (7, "again"), (7, "again"),
       (8, "日本語 😀 ok "), (9, "we'll pay $3.50!!\r\n")]


@pytest.fixture(scope="module", params=["odd", "empty", "table"])
def docs(request, spark, sf0001):
    if request.param == "table":
        return spark.read.parquet(f"{sf0001}/documents.parquet")
    return spark.createDataFrame(ODD if request.param == "odd" else [], "doc_id long, text string").selectExpr(
        "*", "'x' AS source", "1 AS length").repartition(3)


def texts_of(docs) -> list[tuple[str, str]]:
    return [(str(r.doc_id), r.text or "") for r in docs.collect()]


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    want = [(i, len(t.encode()), n := len(whole.encode(t, add_special_tokens=False).ids), n > 512) for i, t in texts_of(docs)]
    assert sorted(want) == sorted((str(r.doc_id), *r[1:]) for r in token_counts.token_counts(docs, path).collect())


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole, want = Tokenizer.from_file(path), []
    for i, text in texts_of(docs):
        ids = np.array(whole.encode(text, add_special_tokens=False).ids + [1], "<u4")
        want += [(i, k, at, len(ids[at:at + 512]), crc32(ids[at:at + 512].tobytes())) for k, at in enumerate(range(0, len(ids), 512))]
    found = packing.pack_documents(docs, path, capacity=512).collect()
    assert sorted(want) == sorted((str(r.doc_id), *r[1:5]) for r in found)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.02 * -(-sum(w[3] for w in want) // 512) + 1


@pytest.mark.parametrize("capacity", [10, 64])
def test_fillings_use_every_length_and_few_sequences(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 400)
    counts = np.bincount(lengths, minlength=capacity + 1)
    packing_ = packing.fill_sequences(counts, capacity)
    used = Counter()
    for filling, times in packing_:
        assert sum(filling) <= capacity
        for length in filling:
            used[length] += times
    assert used == Counter(lengths.tolist())
    halves = (lengths > capacity // 2).sum()  # no two of these share a sequence
    assert sum(t for _, t in packing_) <= 1.05 * max(halves, -(-lengths.sum() // capacity))
    assert packing.fill_sequences(np.zeros(capacity + 1, int), capacity) == []


def test_sequences_are_filled_by_exact_triples_and_longer_fillings():
    counts = np.zeros(4097, int)
    counts[[2096, 1640, 1600, 976, 856, 700]], counts[[1560, 650]] = 1000, 2000
    assert sum(times for _, times in packing.fill_sequences(counts, 4096)) == 3000  # all of them full


def test_fillings_are_all_that_no_longer_piece_improves():
    counts = np.array([0, 0, 2, 2, 0, 1, 0, 1, 0, 0, 0, 0])
    found = [f for f in packing.fillings(counts, 11, lambda: 11) if f]
    ways = [tuple(length for length, n in zip((7, 5, 3, 2), uses) for _ in range(n)) for uses in product(range(2), range(2), range(3), range(3))]
    ways = [w for w in ways if w and sum(w) <= 11]

    def holds(large: tuple, small: tuple) -> bool:  # the pieces of small fit into those of large
        return not small or any(small[0] <= x and holds((*large[:i], x - small[0], *large[i + 1:]), small[1:]) for i, x in enumerate(large))

    assert len(found) == len(set(found)) and set(found) <= set(ways)
    assert all(any(holds(f, w) for f in found) for w in ways)


def test_pieces_have_the_best_score_and_decode():
    words = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -4.0, "▁a": -2.2, "ba": -3.9, "▁ab": -6.5, "é": -4.0}
    names = [f"<0x{b:02X}>" for b in range(256)] + list(words)
    vocabulary = pieces.Vocabulary(names, [0.0] * 256 + list(words.values()), list(range(256)), frozenset(range(256)))
    encoder = pieces.Encoder(vocabulary)

    @cache
    def best(text: str) -> float:
        if not text:
            return 0.0
        ways = [words[p] + best(text[len(p):]) for p in words if text.startswith(p)]
        return max([*ways, *([] if text[0] in words else [encoder.unknown + best(text[1:])])])

    for text in map("".join, product("ab é\n", repeat=5)):
        ids = encoder.encode(text)
        unknown = sum(c not in words for c in text.replace(" ", "▁"))
        score = sum(vocabulary.scores[i] for i in ids) + unknown * encoder.unknown
        assert score == pytest.approx(best("▁" + text.replace(" ", "▁")))
        assert encoder.decode(ids) == text
    assert encoder.encode("") == [] and encoder.decode([0xC3]) == "�"


def test_pieces_round_trip(docs):
    found = pieces.encode_documents(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert len(found) == docs.count() and all(r.round_trip and r.n_pieces == len(r.ids) for r in found)


def slow_base(text: str) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_rules_count_as_defined(docs):
    model = line_rules.LineModel(*line_rules.train([]))
    found = line_rules.judge_documents(docs, model).collect()
    assert sorted((i, *slow_base(t)) for i, t in texts_of(docs)) == sorted((str(r.doc_id), *r[1:7]) for r in found)
    assert all(r.kept == (not r.base_failed) for r in found)  # an untrained model calls every line content


def test_only_menus_and_notices_are_boilerplate(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(300)]
    prose = lambda: " ".join(rng.choice(words, 30)) + "."
    menu, notice = "Home | News | Contact | Help", "All rights are kept by the owners of this page."
    good = ["\n".join([menu, prose(), prose(), prose(), notice]) for _ in range(40)] + [prose() + "\n" + prose() for _ in range(40)]
    copied = "\n".join(prose() for _ in range(4))
    bad = [" | ".join(rng.choice(words, 40)) + "\n" + " ".join(w.upper() + "!!" for w in rng.choice(words, 40)) for _ in range(60)]
    texts = [*good, *[copied] * 20, *bad]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(len(texts))], "doc_id long, quality int")
    model = line_rules.fit_lines(docs, labels)
    assert model.repeated == {line_rules.line_key(menu.encode()), line_rules.line_key(notice.encode())}
    label = lambda text: line_rules.label_lines(line_rules.describe(text, model.repeated)[1], model).tolist()
    assert label("\n".join([menu, prose(), "", prose(), prose(), notice]))[::5] == [0, 0]
    assert label("\n".join([menu, prose(), prose(), prose(), notice])) == [0, 1, 1, 1, 0]
    assert label("\n".join([prose(), " | ".join(words[:12]), prose()])) == [1, 0, 1]  # a list not seen before
    assert label(copied) == [1] * 4 and label(bad[0]) == [0, 0]
    new = [(1, "\n".join([menu, prose(), prose(), notice])), (2, bad[1]), (3, None), (3, "")]
    found = line_rules.judge_documents(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert {(r.doc_id, r.kept) for r in found} == {(1, True), (2, False), (3, False)}
    assert 0.5 < next(r.content_share for r in found if r.doc_id == 1) < 1


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    for _ in range(50):
        scores, switch = rng.normal(size=6), rng.normal(size=(2, 2))
        value = lambda y: sum(s for s, k in zip(scores, y) if k) + sum(switch[a, b] for a, b in zip(y, y[1:]))
        assert value(line_rules.viterbi(scores, switch)) == pytest.approx(max(map(value, product((0, 1), repeat=6))))


def test_secrets_of_one_owner_look_live(spark):
    own, copied = "ghp_" + "a1B2" * 10, "ghp_" + "Z9y8" * 10
    rows = [(1, f'password = "hunter22" {own}', "s1"), (2, None, "s1"), (3, "secret: token = abcdefgh", None),
            *((10 + i, f"see {copied} AKIA{'A1' * 9}", f"s{i}") for i in range(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert found[1].spans == "assign:0:20,githost:22:66" and (found[1].n_live, found[1].n_shared) == (2, 0)
    assert found[2].spans == found[3].spans == ""
    assert found[10].spans == "access:49:71" and found[10].n_shared == 2
    masked = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert masked[1].text == '[secret]" [secret]' and masked[2].text is None and masked[10].text == f"see {copied} [secret]"


def test_secrets_stay_live_in_many_documents_of_one_owner(spark):
    own = "ghp_" + "c3D4" * 10  # made up for the test
    docs = spark.createDataFrame([(i, f"see {own}", "s1", i) for i in range(25)], "doc_id long, text string, source string, repo long")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == 25 and all((r.spans, r.n_live, r.n_shared) == ("githost:4:48", 1, 0) for r in found)
    assert {r.text for r in secrets.mask_secrets(docs).collect()} == {"see [secret]"}
    assert {r.spans for r in secrets.find_secrets(docs, repository="repo").collect()} == {""}


def test_every_document_has_a_row_of_secrets(docs):
    found = secrets.find_secrets(docs).collect()
    assert Counter(str(r.doc_id) for r in found) == Counter(i for i, _ in texts_of(docs))
    assert secrets.mask_secrets(docs).columns == docs.columns and secrets.mask_secrets(docs).count() == len(found)


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_separate_labels_they_have_not_seen(spark, sf001, kind):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    train = "doc_id % 3 != 0"
    if kind == "quality":
        scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where(train)))
    else:
        scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(train)))
    held = scored.join(labels.where(f"NOT ({train})"), "doc_id").collect()
    high, low = ([r.score for r in held if r[kind] == k] for k in (1, 0))
    assert all(0 <= s <= 1 for s in high + low)
    auc = np.mean([(h > x) + 0.5 * (h == x) for h in high for x in low])
    assert auc > (0.95 if kind == "quality" else 0.75)


def test_classifiers_score_odd_rows(docs, spark):
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (4, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(docs, quality.fit_quality(docs, labels)),
                   toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))):
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_subword_features_do_not_depend_on_blocks(monkeypatch):
    text = ("some words, again again and much-longer-ones é " * 50).strip()
    whole = quality.histogram(text)
    monkeypatch.setattr(quality, "BLOCK_BYTES", 64)
    parts = quality.histogram(text)
    assert set(whole["bucket"]) == set(parts["bucket"])
    assert np.allclose(whole["share"], parts["share"], atol=0.01)
