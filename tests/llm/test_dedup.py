"""Exact copies, near copies and repeated lines against brute force on small tables."""

from __future__ import annotations

import string
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from varforge.llm import exact_dedup, line_dedup, simhash

LINE = "This line is long enough to count as one that is repeated."
# Nulls, empty texts, repeated rows and ids, outer white space, and capitals outside ASCII.
ODD = [(1, None, "a"), (2, "", "b"), (3, "one two", "a"), (3, "one two", "a"), (3, "other", "a"), (None, "one two", None),
       (4, f"{LINE}\nx\n  {LINE.upper()}\t", "c"), (5, f"\n{LINE}", "c"), (6, LINE, "c"), (7, f"y\n{LINE}\n", "c"),
       (8, f"{LINE}\n{LINE}", "c"), (9, "É" * 50, "d"), (10, "é" * 50, "d"), (11, "word " * 40_000, "e"),
       (12, "\n".join(["É" * 50] * 3), "d")]
SCHEMA = "doc_id long, text string, kept string"  # the last name clashes with a result's


@pytest.fixture(scope="module", params=["odd", "empty", "table"])
def docs(request, spark, sf0001):
    if request.param == "table":
        return spark.read.parquet(f"{sf0001}/documents.parquet")
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA).repartition(3)


def test_exact_duplicates_match_grouping_by_text(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[sha256(text.encode()).hexdigest()].append(doc_id if doc_id is not None else -1)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        same = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(same), len(same))
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_exact_duplicates_keeps_whole_rows(docs):
    rows = docs.collect()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    left = left.collect()
    assert {r.text or "" for r in left} == {r.text or "" for r in rows} and len(left) == len({r.text or "" for r in rows})
    assert {tuple(r) for r in left} <= {tuple(r) for r in rows}


def test_colliding_hashes_are_told_apart_by_their_texts(spark):
    entries = spark.createDataFrame(
        [(5, "a", 1, 10, 2), (5, "b", 2, 11, 1), (5, "a", 3, 12, 1), (6, "a", 4, 1, 1)],
        "hash long, text string, entry long, doc_id long, copies long").coalesce(1)
    found = {r.entry: (r.keep_id, r.group_size, r.wins) for r in exact_dedup._own(entries).collect()}
    assert found == {1: (12, 3, False), 2: (11, 1, True), 3: (12, 3, True), 4: (1, 1, True)}


def test_directory_doubles_only_where_buckets_overflow():
    sizes = np.array([9, 1, 1, 1, 0, 1, 1, 1])
    directory = exact_dedup.build_directory(sizes, 4)
    assert len(directory) == 8 and len(set(directory[4:])) == 1
    held = np.bincount(directory, sizes)
    assert all(n <= 4 or (directory == b).sum() == 1 for b, n in enumerate(held))
    assert len(exact_dedup.build_directory(sizes, 100)) == 1


def test_repeated_lines_match_brute_force(docs):
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    rows = [(-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()]
    key = {line: line.strip(line_dedup.WHITE_SPACE).translate(fold) for _, t in rows for line in t.split("\n")}
    owners = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            owners[key[line]].add(doc_id)
    want = []
    for doc_id, text in rows:
        lines = text.split("\n")
        stay = [x for x in lines if len(key[x]) < 40 or len(owners[key[x]]) < 4 or max(owners[key[x]]) == doc_id]
        want.append((doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    found = line_dedup.drop_repeated_lines(docs, min_docs=4).collect()
    assert sorted(want) == sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found)


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints: list[int], radius: int) -> list[int]:
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates_match_all_pairs(docs):
    rows = sorted((r.doc_id if r.doc_id is not None else 1 << 40, r.text or "") for r in docs.where("doc_id is null or doc_id != 11").collect())
    prints = [slow_fingerprint(t) for _, t in rows]
    label = groups_of(prints, 3)
    want = sorted((rows[i][0], f"{p:016x}", rows[label[i]][0]) for i, p in enumerate(prints))
    found = simhash.near_duplicates(docs.where("doc_id is null or doc_id != 11")).collect()
    assert want == sorted((1 << 40 if r.doc_id is None else r.doc_id, r.fingerprint, r.component_id) for r in found)


def test_dropping_near_duplicates_keeps_one_row_of_each_group(docs):
    docs = docs.where("doc_id is null or doc_id != 11")
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    label = groups_of([slow_fingerprint(r.text or "") for r in rows], 3)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    left = left.collect()
    assert {tuple(r) for r in left} <= {tuple(r) for r in rows}
    assert sorted(str(r.doc_id) for r in left) == sorted(str(rows[i].doc_id) for i in set(label))


def test_near_copies_go_by_row_not_by_id(spark):
    copy, own, other = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(3, copy), (3, copy), (5, copy.upper()), (5, own), (None, copy.title()), (None, other), (None, other)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(left) == 3 and set(map(tuple, left)) == {(3, copy), (5, own), (None, other)}


def test_link_forest_joins_what_all_pairs_join():
    rng = np.random.default_rng(3)
    prints = set()
    for seed in rng.integers(0, 1 << 62, 25).tolist():
        for _ in range(12):  # chains of small steps
            seed ^= 1 << int(rng.integers(64)) | 1 << int(rng.integers(64))
            prints.add(seed)
    prints = sorted(prints)
    whole = np.array(prints, np.uint64)
    left, right = whole[::2], whole[1::2]
    links = [e for pair in ((left, None), (right, None), (left, right)) for e in zip(*simhash.link_forest(*pair, 3))]
    assert len(links) < 3 * len(prints)
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            label[int(a)] = label[int(b)] = min(label[int(a)], label[int(b)])
    want = groups_of(prints, 3)
    assert [label[p] for p in prints] == [prints[i] for i in want]
