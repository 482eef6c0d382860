"""Packing of tokenised documents into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so the packing is decided on the
histogram of lengths: at most as many numbers as a sequence has tokens, whatever the
size of the corpus. :func:`fill_sequences` completes one sequence after another around
the longest piece left and applies each filling as often as its pieces allow. Every
piece then takes the place that its rank among the pieces of its length gives it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from varforge.llm.texts import narrow, slices
from varforge.llm.word_cache import LATIN, byte_letters, load_tokenizer
from varforge.session import new_run_dir

# Steps of each search for a better packing, unless the caller sets another limit or none.
MAX_STEPS = 20_000
# Fillings that the first search tries for each longest piece.
BRANCHES = 3
# Words that a worker remembers, about 200 bytes each.
CACHE_WORDS = 800_000
# ASCII characters that are neither letters, digits nor white space. Several in a row are one token group.
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())

_caches: dict[str, WordIds] = {}


class WordIds:
    """Ids of single words as little-endian 32-bit numbers, for a tokenizer that ignores case and drops white space.

    The ids of a text are those of its words in turn, so a worker keeps those of the words it has met. A
    word of Latin letters goes straight to the tokenizer's merge model, with signs at its end apart from it, since
    they are split off anyway. All other words take the way through the whole tokenizer.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, byte_letters()
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}

    def _letters(self, word: bytes) -> bytes | None:
        """Ids of a word of letters; None for any other."""
        if word.isalpha():
            text = word.decode()
        elif word.isascii():
            return None
        else:
            text = word.decode()
            lower = text.lower()
            if not (lower.isalpha() and LATIN.fullmatch(text)):
                return None
            text = lower.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(text)])

    def _whole(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        made = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return zip(words, (b"".join([self.packed[i] for i in m.ids]) for m in made))

    def learn(self, met: set[bytes]) -> dict[bytes, bytes]:
        """The ids of all words in ``met``, among others. A full cache keeps the words just met, and so the frequent ones."""
        new = met.difference(self.known)
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known = {word: self.known[word] for word in met.intersection(self.known)}
        known, rest = self.known, []
        ends = {word: word.rstrip(SIGNS) for word in new}
        known.update(self._whole(list({word[len(stem):] for word, stem in ends.items() if len(stem) < len(word)}.difference(known))))
        for word, stem in ends.items():
            ids = known.get(stem) if stem.isalpha() else None  # lower-case letters have no other reading
            if ids is None:
                ids = self._letters(stem)
                if ids is None:
                    rest.append(word)
                    continue
            known[word] = ids if len(stem) == len(word) else ids + known[word[len(stem):]]
            known.setdefault(stem, ids)
        known.update(self._whole(rest))
        return known


def encode_texts(texts: list[str], cache: WordIds) -> Iterator[bytes]:
    """The ids of each text."""
    # Lower case saves entries, but would turn "<|ENDOFTEXT|>" into a special token.
    split = [(b if b"<|" in b else b.lower()).split() for b in map(str.encode, texts)]
    known = cache.learn(set().union(*split))
    for words in split:
        yield b"".join(map(known.__getitem__, words))


def good_fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """A few good ways to fill ``room`` from the lengths with ``counts`` left, found without a search.

    One piece that fits exactly dominates all others. Exact pairs come next, those with the longest
    piece first. Failing both, each of the longest pieces that fit is placed, and the rest is filled
    from the longest piece down as long as no piece or pair fits exactly.
    """
    def exact(rest: int) -> list[tuple[int, ...]]:
        if left[rest]:
            return [(rest,)]
        lengths = np.flatnonzero(left[:rest + 1])[::-1]
        pairs = lengths[(2 * lengths >= rest) & (left[rest - lengths] > (2 * lengths == rest))]
        return [(int(a), rest - int(a)) for a in pairs]

    left = counts
    if room <= 0 or not left[1:room + 1].any():
        yield ()
        return
    if found := exact(room):
        yield from found
        return
    for first in np.flatnonzero(counts[:room + 1])[::-1][:BRANCHES].tolist():
        left, filling, rest = counts.copy(), [first], room - first
        left[first] -= 1
        while rest and left[1:rest + 1].any():
            if found := exact(rest):
                filling += found[0]
                break
            longest = int(np.flatnonzero(left[:rest + 1])[-1])
            times = min(int(left[longest]), rest // longest)
            if times > 2:  # one exact piece or pair less could be found after each; many short pieces need no such care
                times -= 2
            else:
                times = 1
            filling += [longest] * times
            left[longest] -= times
            rest -= times * longest
        yield tuple(filling)


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """A best-fit packing, longest pieces first: each goes where it leaves the least room.

    Equal pieces are placed together, and so are equal sequences. ``open_`` maps the room left to the
    fillings that leave it.
    """
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            filling, times = open_[room].pop() if room is not None else ((), -(-left // (capacity // length)))
            if room is not None and not open_[room]:
                del open_[room]
            room = capacity if room is None else room
            fit = min(room // length, left)
            used = min(times, left // fit)
            if used < times:
                open_.setdefault(room, []).append((filling, times - used)) if filling else None
            left -= used * fit
            open_.setdefault(room - fit * length, []).append((filling + (length,) * fit, used))
    return [packed for group in open_.values() for packed in group]


def lengths_needed(lengths: list[int], limits: list[int], room: int) -> np.ndarray:
    """For each sum up to ``room``, how many of the ascending ``lengths`` it takes, from the first on, to reach it.

    At most ``limits`` pieces of each length are used. Sums out of reach get ``len(lengths) + 1``.
    """
    within, reached, size = (1 << room + 1) - 1, [1], room // 8 + 1
    for length, most in zip(lengths, limits):
        sums, most, step = reached[-1], min(most, room // length), 1
        while most:
            step = min(step, most)
            sums |= sums << step * length & within
            most, step = most - step, 2 * step
        reached.append(sums)
    needed = np.zeros(room + 1, np.int16)
    for i in range(0, len(reached), 256):
        bits = np.frombuffer(b"".join(r.to_bytes(size, "little") for r in reached[i:i + 256]), np.uint8).reshape(-1, size)
        needed += (1 - np.unpackbits(bits, axis=1, count=room + 1, bitorder="little")).sum(axis=0, dtype=np.int16)
    return needed


def sums_to(total: int, lengths: list[int], limits: list[int], needed: np.ndarray, below: int) -> Iterator[tuple[int, ...]]:
    """The choices of pieces from the first ``below`` lengths that add up to ``total``, long pieces first.

    Where one piece fills the rest, it dominates all choices of several.
    """
    end = bisect_right(lengths, total, hi=below)
    if not total or end and lengths[end - 1] == total:
        yield (total,) if total else ()
        return
    for i in range(end - 1, int(needed[total]) - 2, -1):
        for times in range(min(limits[i], total // lengths[i]), 0, -1):
            rest = total - times * lengths[i]
            if needed[rest] <= i:
                for others in sums_to(rest, lengths, limits, needed, i):
                    yield (lengths[i],) * times + others


def dominated(filling: tuple[int, ...], counts: np.ndarray, room: int) -> bool:
    """Whether a longer piece that is left over could take the place of some pieces of the filling."""
    one = many = 0  # sums of one piece, and of several
    for length in filling:
        many |= (one | many) << length
        one |= 1 << length
    spare = room - sum(filling)
    longer = many
    for more in range(1, spare + 1):
        longer |= (one | many) << more
    bits = np.unpackbits(np.frombuffer(longer.to_bytes(room // 8 + 1, "little"), np.uint8), count=room + 1, bitorder="little")
    return bool(bits[counts[:room + 1] > np.bincount(filling, minlength=room + 1)].any())


def fillings(counts: np.ndarray, room: int, spare: Callable[[], int]) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to fill ``room`` from the lengths with ``counts`` left, the fullest first.

    None stands for a dominated one. The fillings end where more than ``spare()`` tokens
    would be wasted. ``counts`` may change between two results if it is restored before
    the next is asked for.
    """
    present = np.flatnonzero(counts[:max(room, 0) + 1])
    if not len(present) or counts[room]:
        yield (room,) if len(present) else ()
        return
    lengths, limits = present.tolist(), counts[present].tolist()
    needed = lengths_needed(lengths, limits, room)
    for total in range(room, 0, -1):
        if room - total > spare():
            return
        if needed[total] <= len(lengths):
            for filling in sums_to(total, lengths, limits, needed, len(lengths)):
                yield None if dominated(filling, counts, room) else filling


def fill_sequences(counts: np.ndarray, capacity: int, max_steps: int | None = MAX_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Fillings with their numbers of sequences, which place ``counts[i]`` pieces of each length ``i``.

    A best-fit packing comes first. It is the answer if it needs no more sequences than the total length
    over the capacity, or than there are pieces of more than half of it. Otherwise depth-first branch and bound over the fillings around the longest piece
    left improves on it, in two searches. The first follows a few good fillings of each piece and soon has
    a packing near the best. The second takes all undominated fillings that waste little enough to
    improve on it, each as often as its pieces allow and later once, so that any mix can be reached. A
    branch ends when its waste leaves no way to save a sequence against the best packing so far. Each search stops
    after ``max_steps`` steps; with None it ends when nothing is left to try, which can take very long.
    """
    total = int((counts * np.arange(len(counts))).sum())
    if not total:
        return []
    long = int(counts[capacity // 2 + 1:].sum())  # no two of these share a sequence
    fewest = max(-(-total // capacity), long)
    best, waste = best_fit(counts, capacity), 0
    best_size = sum(times for _, times in best)
    left = counts.astype(np.int64).copy()

    def most_uses(filling: tuple[int, ...]) -> int:
        lengths, uses = np.unique(filling, return_counts=True)
        return int((left[lengths] // uses).min())

    def good_options() -> Iterator[tuple[tuple[int, ...], int]]:
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        found = sorted({(longest, *f) for f in islice(good_fillings(left, capacity - longest), BRANCHES)},
                       key=lambda f: (-sum(f), tuple(-x for x in f)))
        left[longest] += 1
        for filling in found:
            yield filling, most_uses(filling)

    def all_options() -> Iterator[tuple[tuple[int, ...], int] | None]:
        longest = int(np.flatnonzero(left)[-1])
        for once in (False, True):
            found = 0
            left[longest] -= 1
            for filling in fillings(left, capacity - longest, lambda: (best_size - 1) * capacity - total - waste):
                left[longest] += 1
                times = 0 if filling is None else most_uses((longest, *filling))
                found += times > 0
                yield ((longest, *filling), 1 if once else times) if times > once else None
                left[longest] -= 1
            left[longest] += 1
            if found < 2:  # nothing to mix
                return

    def place(filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            left[length] -= times

    for options in (good_options, all_options):
        path: list[tuple[tuple[int, ...], int]] = []
        stack, used, nodes = [options()], 0, 0
        while stack and best_size > fewest and (max_steps is None or nodes < max_steps):
            option = next(stack[-1], ())
            if option == ():
                stack.pop()
                if path:
                    filling, times = path.pop()
                    place(filling, -times)
                    used, waste = used - times, waste - times * (capacity - sum(filling))
                continue
            nodes += 1
            if option is None:
                continue
            filling, times = option
            lost = waste + times * (capacity - sum(filling))
            if total + lost > (best_size - 1) * capacity:
                continue
            place(filling, times)
            path.append((filling, times))
            used, waste = used + times, lost
            if left.any():
                stack.append(options())
            else:
                best, best_size = list(path), used
                stack.append(iter(()))
        left[:], waste = counts, 0
    return best


def places(packing: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(length, first rank, uses per sequence, first sequence, offset)`` in order of length and rank."""
    rows, given, sequence = [], {}, 0
    for filling, times in packing:
        offset = 0
        for length in dict.fromkeys(filling):
            uses = filling.count(length)
            rank = given.get(length, 0)
            rows.append((length, rank, uses, sequence, offset))
            given[length] = rank + uses * times
            offset += uses * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise and cut the documents; number the pieces of each length within each task. Stored, so that the
    numbers stay as they are."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()),
                         *(StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "task", "rank"))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _caches:
            _caches[tokenizer_path] = WordIds(load_tokenizer(shared.value))
        cache = _caches[tokenizer_path]
        task, ranks, end = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part, texts in slices(batch, "text"):
                rows, take = [], []
                for i, ids in enumerate(encode_texts(texts, cache)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((piece, at // 4, length, crc32(own), task, ranks[length]))
                        ranks[length] += 1
                        take.append(i)
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(take, pa.int64())).cast(arrow.field(0).type),
                     *(pa.array(np.array(c, np.int64), pa.int64()).cast(f.type) for c, f in zip(columns, list(arrow)[1:]))],
                    schema=arrow)

    path = f"{new_run_dir(docs.sparkSession, 'packing')}/pieces"
    docs.mapInArrow(run, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", max_steps: int | None = MAX_STEPS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece of a document.

    A document is its ids, then ``end_id``. Only documents longer than ``capacity`` are
    cut, into full pieces and a last one that may be shorter. ``offset`` is the piece's
    place in its sequence; the places are gapless from 0. Null and empty texts are the
    end id alone. Rows that repeat an id are packed as documents of their own. ``max_steps`` limits the
    search for a better packing (see :func:`fill_sequences`).
    """
    pieces = _pieces(narrow(docs, id_col, text_col), tokenizer_path, end_id, capacity)
    held = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).cache()
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row["length"]] = row["n"]
    table = places(fill_sequences(counts, capacity, max_steps))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = held.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(base, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("rank")).alias("rank"))
    schema = StructType([*ranked.schema.fields[:5], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, uses, sequence, offset = table[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            rank = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).cast(arrow.field(i).type) for i in range(5)),
                 pa.array(sequence + rank // uses), pa.array(offset + rank % uses * length)], schema=arrow)

    return ranked.mapInArrow(run, schema)
