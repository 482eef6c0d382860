"""Token counts of whole texts, looked up word by word inside the tasks.

A text is cut into words, each with the white space before it. The split pattern of a
byte-level tokenizer never joins characters across such a cut, so the words' counts add
up to the text's count. Lengths come from two tiers. A compact table of the most frequent
words is broadcast once and asked first. What it lacks is encoded once and kept in a cache of
the worker process. No word leaves its task, so nothing is shuffled.

The frequent words are counted in a bounded sample of documents. The sample decides only how
many words the table answers, never a count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from varforge.llm.texts import map_texts, narrow, slices
from varforge.llm.word_cache import WordCache, load_tokenizer

# The split pattern of byte-level tokenizers.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD = re.compile(r"[\t-\r ]*[^\t-\r ]+|[\t-\r ]+")
# Other white space right before ordinary white space forms one run with it, which WORD would cut.
MIXED_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][\t-\r ]")

# Documents in which frequent words are counted, and words in the table: about 5 MB.
SAMPLE_DOCS, TABLE_WORDS = 2_000, 50_000

_caches: dict[str, WordCache] = {}


def frequent_words(docs: DataFrame, rows: int = SAMPLE_DOCS, size: int = TABLE_WORDS) -> list[str]:
    """The at most ``size`` most frequent words, each with the white space before it, in ``rows`` documents of ``docs (text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for text in texts:
                    held.update(WORD.findall(text))
        yield pa.RecordBatch.from_arrays([pa.array([w for w, n in held.most_common(size) if n > 1], pa.string())], ["word"])

    return [r["word"] for r in docs.select("text").limit(rows).mapInArrow(run, "word string").limit(size).collect()]


def count_tokens(texts: list[str], frequent: dict[str, int], cache: WordCache) -> list[int]:
    """The token count of each text."""
    split = [None if MIXED_SPACE.search(t) else WORD.findall(t) for t in texts]
    known = cache.learn({w for words in split if words for w in words if w not in frequent})
    return [len(cache.tokenizer.encode(t, add_special_tokens=False).ids) if words is None
            else sum(frequent[w] if w in frequent else known[w] for w in words) for t, words in zip(texts, split)]


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row per document.

    ``tokenizer_path`` names a byte-level tokenizer file that the driver can read. No
    special tokens are added; special strings inside a text are read as the library
    does by default. Null and empty texts have no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    words = frequent_words(narrow(docs, id_col, text_col))
    lengths = WordCache(load_tokenizer(model), PATTERN, len, sum).learn(words)
    shared = docs.sparkSession.sparkContext.broadcast((model, lengths))

    def start():
        text, frequent = shared.value
        if tokenizer_path not in _caches:
            _caches[tokenizer_path] = WordCache(load_tokenizer(text), PATTERN, len, sum, frequent=frequent)
        cache = _caches[tokenizer_path]

        def work(texts: list[str]) -> dict:
            return {"n_bytes": [len(t.encode()) for t in texts],
                    "n_tokens": count_tokens(texts, frequent, cache)}

        return work

    schema = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return (map_texts(docs, schema, start, id_col, text_col)
            .withColumn("over_limit", F.col("n_tokens") > limit))
