"""Mine the fixed phrases (collocations) of each language, with exact counts.

The corpus is cut into shards. A phrase that is frequent in all of it
reaches its share of the support in at least one shard, so every shard is mined
completely at that lowered support, shorter phrases first: a longer one is only
looked at where its parts were frequent. The phrases found anywhere are the
candidates, and one more pass counts these over the whole corpus.

A shard is spread over many tasks, and a task counts before anything is
shuffled. Mining compares hashes, which can only add candidates. They are kept
in a bitmap of fixed size; the last pass counts the phrases themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, utf8_texts
from starmart.llm.bitmaps import empty_bitmap, mark_hashes, marked
from starmart.session import new_work_dir

MAX_WORDS = 4
SHARDS = 2
# Bits of a phrase's hash that mining shuffles.
MINED_BITS = 32
# Sizes mined together; each looks only at places where the sizes before were frequent.
LEVELS = ((1,), (2,), (3, 4))
SLICE_BYTES = 8 << 20

_BREAK = b"\n"
# A-Z to lower case, the characters that end a piece to a line feed, tabs to spaces.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 9 + b" ")
_words = re.compile(rb"[^ ]+").findall
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordIds(dict):
    """Numbers the words of a slice from 1 as they come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """(language, word ids in order, words by id) of a bounded amount of text at a time."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        for lang in pc.unique(part["lang"]).to_pylist():
            chosen = part.filter(pc.equal(part["lang"], lang))
            joined = _BREAK.join(utf8_texts(chosen, "text")).translate(_FOLD).replace(_BREAK, b" \n ")
            ids = _WordIds()
            found = _words(joined)
            yield lang, np.fromiter(map(ids.__getitem__, found), np.int64, len(found)), list(ids)


def _hashes(lang: str, ids: np.ndarray, words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each phrase size: the hash of the phrase at every place, and whether a piece holds one there."""
    word = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)[ids]
    key = np.full(len(ids), xxhash.xxh64_intdigest(lang), np.uint64)
    inside = np.ones(len(ids), bool)
    for size in range(1, MAX_WORDS + 1):
        if len(ids) < size:
            return
        places = len(ids) - size + 1
        key = (key[:places] ^ word[size - 1:]) * _MIX
        key ^= key >> np.uint64(29)
        inside = inside[:places] & (ids[size - 1:] > 0)
        yield size, key, inside


def _mine(batches: Iterable[pa.RecordBatch], sizes: tuple[int, ...], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often the task's part of its shard holds each phrase of ``sizes``."""
    shard = TaskContext.get().partitionId() % SHARDS
    for lang, ids, words in _slices(batches):
        parts = None
        for size, key, inside in _hashes(lang, ids, words):
            if size == min(sizes) - 1:
                parts = inside & marked(bitmap, key)
            elif size in sizes:
                if parts is not None:
                    parts = parts[:-1] & parts[1:]
                    inside = parts
                found, count = np.unique(key[inside] >> np.uint64(64 - MINED_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), shard, np.int32)), pa.array(found.view(np.int64)), pa.array(count)],
                    names=["shard", "phrase", "n"])


def _count(batches: Iterable[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each candidate occurs in the task's texts; size 0 has the number of words."""
    for lang, ids, words in _slices(batches):
        rows = [([""], [int(np.count_nonzero(ids))], 0)]
        names, codes = [b""], np.zeros(len(ids), np.int64)
        for size, key, inside in _hashes(lang, ids, words):
            # A phrase is numbered by the phrase without its last word and that word, so no hash decides.
            at = np.flatnonzero(inside & (codes[:len(key)] >= 0) & marked(bitmap, key))
            found, code, count = np.unique(codes[at] * len(words) + ids[at + size - 1], return_inverse=True,
                                           return_counts=True)
            start, last = np.divmod(found, len(words))
            gap = b" " if size > 1 else b""
            names = [names[s] + gap + words[w] for s, w in zip(start.tolist(), last.tolist())]
            codes = np.full(len(key), -1, np.int64)
            codes[at] = code
            rows.append(([n.decode() for n in names], count, size))
        for phrases, count, size in rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), size, np.int32)),
                 pa.array(phrases, pa.string()), pa.array(count, pa.int64())], names=["lang", "size", "phrase", "n"])


def count_frequent_phrases(docs: DataFrame, support: int = 30, text_col: str = "text",
                           lang_col: str = "lang") -> DataFrame:
    """lang, size, phrase, n: every phrase of one to four words that a language holds ``support``
    times or more, with all its occurrences; a row of size 0 has the language's number of words.

    Letters A-Z count as lower case. Phrases do not cross ``. , ; : ! ?`` or line
    ends. A null text holds no words, and a null language is ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    lowered = -(-support // SHARDS)
    candidates = empty_bitmap()
    for sizes in LEVELS:
        shared = spark.sparkContext.broadcast(candidates)
        mined = texts.mapInArrow(lambda batches, sizes=sizes, shared=shared: _mine(batches, sizes, shared.value),
                                 "shard int, phrase bigint, n bigint")
        by_shard = [F.coalesce(F.sum(F.when(F.col("shard") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in range(SHARDS)]
        counts = [F.col(f"n{i}") for i in range(SHARDS)]
        # The shards' counts stand side by side, so a phrase too rare in all of them together goes at once.
        frequent = mined.groupBy("phrase").agg(*by_shard).where(
            (F.greatest(*counts) >= lowered) & (sum(counts, F.lit(0)) >= support))
        hashes = frequent.select(F.shiftleft("phrase", 64 - MINED_BITS).alias("phrase"))
        candidates = candidates | mark_hashes(hashes, "phrase")
    shared = spark.sparkContext.broadcast(candidates)
    counted = texts.mapInArrow(lambda batches: _count(batches, shared.value),
                               "lang string, size int, phrase string, n bigint")
    return (counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= support) | (F.col("size") == 0)))


def _covered(counts: DataFrame) -> DataFrame:
    """lang, phrase, longer: the count of the most frequent longer phrase around each shorter one."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: F.array_join(F.slice(words, start, size), " "))))
    return (counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def find_collocations(docs: DataFrame, support: int = 30, top: int = 2000, covered_percent: int = 80,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose parts rarely stand alone.

    Columns: lang, rank, phrase, ``a`` (its count), ``l`` and ``r`` (the counts of
    the two parts at its weakest cut), ``n`` (words of the language) and
    ``score``, floor(2,000,000 a / (l + r)). A phrase that a longer one covers in
    ``covered_percent`` of its places or more is left out.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrases")
    counted = count_frequent_phrases(docs, support, text_col, lang_col)
    counted.write.parquet(path)
    counts = spark.read.schema(counted.schema).parquet(path)
    known = counts.where("size > 0")
    part = F.expr("substring_index(phrase, ' ', cut)")
    cuts = (known.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "cut", part.alias("first"),
                    F.substr("phrase", F.length(part) + 2).alias("rest")))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals, since the product can pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20,0)) * 2000000) div (CAST(l AS DECIMAL(20,0)) + r)")
    weakest = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")))
    kept = (weakest.join(_covered(known), ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    total = counts.where("size = 0").select("lang", F.col("n"))
    return (kept.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
