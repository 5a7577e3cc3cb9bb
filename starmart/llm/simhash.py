"""SimHash near-duplicates: 64-bit fingerprints linked when they differ in few bits.

Links are found with pivot distance tables. The Hamming distances of every
fingerprint to a fixed set of reference fingerprints are computed once; two
fingerprints whose distances to any reference differ by more than the allowed
bits cannot be linked (triangle inequality), so only the other pairs are
compared bit by bit. Pairs are only looked for among fingerprints that agree
in two of five bit blocks, which every linked pair (up to three bits) does
somewhere. Exact copies share one fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, utf8_texts
from starmart.llm.components import connected_components
from starmart.session import new_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Bit blocks of a fingerprint: first bit and width.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
# Reference fingerprints, fixed so that every task builds the same table.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), seed=HASH_SEED) for i in range(12)], dtype=np.uint64)
# Fingerprints that one comparison takes from a bucket; a fuller bucket is
# dealt into parts of this size and every two parts are compared.
PART_SIZE = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes, most significant first; zero for a text without words.

    A-Z are lower-cased; words are runs without ASCII white space. A bit is
    set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(ends)).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the fingerprint of each whole text as a signed 64-bit integer."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = b"".join(fingerprint(t, shingle_words) for t in utf8_texts(part, "text"))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.frombuffer(found, dtype=">i8").astype(np.int64))],
                names=["id", "fp"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(compute, "id bigint, fp bigint"))


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def link_within_buckets(bucket: np.ndarray, fp: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Links enough to connect all fingerprints of a bucket that reach each other.

    ``bucket`` is sorted. Returns for every row the first row that it is
    connected to inside its bucket (itself if there is none before it).
    Row i is compared with row i + 1, i + 2, ... of its bucket, all buckets at once.
    """
    count = len(bucket)
    table = np.bitwise_count(fp[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(count)
    last = np.searchsorted(bucket, bucket, side="right")
    left = np.flatnonzero(last - root > 1)
    distance = 1
    while len(left):
        right = left + distance
        pairs = root[left] != root[right]
        a, b = left[pairs], right[pairs]
        for pivot in range(table.shape[1]):
            if not len(a):
                break
            near = np.abs(table[a, pivot] - table[b, pivot]) <= max_bits
            a, b = a[near], b[near]
        linked = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
        a, b = a[linked], b[linked]
        while len(a):
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            np.minimum.at(root, high, low)
            root = _roots(root)
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        distance += 1
        left = left[left + distance < last[left]]
    return root


def _compare(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, fp, node), sorted by bucket, to links (a, b); a bucket may span batches."""
    kept: list[np.ndarray] = [np.empty(0, np.int64)] * 3

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        bucket, fp, node = columns
        root = link_within_buckets(bucket, fp.view(np.uint64), max_bits)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])],
                                          names=["a", "b"])

    for batch in batches:
        columns = [np.concatenate([old, batch.column(i).to_numpy(zero_copy_only=False)])
                   for i, old in enumerate(kept)]
        whole = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
        kept = [c[whole:] for c in columns]
        if whole:
            yield links([c[:whole] for c in columns])
    if len(kept[0]):
        yield links(kept)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Distinct fingerprints (fp, node) to links (a, b) between nodes.

    The links connect exactly the fingerprints that reach each other over steps
    of ``max_bits`` (3 at most) or fewer bits.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def block(i: int):
        first, width = BLOCKS[i]
        return F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))

    keys = [F.lit(n << 26).bitwiseOR(F.shiftleft(block(i), 13)).bitwiseOR(block(j))
            for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))]
    dealt = distinct.select("fp", "node", F.explode(F.array(*keys)).alias("key"))
    full = (dealt.groupBy("key").count().where(F.col("count") > PART_SIZE)
            .select("key", F.ceil(F.col("count") / PART_SIZE).cast("bigint").alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("parts", F.lit(1)))
    other = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda p: p != F.col("part")))
    buckets = (dealt.join(full, "key", "left").withColumn("part", own)
               .select("fp", "node", "key", "part", F.explode(other).alias("other"))
               .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
                       .alias("bucket"), "fp", "node"))
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _compare(batches, max_bits), "a bigint, b bigint"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over
    links, the document itself included. A null text counts as empty; empty
    texts share the zero fingerprint and are linked. A document without an id
    keeps a null id and takes the component of its fingerprint, which is null
    if no document of the component has an id.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(path)
    found = spark.read.schema("id bigint, fp bigint").parquet(path)
    distinct = found.groupBy("fp").agg(F.min("id").alias("node"))
    links = fingerprint_links(distinct.where("node is not null"), max_bits)
    components = connected_components(links).withColumnRenamed("node", "member")
    classes = (distinct.join(components, F.col("node") == F.col("member"), "left")
               .select("fp", F.coalesce("component", "node").alias("component_id")))
    # A stored side lets Spark split the rows of one fingerprint that very many texts share.
    path = new_work_dir(spark, "classes")
    classes.write.parquet(path)
    classes = spark.read.schema("fp bigint, component_id bigint").parquet(path)
    return found.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns, whose id is the smallest of its component.

    Rows without an id stay. Rows that repeat an id are judged by that id: all stay or all go,
    and they go if any of them belongs to a component with a smaller id.
    """
    found = near_duplicate_components(docs, id_col, text_col, shingle_words, max_bits)
    surplus = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(surplus, id_col, "left_anti").select(docs.columns)
