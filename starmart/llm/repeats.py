"""Remove passages that occur more than once, byte for byte, anywhere in a corpus.

Every window of ``length`` bytes is assigned to an anchor, the smallest hash of
the short strings inside it, so equal windows have the same anchor at the same
distance. Windows that lie about the same distance from their anchor share a
core of bytes; the core's hash brings all places together where they could be
equal. There the collection is built column by column: the texts around a core
are aligned, each round adds one byte to every text, from the last column to
the first, and updates their Burrows-Wheeler order and the common prefixes of
neighbours. Two neighbours with a common prefix of ``length`` bytes are a repeat.

A notice or footer can give very many texts the same core. Such cores are
estimated from a sample and their groups split: half of the windows share a
longer core, which fewer texts have. What is still common as a single window is
a repeat by that alone. The sample only decides where a window is compared, so
the result does not depend on it.
"""

from __future__ import annotations

import hashlib
import random
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, utf8_texts
from starmart.llm.bitmaps import BITS, mark_hashes
from starmart.session import new_work_dir

MATCH_BYTES = 400
ANCHOR_BYTES = 32
# Distances from the anchor that share a core; a core has MATCH_BYTES - SPREAD + 1 bytes.
SPREAD = 93
# Bytes searched for anchors at a time, and aligned texts ordered at a time: bounds on memory.
BLOCK_BYTES = 1 << 19
COLUMN_TEXTS = 20_000
# Share of the groups in the sample, and how many there make a core common: about 16,000 in all.
SAMPLE_SHARE = 1 / 256
COMMON_IN_SAMPLE = 64
PAD = 255  # never part of UTF-8

_BYTE_HASHES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)
_MULTIPLIERS = np.array([xxhash.xxh64_intdigest(b"%d" % i) | 1 for i in range(8)], dtype=np.uint64)


def _anchors(data: np.ndarray) -> np.ndarray:
    """Position of the anchor of every window of ``data`` (the leftmost of equal hashes)."""
    hashes, size, level = _BYTE_HASHES[data], 1, 0
    while size < ANCHOR_BYTES:
        hashes = (hashes[:-size] * _MULTIPLIERS[level]) ^ (hashes[size:] >> np.uint64(7)) + hashes[size:]
        size, level = 2 * size, level + 1
    # The position fills the low bits, so a minimum also tells where it is.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    low = (hashes >> np.uint64(24) << bits) | np.arange(len(hashes), dtype=np.uint64)
    span, size = MATCH_BYTES - ANCHOR_BYTES + 1, 1
    while 2 * size <= span:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    if size < span:
        low = np.minimum(low[:size - span], low[span - size:])
    return (low & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def _window_groups(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(first window, last window, first column) of the windows that share a core.

    The column is where the aligned text of the group begins; it can lie
    before the text or reach beyond its end.
    """
    for begin in range(0, len(text) - MATCH_BYTES + 1, BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8, min(len(text) - begin, BLOCK_BYTES + MATCH_BYTES - 1), begin)
        anchor = _anchors(data)
        place = np.arange(len(anchor))
        step = (anchor - place) // SPREAD
        cuts = np.flatnonzero(np.diff(anchor) | np.diff(step)) + 1
        first = np.concatenate([[0], cuts])
        last = np.concatenate([cuts, [len(anchor)]]) - 1
        column = anchor[first] - (step[first] + 1) * SPREAD + 1
        yield from zip((first + begin).tolist(), (last + begin).tolist(), (column + begin).tolist())


def _holds(keys: array, key: int) -> bool:
    at = bisect_left(keys, key)
    return at < len(keys) and keys[at] == key


def _split_group(text: bytes, first: int, last: int, column: int, cores: array,
                 wholes: array) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """(first window, last window, first column, core, whole, common) of the parts of a group, in order.

    A group is halved until its core is not in ``cores``, or all its bytes are
    in ``wholes`` and it is common. Equal windows take the same way down.
    """
    digest = xxhash.xxh3_64_intdigest
    parts = [(first, last, column, SPREAD)]
    while parts:
        first, last, column, spread = parts.pop()
        core = digest(text[column + spread - 1:column + MATCH_BYTES])
        # The windows' bytes and where they lie to the core.
        whole = digest(text[first:last + MATCH_BYTES], 1 + first - column)
        shared = _holds(cores, core)
        common = shared and _holds(wholes, whole)
        if common or not shared or spread == 1:
            yield first, last, column, core, whole, common
            continue
        middle = column + (spread + 1) // 2
        if last >= middle:
            parts.append((max(first, middle), last, middle, column + spread - middle))
        if first < middle:
            parts.append((first, min(last, middle - 1), column, middle - column))


def _draw_groups(batches: Iterable[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """The bytes of a random share of all groups."""
    draw = random.Random(TaskContext.get().partitionId()).random
    for part in text_slices(batches, "text"):
        rows = [(text[first:last + MATCH_BYTES], first - column) for text in utf8_texts(part, "text")
                for first, last, column in _window_groups(text) if draw() < share]
        if rows:
            data, shift = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), pa.array(shift, pa.int64())],
                                             names=["bytes", "shift"])


def _list_keys(batches: Iterable[pa.RecordBatch], cores: array) -> Iterator[pa.RecordBatch]:
    """Core and whole of the parts into which ``cores`` split the drawn groups."""
    for batch in batches:
        keys = [part[3:5] for data, shift in zip(batch["bytes"].to_pylist(), batch["shift"].to_pylist())
                for part in _split_group(data, 0, len(data) - MATCH_BYTES, -shift, cores, array("Q"))]
        columns = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], names=["core", "whole"])


def _common_keys(keyed: DataFrame, work_dir: str) -> tuple[array, array]:
    """Sorted hashes of the cores, and of the whole parts, that very many places share.

    Every round halves the groups of the cores found so far. Whatever is common
    as a whole is so in each of its windows, hence a rarer text that shares
    only some of them finds these too.
    """
    spark, share = keyed.sparkSession, SAMPLE_SHARE
    schema = "bytes binary, shift bigint"
    keyed.select("text").mapInArrow(lambda batches: _draw_groups(batches, share), schema).write.parquet(f"{work_dir}/drawn")
    drawn = spark.read.schema(schema).parquet(f"{work_dir}/drawn")
    found = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
    while True:
        cores = array("Q", found[0].tobytes())
        shared = spark.sparkContext.broadcast(cores)
        often = (drawn.mapInArrow(lambda batches, shared=shared: _list_keys(batches, shared.value), "core bigint, whole bigint")
                 .select(F.posexplode(F.array("core", "whole")).alias("kind", "key"))
                 .groupBy("kind", "key").count().where(F.col("count") >= COMMON_IN_SAMPLE).toArrow())
        kind, key = often["kind"].to_numpy(), often["key"].to_numpy().view(np.uint64)
        found = [np.union1d(keys, key[kind == i]) for i, keys in enumerate(found)]
        if len(found[0]) == len(cores):
            return cores, array("Q", found[1].tobytes())


def _count_cores(batches: Iterable[pa.RecordBatch], cores: array, wholes: array) -> Iterator[pa.RecordBatch]:
    """How often the texts of a slice hold each core."""
    for part in text_slices(batches, "text"):
        held = np.array([core for text in utf8_texts(part, "text") for group in _window_groups(text)
                         for _, _, _, core, _, common in _split_group(text, *group, cores, wholes) if not common], np.uint64)
        found, count = np.unique(held, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], names=["core", "n"])


def _list_groups(batches: Iterable[pa.RecordBatch], cores: array, wholes: array,
                 shared_cores: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each different group of a text, with all places where the text holds it.

    Groups whose core is not in the bitmap ``shared_cores`` are left out. Windows that are common come without a core, a row for each length of their runs.
    """
    bitmap, rest = shared_cores.tobytes(), 64 - BITS
    for part in text_slices(batches, "text"):
        owner, rows, places = [], [], []
        for i, text in enumerate(utf8_texts(part, "text")):
            seen: dict[tuple[int | None, int], list[int]] = {}
            runs: list[list[int]] = []
            for group in _window_groups(text):
                for first, last, column, core, whole, common in _split_group(text, *group, cores, wholes):
                    if common:
                        if runs and runs[-1][1] == first - 1:
                            runs[-1][1] = last
                        else:
                            runs.append([first, last])
                    elif not bitmap[core >> rest >> 3] >> (core >> rest & 7) & 1:
                        continue
                    elif (core, whole) in seen:
                        seen[core, whole].append(first)
                    else:
                        seen[core, whole] = [first]
                        rows.append((core, whole, last - first, first - column))
            for first, last in runs:
                if (None, last - first) in seen:
                    seen[None, last - first].append(first)
                else:
                    seen[None, last - first] = [first]
                    rows.append((None, 0, last - first, 0))
            owner += [i] * len(seen)
            places += seen.values()
        if rows:
            core, whole, width, shift = zip(*rows)
            owner = pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(owner), part.column(1).take(owner),
                 pa.array(core, pa.uint64()).view(pa.int64()), pa.array(np.array(whole, np.uint64).view(np.int64)),
                 pa.array(places, pa.list_(pa.int64())), pa.array(width, pa.int64()), pa.array(shift, pa.int64())],
                names=["doc_id", "text_hash", "core", "whole", "places", "width", "shift"])


def window_groups(keyed: DataFrame, work_dir: str) -> DataFrame:
    """Groups of windows (doc_id, text_hash, core, whole, places, width, shift) of which
    only those with the same core can hold equal windows. Without a core: windows known to repeat.

    Cores are counted by their hash alone first, since most occur once.
    """
    context = keyed.sparkSession.sparkContext
    keys = context.broadcast(_common_keys(keyed, work_dir))
    counted = keyed.select("text").mapInArrow(lambda batches: _count_cores(batches, *keys.value), "core bigint, n bigint")
    shared = context.broadcast((*keys.value, mark_hashes(counted.groupBy("core").agg(F.sum("n").alias("n")).where("n > 1"), "core")))
    return keyed.mapInArrow(
        lambda batches: _list_groups(batches, *shared.value),
        f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, text_hash bigint, core bigint, whole bigint, "
        "places array<bigint>, width bigint, shift bigint")


def repeated_columns(aligned: np.ndarray, length: int = MATCH_BYTES) -> np.ndarray:
    """For every text (row) and column, whether the ``length`` bytes from there equal another row's.

    One round per column, last to first: all texts get one byte more in front.
    A stable sort by that byte turns the order of the texts so far into the
    order of the longer ones, and the common prefix of two new neighbours is
    one more than the smallest between their old places.
    """
    count, width = aligned.shape
    columns = np.ascontiguousarray(aligned.T)
    order = np.arange(count)
    common = np.zeros(count + 1, dtype=np.int32)  # of each text with the one before it
    repeated = np.zeros((width, count), dtype=bool)
    for at in range(width - 1, -1, -1):
        symbols = columns[at][order]
        turn = np.argsort(symbols, kind="stable")
        symbols = symbols[turn]
        between = np.minimum.reduceat(common, turn + 1)
        order = order[turn]
        common = np.zeros(count + 1, dtype=np.int32)
        common[1:count] = np.where(symbols[1:] == symbols[:-1], between[:-1] + 1, 0)
        if width - at >= length:
            alike = common >= length
            repeated[at, order] = alike[:-1] | alike[1:]
    return repeated.T


def _order_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by core, with the bytes of their windows, to the repeated runs of windows."""

    def runs(rows: pa.Table) -> pa.RecordBatch:
        width = MATCH_BYTES + SPREAD - 1
        aligned = np.full((rows.num_rows, width), PAD, dtype=np.uint8)
        first, last, column, single = (rows[c].to_numpy() for c in ("first", "last", "column", "single"))
        for i, data in enumerate(rows["bytes"].to_pylist()):
            aligned[i, first[i] - column[i]:first[i] - column[i] + len(data)] = np.frombuffer(data, np.uint8)
        marks = np.zeros((rows.num_rows, width + 2), dtype=np.int8)
        marks[:, 1:-1] = repeated_columns(aligned)
        # Only a text's own windows count: padding may agree too. Texts with a copy repeat in full.
        window = column[:, None] + np.arange(-1, width + 1)
        marks[~single[:, None] | (window < first[:, None]) | (window > last[:, None])] = 0
        edges = np.diff(marks, axis=1)
        row, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"].combine_chunks().take(pa.array(row)), rows["text_hash"].combine_chunks().take(pa.array(row)),
             pa.array(column[row] + start), pa.array(column[row] + end - 1)],
            names=["doc_id", "text_hash", "first", "last"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= COLUMN_TEXTS:
            rows = pa.Table.from_batches(waiting)
            core = rows["core"].to_numpy()
            whole = int(np.searchsorted(core, core[-1]))
            if whole:
                yield runs(rows.slice(0, whole))
                waiting, size = rows.slice(whole).combine_chunks().to_batches(), rows.num_rows - whole
    if size:
        yield runs(pa.Table.from_batches(waiting))


def _cut_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the windows listed in ``groups``, a row each."""
    for part in text_slices(batches, "text"):
        rows = [group | {"doc_id": doc, "text_hash": key, "bytes": text[group["first"]:group["last"] + MATCH_BYTES]}
                for doc, key, text, groups in zip(part["doc_id"].to_pylist(), part["text_hash"].to_pylist(),
                                                  utf8_texts(part, "text"), part["groups"].to_pylist())
                for group in groups]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", part.schema.field("doc_id").type), ("text_hash", pa.int64()), ("core", pa.int64()),
                ("first", pa.int64()), ("last", pa.int64()), ("column", pa.int64()), ("single", pa.bool_()),
                ("bytes", pa.binary())]))


def _remove(batches: Iterable[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        rows = []
        for text, spans in zip(utf8_texts(part, "text"), part["spans"].to_pylist()):
            kept, end, count = [], 0, 0
            for first, width in sorted((first, span["width"]) for span in spans for first in span["places"]):
                if first > end or not count:
                    kept.append(text[end:first])
                    count += 1
                end = max(end, first + width + MATCH_BYTES)
            kept.append(text[end:])
            left = b"".join(kept)
            rows.append((len(text) - len(left), count, hashlib.sha256(left).hexdigest(), left))
        removed, count, digest, left = zip(*rows)
        columns = [part["doc_id"], part["text_hash"], pa.array(removed, pa.int64()), pa.array(count, pa.int64()),
                   pa.array(digest)]
        names = ["doc_id", "text_hash", "n_removed", "n_spans", "kept_sha256"]
        if with_text:
            columns, names = [*columns, pa.array(left, pa.binary())], [*names, "kept"]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = True) -> DataFrame:
    """One row per document: doc_id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``
    and, ``with_text``, the bytes that are ``kept``.

    A byte goes if a string of 400 bytes that covers it also starts anywhere
    else, in the same document or another. Strings never cross documents. A
    null text counts as empty. Rows that repeat both id and text count as
    copies of each other.
    """
    spark = docs.sparkSession
    work_dir = new_work_dir(spark, "repeats")
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    key = f"doc_id {id_type}, text_hash bigint"

    # Known repeats need no other group; a key of their own spreads them.
    groups = (window_groups(keyed, work_dir).withColumn("common", F.col("core").isNull())
              .withColumn("core", F.coalesce("core", F.xxhash64("doc_id", "text_hash", "width"))))
    by_core, by_whole = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    held = F.size("places").cast("bigint")
    counted = (groups.withColumn("copies", F.sum(held).over(by_whole))
               .withColumn("copy", F.row_number().over(by_whole.orderBy("doc_id", "text_hash")))
               .withColumn("met", F.sum(held).over(by_core)).where("common or met > 1"))
    # With no other text around its core, a text that has a copy need not be compared.
    compared = ~F.col("common") & (F.col("met") > F.col("copies")) & (F.col("copy") == 1)
    first = F.col("places")[0]
    listed = counted.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.when(F.col("common") | (F.col("copies") > 1), F.struct("places", "width"))).alias("spans"),
        F.collect_list(F.when(compared, F.struct(
            "core", first.alias("first"), (first + F.col("width")).alias("last"),
            (first - F.col("shift")).alias("column"), (F.col("copies") == 1).alias("single")))).alias("groups"))
    touched = (keyed.withColumnRenamed("doc_id", "id").withColumnRenamed("text_hash", "hash")
               .join(listed, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
               .select("doc_id", "text_hash", "text", "spans", "groups"))
    touched.write.parquet(f"{work_dir}/touched")
    touched = spark.read.schema(touched.schema).parquet(f"{work_dir}/touched")

    windows = touched.where(F.size("groups") > 0).select("doc_id", "text_hash", "text", "groups").mapInArrow(
        _cut_windows, f"{key}, core bigint, first bigint, last bigint, column bigint, single boolean, bytes binary")
    found = (windows.repartition("core").sortWithinPartitions("core")
             .mapInArrow(_order_columns, f"{key}, first bigint, last bigint"))
    more = found.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.collect_list(F.struct(F.array("first").alias("places"), (F.col("last") - F.col("first")).alias("width")))
        .alias("more"))
    none = F.array().cast("array<struct<places:array<bigint>,width:bigint>>")
    marked = (touched.join(more, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
              .select("doc_id", "text_hash", "text", F.concat("spans", F.coalesce("more", none)).alias("spans")))
    kept = ", kept binary" if with_text else ""
    cut = (marked.where(F.size("spans") > 0)
           .mapInArrow(lambda batches: _remove(batches, with_text),
                       f"{key}, n_removed bigint, n_spans bigint, kept_sha256 string{kept}")
           .dropDuplicates(["doc_id", "text_hash"])
           .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"}))
    whole = keyed.select("doc_id", "text_hash", F.octet_length("text").cast("bigint").alias("n_bytes"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("sha256"),
                         *([F.col("text").cast("binary").alias("bytes")] if with_text else []))
    joined = whole.join(cut, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    return joined.select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
        *([F.coalesce("kept", "bytes").alias("kept")] if with_text else []))
