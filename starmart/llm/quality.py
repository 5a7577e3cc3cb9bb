"""Document quality: fixed rules and boosted trees over document statistics.

The trees learn from labelled documents which statistics mark junk. More
symbols, repeated lines or repeated passages can only lower a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, texts
from starmart.llm.boosted_trees import BoostedTrees, train

# Labelled documents used for training at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
# Share of good documents that the trees may reject, measured on held-out labels.
GOOD_LOSS = 0.005
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["n_words", "chars_per_word", "symbols_per_word", "dup_line_share", "repeat_share",
            "upper_share", "digit_share", "punctuation_share", "words_per_line", "distinct_share"]
# Direction in which a feature may move the score.
MONOTONE = {FEATURES.index(f): -1 for f in ("symbols_per_word", "dup_line_share", "repeat_share")}

SPACES = " \t\n\x0b\x0c\r"
# Kinds of bytes: 0 other, 1 capital, 2 digit, 3 punctuation.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[ord("!"):127] = 3
_KINDS[[b for b in range(128) if chr(b).isalpha()]] = 0
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2


def _repeated_words(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True for words in a window of five that occurs twice or more in their own text."""
    covered = np.zeros(len(codes), dtype=bool)
    starts = np.arange(max(0, len(codes) - WINDOW_WORDS + 1))
    starts = starts[owner[starts] == owner[starts + WINDOW_WORDS - 1]]
    window = owner[starts]
    for i in range(WINDOW_WORDS):
        # Number equal beginnings exactly, one more word at a time; drop those that occur once.
        window = np.unique(window * len(codes) + codes[starts + i], return_inverse=True)[1]
        repeated = np.bincount(window, minlength=1)[window] > 1
        starts, window = starts[repeated], window[repeated]
    for i in range(WINDOW_WORDS):
        covered[starts + i] = True
    return covered


def statistics(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(COUNTS, FEATURES) of each text, one row each."""
    numbers: dict[bytes, int] = {}
    codes, rows = [], []
    for text in batch:
        raw = text.encode()
        words = raw.split()
        own = [numbers.setdefault(word, len(numbers)) for word in words]
        codes.append(own)
        lines = [line for line in raw.split(b"\n") if line.strip()]
        kinds = np.bincount(_KINDS[np.frombuffer(raw, dtype=np.uint8)], minlength=4)
        rows.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(raw.count, b"#*$%&|<>")),
                     len(lines) - len(set(lines)), len(lines), len(set(own)), *kinds[1:]))
    table = np.array(rows, dtype=np.int64).reshape(len(batch), 9)
    words = table[:, 0]
    flat = np.fromiter((code for own in codes for code in own), dtype=np.int64, count=int(words.sum()))
    owner = np.repeat(np.arange(len(batch)), words)
    repeated = np.bincount(owner, _repeated_words(flat, owner), len(batch)).astype(np.int64)
    counts = np.column_stack([table[:, :4], repeated])
    some, chars, lines = np.maximum(words, 1), np.maximum(table[:, 1], 1), np.maximum(table[:, 4], 1)
    features = np.column_stack([
        words, table[:, 1] / some, table[:, 2] / some, table[:, 3] / lines, repeated / some,
        table[:, 6] / chars, table[:, 7] / chars, table[:, 8] / chars, words / lines, table[:, 5] / some])
    return counts, features


@dataclass
class QualityModel:
    trees: BoostedTrees
    threshold: float


def fit_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                      sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on up to ``sample_rows`` labelled documents (1 good, 0 junk).

    A fifth of them is held out and sets the threshold: the highest one, 0.5 at
    most, that keeps all but ``GOOD_LOSS`` of the good documents. Without labels
    of both kinds the model keeps everything.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy("doc_id").agg(F.min(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            features = statistics(texts(part, "text"))[1]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(list(features), pa.list_(pa.float64()))],
                names=["doc_id", "_label", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The sample is bounded by sample_rows, so it is broadcast and its statistics are collected.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "_label", "text")
            .mapInArrow(measure, f"doc_id {id_type}, _label double, features array<double>")
            .toArrow().sort_by("doc_id"))
    label = rows["_label"].to_numpy()
    features = np.array(rows["features"].to_pylist(), dtype=float).reshape(len(label), len(FEATURES))
    held = np.arange(len(label)) % 5 == 0
    trees = train(features[~held], label[~held], monotone=MONOTONE)
    good = trees.scores(features[held & (label == 1)])
    if not len(trees.roots) or not len(good):
        return QualityModel(trees, 0.0)
    return QualityModel(trees, float(min(0.5, np.quantile(good, GOOD_LOSS))))


def _judge(batch: list[str], model: QualityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(counts, failed a rule, score, kept) of each text."""
    counts, features = statistics(batch)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
    score = model.trees.scores(features)
    return counts, failed, score, ~failed & (score >= model.threshold)


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id, COUNTS, ``base_failed``, ``kept`` and ``score``.

    A document fails the rules with fewer than ten words, or with over a fifth
    of its words in repeated passages. A null text counts as empty and fails.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            counts, failed, score, kept = _judge(texts(part, "text"), model)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, counts.T), pa.array(failed), pa.array(kept), pa.array(score)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    columns = "".join(f"{c} bigint, " for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"
               "base_failed boolean, kept boolean, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that ``judge_quality`` keeps; no shuffle."""
    at = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield part.filter(pa.array(_judge([t or "" for t in part.column(at).to_pylist()], model)[3]))

    return docs.mapInArrow(keep, docs.schema)
