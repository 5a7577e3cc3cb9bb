"""Benchmark decontamination: find test items inside documents, small edits included.

An item may differ from a passage in a fixed share of its characters. It is
cut into one piece more than that error budget, so at least one piece stands
in the passage unchanged. All pieces are searched in one pass over each text;
every hit proposes a place, and Myers' bit-parallel edit distance decides.
Short items are searched unchanged and as whole words, since with edits or
inside longer words they stand in clean text by chance.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, texts

# Share of an item's characters that may be inserted, deleted or replaced.
ERROR_RATE = 0.08
# Shorter items must stand in the text word for word.
MIN_EDITED_CHARS = 40
# Characters of items searched at a time: bounds the search tables a task holds.
BLOCK_CHARS = 4_000_000
# Scripts that put no space between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf"
                       "\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def fold(text: str) -> str:
    """Lower case, with each white-space character as a space; no character moves."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals have longer lower-case forms
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    for space in "\t\n\x0b\x0c\r\x85\xa0\u2028\u2029":
        low = low.replace(space, " ")
    return low


def inside_word(text: str, at: int) -> bool:
    """Whether a cut before the character ``at`` goes through a word."""
    if not 0 < at < len(text):
        return False
    before, after = (unicodedata.category(c)[0] for c in text[at - 1:at + 1])
    if after == "M":  # an accent or vowel sign belongs to the character before it
        return True
    return before in "LMN" and after in "LN" and not _UNSPACED.search(text, at - 1, at + 1)


class Pattern:
    """An item prepared for approximate search."""

    def __init__(self, text: str, budget: int):
        self.text, self.budget = text, budget
        self.forward, self.backward = self._masks(text), self._masks(text[::-1])

    @staticmethod
    def _masks(text: str) -> dict[str, int]:
        masks: dict[str, int] = defaultdict(int)
        for i, c in enumerate(text):
            masks[c] |= 1 << i
        return dict(masks)

    def _nearest_end(self, masks: dict[str, int], text: str) -> tuple[int, int]:
        """(distance, end) of the text passage closest to the item; the first such end."""
        ones = (1 << len(self.text)) - 1
        top = 1 << (len(self.text) - 1)
        plus, minus, score = ones, 0, len(self.text)
        best = (score, 0)
        for end, c in enumerate(text, 1):
            equal = masks.get(c, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up = minus | (ones & ~(horizontal | plus))
            down = plus & horizontal
            if up & top:
                score += 1
            elif down & top:
                score -= 1
                if score < best[0]:
                    best = (score, end)
            up, down = (up << 1) & ones, (down << 1) & ones
            plus, minus = down | (ones & ~(vertical | up)), up & vertical
        return best

    def find(self, text: str, start: int) -> tuple[int, int, int] | None:
        """(distance, start, end) of the best passage that starts about at ``start``."""
        if text.startswith(self.text, max(start, 0)) and start >= 0:
            return 0, start, start + len(self.text)
        low = max(0, start - self.budget)
        window = text[low:start + len(self.text) + self.budget]
        distance, end = self._nearest_end(self.forward, window)
        if distance > self.budget:
            return None
        _, length = self._nearest_end(self.backward, window[:end][::-1])
        return distance, low + end - length, low + end


class Searcher:
    """All items of a block: one automaton over their pieces."""

    def __init__(self, items: tuple[str, ...], error_rate: float):
        self.patterns = [Pattern(text, int(len(text) * error_rate) if len(text) >= MIN_EDITED_CHARS else 0)
                         for text in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, pattern in enumerate(self.patterns):
            pieces, length = pattern.budget + 1, len(pattern.text)
            for i in range(pieces):
                first, end = i * length // pieces, (i + 1) * length // pieces
                places[pattern.text[first:end]].append((number, first))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        if places:
            self.pieces.make_automaton()
        self.empty = not places

    def search(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item found: (distance, start, end) of its closest passage, the first of equals."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, list[int]] = defaultdict(list)
        for last, (size, found) in () if self.empty else self.pieces.iter(text):
            for number, offset in found:
                start = last - size + 1 - offset
                pattern = self.patterns[number]
                if len(pattern.text) < MIN_EDITED_CHARS:  # its only piece is the whole item
                    if number not in best and not inside_word(text, start) and not inside_word(text, last + 1):
                        best[number] = 0, start, last + 1
                    continue
                # Hits of other pieces of the same passage propose about the same start.
                if any(abs(start - t) * 2 <= pattern.budget for t in tried[number][-4:]):
                    continue
                tried[number].append(start)
                match = pattern.find(text, start)
                if match and (number not in best or match < best[number]):
                    best[number] = match
        return best


@lru_cache(maxsize=1)
def _searcher(items: tuple[str, ...], error_rate: float) -> Searcher:
    return Searcher(items, error_rate)


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    block, size = [], 0
    for item, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        folded = fold(text.strip())
        if not folded:
            continue
        # Short items count as longer ones, which bounds the number of items too.
        chars = max(len(folded), MIN_EDITED_CHARS)
        if block and size + chars > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, folded))
        size += chars
    if block:
        yield block


def contaminated_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                          doc_text: str = "text", item_id: str = "item_id", item_text: str = "text",
                          error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document and benchmark item found in it: both ids, ``edits``,
    ``start`` and ``end`` (characters of the document, end exclusive) of the closest passage.

    Case and kinds of white space do not count as edits. Null and empty texts
    match nothing. Items under ``MIN_EDITED_CHARS`` characters are found without
    edits only, from the start of a word to the end of one. Items that
    repeat are each reported. The items are a stated query set: they are
    searched in blocks of ``BLOCK_CHARS`` characters, one pass over the
    documents each.
    """
    spark = docs.sparkSession
    doc_type = docs.schema[doc_id].dataType.simpleString()
    item_type = items.schema[item_id].dataType.simpleString()
    schema = f"`{doc_id}` {doc_type}, _item bigint, edits int, start bigint, end bigint"
    source = docs.select(doc_id, F.col(doc_text).alias("_text")).where(F.length("_text") > 0)
    result = None
    for block in _item_blocks(items, item_id, item_text):
        shared = spark.sparkContext.broadcast(tuple(text for _, text in block))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = _searcher(shared.value, error_rate)
            for part in text_slices(batches, "_text"):
                row, found = [], []
                for i, text in enumerate(texts(part, "_text")):
                    for number, match in searcher.search(fold(text)).items():
                        row.append(i)
                        found.append((number, *match))
                columns = list(zip(*found)) if found else [(), (), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int32())),
                     *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64())))],
                    names=[doc_id, "_item", "edits", "start", "end"])

        numbers = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(block)],
                                        f"_item bigint, `{item_id}` {item_type}")
        # At most BLOCK_CHARS / MIN_EDITED_CHARS rows.
        part = (source.mapInArrow(search, schema).join(F.broadcast(numbers), "_item")
                .select(doc_id, item_id, "edits", "start", "end"))
        result = part if result is None else result.unionByName(part)
    if result is None:
        return spark.createDataFrame(
            [], f"`{doc_id}` {doc_type}, `{item_id}` {item_type}, edits int, start bigint, end bigint")
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                      **options) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark item was found."""
    found = contaminated_passages(docs, items, doc_id=doc_id, **options).select(doc_id).distinct()
    return docs.join(found, doc_id, "left_anti").select(docs.columns)
