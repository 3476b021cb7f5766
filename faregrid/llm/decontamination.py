"""Find benchmark passages in documents, also slightly edited ones.

Texts are compared as runs of letters and digits (lower case, without white
space and ASCII punctuation), so layout does not matter.  A passage of m
characters with at most e edits still shares ``m - q + 1 - q * e`` of its
q-grams with the original, and all of them lie within e diagonals.  So the
shared q-grams are counted in bands of diagonals, each overlapping the next by
half; bands that reach the bound are aligned with the passage in a band of the
same width, and kept when the edit distance is within the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.frames import rows_with_ids, stored

#: Bytes in a q-gram.
Q = 12
#: Edits allowed per byte of the passage.
EDIT_SHARE = 0.05
#: Shorter passages (letters and digits only) occur in ordinary text by chance and are not searched.
MIN_PASSAGE_BYTES = 40
#: Passages are searched in groups of up to this many bytes, which bounds what is broadcast.
MAX_GROUP_BYTES = 16_000_000

_DROPPED = bytes(c for c in range(128) if not chr(c).isalnum())
_KEPT = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_BLOCK_BYTES = 1 << 19
_FILTER_BITS = 22


def squeeze(text: str | None) -> bytes:
    """Lower-case letters and digits of a text as UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, _DROPPED)


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position, from two overlapping 8-byte words."""
    n = len(data) - Q + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    return eight[:n] * np.uint64(0x9E3779B97F4A7C15) ^ eight[Q - 8 : Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of all passages, sorted, with the passage and position of each."""

    item_ids: list
    passages: list[bytes]
    grams: np.ndarray
    items: np.ndarray
    positions: np.ndarray
    filter: np.ndarray

    @classmethod
    def build(cls, items: list[tuple]) -> PassageIndex:
        """Index (item_id, text) pairs; passages that are too short are left out."""
        kept = [(i, p) for i, p in ((i, squeeze(t)) for i, t in items) if len(p) >= MIN_PASSAGE_BYTES]
        grams = [_grams(np.frombuffer(p, np.uint8)) for _, p in kept]
        every = np.concatenate([np.zeros(0, np.uint64), *grams])
        owner = np.repeat(np.arange(len(kept)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(every, kind="stable")
        flags = np.zeros(1 << _FILTER_BITS, dtype=bool)
        flags[every >> np.uint64(64 - _FILTER_BITS)] = True
        return cls([i for i, _ in kept], [p for _, p in kept], every[order], owner[order], place[order].astype(np.int64), flags)

    def shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in ``data``, passage numbers and positions in them, for every q-gram in common."""
        grams = _grams(data)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        where = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum()) if len(count) else first
        return np.repeat(at, count), self.items[where], self.positions[where]

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(passage number, start, end, edits) of each passage found in squeezed text, the best place of each."""
        found: dict[int, tuple[int, int, int]] = {}
        overlap = 2 * max(map(len, self.passages), default=0)
        for start in range(0, max(1, len(data)), _BLOCK_BYTES):
            block = np.frombuffer(data[start : start + _BLOCK_BYTES + overlap], np.uint8)
            at, item, position = self.shared(block)
            for i in np.flatnonzero(np.bincount(item, minlength=1)) if len(item) else ():
                m = len(self.passages[i])
                budget = int(EDIT_SHARE * m)
                own = item == i
                if own.sum() < m - Q + 1 - Q * budget:
                    continue
                diagonal, place = (at - position)[own], position[own]
                width = 2 * budget + 1
                for shift in (0, width):  # bands of twice the width, overlapping by half
                    band = (diagonal + shift) // (2 * width)
                    pairs = np.unique(np.stack((band, place)), axis=1)  # a repeated q-gram counts once
                    bands, counts = np.unique(pairs[0], return_counts=True)
                    for b in bands[counts >= m - Q + 1 - Q * budget]:
                        low = int(b) * 2 * width - shift
                        edits, end = banded_distance(self.passages[i], block, low - budget, low + 2 * width + budget)
                        if edits <= budget and (i not in found or edits < found[i][2]):
                            found[i] = (start + end - m, start + end, edits)
        for i, (low, high, edits) in sorted(found.items()):
            yield i, max(0, low), high, edits


def banded_distance(passage: bytes, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """The least edits that turn ``passage`` into a stretch of ``text`` on diagonals ``low`` to ``high``, and its end.

    Row i holds, for each diagonal d, the distance of the first i bytes of the
    passage from a stretch that ends before ``text[i + d]``.
    """
    width, n = high - low + 1, len(text)
    steps = np.arange(width)
    ends = low + steps
    row = np.where((ends >= 0) & (ends <= n), 0, len(passage) + 1)
    padded = np.zeros(len(passage) + width + 1, np.int16) - 1
    a, b = max(0, low), min(n, low + len(padded))
    if a < b:
        padded[a - low : b - low] = text[a:b]
    for i, byte in enumerate(passage):
        change = row + (padded[i : i + width] != byte)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)  # a byte of the passage is missing in the text
        row = np.minimum.accumulate(change - steps) + steps  # bytes of the text are not in the passage
    best = int(row.argmin())
    return int(row[best]), min(n, low + best + len(passage))


def _place(text: str, start: int, end: int) -> tuple[int, int]:
    """Characters of ``text`` that squeezed bytes ``start`` to ``end`` come from."""
    lower = text.lower()
    kept = np.flatnonzero(_KEPT[np.frombuffer(data := lower.encode("utf-8", "surrogatepass"), np.uint8)])
    first, last = kept[start], kept[min(end, len(kept)) - 1]
    count = lambda upto: len(data[:upto].decode("utf-8", "ignore"))
    return min(count(first), len(text)), min(count(last) + 1, len(text))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages found in whole document texts.

    ``benchmark`` has ``item_id, text``.  Returns one row per document row and
    passage in it: ``doc_id, item_id, start_char, end_char, edits``, the place
    of its best match.  Null and empty texts on either side match nothing,
    nor do passages under ``MIN_PASSAGE_BYTES``.  Repeated passages each get
    their rows.  Other columns are ignored.
    """
    size = F.sum(F.octet_length("text"))
    groups = 1 + int(benchmark.agg(size).first()[0] or 0) // MAX_GROUP_BYTES
    key = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    spark, item_type = documents.sparkSession, benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for group in range(groups):
        rows = benchmark.filter(key == group).select("item_id", "text").orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(PassageIndex.build([tuple(r) for r in rows]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            known = index.value
            for batch in batches:
                out = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    if text:
                        out += [
                            (doc_id, known.item_ids[i], *_place(text, low, high), edits)
                            for i, low, high, edits in known.matches(squeeze(text))
                        ]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "start_char", "end_char", "edits"])

        part = documents.select("doc_id", "text").mapInPandas(
            search, f"doc_id long, item_id {item_type}, start_char long, end_char long, edits long"
        )
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage.  Null texts stay."""
    key = F.xxhash64("text")
    found = find_passages(documents.select(key.alias("doc_id"), "text"), benchmark)
    found = stored(found.select(F.col("doc_id").alias("_text_key")).distinct(), "contaminated")
    return rows_with_ids(documents.withColumn("_text_key", key), found, found.count(), "_text_key", "left_anti").drop("_text_key")
