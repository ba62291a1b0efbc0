"""Removal of repeated passages by an index of anchored blocks of words.

Every document is compared with all others at once. Its windows of
``window_words`` words are grouped by the anchor they hold: the run of
``ANCHOR_WORDS`` words with the smallest hash. The windows of one anchor cover
one block of words, and equal passages give equal blocks wherever they stand.
All blocks of all documents are indexed by anchor. A block found earlier in the
index is a repeat whole. Where a repeated passage ends, the blocks around its
end differ from the indexed ones of the same anchor in part; there each single
window is looked up. A word is removed if such a block or window covers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sealroll.llm.common import Stages, text_slices

ANCHOR_WORDS = 6
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Spans:
    """Hashes of any spans of a sequence, from sums over its beginning."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        factors = np.full(len(values) + 1, base, np.uint64)
        factors[0] = 1
        inverse = np.full(len(values) + 1, pow(base, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * np.multiply.accumulate(factors)[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Words:
    """Word hashes of several texts given as joined bytes, and where each text's words begin."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray) -> None:
        letter = np.zeros(len(data) + 1, bool)
        letter[:-1] = ~_SPACE[data]
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        texts = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[texts] = letter[texts]
        starts = np.flatnonzero(begins)
        ends = ~letter
        ends[1:] &= letter[:-1]
        ends[0] = False
        ends[texts[1:]] |= letter[texts[1:] - 1]
        self.hashes = _Spans(_BYTES[data], _BYTE_BASE).hash(starts, np.flatnonzero(ends))
        self.first = np.searchsorted(starts, offsets)
        self.spans = _Spans(self.hashes, _WORD_BASE)


def blocks(offsets: np.ndarray, data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, block hash, text number, first window and number of further windows of all blocks."""
    words = Words(offsets, data)
    total = len(words.hashes)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    starts = np.arange(total)
    starts = starts[starts + window <= words.first[text + 1]]
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    places = np.arange(total - ANCHOR_WORDS + 1)
    anchors = words.spans.hash(places, places + ANCHOR_WORDS)
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, reach = window - ANCHOR_WORDS + 1, 1
    while reach < width:  # minima over `reach` places become minima over up to twice as many
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[starts[1:]] != text[starts[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    begin, end = starts[first], starts[last]
    owner = text[begin]
    return anchors[chosen[first]], words.spans.hash(begin, end + window), owner, begin - words.first[owner], end - begin


def _parsed(window: int):
    """Index rows of documents. A block that a smaller document of the same slice holds has no hash: it is known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, offsets, data in text_slices(batch.column(1)):
                anchor, block, owner, start, more = blocks(offsets, data, window)
                key, at = keys[row + owner], start << 5 | more
                order = np.lexsort((at, key, block))
                leads = np.ones(len(order), bool)
                leads[1:] = block[order][1:] != block[order][:-1]
                lead = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
                known = np.zeros(len(order), bool)
                known[order] = (key[lead] != key[order]) | (at[lead] != at[order])
                anchor[known] = _mixed(key[known].astype(np.uint64) + at[known].astype(np.uint64))
                columns = [pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64), mask=known), pa.array(key), pa.array(at)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "block", "key", "at"])

    return run


def _single_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            spans = batch.column(2)
            for row, end, offsets, data in text_slices(batch.column(1)):
                words = Words(offsets, data)
                own = spans.slice(row, end - row)
                at = own.flatten().to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(end - row), own.value_lengths().to_numpy(zero_copy_only=False))
                more = at & 31
                owner, start = np.repeat(owner, more + 1), np.repeat(at >> 5, more + 1)
                start = start + np.arange(len(start)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
                begin = words.first[owner] + start
                hashes = words.spans.hash(begin, begin + window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(keys[row + owner]), pa.array(start << 5)], names=["passage", "key", "at"]
                )

    return run


def _kept(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                words = (text.as_py() or b"").split()
                parts, at, gone = [], 0, 0
                if spans.is_valid:
                    spans = np.sort(spans.values.to_numpy(zero_copy_only=False))
                    for start, end in zip((spans >> 5).tolist(), ((spans >> 5) + (spans & 31) + window).tolist(), strict=True):
                        parts += words[at:start] if start > at else ()
                        gone += max(0, end - max(at, start))
                        at = max(at, end)
                parts += words[at:]
                totals.append(len(words))
                removed.append(gone)
                kept.append(b" ".join(parts))
            columns = [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", window_words: int = 20) -> DataFrame:
    """Remove every word that stands in a passage which also starts earlier.

    A passage is ``window_words`` (7 to 37) consecutive words, split at ASCII
    white space and compared as they are. Earlier means in a document with a
    smaller key, or sooner in the same one. All passages are judged on the
    input. Returns per row ``key``, ``n_words``, ``n_removed`` and
    ``kept_text``, the kept words joined by single spaces.

    A null text has no words. Texts shorter than a passage, and rows with a
    null key, keep all words; the latter serve as no reference. Repeated rows
    are one document and get the same result each. ``key`` is a whole number;
    other columns are not read.
    """
    if not ANCHOR_WORDS < window_words <= ANCHOR_WORDS + 31:
        raise ValueError(f"window_words must lie between {ANCHOR_WORDS + 1} and {ANCHOR_WORDS + 31}")
    stages = Stages(documents.sparkSession, "passages")
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    named = texts.where("key is not null")
    index = named.mapInArrow(_parsed(window_words), "anchor long, block long, key long, at long").repartition("anchor")
    place = F.rank().over(Window.partitionBy("anchor", "block").orderBy("key", "at"))
    of_anchor = Window.partitionBy("anchor")
    index = index.withColumn("found", F.col("block").isNull() | (place > 1))
    index = index.withColumn("differ", F.min("block").over(of_anchor) != F.max("block").over(of_anchor))
    parsed = stages.keep(index.where("found or differ").select("key", "at", "found"))

    ends = parsed.where("not found").groupBy("key").agg(F.collect_set("at").alias("spans"))
    windows = named.join(ends, "key").select("key", "text", "spans").mapInArrow(_single_windows(window_words), "passage long, key long, at long")
    place = F.rank().over(Window.partitionBy("passage").orderBy("key", "at"))
    single = windows.withColumn("place", place).where("place > 1").select("key", "at")
    spans = parsed.where("found").select("key", "at").union(single).groupBy("key").agg(F.collect_set("at").alias("spans"))
    kept = texts.join(spans, "key", "left").select("key", "text", "spans")
    schema = "key long, n_words long, n_removed long, kept_text string"
    return kept.mapInArrow(_kept(window_words), schema).withColumnRenamed("key", key)
