"""Alignment of two tokenizers' tokens by the bytes they cover.

Both tokenizations cover the same bytes. The tokens of both are sorted by start,
and a running maximum of their ends shows where groups break: where the next
start reaches it, both end. Within groups every overlapping pair is a link.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sealroll.llm.common import Stages
from sealroll.llm.tokens import WordTokens, distinct_words, slices

#: No token of either kind reaches from another character across a space.
BREAK = re.compile(r"(?<=\S) (?=[\s\S])")
#: Text aligned at once: each byte takes about a hundred in the arrays of its tokens.
SLICE_BYTES = 1 << 19
#: Pairs of token ids that are broadcast, the most frequent ones; rarer ones are joined by shuffle.
FREQUENT_PAIRS = 1 << 20


def _byte_level_bytes(encoder: Tokenizer) -> list[bytes]:
    """Bytes of every id of a byte-level tokenizer.

    Printable Latin-1 characters stand for their own byte, and the characters
    from U+0100 on for the other bytes in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    octets = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
    tokens = [encoder.id_to_token(i) or "" for i in range(encoder.get_vocab_size())]
    return [bytes(octets.get(c, 0) for c in t) for t in tokens]


def _piece_bytes(encoder: SentencePieceProcessor) -> list[bytes]:
    pieces = [(i, encoder.id_to_piece(i)) for i in range(encoder.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


class _Side:
    """One tokenizer: ids of words with a space before them, and the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], octets: list[bytes]) -> None:
        def checked(word: str) -> list[int]:
            ids = encode(word)
            return ids if b"".join([octets[i] for i in ids]) == f" {word}".encode() else []

        self.tokens = WordTokens(checked, capacity=1 << 18)
        self.sizes = np.array(list(map(len, octets)))


@lru_cache(maxsize=1)
def _sides(byte_level: bytes, pieces: bytes) -> tuple[_Side, _Side]:
    """Both tokenizers of a worker process, kept for its next tasks."""
    a = Tokenizer.from_str(byte_level.decode())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=pieces)
    return (
        _Side(lambda word: a.encode(f" {word}", add_special_tokens=False).ids, _byte_level_bytes(a)),
        _Side(lambda word: b.encode(word, num_threads=1), _piece_bytes(b)),
    )


def coalesced(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of A and of B, given the ends of tokens that cover the same bytes."""
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    side = np.arange(len(ends)) >= len(ends_a)
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reached[:-1]]))
    return group[: len(ends_a)], group[len(ends_a) :]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in A and B of all pairs of tokens that share a byte."""
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    first = np.searchsorted(ends_b, starts_a, "right")
    n = np.searchsorted(starts_b, ends_a, "left") - first
    left = np.repeat(np.arange(len(ends_a)), n)
    return left, np.arange(len(left)) + np.repeat(first - np.cumsum(n) + n, n)


@lru_cache(maxsize=1)
def _digits(size: int) -> np.ndarray:
    """Ids as text, followed by a comma, a bar or a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)


def _aligned(rows: pa.RecordBatch, a: _Side, b: _Side) -> list[pa.Array]:
    """Columns of :func:`token_alignments` after the key."""
    n = len(rows)
    words = [BREAK.split(t) if t else [] for t in rows.column(1).to_pylist()]
    row = np.repeat(np.arange(n), list(map(len, words)))
    coded = distinct_words(pa.array([w for text in words for w in text], pa.string()))
    (ids_a, sizes_a), (ids_b, sizes_b) = a.tokens(*coded), b.tokens(*coded)
    # A word without tokens is one that a tokenizer changes, and spoils its text.
    whole = np.bincount(row[(sizes_a == 0) | (sizes_b == 0)], minlength=n) == 0
    row_a, row_b = np.repeat(row, sizes_a), np.repeat(row, sizes_b)
    ids_a, row_a = ids_a[whole[row_a]].astype(np.int64), row_a[whole[row_a]]
    ids_b, row_b = ids_b[whole[row_b]].astype(np.int64), row_b[whole[row_b]]
    n_a, n_b = np.bincount(row_a, minlength=n), np.bincount(row_b, minlength=n)
    if not len(ids_a):
        none = pa.array(np.zeros(n, np.int64))
        links = pa.array([[]] * n, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])))
        return [none, none, none, pa.array([""] * n), links]
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    group_a, group_b = coalesced(ends_a, ends_b)
    n_groups = np.bincount(row_a[np.append(True, group_a[1:] != group_a[:-1])], minlength=n)

    # In the text of groups a token of A follows the B tokens of earlier groups, one of B the A tokens of its own as well.
    place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a, "left")
    place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")
    vocabulary = max(len(a.sizes), len(b.sizes))
    marked = np.empty(len(ids_a) + len(ids_b), np.int64)
    marked[place_a] = ids_a + vocabulary * np.append(group_a[1:] != group_a[:-1], True)
    marked[place_b] = ids_b + 2 * vocabulary * np.append(group_b[1:] != group_b[:-1], True)
    shown = _digits(vocabulary)[marked].tolist()
    stops = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(shown[i:j])[:-1] for i, j in zip([0, *stops[:-1]], stops, strict=True)]

    left, right = overlaps(ends_a, ends_b)
    pairs = (row_a[left] * len(a.sizes) + ids_a[left]) * len(b.sizes) + ids_b[right]
    pairs, copies = np.unique(pairs, return_counts=True)
    pairs, id_b = np.divmod(pairs, len(b.sizes))
    row, id_a = np.divmod(pairs, len(a.sizes))
    fields = [pa.array(id_a.astype(np.int32)), pa.array(id_b.astype(np.int32)), pa.array(copies)]
    bounds = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
    links = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))
    return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups), links]


def token_alignments(documents: DataFrame, byte_level: bytes, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers give for a space and the text.

    ``byte_level`` is a JSON file of the ``tokenizers`` library for a byte-level
    tokenizer (A), ``pieces`` a ``sentencepiece`` model that adds the space
    itself (B). Returns per row ``key``, the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, the ``groups`` as text such as ``5,7|3;8|1,2`` (ids of
    A, then of B) and ``links``: pairs of ids ``a``, ``b`` that overlap ``n`` times.

    Texts that are null or empty, or that a tokenizer does not give back byte by
    byte, have no tokens. Strings of special tokens are ordinary text. Other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(byte_level, pieces)
        for batch in batches:
            for rows in slices(batch, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([rows.column(0), *_aligned(rows, *sides)], names=names)

    names = ["key", "n_a", "n_b", "n_groups", "groups", "links"]
    kind = documents.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: long>>"
    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)
    return found.withColumnRenamed("key", key)


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """Replace ``links`` by how far the whole corpus supports them.

    ``n_links`` is their number; ``n_best`` those whose pair of ids is the most
    frequent one of its B id in all rows, ties included; ``count_sum`` the sum of
    their pairs' frequencies.

    The ``FREQUENT_PAIRS`` most frequent pairs or fewer are broadcast. They make
    up nearly all links, so that only few rows are left to join by shuffle.
    """
    stages = Stages(alignments.sparkSession, "alignment")
    rows = stages.keep(alignments.withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.inline("links"))
    counts = stages.keep(links.groupBy("a", "b").agg(F.sum("n").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = stages.keep(counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")))

    magnitude = F.floor(F.log2("count"))
    least, held, total = 0, 0, 0
    for level, n in counts.groupBy(magnitude.alias("level")).count().orderBy(F.desc("level")).collect():
        total += n
        if total <= FREQUENT_PAIRS:
            least, held = level, total
    frequent = F.broadcast(counts.where(magnitude >= least)) if held else counts.limit(0)
    sums = [F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    found = links.join(frequent, ["a", "b"]).groupBy("row").agg(*sums)
    if held < total:
        rare = links.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(counts.where(magnitude < least) if held else counts, ["a", "b"])
        names = ["n_links", "n_best", "count_sum"]
        found = found.union(rare.groupBy("row").agg(*sums)).groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    return rows.drop("links").join(found, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
