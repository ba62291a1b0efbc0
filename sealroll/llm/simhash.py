"""Near-duplicate documents by SimHash fingerprints and Golay-code hashing.

A fingerprint has 64 bits. It is cut into three segments, each read as a word
of the perfect binary Golay code (23 bits, 12 of them information, distance 7).
If two fingerprints differ
in at most three bits, then either one segment is equal and another differs in
at most one bit, or each segment differs in one bit. Of two words that differ in
at most one bit, the codeword nearest to the first lies within distance four of
the second. Each word has one nearest codeword and one to six within distance
four, so keys made of equal segments and indices of near codewords are shared by
every such pair of fingerprints. Groups of equal keys are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sealroll.llm.common import Stages, columns, small
from sealroll.llm.components import connected_components

#: Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Distance that the keys cover.
MAX_DISTANCE = 3
#: Fingerprints of one key that are compared in one group; more are tiled.
TILE = 4096
CHUNK = 1 << 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of one text given as UTF-8; 0 for a text without words.

    A to Z are lowered, words are split at ASCII white space, and each run of
    ``shingle_words`` words counts as often as it occurs. A text with fewer
    words is one run. A bit is set if over half of the runs' hashes set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    width = min(shingle_words, len(words))
    ends = (starts + lengths)[width - 1 :]
    starts = starts[: len(ends)]
    counts = np.zeros(8 * 256, np.int64)
    for at in range(0, len(ends), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(octets.ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``key`` and ``fingerprint`` (a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["key", "fingerprint"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 upper bits, and per remainder the error patterns of up to four bits."""
    remainders = np.zeros(4096, np.int64)
    for high in range(4096):
        rest = high << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        remainders[high] = rest
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            patterns[int(remainders[error >> 11]) ^ (error & 2047)].append(error)
    table = np.array([p + [p[0]] * (6 - len(p)) for p in patterns], np.int64)
    return remainders, table


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``values`` (unsigned 64 bits) and their keys, each key once per row."""
    remainders, patterns = _golay()
    words, near = [], []
    for first, width in SEGMENTS:
        word = ((values >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        errors = patterns[remainders[word >> 11] ^ (word & 2047)]
        words.append(word[:, None])
        near.append((word[:, None] ^ errors) >> 11)
    keys = [number << 36 | words[a] << 12 | near[b] for number, (a, b) in enumerate(permutations(range(3), 2))]
    # The first segment is decoded as by one fingerprint, the others as by the other.
    a, b, c = near
    keys.append(6 << 36 | a << 24 | b[:, :1] << 12 | c[:, :1])
    keys += [6 << 36 | a[:, :1] << 24 | b << 12 | c[:, i : i + 1] for i in range(6)]
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.ones(keys.shape, bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    rows, columns = np.nonzero(first)
    return rows, keys[rows, columns]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys = golay_keys(values.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], names=["key", "fingerprint"])


def stars(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each value to the smallest it reaches within ``distance`` bits a step."""
    label = np.arange(len(values))
    values = np.sort(values)
    while True:
        low = label.copy()
        for at in range(0, len(values), 256):
            linked = np.bitwise_count(values[at : at + 256, None] ^ values[None, :]) <= distance
            low[at : at + 256] = np.where(linked, label[None, :], len(values)).min(axis=1)
        low = low[low]
        if (low == label).all():
            break
        label = low
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def _linked(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            flat = groups.flatten().to_numpy(zero_copy_only=False)
            sizes = groups.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            left, right = [flat[:0]], [flat[:0]]
            for size in np.unique(sizes[sizes <= 32]):
                rows = flat[starts[sizes == size, None] + np.arange(size)]
                for a, b in combinations(range(size), 2):
                    near = np.bitwise_count((rows[:, a] ^ rows[:, b]).view(np.uint64)) <= distance
                    left.append(rows[near, a])
                    right.append(rows[near, b])
            for start, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
                a, b = stars(flat[start : start + size].view(np.uint64), distance)
                left.append(a.view(np.int64))
                right.append(b.view(np.int64))
            pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return run


def near_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within the distance.

    A group of up to 32 fingerprints with one key gives its linked pairs, a
    larger one a star per connected part, so that dense groups give no more
    links than they have members. Groups above ``TILE`` are cut into slots that
    meet pair by pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The keys cover distances from 0 to {MAX_DISTANCE} bits")
    keyed = distinct.select("fingerprint").mapInArrow(_keyed, "key long, fingerprint long")
    keyed = keyed.withColumn("members", F.count("*").over(Window.partitionBy("key"))).where("members > 1")
    slots = F.ceil(F.col("members") / TILE)
    keyed = keyed.withColumn("slots", slots).withColumn("slot", F.pmod(F.xxhash64("fingerprint"), "slots"))
    others = F.when(F.col("slots") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1), lambda x: x != F.col("slot"))
    )
    tiles = keyed.select("key", "fingerprint", "slot", F.explode(others).alias("other"))
    tiles = tiles.select("key", F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j"), "fingerprint")
    tiles = tiles.repartition("key", "i", "j").groupBy("key", "i", "j").agg(F.collect_list("fingerprint").alias("group"))
    return tiles.select("group").mapInArrow(_linked(max_distance), "a long, b long")


def simhash_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose fingerprints are linked by few differing bits.

    Returns per input row ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key reachable by links. Texts that are null
    or without words have fingerprint zero and are linked like any other.
    Rows with a null key get a fingerprint, and a component if others share it.
    Repeated rows are returned as often as they occur. An empty table gives an
    empty one. Other columns of the input are not read.
    """
    stages = Stages(documents.sparkSession, "simhash")
    marked = stages.keep(fingerprints(documents, key, text, shingle_words))
    distinct = stages.keep(marked.groupBy("fingerprint").agg(F.min(key).alias("least_key")))
    found = connected_components(near_fingerprints(distinct, max_distance), stages)
    root = F.coalesce("component", "fingerprint").alias("root")
    rooted = distinct.join(found, distinct.fingerprint == found.node, "left").select("fingerprint", "least_key", root)
    lowest = rooted.groupBy("root").agg(F.min("least_key").alias("component_id"))
    grouped = stages.keep(rooted.join(lowest, "root").select("fingerprint", "component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(grouped, "fingerprint").select(key, digits, "component_id")


def one_per_group(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest key of each group, with all its columns.

    Takes the options of :func:`simhash_groups`. Rows with a null key stay, and
    repeated rows of a kept document stay repeated.
    """
    groups = simhash_groups(documents.where(F.col(key).isNotNull()), key, **options)
    copies = Stages(documents.sparkSession, "simhash").keep(groups.where(F.col(key) != F.col("component_id")).select(key).distinct())
    return documents.join(small(copies), key, "left_anti").select(columns(documents))
