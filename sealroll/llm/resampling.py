"""Resampling of documents towards a target by importance weights of hashed n-grams.

A document's weight is the log ratio of the target's and the corpus's share of
each of its n-grams, hashed into buckets. Separators cut words, and a newline
is one, so n-grams within a line depend on that line alone. The corpus is
therefore counted by segments: equal lines are grouped first, the n-grams of a
distinct line are counted once and multiplied by its occurrences, and the few
n-grams that reach across line ends are added from the words around them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealroll.llm.common import Stages, columns, small

#: ASCII bytes that are no letter or digit separate words; A to Z are lowered.
LOWERED = bytes(ord(" ") if b < 128 and not chr(b).isalnum() else b for b in range(256)).lower()
LOWERED_LINES = LOWERED[:10] + b"\n" + LOWERED[11:]
#: Words hashed at once, and bytes of a text that are split into words at once.
CHUNK_WORDS = 1 << 18
CHUNK_BYTES = 1 << 20


def _zero_byte_tables() -> np.ndarray:
    """Effect of appending zero bytes to a CRC-32, by digit of their number to base 256 and by byte of the CRC."""
    octet = np.arange(256, dtype=np.uint32)
    one = octet.copy()
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1)
    append: Callable[[np.ndarray], np.ndarray] = lambda crc: one[crc & 255] ^ crc >> 8
    tables = np.empty((4, 256, 4, 256), np.uint32)
    for digit in range(4):
        tables[digit, 0] = octet << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        for n in range(1, 256):
            tables[digit, n] = append(tables[digit, n - 1])
        last, step = tables[digit, 255], append
        append = lambda crc, last=last, step=step: step(_looked_up(last, crc))
    return tables


def _looked_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0, crc & 255] ^ table[1, crc >> 8 & 255] ^ table[2, crc >> 16 & 255] ^ table[3, crc >> 24]


class NgramHasher:
    """CRC-32 of runs of words joined by spaces, from the CRC-32 of each word."""

    def __init__(self, max_words: int) -> None:
        self.max_words = max_words
        self.tables = _zero_byte_tables()

    def _append(self, crc: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """CRCs after as many zero bytes as ``sizes`` says."""
        for table in self.tables:
            flat, at = table.reshape(-1), (sizes & 255) << 10
            crc = flat[at + (crc & 255)] ^ flat[at + 256 + (crc >> 8 & 255)] ^ flat[at + 512 + (crc >> 16 & 255)] ^ flat[at + 768 + (crc >> 24)]
            sizes = sizes >> 8
            if not sizes.any():
                break
        return crc

    def __call__(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """For 1, 2, ... words the hashes of all runs, in order of their last word."""
        single = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        yield single
        spaced = self._append(np.full(len(words), zlib.crc32(b" "), np.uint32), sizes) ^ single
        run = single
        for n in range(1, min(self.max_words, len(words))):
            run = self._append(run[:-1], sizes[n:] + 1) ^ spaced[n:]
            yield run


def _word_chunks(texts: Iterator[bytes], context: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Words, the number of their text and how many words a run can reach back, in chunks of bounded size.

    Where a long text is cut, the next part repeats ``context`` words. They
    reach -1 words back, as runs that end there are in the part before.
    """
    words: list[bytes] = []
    spans: list[tuple[int, int, int]] = []

    def chunk() -> tuple[list[bytes], np.ndarray, np.ndarray]:
        rows, sizes, old = np.array(spans, np.int64).reshape(-1, 3).T
        at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return words, np.repeat(rows, sizes), np.where(at < np.repeat(old, sizes), -1, at)

    for row, text in enumerate(texts):
        at, before = 0, []
        while at < len(text):
            end = text.find(b" ", at + CHUNK_BYTES)
            end = len(text) if end < 0 else end
            part = before + text[at:end].split()
            words += part
            spans.append((row, len(part), len(before)))
            before, at = part[-context:] if context else [], end
            if len(words) >= CHUNK_WORDS:
                yield chunk()
                words, spans = [], []
    if words:
        yield chunk()


def _texts(column: pa.Array, table: bytes = LOWERED) -> Iterator[bytes]:
    return ((x.as_py() or b"").translate(table) for x in column.cast(pa.large_binary()))


def _edges(line: bytes, context: int) -> list[bytes]:
    """The words of a line that runs across its ends can hold."""
    words = line.split(None, 2 * context)
    return words if len(words) <= 2 * context else words[:context] + line.rsplit(None, context)[-context:]


def _counted(counts: np.ndarray) -> pa.RecordBatch:
    found = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found].astype(np.int64))], names=["bucket", "n"])


def _line_counts(max_words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, counts = NgramHasher(max_words), np.zeros(buckets)
        for batch in batches:
            copies = batch.column(1).to_numpy(zero_copy_only=False)
            for words, row, back in _word_chunks(_texts(batch.column(0)), max_words - 1):
                for n, runs in enumerate(hashed(words)):
                    whole = back[n:] >= n
                    counts += np.bincount(runs[whole] % buckets, copies[row[n:][whole]], buckets)
        yield _counted(counts)

    return run


def _crossing_counts(max_words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, counts = NgramHasher(max_words), np.zeros(buckets)

        def add(words: list[bytes], places: list[tuple[int, int, int]]) -> None:
            text, line, size = np.array(places, np.int64).reshape(-1, 3).T
            text, line = np.repeat(text, size), np.repeat(line, size)
            for n, runs in enumerate(hashed(words)):
                crossing = (text[: len(runs)] == text[n:]) & (line[: len(runs)] != line[n:])
                np.add(counts, np.bincount(runs[crossing] % buckets, minlength=buckets), out=counts)

        for batch in batches:
            words, places = [], []
            for row, text in enumerate(_texts(batch.column(0), LOWERED_LINES)):
                for number, line in enumerate(text.split(b"\n")):
                    edges = _edges(line, max_words - 1)
                    words += edges
                    places.append((row, number, len(edges)))
                if len(words) >= CHUNK_WORDS:
                    add(words, places)
                    words, places = [], []
            if words:
                add(words, places)
        yield _counted(counts)

    return run


def ngram_counts(documents: DataFrame, text: str = "text", max_words: int = 3, buckets: int = 10_000) -> DataFrame:
    """How many n-grams of 1 to ``max_words`` words fall into each ``bucket``: its number and ``n``.

    Buckets without n-grams are left out. Null and empty texts have none.
    """
    texts = documents.select(F.col(text).alias("text")).where(F.length("text") > 0)
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("copies"))
    parts = lines.mapInArrow(_line_counts(max_words, buckets), "bucket long, n long")
    if max_words > 1:
        parts = parts.union(texts.mapInArrow(_crossing_counts(max_words, buckets), "bucket long, n long"))
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, text: str = "text", max_words: int = 3, buckets: int = 10_000) -> np.ndarray:
    """Thousandths by which an n-gram of each bucket speaks for the target, smoothed by one per bucket.

    The result has one number per bucket, whatever the size of the tables.
    """
    counts = np.zeros((2, buckets))
    for side, table in zip(counts, (documents, target), strict=True):
        for bucket, n in ngram_counts(table, text, max_words, buckets).collect():
            side[bucket] = n
    corpus, wanted = counts
    ratio = (wanted + 1) * (corpus.sum() + buckets) / ((corpus + 1) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(gains: np.ndarray, max_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = NgramHasher(max_words)
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, batch.num_rows))
            for words, row, back in _word_chunks(_texts(batch.column(1)), max_words - 1):
                n_words += np.bincount(row[back >= 0], minlength=batch.num_rows)
                for n, runs in enumerate(hashed(words)):
                    whole = back[n:] >= n
                    last = row[n:][whole]
                    n_features += np.bincount(last, minlength=batch.num_rows)
                    weight += np.bincount(last, gains[runs[whole] % len(gains)], batch.num_rows)
            numbers = [pa.array(x.astype(np.int64)) for x in (n_words, n_features, weight)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers], names=["key", "n_words", "n_features", "weight"])

    return run


def importance_ranks(
    documents: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 5,
    min_words: int = 20,
    max_words: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    Only documents of at least ``min_words`` words are drawn. Each adds Gumbel
    noise, derived from ``seed`` and its key, to its weight; taking the highest
    scores then samples without replacement in proportion to importance.

    Returns per row ``key``, ``n_words``, ``n_features``, ``weight``, ``score``
    and ``rank`` (1 for the highest score, null for rows not drawn). Ties go to
    the smaller key. Null and empty texts have no features and weight 0. A null
    key counts as empty text in the noise. Repeated rows are drawn each for
    itself. Empty tables give an empty result, and an empty target is allowed.
    Other columns are not read.
    """
    stages = Stages(documents.sparkSession, "resampling")
    gains = bucket_gains(documents, target, text, max_words, buckets)
    kind = documents.schema[key].dataType.simpleString()
    weighed = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    weighed = weighed.mapInArrow(_weighed(gains, max_words), f"key {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    scored = stages.keep(weighed.withColumn("score", F.col("weight") + noise))

    drawn = scored.where(F.col("n_words") >= min_words).orderBy(F.desc("score"), "key")
    # Sorted partitions follow each other; a row's rank is its place in its own plus the rows before it.
    place = F.monotonically_increasing_id()
    drawn = stages.keep(drawn.withColumn("place", place))
    sizes = drawn.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    total = sum(n for _, n in sizes)
    before = np.cumsum([0] + [n for _, n in sizes])[:-1].tolist()
    offsets = documents.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=True)], "part long, before long")
    drawn = drawn.join(F.broadcast(offsets), F.shiftright("place", 33) == F.col("part"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    rank = F.when(rank <= percent * total // 100, rank)
    fields = ["key", "n_words", "n_features", "weight", "score"]
    rest = scored.where(F.col("n_words") < min_words).select(*fields, F.lit(None).cast("long").alias("rank"))
    return drawn.select(*fields, rank.alias("rank")).union(rest).withColumnRenamed("key", key)


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; takes the options of :func:`importance_ranks`.

    Rows with a null key are not drawn. Repeated rows stay repeated.
    """
    named = documents.where(F.col(key).isNotNull())
    ranks = importance_ranks(named, target, key, **options)
    drawn = Stages(documents.sparkSession, "resampling").keep(ranks.where("rank is not null").select(key).distinct())
    return documents.join(small(drawn), key, "left_semi").select(columns(documents))
