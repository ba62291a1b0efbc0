"""Packing of tokenized documents into training sequences of a fixed length.

Pieces are placed one after the other into the open sequence that they fill
best. A fixed number of sequences is open at a time. They are kept by their free
space, and an integer with one bit per size tells which sizes there are, so the
best fit is its lowest set bit from the piece's length on. When no sequence has
room and all places are taken, the fullest one is closed for a new one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sealroll.llm.common import Stages, columns
from sealroll.llm.tokens import WordTokens, distinct_words, slices

#: Pieces packed by one task: enough that its last, partly filled sequences hardly count.
TASK_PIECES = 1 << 18


@lru_cache(maxsize=2)
def _word_tokens(tokenizer: bytes) -> WordTokens:
    """Encoder of a worker process, kept for its next tasks."""
    encoder = Tokenizer.from_str(tokenizer.decode())
    return WordTokens(lambda word: encoder.encode(word, add_special_tokens=False).ids)


def token_pieces(
    documents: DataFrame, tokenizer: bytes, key: str = "doc_id", text: str = "text", end_id: int = 1, max_tokens: int = 4096
) -> DataFrame:
    """Encode documents and cut those longer than ``max_tokens``.

    ``tokenizer`` is the content of a JSON file of the ``tokenizers`` library
    for one that drops white space; the words between spaces can then be encoded
    one by one. ``end_id`` follows every document. Returns per piece ``key``,
    ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``
    and ``tokens``, the ids as little-endian unsigned 32-bit numbers. A null or
    empty text is ``end_id`` alone. Other columns are not read.
    """
    encoder = Tokenizer.from_str(tokenizer.decode())
    if encoder.encode("a b", add_special_tokens=False).ids != [i for w in "ab" for i in encoder.encode(w, add_special_tokens=False).ids]:
        raise ValueError("The tokenizer must drop white space")

    def pieces(rows: pa.RecordBatch, encode: WordTokens) -> Iterator[tuple]:
        # Punctuation after a letter is a word of its own, so that fewer words differ.
        texts = pc.replace_substring(pc.fill_null(rows.column(1), ""), "\n", " ")
        words = pc.split_pattern(pc.replace_substring_regex(texts, r"(\pL)([.,] )", r"\1 \2"), " ")
        ids, sizes = encode(*distinct_words(words.flatten()))
        ends = np.cumsum(sizes)[np.cumsum(words.value_lengths().to_numpy()) - 1]
        start = 0
        for key, end in zip(rows.column(0).to_pylist(), ends.tolist(), strict=True):
            document = np.append(ids[start:end], np.array(end_id, "<u4"))
            start = end
            for piece, at in enumerate(range(0, len(document), max_tokens)):
                cut = document[at : at + max_tokens]
                yield key, piece, at, len(cut), cut.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_tokens(tokenizer)
        for batch in batches:
            types = [batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            for rows in slices(batch):
                found = zip(*pieces(rows, encode), strict=True)
                arrays = [pa.array(c, t) for c, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["key", "piece", "start", "length", "tokens"])

    kind = documents.schema[key].dataType.simpleString()
    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = found.mapInArrow(run, f"key {kind}, piece int, start long, length long, tokens binary")
    return found.withColumnRenamed("key", key)


class OpenSequences:
    """Best fit over a fixed number of open sequences."""

    def __init__(self, size: int, places: int) -> None:
        self.size, self.places = size, places
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.rooms = 0
        self.open = 0
        self.started = 0

    def _take(self, room: int) -> int:
        held = self.by_room[room]
        number = held.pop()
        if not held:
            self.rooms ^= 1 << room
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Sequence of a piece and its offset there."""
        if fitting := self.rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.places:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, number = self.size, self.started
            self.started += 1
        left = room - length
        if left:
            self.by_room[left].append(number)
            self.rooms |= 1 << left
            self.open += 1
        return number, self.size - room


def pack(pieces: DataFrame, identity: Sequence[str] = ("doc_id", "piece"), max_tokens: int = 4096, places: int = 1 << 16) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has a column ``length`` from 1 to ``max_tokens``; all columns are
    carried along. The hash of the ``identity`` columns spreads the pieces over
    tasks of about ``TASK_PIECES``. There the longest come first, so that short
    ones fill the gaps they leave; the order is fixed, so a repeated task packs
    alike. Each task has ``places`` open sequences.
    Repeated rows are packed each for itself; an empty table gives an empty one.
    """
    stages = Stages(pieces.sparkSession, "packing")
    pieces = stages.keep(pieces.drop("sequence_id", "offset"))
    tasks = max(1, -(-pieces.count() // TASK_PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(max_tokens, places)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            numbers, offsets = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([batch.column("piece"), pa.array(numbers + first), pa.array(offsets)], names=["piece", "sequence_id", "offset"])

    spread = pieces.select(F.xxhash64(*identity).alias("order"), "length", F.struct(*columns(pieces)).alias("piece"))
    spread = spread.repartition(tasks, "order").sortWithinPartitions(F.desc("length"), "order").drop("order")
    schema = StructType().add("piece", pieces.schema).add("sequence_id", "long").add("offset", "long")
    return stages.keep(spread.mapInArrow(run, schema)).select("piece.*", "sequence_id", "offset")


def training_sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces with their ``tokens`` to one row per sequence.

    Returns ``sequence_id``, ``tokens`` and ``lengths``, the sizes of its pieces in order.
    """
    placed = F.array_sort(F.collect_list(F.struct("offset", "length", "tokens"))).alias("placed")
    joined = F.aggregate("placed", F.lit(b""), lambda tokens, piece: F.concat(tokens, piece.tokens))
    return packed.groupBy("sequence_id").agg(placed).select("sequence_id", joined.alias("tokens"), F.col("placed.length").alias("lengths"))
