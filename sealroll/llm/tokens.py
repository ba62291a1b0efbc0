"""Token ids of texts, with each distinct word encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once inside a task.
SLICE_BYTES = 4 << 20


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file of ``folder``, by default of ``TOKENIZER_DIR``.

    It is read where the job is started and sent with the tasks, so executors
    need no copy of the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def slices(batch: pa.RecordBatch, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut a batch of keys and texts into runs of rows with about ``size`` or ``SLICE_BYTES`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(ends, ends[row] - sizes[row] + (size or SLICE_BYTES), "right"))
        end = max(end, row + 1)
        yield batch.slice(row, end - row)
        row = end


class WordTokens:
    """Token ids of words, kept between calls so that a word is seldom encoded twice.

    ``encode`` gives the ids of one word. The cache starts anew when it holds
    more than ``capacity`` words.
    """

    def __init__(self, encode: Callable[[str], list[int]], capacity: int = 1 << 19) -> None:
        self.encode, self.capacity = encode, capacity
        self.known: dict[str, bytes] = {}

    def __call__(self, distinct: list[str], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``at`` these places of ``distinct`` in order, and how many each has."""
        if len(self.known) > self.capacity:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        self.known.update((w, np.array(self.encode(w), "<u4").tobytes()) for w in new)
        found = [self.known[w] for w in distinct]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        starts, sizes = starts[at], sizes[at]
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return ids[places], sizes


def distinct_words(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Distinct words, and the place of every word among them."""
    coded = words.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()
