"""Helpers shared by the corpus operators: tables, stages and text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.session import new_run_dir

#: Text handled at once inside a task, so that temporary arrays stay small.
SLICE_BYTES = 2 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def columns(df: DataFrame) -> list[Column]:
    """All columns of a table, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in df.columns]


class Stages:
    """Intermediate tables of one run, in the shared folder of the session.

    A stage is written once and read back. That cuts the lineage: a lost
    executor costs only the tasks it ran, and readers of a stage never repeat
    the work behind it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.count:03d}"
        self.count += 1
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, max_rows: int = 500_000, max_bytes: int = 256 << 20) -> bool:
    """Whether a staged table is proven small enough for broadcast.

    Its rows are counted, and if few, their size as text is summed.
    """
    if df.limit(max_rows + 1).count() > max_rows:
        return False
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*columns(df)))))).first()[0]
    return (size or 0) <= max_bytes


def small(df: DataFrame, **limits: int) -> DataFrame:
    """Mark a staged table for broadcast only when it :func:`is_small`.

    Beyond the limits the table is returned as it is, and Spark joins it by
    shuffle; the result is the same.
    """
    return F.broadcast(df) if is_small(df, **limits) else df


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``SLICE_BYTES``.

    Yields the first row, the row after the last, the offsets of the rows and
    their joined UTF-8 bytes. A null text has no bytes. A single text longer
    than the slice size comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end
