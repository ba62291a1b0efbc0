"""Checks on stored ciphertext: cell shape, plaintext leaks, IV reuse, triage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealroll.functions.crypto import BASE64_PATTERN, CELL_OVERHEAD, LINE_BREAKS, cell_iv

CELL_CLASSES = ("null", "empty", "digits", "cell", "short", "junk")


def _decoded_length(b64: Column) -> Column:
    """Byte length that a well-formed base64 text decodes to."""
    padding = F.length(b64) - F.length(F.regexp_replace(b64, "=", ""))
    return (F.length(b64) / 4 * 3 - padding).cast("long")


def classify_cells(cell: Column) -> Column:
    """Class of a stored cell before any decryption is attempted.

    ``null``, ``empty``, ``digits`` (only ASCII digits), then, after
    removing CR and LF, ``cell`` for standard base64 of at least 28 bytes
    (an IV, a tag and some data), ``short`` for shorter base64, else
    ``junk``. Spaces are not removed.
    """
    flat = F.regexp_replace(cell, LINE_BREAKS, "")
    is_b64 = flat.rlike(BASE64_PATTERN)
    return (
        F.when(cell.isNull(), "null")
        .when(cell == "", "empty")
        .when(cell.rlike(r"^[0-9]+\z"), "digits")
        .when(is_b64 & (_decoded_length(flat) >= CELL_OVERHEAD), "cell")
        .when(is_b64, "short")
        .otherwise("junk")
    )


def is_bad_cell(cell: Column) -> Column:
    """A non-NULL cell that is not base64 or decodes to under 28 bytes."""
    flat = F.regexp_replace(cell, LINE_BREAKS, "")
    good = flat.rlike(BASE64_PATTERN) & (_decoded_length(flat) >= CELL_OVERHEAD)
    return cell.isNotNull() & ~good


def ciphertext_audit(cells: DataFrame, group: str, cell: str, clear_text: str) -> DataFrame:
    """Per group: rows, NULL cells, malformed cells, plaintext cells, shared IVs.

    ``clear_text`` is the decimal text the cell must not equal. IV sharing
    is counted from per-(group, IV) counts, so a hot group is aggregated
    map-side rather than gathered.
    """
    c = F.col(cell)
    per_group = cells.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c.isNull()).alias("null_cells"),
        F.count_if(is_bad_cell(c)).alias("bad_cells"),
        F.count_if(c.isNotNull() & (c == F.col(clear_text))).alias("plain_cells"),
    )
    shared = (
        cells.where(c.isNotNull())
        .groupBy(group, cell_iv(c).alias("_iv"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(group)
        .agg(F.sum("_n").alias("shared_iv_cells"))
    )
    return per_group.join(shared, group, "left").select(
        group, "rows", "null_cells", "bad_cells", "plain_cells",
        F.coalesce(F.col("shared_iv_cells"), F.lit(0)).cast("long").alias("shared_iv_cells"),
    )


def iv_reuse(cells: DataFrame, group: str, cell: str) -> DataFrame:
    """``group, iv, cells`` for every IV used by two or more cells of a group."""
    c = F.col(cell)
    return (
        cells.where(c.isNotNull())
        .groupBy(group, cell_iv(c).alias("iv"))
        .agg(F.count(F.lit(1)).alias("cells"))
        .where(F.col("cells") >= 2)
    )
