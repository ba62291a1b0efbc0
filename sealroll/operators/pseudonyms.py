"""Pseudonyms that replace ids in copies of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealroll.functions.crypto import hmac_sha256

#: Purpose of the key: pass ``vault.derived_key(scope, KEY_LABEL)``.
KEY_LABEL = "sealroll pseudonyms v1"


def pseudonym(key: Column, value: Column | str) -> Column:
    """Pseudonym of the text of ``value``, NULL for NULL.

    Equal ids have equal pseudonyms wherever they stand. Without the key nobody
    can compute them, not even by trying all ids.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.lower(F.hex(hmac_sha256(key, value.cast("string"))))


def pseudonymized(table: DataFrame, key: Column, ids: list[str], leave_out: list[str] | None = None) -> DataFrame:
    """``table`` row by row, with pseudonyms in the columns ``ids`` and without those in ``leave_out``."""
    return table.withColumns({c: pseudonym(key, c) for c in ids}).drop(*(leave_out or []))
