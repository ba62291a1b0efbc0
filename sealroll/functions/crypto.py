"""AES-GCM cells, key checks and HMAC as Spark column expressions.

A *cell* is the base64 text of ``IV (12 bytes) || ciphertext || tag (16
bytes)``, which is what Spark's ``aes_encrypt(..., 'GCM', 'DEFAULT', iv,
aad)`` produces; the plaintext is the value's text, so a cell decodes to
its text length + 28 bytes. Everything here is a built-in expression and
runs inside whole-stage code generation; no key is ever a literal, keys
reach these functions as columns (a join) or as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODE = "GCM"
PADDING = "DEFAULT"
IV_BYTES = 12
TAG_BYTES = 16
CELL_OVERHEAD = IV_BYTES + TAG_BYTES
AES_KEY_BYTES = (16, 24, 32)

ON_ERROR_MODES = ("keep", "null", "raise")

# Standard base64 (A-Z, a-z, 0-9, +, /), length a multiple of 4, '=' padding
# only at the end.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
LINE_BREAKS = r"[\r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_usable(key: Column | str) -> Column:
    """True when ``key`` is 16, 24 or 32 bytes long in UTF-8 (never NULL)."""
    return F.coalesce(F.octet_length(_col(key)).isin(*AES_KEY_BYTES), F.lit(False))


def seal(value: Column | str, key: Column, aad: Column | None = None,
         iv: Column | None = None) -> Column:
    """Encrypt the text of ``value`` into a base64 cell.

    ``iv=None`` draws a fresh random 12-byte IV per cell (the default and
    the only safe choice for GCM); a given ``iv`` column is used as is
    (fixed-IV and deterministic formats). NULL values give NULL cells.
    Spark folds the encryption of a *literal* into one constant, so every
    row would share that cell: encrypt columns, not literals.
    """
    iv_col = F.lit("").cast("binary") if iv is None else iv.cast("binary")
    aad_col = F.lit("").cast("binary") if aad is None else aad.cast("binary")
    return F.base64(
        F.aes_encrypt(_col(value).cast("string"), key, F.lit(MODE), F.lit(PADDING), iv_col, aad_col)
    )


def cell_bytes(cell: Column | str) -> Column:
    """Decode a cell to bytes, ignoring line breaks; NULL when undecodable."""
    return F.try_to_binary(F.regexp_replace(_col(cell), LINE_BREAKS, ""), F.lit("base64"))


def open_cell(cell: Column | str, key: Column, aad: Column | None = None) -> Column:
    """Decrypted text of a cell, NULL when it does not authenticate."""
    aad_col = F.lit("").cast("binary") if aad is None else aad.cast("binary")
    return F.try_aes_decrypt(
        cell_bytes(cell), key, F.lit(MODE), F.lit(PADDING), aad_col
    ).cast("string")


def unseal(cell: Column | str, key: Column, aad: Column | None = None,
           on_error: str = "keep", label: str = "cell") -> Column:
    """Decrypt a cell column.

    ``on_error`` says what a non-NULL cell that does not decrypt becomes:
    ``"keep"`` returns the cell unchanged (so plaintext and tampered cells
    pass through), ``"null"`` returns NULL, and ``"raise"`` fails the job.
    The error message names the column only, never a value or a key.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")
    c = _col(cell)
    opened = open_cell(c, key, aad)
    if on_error == "keep":
        return F.coalesce(opened, c)
    if on_error == "null":
        return opened
    return F.when(
        c.isNotNull() & opened.isNull(),
        F.raise_error(F.lit(f"a {label} value does not decrypt under its key")),
    ).otherwise(opened)


def cell_iv(cell: Column | str) -> Column:
    """Base64 of the IV, the first 12 decoded bytes of a cell."""
    return F.base64(F.substring(cell_bytes(cell), 1, IV_BYTES))


def wrap(material: Column | str, kek: Column) -> Column:
    """Wrap key material under a KEK: AES-GCM, random IV, no AAD."""
    return F.base64(F.aes_encrypt(_col(material), kek, F.lit(MODE), F.lit(PADDING)))


def unwrap(wrapped: Column | str, kek: Column, strict: bool = True) -> Column:
    """Unwrap key material; strict unwrapping raises on a wrong KEK."""
    data = F.unbase64(_col(wrapped)) if strict else cell_bytes(wrapped)
    fn = F.aes_decrypt if strict else F.try_aes_decrypt
    return fn(data, kek, F.lit(MODE), F.lit(PADDING)).cast("string")


# --- HMAC-SHA256 (RFC 2104) from sha2 -------------------------------------

_SHA256_BLOCK = 64
_IPAD = 0x36
_OPAD = 0x5C


def _xor_pad(key_bin: Column, pad: int) -> Column:
    """The 64-byte block ``K' XOR pad`` of RFC 2104, from a binary key."""
    block_hex = F.rpad(F.hex(key_bin), 2 * _SHA256_BLOCK, "0")
    xored = F.transform(
        F.sequence(F.lit(0), F.lit(_SHA256_BLOCK - 1)),
        lambda i: F.lpad(
            F.hex(F.conv(F.substr(block_hex, i * 2 + 1, F.lit(2)), 16, 10).cast("int")
                  .bitwiseXOR(F.lit(pad))),
            2,
            "0",
        ),
    )
    return F.unhex(F.array_join(xored, ""))


def hmac_pads(key: Column) -> Column:
    """Precompute the inner and outer HMAC blocks of a key.

    Meant for the key side (one row per scope), so each data row pays only
    for two SHA-256 calls. Keys longer than a block are hashed first.
    """
    k = key.cast("binary")
    k = F.when(F.octet_length(k) > _SHA256_BLOCK, F.unhex(F.sha2(k, 256))).otherwise(k)
    return F.struct(_xor_pad(k, _IPAD).alias("inner"), _xor_pad(k, _OPAD).alias("outer"))


def hmac_sha256(pads: Column, message: Column) -> Column:
    """HMAC-SHA256 of ``message`` (cast to binary) with precomputed pads."""
    inner = F.unhex(F.sha2(F.concat(pads["inner"], message.cast("binary")), 256))
    return F.unhex(F.sha2(F.concat(pads["outer"], inner), 256))


DETERMINISTIC_IV_LABEL = "sealroll deterministic iv v1"


def derived_pads(dek: Column, label: str) -> Column:
    """HMAC blocks of a sub-key of the DEK that serves one purpose, named by ``label``."""
    return hmac_pads(hmac_sha256(hmac_pads(dek), F.lit(label)))


def deterministic_iv_pads(dek: Column) -> Column:
    """HMAC blocks of the IV key, a sub-key derived from the DEK."""
    return derived_pads(dek, DETERMINISTIC_IV_LABEL)


def deterministic_iv(iv_pads: Column, value: Column) -> Column:
    """12-byte IV that depends only on the value and the scope's IV key."""
    return F.substring(hmac_sha256(iv_pads, value.cast("string")), 1, IV_BYTES)
