"""Cell encryption, decryption modes, HMAC and key checks."""

from __future__ import annotations

import base64
import hashlib
import hmac as py_hmac

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sealroll.functions import crypto

# Throwaway keys and associated data, made up for the tests.
KEY = "k" * 32
OTHER_KEY = "z" * 32
AAD = "AAD00000"

# Odd values, made up for the test: NULL, empty, padding, non-ASCII, a
# decomposed accent, and a value long enough for base64 line breaks.
ODD_TEXT = [None, "", " padded ", "Ñuria", "Gül", "x" * 300, "12345", "a,b\"c"]


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")


def test_known_answer(spark):
    df = spark.createDataFrame([("12345", KEY, "ABCDEFGHIJKL", AAD)], "v string, k string, iv string, aad string")
    cell = df.select(crypto.seal(F.col("v"), F.col("k"), F.col("aad"), F.col("iv"))).first()[0]
    assert cell == "QUJDREVGR0hJSktMFbuE8dBcnzGEut5TRF8bFnH3DCnp"
    opened = df.select(crypto.open_cell(F.lit(cell), F.col("k"), F.col("aad"))).first()[0]
    assert opened == "12345"


def test_round_trip_odd_values_and_cell_size(spark):
    df = _frame(spark, ODD_TEXT).withColumn("cell", crypto.seal(F.col("v"), F.lit(KEY), F.lit(AAD)))
    rows = df.select(
        "v", "cell",
        crypto.unseal("cell", F.lit(KEY), F.lit(AAD), on_error="raise").alias("back"),
        F.octet_length(crypto.cell_bytes("cell")).alias("n"),
    ).collect()
    for r in rows:
        assert r.back == r.v
        if r.v is None:
            assert r.cell is None
        else:
            assert r.n == len(r.v.encode("utf-8")) + crypto.CELL_OVERHEAD
            assert r.cell != r.v
    cells = [r.cell for r in rows if r.cell is not None]
    assert len(set(cells)) == len(cells)


def test_random_iv_differs_per_cell(spark):
    # The same value in every row, taken from a column: Spark folds the
    # encryption of a literal into one constant cell, but a column gets a
    # fresh IV per row.
    same = F.when(F.col("id") >= 0, F.lit("same"))
    df = spark.range(50).select(crypto.seal(same, F.lit(KEY), F.lit(AAD)).alias("c")).withColumn(
        "iv", crypto.cell_iv("c")
    )
    assert df.select("c").distinct().count() == 50
    assert df.select("iv").distinct().count() == 50


def test_error_modes(spark):
    # Made-up cells: a valid one under another key, a tampered one, junk.
    good = spark.range(1).select(crypto.seal(F.lit("42"), F.lit(OTHER_KEY), F.lit(AAD))).first()[0]
    raw = bytearray(base64.b64decode(good))
    raw[15] ^= 1
    tampered = base64.b64encode(bytes(raw)).decode()
    cells = [good, tampered, "N/A", "", "12345", "QUJD", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    keep = [r[0] for r in df.select(crypto.unseal("c", F.lit(KEY), F.lit(AAD), "keep")).collect()]
    null = [r[0] for r in df.select(crypto.unseal("c", F.lit(KEY), F.lit(AAD), "null")).collect()]
    assert keep == cells
    assert null == [None] * len(cells)
    for c in cells[:-1]:
        one = spark.createDataFrame([(c,)], "c string")
        with pytest.raises(Exception) as err:
            one.select(crypto.unseal("c", F.lit(KEY), F.lit(AAD), "raise")).collect()
        assert KEY not in str(err.value)
    nothing = spark.createDataFrame([(None,)], "c string")
    assert nothing.select(crypto.unseal("c", F.lit(KEY), F.lit(AAD), "raise")).first()[0] is None


def test_wrong_aad_fails(spark):
    df = spark.range(1).select(crypto.seal(F.lit("77"), F.lit(KEY), F.lit(AAD)).alias("c"))
    assert df.select(crypto.open_cell("c", F.lit(KEY), F.lit("AAD00001"))).first()[0] is None
    assert df.select(crypto.open_cell("c", F.lit(KEY), F.lit(AAD))).first()[0] == "77"


def test_key_usable(spark):
    keys = ["a" * 16, "b" * 24, "c" * 32, "d" * 20, "", None, "é" * 8]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(crypto.key_usable("k")).collect()]
    assert got == [True, True, True, False, False, False, True]


@settings(max_examples=25, deadline=None)
@given(key=st.binary(min_size=1, max_size=100), msg=st.text(max_size=80))
def test_hmac_matches_python(spark, key, msg):
    df = spark.createDataFrame([(bytearray(key), msg)], "k binary, m string")
    got = df.select(crypto.hmac_sha256(crypto.hmac_pads(F.col("k")), F.col("m"))).first()[0]
    assert bytes(got) == py_hmac.new(key, msg.encode("utf-8"), hashlib.sha256).digest()


def test_deterministic_iv_equal_values_equal_cells(spark):
    values = ["100", "100", "200", None, "200", "300"]
    df = _frame(spark, values)
    pads = crypto.deterministic_iv_pads(F.lit(KEY))
    cells = df.select("v", crypto.seal(F.col("v"), F.lit(KEY), F.lit(AAD),
                                       crypto.deterministic_iv(pads, F.col("v"))).alias("c"))
    per_value = cells.where("v IS NOT NULL").groupBy("v").agg(F.countDistinct("c").alias("n")).collect()
    assert all(r.n == 1 for r in per_value)
    assert cells.where("v IS NOT NULL").select("c").distinct().count() == 3
    back = cells.select("v", crypto.unseal("c", F.lit(KEY), F.lit(AAD), "raise").alias("b")).collect()
    assert all(r.v == r.b for r in back)


def test_fixed_iv_cells_share_iv(spark):
    df = _frame(spark, ["1", "2", "3"]).select(
        crypto.cell_iv(crypto.seal(F.col("v"), F.lit(KEY), F.lit(AAD), F.lit("ABCDEFGHIJKL"))).alias("iv")
    )
    assert {r.iv for r in df.collect()} == {base64.b64encode(b"ABCDEFGHIJKL").decode()}
