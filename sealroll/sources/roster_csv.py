"""Parsing landed CSV lines against a fixed schema, with quarantine.

Files land as lines (``file_name, line_no, line``); parsing them with
built-in expressions keeps the work in the JVM and distributes it by
line, so a huge file is not one task. The grammar is CSV as RFC 4180
writes it, read leniently:

* a field in double quotes may hold commas, and a doubled quote inside is one
  quote; a quote elsewhere in a field is an ordinary character;
* line 1 of each file is the header (a byte-order mark is irrelevant);
* a trailing carriage return is removed; lines empty after that give no
  row;
* fields are trimmed of spaces, inside quotes too, and an empty field is NULL;
* a line is rejected when it has not exactly the schema's number of fields, a
  required field is empty or a number does not parse.

Numbers are optionally signed base-10 integers in the column type's range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sealroll.operators.cells import spread
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Possessive quantifiers keep the matcher from recursing, so a field may have any length.
QUOTED = r' *+"(?:[^"]++|"")*+" *+(?=,|\z)'
PLAIN = r"[^,]*+"
# Fields are extracted from the line with a comma put in front, so every
# match consumes its comma and empty fields are never zero-length matches.
EXTRACT_PATTERN = f",({QUOTED}|{PLAIN})"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

ROSTER_SCHEMA = StructType([
    StructField("employee_id", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("salary", IntegerType()),
    StructField("unit", StringType()),
])
REQUIRED = ("employee_id",)


def _clean(field: Column) -> Column:
    t = F.trim(field)
    quoted = t.rlike(r'^"(?:[^"]++|"")*+"\z')
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    value = F.when(quoted, F.trim(inner)).otherwise(t)
    return F.when(value == "", F.lit(None)).otherwise(value)


def _number(text: Column, type_name: str) -> tuple[Column, Column]:
    """(parsed value, is bad) for an integer field; NULL text is not bad."""
    value = text.try_cast(type_name)
    bad = text.isNotNull() & (~text.rlike(INTEGER_PATTERN) | value.isNull())
    return value, bad


def parse_csv_lines(lines: DataFrame, schema: StructType = ROSTER_SCHEMA,
                    required: Sequence[str] = REQUIRED) -> DataFrame:
    """Parse data lines into ``schema`` columns plus ``status`` and ``reason``.

    Returns one row per line that is neither a header nor blank:
    ``file_name, line_no``, the schema's columns (all NULL when rejected),
    ``status`` (``ok`` or ``rejected``) and ``reason`` (NULL when ok), plus
    the raw ``line``.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    lines = spread(lines)
    body = lines.where(F.col("line_no") > 1).withColumn("_text", text).where(F.col("_text") != "")
    n = len(schema.fields)
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(EXTRACT_PATTERN), 1), _clean
    )
    parsed = body.withColumn("_f", fields)
    values = {}
    problems = [
        (F.size("_f") != n, F.concat(F.lit(f"expected {n} fields, found "), F.size("_f").cast("string"))),
    ]
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        type_name = field.dataType.simpleString()
        if type_name in ("bigint", "int", "smallint", "tinyint"):
            value, bad = _number(raw, type_name)
            problems.append((bad, f"{field.name} is not an integer in range"))
        else:
            value = raw
        if field.name in required:
            problems.append((raw.isNull(), f"{field.name} is empty"))
        values[field.name] = value
    reason = None
    for cond, msg in problems:
        label = msg if isinstance(msg, Column) else F.lit(msg)
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    parsed = parsed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return parsed.select(
        "file_name", "line_no",
        *[F.when(ok, values[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields],
        F.when(ok, "ok").otherwise("rejected").alias("status"),
        "reason",
        "line",
    )


def line_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: all lines, blank lines, and ok and rejected data lines."""
    blank = (F.col("line_no") > 1) & (F.regexp_replace(F.col("line"), r"\r\z", "") == "")
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("blank")
    )
    statuses = parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    return per_file.join(statuses, "file_name", "left").select(
        "file_name", "lines", "blank",
        F.coalesce("ok", F.lit(0)).alias("ok"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
    )


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one greatest by ``order`` (``max_by``)."""
    others = [c for c in rows.columns if c != key]
    winner = F.max_by(F.struct(*others), F.struct(*order))
    return rows.groupBy(key).agg(winner.alias("w")).select(key, *[F.col(f"w.{c}").alias(c) for c in others])
