"""CSV files, whole-table replacement, snapshots and previews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from sealroll.sources.csv_files import csv_ingest, load_csv_table
from sealroll.sources.storage import SnapshotTable, preview_table, replace_table, write_text_file
from sealroll.sources.tables import read_table

CUSTOMER = StructType([
    StructField("c_custkey", LongType()), StructField("c_name", StringType()),
    StructField("c_nationkey", IntegerType()), StructField("c_acctbal", DoubleType()),
    StructField("c_mktsegment", StringType()),
])


def test_csv_round_trip_and_replace(spark, small_dir, scratch_dir):
    customer = read_table(spark, small_dir, "customer").select(*CUSTOMER.fieldNames())
    customer.write.option("header", True).csv(f"{scratch_dir}/csv")
    typed = csv_ingest(spark, f"{scratch_dir}/csv", CUSTOMER)
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, customer.collect()))
    inferred = csv_ingest(spark, f"{scratch_dir}/csv")
    assert inferred.count() == customer.count()
    replace_table(typed, f"{scratch_dir}/t")
    replace_table(typed.where("c_nationkey = 1"), f"{scratch_dir}/t")
    after = SnapshotTable(spark, f"{scratch_dir}/t").read()
    assert after.count() == customer.where("c_nationkey = 1").count()


def test_csv_text_is_kept_exactly(spark, scratch_dir):
    # Made-up fields, written as one file by hand.
    texts = ["", None, " a ", 'say "x"', "a,b", "line\nbreak", "line\r\nbreak", "#", "\\", '\\"', "é", "NULL", '"', "\t"]
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in texts]
    lines = "\n".join(["id,text", *[f"{i},{q}" for i, q in enumerate(quoted)]]) + "\n"
    write_text_file(spark, f"{scratch_dir}/text.csv", lines)
    schema = StructType([StructField("id", IntegerType()), StructField("text", StringType())])
    rows = load_csv_table(spark, f"{scratch_dir}/text.csv", schema, f"{scratch_dir}/text").orderBy("id").collect()
    assert [r.text for r in rows] == texts


def test_csv_load_fails_whole(spark, scratch_dir):
    schema = StructType([StructField("id", IntegerType()), StructField("n", IntegerType())])
    write_text_file(spark, f"{scratch_dir}/good.csv", "id,n\n1,2\n")
    write_text_file(spark, f"{scratch_dir}/bad.csv", "id,n\n3,x\n")
    write_text_file(spark, f"{scratch_dir}/other.csv", "n,id\n3,4\n")
    load_csv_table(spark, f"{scratch_dir}/good.csv", schema, f"{scratch_dir}/t")
    for name in ("bad", "other"):
        with pytest.raises(Exception):
            load_csv_table(spark, f"{scratch_dir}/{name}.csv", schema, f"{scratch_dir}/t")
    assert [tuple(r) for r in SnapshotTable(spark, f"{scratch_dir}/t").read().collect()] == [(1, 2)]


def test_csv_quarantine(spark, scratch_dir):
    path = f"{scratch_dir}/bad.csv"
    # Made-up file with one line that does not fit the schema.
    spark.createDataFrame([("c_custkey,c_name,c_nationkey,c_acctbal,c_mktsegment",), ("1,A,2,3.5,X",),
                           ("x,B,2,1.0,Y",)], "v string").coalesce(1).write.text(path)
    rows, rejected = csv_ingest(spark, path, CUSTOMER, quarantine=True)
    assert [r.c_custkey for r in rows.collect()] == [1]
    assert [r[0] for r in rejected.collect()] == ["x,B,2,1.0,Y"]


def test_snapshot_replaces_from_itself(spark, scratch_dir):
    t = SnapshotTable(spark, f"{scratch_dir}/snap")
    t.write(spark.range(10).withColumn("k", F.col("id") % 3))
    t.write(t.read().where("k = 0"))
    assert sorted(r.id for r in t.read().collect()) == [0, 3, 6, 9]
    assert t.versions() == [1, 2]
    assert preview_table(t.read(), 2, "id").collect()[1].id == 3


def test_large_csv_file_without_line_breaks_is_split(spark, scratch_dir):
    schema = StructType([StructField("id", LongType()), StructField("note", StringType())])
    write_text_file(spark, f"{scratch_dir}/large.csv", "id,note\n" + "".join(f'{i},"a, {i}"\n' for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        loaded = load_csv_table(spark, f"{scratch_dir}/large.csv", schema, f"{scratch_dir}/large", multiline=False)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(loaded.inputFiles()) > 1
    assert sorted(tuple(r) for r in loaded.collect()) == [(i, f"a, {i}") for i in range(5000)]
