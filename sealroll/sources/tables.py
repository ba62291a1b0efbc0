"""Source tables of a payroll deployment, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYROLL_TABLES = (
    "staff",
    "reporting_lines",
    "roster_lines",
    "salary_changes",
    "reader_sessions",
    "sealed_import",
    "kek_ring",
    "dek_material",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
