"""CSV files with a header line, read into a DataFrame or loaded into a table.

Fields may be quoted and then hold commas, line breaks and doubled quotes. An
empty field is NULL, a quoted empty one the empty string; spaces count.

Prefer a fixed schema: inferring types reads the files twice and can change a
column's type from one load to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sealroll.session import new_run_dir
from sealroll.sources.storage import replace_table

CORRUPT_COLUMN = "_corrupt_record"
#: Stands for an unquoted empty field while Spark parses, so that a quoted one stays an empty string.
_NO_VALUE = "\0no value\0"


def csv_ingest(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
               quarantine: bool = False, multiline: bool = True) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Read CSV files with a header line.

    Without ``schema`` the column types are inferred. With one, headers must
    name its columns in order, and the job fails on a line that does not fit.
    ``quarantine=True`` returns ``(rows, rejected)`` instead: rows that fit, and
    the raw text of lines that do not; the parsed lines are then stored in the
    shared folder. Without line breaks inside fields, ``multiline=False`` lets
    Spark split large files over many tasks.
    """
    reader = spark.read.options(header=True, quote='"', escape='"', multiLine=multiline, lineSep="\n",
                                nullValue=_NO_VALUE, emptyValue="", enforceSchema=False)
    if schema is None:
        return reader.options(inferSchema=True).csv(path)
    if not quarantine:
        return reader.schema(schema).options(mode="FAILFAST").csv(path)
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType())])
    parsed = reader.schema(with_corrupt).options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN).csv(path)
    staged = f"{new_run_dir(spark, 'csv_ingest')}/parsed"
    parsed.write.parquet(staged)
    parsed = spark.read.schema(with_corrupt).parquet(staged)
    fits = F.col(CORRUPT_COLUMN).isNull()
    return parsed.where(fits).drop(CORRUPT_COLUMN), parsed.where(~fits).select(CORRUPT_COLUMN)


def load_csv_table(spark: SparkSession, files: str | list[str], schema: StructType, path: str, multiline: bool = True) -> DataFrame:
    """Load CSV files into the table at ``path``, replacing its content whole.

    A line that does not fit fails the load, and the table stays as it was.
    One task parses each file, so large loads should come as many files. If no
    field holds a line break, ``multiline=False`` splits large files as well.
    """
    return replace_table(csv_ingest(spark, files, schema, multiline=multiline), path)
