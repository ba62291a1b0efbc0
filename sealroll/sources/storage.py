"""Tables on shared storage: whole replacement and versioned snapshots.

Parquet has no transactions, so a table that must change (the key ring,
the wrapped-key table, a merged payroll table) is kept as a folder of
numbered snapshots. Each write goes to a new ``v-NNNNNN`` folder; Spark's
commit protocol writes ``_SUCCESS`` only when the job commits, so readers
always see the newest complete snapshot and a failed write leaves the
previous one current. Writing a new snapshot from a read of the current
one is therefore safe, unlike overwriting a path that is also being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "v-"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def stamp_in_name_order(spark: SparkSession, folder: str, last_millis: int) -> None:
    """Give the data files of a folder ascending times, a second apart, by name.

    File stream sources take files oldest first. Raises where the store cannot
    set times, since readers would then take the files in any order.
    """
    fs, hpath = _fs_and_path(spark, folder)
    names = [name for name in child_names(spark, folder) if not name.startswith(("_", "."))]
    for i, name in enumerate(names):
        path = spark._jvm.org.apache.hadoop.fs.Path(hpath, name)
        millis = last_millis - 1000 * (len(names) - 1 - i)
        fs.setTimes(path, millis, -1)
        if abs(fs.getFileStatus(path).getModificationTime() - millis) >= 1000:
            raise OSError(f"The store of {folder} does not keep file times")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file (UTF-8), replacing it."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` as the table at ``path``, replacing its content whole.

    Create-or-replace without deleting anything: the new content becomes
    the table's next snapshot, readers of the table see only it, and the
    new content may be read from the table itself.
    """
    table = SnapshotTable(df.sparkSession, path)
    table.write(df)
    return table.read()


def preview_table(df: DataFrame, n: int = 5, order_by: str | list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order for a repeatable result."""
    if order_by is not None:
        df = df.orderBy(order_by)
    return df.limit(n)


class SnapshotTable:
    """A table kept as numbered, immutable Parquet snapshots.

    ``base`` optionally names an existing Parquet table that serves, read
    only, as snapshot 0, so importing a table costs no copy; later
    snapshots are written under ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def versions(self) -> list[int]:
        done = [0] if self.base else []
        for name in child_names(self.spark, self.path):
            if name.startswith(SNAPSHOT_PREFIX) and path_exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                done.append(int(name[len(SNAPSHOT_PREFIX):]))
        return sorted(done)

    def current_version(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def snapshot_path(self, version: int) -> str:
        if version == 0 and self.base:
            return self.base
        return f"{self.path}/{SNAPSHOT_PREFIX}{version:06d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        if version is None:
            version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        return self.spark.read.parquet(self.snapshot_path(version))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next snapshot and return its number."""
        current = self.current_version()
        taken = [
            int(n[len(SNAPSHOT_PREFIX):])
            for n in child_names(self.spark, self.path)
            if n.startswith(SNAPSHOT_PREFIX)
        ]
        version = max([current or 0] + taken) + 1
        df.write.mode("errorifexists").parquet(self.snapshot_path(version))
        return version
