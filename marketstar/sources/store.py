"""The warehouse store: Parquet tables published whole, by commit.

Layout under the store root::

    tables/<table>/<version>/part-*.parquet   table data, written once, never overwritten
    journal/<run>/<table>/part-*.json         a table of run <run> is completely written
    staged/<id>/part-*.json                   a commit before it is published
    commits/<seq>/part-*.json                 one row per table: the files that make it up

A table becomes visible only when a commit names it, and a commit is one small
JSON file, so a reader never sees a half-written table, and a load that stops
half way leaves the previous warehouse as it was.  Appends add a new data
folder to a table and commit the longer list; nothing is rewritten.

A commit is published by renaming its folder to the next number, which fails if
another writer has taken that number.  Concurrent writers are as safe as the
file system's rename: atomic on HDFS, not on plain object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.LongType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("max_key", T.LongType()),
])
_JOURNAL_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass
class TableEntry:
    paths: list[str]
    row_count: int
    rows_added: int = 0
    max_key: int = 0


@dataclass
class Commit:
    seq: int
    run_id: str
    #: The run that the tables began with, before any appends.
    origin: str
    mode: str
    tables: dict[str, TableEntry] = field(default_factory=dict)


class StaleCommit(RuntimeError):
    """Another writer has published since the commit that the tables build on."""


class WarehouseStore:
    """Versioned, commit-published warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    # -- reading ---------------------------------------------------------
    def _read_json(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", True).json(path)
        except AnalysisException:
            return None

    def latest(self) -> Commit | None:
        """The newest commit, or None for an empty store; only that one is read."""
        path, files = self._files("commits")
        if not files.exists(path):
            return None
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return self._commit(self._read_json(f"{self.root}/commits/{max(names)}", _COMMIT_SCHEMA).collect()) if names else None

    def find_run(self, run_id: str) -> Commit | None:
        """The newest commit a run published, if it completed."""
        rows = self._read_json(f"{self.root}/commits", _COMMIT_SCHEMA)
        found = rows.where(F.col("run_id") == run_id).collect() if rows is not None else []
        newest = max((r.seq for r in found), default=None)
        return self._commit([r for r in found if r.seq == newest]) if found else None

    def _files(self, name: str):
        """A folder of the store as Hadoop's path, and its file system."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(sc._jsc.hadoopConfiguration())

    @staticmethod
    def _commit(rows) -> Commit:
        head = rows[0]
        c = Commit(head.seq, head.run_id, head.origin, head.mode)
        for r in rows:
            c.tables[r.table_name] = TableEntry(list(r.paths or []), r.row_count, r.rows_added or 0, r.max_key or 0)
        return c

    def read(self, table: str, commit: Commit | None = None) -> DataFrame:
        """A whole warehouse table as of ``commit`` (default: the newest)."""
        commit = commit or self.latest()
        if commit is None or table not in commit.tables:
            raise LookupError(f"table {table!r} is not in the warehouse at {self.root}")
        return self.spark.read.parquet(*commit.tables[table].paths)

    def journal(self, run_id: str) -> dict[str, tuple[str, int]]:
        """Tables run ``run_id`` has completely written: name -> (path, rows)."""
        rows = self._read_json(f"{self.root}/journal/{run_id}", _JOURNAL_SCHEMA)
        if rows is None:
            return {}
        return {r.table_name: (r.path, r.row_count) for r in rows.collect()}

    # -- writing ---------------------------------------------------------
    def write_table(self, df: DataFrame, table: str) -> tuple[str, int]:
        """Write ``df`` as a new data folder of ``table``; returns (path, rows).

        Every attempt writes to a fresh folder, so output of an interrupted
        attempt is never read and never has to be deleted.
        """
        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.parquet(path).count()

    def record(self, run_id: str, table: str, path: str, row_count: int) -> None:
        """Note in the run's journal that ``table`` is completely written."""
        self._write_one(
            [(table, path, row_count)], _JOURNAL_SCHEMA,
            f"{self.root}/journal/{run_id}/{table}-{uuid.uuid4().hex}",
        )

    def commit(self, run_id: str, origin: str, mode: str, tables: dict[str, TableEntry], base: int | None = None) -> Commit:
        """Publish ``tables`` as the new state of the warehouse.

        ``base`` is the number of the commit that the tables build on (0: an empty
        store).  If another commit has followed it, :class:`StaleCommit` is raised
        and nothing is published.  Without ``base``, the tables replace
        whatever is there.
        """
        while True:
            prev = self.latest() if base is None else None
            seq = (prev.seq if prev else base or 0) + 1
            rows = [(seq, run_id, origin, mode, name, e.paths, e.row_count, e.rows_added, e.max_key) for name, e in tables.items()]
            staged = f"staged/{uuid.uuid4().hex}"
            self._write_one(rows, _COMMIT_SCHEMA, f"{self.root}/{staged}")
            if self._renamed(staged, f"commits/{seq:012d}"):
                return Commit(seq, run_id, origin, mode, dict(tables))
            if base is not None:
                raise StaleCommit(f"{self.root}: commit {seq} was published by another writer")

    def _renamed(self, name: str, target: str) -> bool:
        """Rename a folder unless the target exists, which the file system checks."""
        (source, files), (goal, _) = self._files(name), self._files(target)
        files.mkdirs(goal.getParent())
        sc = self.spark.sparkContext
        hadoop = sc._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(files.getUri(), sc._jsc.hadoopConfiguration())
        try:
            context.rename(files.makeQualified(source), files.makeQualified(goal), sc._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise
        return True

    def _write_one(self, rows: list[tuple], schema: T.StructType, path: str) -> None:
        # One small file per record: its final rename is the moment it appears.
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").json(path)


def fingerprint_files(spark: SparkSession, files: list[str]) -> str:
    """Stable digest of input files from their paths, sizes and modification
    times (file contents are not read).  The digest is an order-independent
    sum of per-file hashes, so it is computed as a distributed aggregate."""
    if not files:
        return hashlib.sha256(b"").hexdigest()
    h = F.xxhash64("path", "length", F.col("modificationTime").cast("string")).cast("decimal(38,0)")
    n, total = (
        spark.read.format("binaryFile").load(files)
        .select("path", "length", "modificationTime")
        .agg(F.count(F.lit(1)), F.sum(h))
        .first()
    )
    return hashlib.sha256(f"{n}|{total}".encode()).hexdigest()
