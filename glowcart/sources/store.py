"""Parquet sinks: plain table writes and a versioned store of live tables.

Parquet files are immutable, so bulk changes never overwrite a path that may be
being read.  ``VersionedStore`` writes every changed table of one batch to a new
folder and then creates one small manifest file for the version; that file is
the commit point.  Its name is the version's number, and of several jobs that try
to create it at once one succeeds; the others take the next number.  A batch whose
job dies half-way is simply never seen.  Appended rows are new files beside the
earlier ones; a table is its last replacement and all that was appended since.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.session import local_path
from glowcart.sources.schemas import TABLES
from glowcart.sources.tables import ShopTables, table_path

def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of it, cutting the lineage there."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with all of its ``text``, unless ``path`` exists; one of several writers succeeds."""
    sc = spark.sparkContext
    hadoop, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
    folder, name = path.rsplit("/", 1)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    if hadoop.Path(path).getFileSystem(conf).getUri().getScheme() == "file":
        os.makedirs(local_path(folder), exist_ok=True)
        with open(local_path(part), "w", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(local_path(part), local_path(path))
            return True
        except FileExistsError:
            return False
        finally:
            os.remove(local_path(part))
    return _rename_once(spark, part, path, text)


def _rename_once(spark: SparkSession, part: str, path: str, text: str) -> bool:
    """``create_once`` for distributed file systems, whose renames never replace a file unasked."""
    sc = spark.sparkContext
    hadoop, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
    source, target = hadoop.Path(part), hadoop.Path(path)
    files = target.getFileSystem(conf)
    out = files.create(source, True)
    out.write(bytearray(text.encode()))
    out.close()
    option = getattr(hadoop, "Options$Rename")
    keep = sc._gateway.new_array(option, 1)
    keep[0] = option.valueOf("NONE")
    try:
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(source, target, keep)
        return True
    except Py4JJavaError as error:
        if not files.exists(target):
            raise error
        files.delete(source, False)
        return False


MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("appended", T.BooleanType()),
    T.StructField("batch", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

Tables = dict[str, DataFrame]


class Snapshot(ShopTables):
    """All tables of a store as one version left them, whatever is published later."""

    def __init__(self, store: "VersionedStore", version: str | None = None):
        super().__init__(store.spark, store.root)
        entries = store.entries() if version is None else store.entries().where(F.col("version") <= version)
        rows = entries.orderBy("version", "appended", "path").collect()  # a row per publish and table
        self.version = rows[-1]["version"] if rows else None
        self.batches = {r["batch"]: r["version"] for r in reversed(rows) if r["batch"] is not None}
        self.paths: dict[str, list[str]] = {}
        for r in rows:
            self.paths[r["table"]] = [*(self.paths.get(r["table"], []) if r["appended"] else []), r["path"]]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.get(name)
        raise AttributeError(name)

    def get(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        if name not in self.paths:
            raise KeyError(f"no committed version of {name} under {self.root}")
        stored = TABLES.get(name, schema)
        first, *added = self.paths[name]
        table = _scan(self.spark, stored, first)
        # The first folder may have a layout of its own, such as one folder per year.
        table = table.unionByName(_scan(self.spark, stored, *added)) if added else table
        return table if schema in (None, stored) else _typed(table, schema)


    def added_since(self, earlier: "Snapshot", name: str) -> DataFrame | None:
        """The rows added to a table after an earlier snapshot, from their files alone; None if it was replaced."""
        known, paths = earlier.paths[name], self.paths[name]
        if paths[:len(known)] != known:
            return None
        if len(paths) == len(known):
            return self.spark.createDataFrame([], TABLES[name])
        return _scan(self.spark, TABLES.get(name), *paths[len(known):])


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def _scan(spark: SparkSession, schema: T.StructType | None, *paths: str) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


class VersionedStore:
    """Tables published as whole versions under one root folder, by any number of jobs at once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/_manifest"

    def entries(self) -> DataFrame:
        """The manifest, empty before the first commit."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def snapshot(self, version: str | None = None) -> Snapshot:
        """The tables as they stand, or as ``version`` left them."""
        return Snapshot(self, version)

    def start_from(self, root: str) -> "VersionedStore":
        """Add the shop tables of a folder, or of another store, that this store has no version of."""
        base = VersionedStore(self.spark, root).snapshot().paths or {name: [table_path(root, name)] for name in TABLES}
        while missing := base.keys() - (now := self.snapshot()).paths.keys():
            self._commit([(name, path, n > 0) for name in sorted(missing) for n, path in enumerate(base[name])], None, now.version)
        return self

    def _write(self, tables: Tables, appends: Tables) -> list[tuple[str, str, bool]]:
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        changes = []
        for changed, appended in ((tables, False), (appends, True)):
            for name, df in changed.items():
                df = _typed(df, TABLES[name]) if name in TABLES else df
                changes.append((name, write_table(df, f"{folder}/{name}{'-added' if appended else ''}"), appended))
        return changes

    def _commit(self, changes: list[tuple[str, str, bool]], batch: str | None, after: str | None) -> str | None:
        """Create the manifest file that follows version ``after``; None if another job did so first."""
        version = f"{int(after or 0) + 1:014d}"
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        lines = [json.dumps({"version": version, "table": name, "path": path, "appended": appended, "batch": batch,
                             "committed_at": now}) for name, path, appended in changes]
        return version if create_once(self.spark, f"{self.manifest}/{version}.json", "\n".join(lines)) else None

    def publish(self, tables: Tables, appends: Tables | None = None, batch: str | None = None) -> str:
        """Replace ``tables`` and add the rows of ``appends`` to theirs, committed together as one version.

        A ``batch`` that was committed before is not written again; its version is returned.
        """
        changes = None
        while True:
            now = self.snapshot()
            if batch in now.batches:
                return now.batches[batch]
            changes = changes or self._write(tables, appends or {})
            version = self._commit(changes, batch, now.version)
            if version:
                return version

    def update(self, change: Callable[[Snapshot], tuple[Tables, Tables]], batch: str | None = None) -> str:
        """Publish the replaced and the added tables that ``change`` makes of the tables as they stand.

        If another job publishes in the meantime, ``change`` is applied again to what that job left, so
        no update is lost and new ids never repeat.
        """
        while True:
            now = self.snapshot()
            if batch in now.batches:
                return now.batches[batch]
            version = self._commit(self._write(*change(now)), batch, now.version)
            if version:
                return version

    def read(self, table: str, schema: T.StructType | None = None, version: str | None = None) -> DataFrame:
        """``table`` as it stands, or only the rows that ``version`` wrote to it."""
        if version is None:
            return self.snapshot().get(table, schema)
        rows = self.entries().where((F.col("version") == version) & (F.col("table") == table)).select("path").collect()
        rows = _scan(self.spark, TABLES.get(table, schema), *[r["path"] for r in rows])
        return _typed(rows, schema) if schema and table in TABLES else rows


def live_store(spark: SparkSession, root: str, store_root: str | None, fresh: Callable[[], str]) -> VersionedStore:
    """The store that a job over ``root`` publishes to.

    That is ``store_root`` if given, or ``root`` if it is a store itself, else a new one at ``fresh()``.
    A new store starts with the tables of ``root``.
    """
    if store_root is None and VersionedStore(spark, root).snapshot().version is not None:
        return VersionedStore(spark, root)
    return VersionedStore(spark, store_root or fresh()).start_from(root)
