"""Destination tables: per-user catalog tables stored as Snappy-compressed Parquet.

Each destination ``namespace.table`` is a Spark catalog table. Writes never touch
a table's current files: all changed tables are written in one distributed job to
a new version folder (one sub-folder per table), and only after that job succeeds
are the tables repointed to their new folders. A failed write leaves every table
readable as it was. Catalog statements are metadata calls, issued from a small
thread pool because a run may create or repoint thousands of tables. Rows that only add to
tables are written apart as well, and their files join the tables' folders once all are there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.operators.jobs import VALID_TABLE

_PARTITION = "_table"
_DDL_THREADS = 16


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString().upper()


def _check_name(name: str) -> tuple[str, str]:
    import re

    if not isinstance(name, str) or not re.match(VALID_TABLE.replace(r"\z", r"\Z"), name):
        raise ValueError(f"invalid table name {name!r}: expected namespace.table of letters, digits and _")
    ns, table = name.split(".")
    return ns, table


class TableStore:
    """Catalog tables of one report schema, with new versions written under a shared root.

    ``scope`` goes before every namespace, so that trial runs keep away from the tables
    that users read.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, scope: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.scope = scope

    @property
    def frame_schema(self) -> T.StructType:
        return T.StructType([T.StructField("table_name", T.StringType())] + list(self.schema.fields))

    def _mkdirs(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)

    def _columns_ddl(self) -> str:
        return ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in self.schema.fields)

    def catalog_name(self, name: str) -> str:
        """The quoted catalog name of a destination."""
        ns, table = _check_name(name)
        return f"`{self.scope}{ns}`.`{table}`"

    def _each(self, work, items: list) -> list:
        with ThreadPoolExecutor(_DDL_THREADS) as pool:
            return list(pool.map(work, items))

    def _location(self, name: str) -> str | None:
        table = self.catalog_name(name)
        if not self.spark.catalog.tableExists(table):
            return None
        self._check_schema(table)
        # Collected whole, the answer of a catalog command takes no Spark job.
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        return about["Location"]

    def _check_schema(self, table: str) -> None:
        have, want = ({f.name: f.dataType.simpleString() for f in s.fields} for s in (self.spark.table(table).schema, self.schema))
        wrong = [f"{c} is {have.get(c, 'absent')}, not {want.get(c, 'declared')}" for c in [*want, *(have.keys() - want.keys())] if have.get(c) != want.get(c)]
        if wrong:
            raise ValueError(f"table {table} has another schema: {'; '.join(sorted(wrong))}")

    def find(self, names: list[str]) -> dict[str, str]:
        """Folders of those of the named tables that exist in the catalog.

        An existing table with other columns or types than the store's is an error.
        """
        names = sorted(set(names))
        return {n: loc for n, loc in zip(names, self._each(self._location, names)) if loc}

    def point(self, pairs: list[tuple[str, str]]) -> None:
        """Point tables at folders that hold their rows, creating absent ones."""
        self._point(pairs, set(self.find([n for n, _ in pairs])))

    def _point(self, pairs: list[tuple[str, str]], existing: set[str]) -> None:
        """Point each table at its folder, creating those not in ``existing``."""
        for ns in sorted({_check_name(n)[0] for n, _ in pairs if n not in existing}):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.scope}{ns}`")

        def point(pair: tuple[str, str]) -> None:
            name, loc = pair
            self._mkdirs(loc)
            if name in existing:
                self.spark.sql(f"ALTER TABLE {self.catalog_name(name)} SET LOCATION '{loc}'")
            else:
                # Without IF NOT EXISTS: a table made meanwhile by another run is an error, not ours.
                self.spark.sql(
                    f"CREATE TABLE {self.catalog_name(name)} ({self._columns_ddl()}) "
                    f"USING parquet OPTIONS (compression 'snappy') LOCATION '{loc}'"
                )

        self._each(point, pairs)

    def ensure(self, names: list[str]) -> list[str]:
        """Create the namespace and an empty typed table for every name not in the catalog.

        Existing tables are left as they are. Returns the names created now.
        """
        absent = sorted(set(names) - self.find(names).keys())
        base = f"{self.root}/empty-{uuid.uuid4().hex[:12]}"
        self._point([(n, f"{base}/{_PARTITION}={n}") for n in absent], set())
        return absent

    def write(self, rows: DataFrame, names: list[str], commit: Callable[[list[tuple[str, str]]], None] | None = None) -> DataFrame:
        """Replace the contents of the tables ``names`` by ``rows``, and return these read back.

        ``rows`` has table_name and the schema's columns, and only rows of these tables.
        Absent tables are created; each table is pointed at its new folder only after the
        whole write has succeeded. In between, ``commit`` is called with tables and folders.
        """
        names = sorted(set(names))
        for n in names:
            _check_name(n)
        if not names:
            if commit:
                commit([])
            return self.spark.createDataFrame([], self.frame_schema)
        existing = set(self.find(names))
        version = self._write_files(rows)
        pairs = [(n, f"{version}/{_PARTITION}={n}") for n in names]
        if commit:
            commit(pairs)
        self._point(pairs, existing)
        return self.spark.read.schema(self.frame_schema).parquet(version).select(*self.frame_schema.fieldNames())

    def append(self, rows: DataFrame) -> list[str]:
        """Add rows to stored tables without touching their files; returns the tables' names.

        The new files are written apart and renamed into the tables' folders after all of them
        are complete. Absent tables are created.
        """
        version = self._write_files(rows)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path
        fs = path(version).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        added = {s.getPath().getName().removeprefix(f"{_PARTITION}="): s.getPath() for s in fs.listStatus(path(version)) if s.isDirectory()}
        self.ensure(list(added))
        folders = self.find(list(added))

        def move(name: str) -> None:
            for file in fs.listStatus(added[name]):
                if not fs.rename(file.getPath(), path(f"{folders[name]}/{file.getPath().getName()}")):
                    raise OSError(f"{file.getPath()} can't be added to {name}")
            self.spark.catalog.refreshTable(self.catalog_name(name))

        self._each(move, sorted(added))
        return sorted(added)

    def _write_files(self, rows: DataFrame) -> str:
        """Write rows of many tables to a new folder, with one folder for each table in it."""
        version = f"{self.root}/v-{uuid.uuid4().hex[:12]}"
        cols = [F.col(f.name) for f in self.frame_schema.fields]
        # Each task gets whole tables, or a part of a large one.
        (
            rows.select(*cols, F.col("table_name").alias(_PARTITION))
            .hint("rebalance", "table_name")
            .write.partitionBy(_PARTITION)
            .option("compression", "snappy")
            .parquet(version)
        )
        return version

    def read(self, names: list[str]) -> DataFrame:
        """All rows of those of the named tables that exist."""
        paths = self.find(names).values()
        if not paths:
            return self.spark.createDataFrame([], self.frame_schema)
        return self.spark.read.schema(self.frame_schema).parquet(*paths)

    def scan(self, name: str) -> DataFrame:
        """One table by its qualified name, rows as stored."""
        return self.spark.table(self.catalog_name(name)).select(*self.schema.fieldNames())
