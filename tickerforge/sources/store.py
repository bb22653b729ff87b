"""Stored tables as versioned Parquet folders on shared storage.

Parquet cannot be updated in place, and Spark refuses to overwrite a folder it
is reading.  A stored table is therefore a folder of versions,
``<root>/<table>/v<number>``; a merge reads the current version and writes the
next one.  A version counts only once its ``_SUCCESS`` marker exists, so a job
that fails half way leaves the previous version current.  Numbers always
count on, whoever writes.  A stream names each micro-batch in a mark; a replay
of that batch finds the folder with its mark and writes nothing.  A table has
one writer at a time.

A table of dated rows can instead be stored by month (``write_months``): a
version then holds only the months that a refresh changed, and readers take
each month from the newest version that has it.  Files of other months stay as
they are.

The root comes from the session: ``spark.checkpoint.dir``, the shared folder
the cluster names for lineage cuts and streaming state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_WIDTH = 12
_MONTH = "stored_month"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from the session (``spark.checkpoint.dir``).  Only a local session
    without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the warehouse jobs")
    root = tempfile.mkdtemp(prefix="tickerforge-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one job run."""
    return f"{storage_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def batch_mark(stream: str, batch_id: int) -> str:
    """The mark of one micro-batch; ``stream`` is the checkpoint folder, which tells streams apart across restarts."""
    return f"{hashlib.sha256(stream.encode()).hexdigest()[:16]}b{batch_id}"


class TableStore:
    """Versioned Parquet tables under one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths and versions -------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _complete(self, name: str) -> dict[int, str]:
        """Complete versions of a table: version number -> folder."""
        d = self._Path(self.table_dir(name))
        if not self._fs.exists(d):
            return {}
        out: dict[int, str] = {}
        for st in self._fs.listStatus(d):
            leaf = st.getPath().getName()
            number = leaf[1:].split("-", 1)[0]
            if st.isDirectory() and leaf.startswith("v") and number.isdigit():
                if self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    out.setdefault(int(number), st.getPath().toString())
        return out

    def _replayed(self, name: str, mark: str | None) -> str | None:
        """The complete folder that a micro-batch has written before."""
        found = [path for path in self._complete(name).values() if mark and path.rsplit("-", 2)[1:2] == [mark]]
        return found[-1] if found else None

    def _new_folder(self, name: str, mark: str | None) -> str:
        number = max(self._all_numbers(name), default=-1) + 1
        return f"{self.table_dir(name)}/v{number:0{_VERSION_WIDTH}d}-{f'{mark}-' if mark else ''}{uuid.uuid4().hex[:8]}"

    def _all_numbers(self, name: str) -> list[int]:
        d = self._Path(self.table_dir(name))
        if not self._fs.exists(d):
            return []
        nums = []
        for st in self._fs.listStatus(d):
            number = st.getPath().getName()[1:].split("-", 1)[0]
            if number.isdigit():
                nums.append(int(number))
        return nums

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, oldest first."""
        return sorted(self._complete(name))

    def current(self, name: str, before: int | None = None) -> int | None:
        vs = [v for v in self.versions(name) if before is None or v < before]
        return vs[-1] if vs else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    # -- reads and writes ---------------------------------------------------
    def read(self, name: str, before: int | None = None, schema: T.StructType | None = None) -> DataFrame | None:
        """The current version (or the last one before ``before``); None when there is none."""
        v = self.current(name, before)
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._complete(name)[v])

    def read_or_empty(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        df = self.read(name, before, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, mark: str | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version, above every existing one, and return it read back.

        ``mark`` names a micro-batch of one stream (letters and digits).  A
        batch that has written this table before finds its result in place.
        Each attempt writes a folder of its own, so nothing is ever
        overwritten or deleted.
        """
        path = self._replayed(name, mark)
        if path is None:
            path = self._new_folder(name, mark)
            w = df.write.mode("errorifexists")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)
        return self.spark.read.parquet(path)

    # -- tables stored by month -----------------------------------------------
    def month_folders(self, name: str) -> dict[str, str]:
        """The newest folder of each stored month (yyyy-MM-dd of its first day)."""
        found: dict[str, str] = {}
        for _, path in sorted(self._complete(name).items()):
            for st in self._fs.listStatus(self._Path(path)):
                leaf = st.getPath().getName()
                if leaf.startswith(f"{_MONTH}="):
                    found[leaf.removeprefix(f"{_MONTH}=")] = st.getPath().toString()
        return found

    def replayed_months(self, name: str, mark: str) -> list[dt.date]:
        """The months that a micro-batch has written before; none when it has not written this table."""
        path = self._replayed(name, mark)
        leaves = [st.getPath().getName() for st in self._fs.listStatus(self._Path(path))] if path else []
        return [dt.date.fromisoformat(leaf.removeprefix(f"{_MONTH}=")) for leaf in leaves if leaf.startswith(f"{_MONTH}=")]

    def read_months(self, name: str, months: Collection[dt.date] | None = None, default: DataFrame | None = None
                    ) -> DataFrame | None:
        """The stored rows of the given months (by default of all); ``default`` when there are none."""
        wanted = None if months is None else {str(m) for m in months}
        paths = [path for month, path in self.month_folders(name).items() if wanted is None or month in wanted]
        return self.spark.read.parquet(*paths) if paths else default

    def write_months(self, name: str, df: DataFrame, month: Column, mark: str | None = None) -> None:
        """Store ``df`` as the new contents of every month it has rows of; ``month`` is the first day of a row's month.

        The rows are dealt to tasks by month, and a large month to several.
        """
        if self._replayed(name, mark) is None:
            (df.withColumn(_MONTH, month).hint("rebalance", _MONTH)
             .write.mode("errorifexists").partitionBy(_MONTH).parquet(self._new_folder(name, mark)))

    def create_if_missing(self, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty table with ``schema`` unless one exists; return the current table."""
        cur = self.read(name)
        if cur is not None:
            return cur
        return self.write(name, self.spark.createDataFrame([], schema))

    def write_set(self, name: str, tables: dict[str, DataFrame], mark: str | None = None) -> dict[str, DataFrame]:
        """Write several tables as one version that becomes current only when all are written.

        Each table goes to ``<version folder>/<table>``; the version's
        ``_SUCCESS`` marker is created after the last table, so readers see
        all of the set or none of it.  ``mark`` works as in ``write``.
        """
        path = self._replayed(name, mark)
        if path is None:
            path = self._new_folder(name, mark)
            for t, df in tables.items():
                df.write.mode("errorifexists").parquet(f"{path}/{t}")
            self._fs.create(self._Path(path, "_SUCCESS"), False).close()
        return {t: self.spark.read.parquet(f"{path}/{t}") for t in tables}

    def read_set(self, name: str, table: str, before: int | None = None) -> DataFrame | None:
        """One table of the current (or last before ``before``) version of a set."""
        v = self.current(name, before)
        if v is None:
            return None
        return self.spark.read.parquet(f"{self._complete(name)[v]}/{table}")

    def read_versions(self, name: str, before: int | None = None, schema: T.StructType | None = None
                      ) -> DataFrame | None:
        """All complete versions of an append-only table (one delta per version) as one DataFrame."""
        done = self._complete(name)
        paths = [p for v, p in sorted(done.items()) if before is None or v < before]
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def current_path(self, name: str) -> str | None:
        """Folder of the current version of a table, None when there is none."""
        v = self.current(name)
        return None if v is None else self._complete(name)[v]
