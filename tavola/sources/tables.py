"""Tables written by the jobs, replaced atomically.

Each write goes to a fresh version folder ``<root>/<name>/v<millis>-<token>``.
Spark's job commit leaves ``_SUCCESS`` in it; after every table of one batch is
written, a ``_COMMITTED`` marker is added to each. Readers take the newest
committed version, so a reader never sees a partly written table and a job that
stops halfway leaves the previous versions in force. A rerun writes a new
version with the same rows.

Old versions are kept: this module never deletes a folder it did not create in
the same run, so pruning old versions is left to the table owner. ``scratch_for``
gives a store for a job's intermediate tables, which go when they are no longer read.

The root is a shared folder. ``store_for(spark)`` derives it from the session's
``spark.checkpoint.dir`` so that every executor can reach it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
#: With this setting Spark removes a query's shuffle files at its end, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


class _Fs:
    """The few Hadoop file-system calls the store needs (list, exists, touch, delete)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def touch(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p, True).close()

    def delete(self, path: str) -> None:
        p, fs = self._path(path)
        fs.delete(p, True)


class TableStore:
    """Versioned tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)

    def _new_version(self, name: str) -> str:
        """A version folder whose stamp sorts after every existing version of ``name``."""
        stamps = [
            int(v[1:16])
            for v in self._fs.list_dirs(f"{self.root}/{name}")
            if v.startswith("v") and v[1:16].isdigit()
        ]
        millis = max([int(time.time() * 1000)] + [m + 1 for m in stamps])
        return f"{self.root}/{name}/v{millis:015d}-{uuid.uuid4().hex[:8]}"

    def current(self, name: str) -> str | None:
        """The newest committed version; versions are checked newest first."""
        base = f"{self.root}/{name}"
        for v in reversed(self._fs.list_dirs(base)):
            if v.startswith("v") and self._fs.exists(f"{base}/{v}/{COMMIT_MARKER}"):
                return f"{base}/{v}"
        return None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write several tables, then commit them together.

        Nothing becomes visible until every write has finished.
        """
        written = {}
        for name, df in tables.items():
            path = self._new_version(name)
            df.write.mode("errorifexists").parquet(path)
            written[name] = path
        for path in written.values():
            self._fs.touch(f"{path}/{COMMIT_MARKER}")
        return written

    def create_like(self, name: str, like: DataFrame) -> DataFrame:
        """Create ``name`` as an empty table with the columns and types of ``like``."""
        empty = self.spark.createDataFrame([], like.schema)
        return self.write(name, empty)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the committed table."""
        path = self.write_all({name: df})[name]
        return self.spark.read.parquet(path)


class ScratchStore(TableStore):
    """Intermediate tables of one job, which take disk space only while they are needed.

    Once a table is written, the shuffle files of its query go, and so does the
    version that this object wrote before. ``drop`` deletes tables that nothing
    reads any more. Versions that others wrote are never touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._made: dict[str, str] = {}

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        before = self.spark.conf.get(FREE_SHUFFLES, None)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            written = super().write_all(tables)
        finally:
            if before is None:
                self.spark.conf.unset(FREE_SHUFFLES)
            else:
                self.spark.conf.set(FREE_SHUFFLES, before)
        self.drop(*written)
        self._made |= written
        return written

    def drop(self, *names: str) -> None:
        """Delete what this object wrote under these names."""
        for name in names:
            if path := self._made.pop(name, None):
                self._fs.delete(path)


def store_for(spark: SparkSession, area: str = "tables") -> TableStore:
    """The session's table store: ``<spark.checkpoint.dir>/tavola/<area>``."""
    return TableStore(spark, f"{checkpoint_root(spark)}/tavola/{area}")


def scratch_for(spark: SparkSession, area: str) -> ScratchStore:
    """A store for the intermediate tables of one job, in the same place as ``store_for``."""
    return ScratchStore(spark, f"{checkpoint_root(spark)}/tavola/{area}")
