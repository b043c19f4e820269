"""A versioned table store on plain Parquet.

Each write of a table goes to a new version folder; nothing is overwritten in
place, because overwriting a path the plan is still reading fails and leaves the
folder empty. A commit writes one manifest naming the folders of every table; the
manifest is the only thing readers follow, so several tables switch together and a
failed write leaves the previous state readable.

File-system calls go through Hadoop's FileSystem API so the same code works on
local disk, HDFS or object stores.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "_manifests"


class StoreError(RuntimeError):
    pass


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._io = jvm.org.apache.commons.io.IOUtils
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def exists(self, *parts: str) -> bool:
        return bool(self.fs.exists(self.path(*parts)))

    def names(self, *parts: str) -> list[str]:
        if not self.exists(*parts):
            return []
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(self.path(*parts)))

    def write_text(self, text: str, *parts: str) -> None:
        target = self.path(*parts)
        tmp = self.path(*parts[:-1], f".{parts[-1]}.tmp")
        out = self.fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self.fs.rename(tmp, target):
            raise StoreError(f"could not publish {target}")

    def read_text(self, *parts: str) -> str:
        stream = self.fs.open(self.path(*parts))
        try:
            return str(self._io.toString(stream, "UTF-8"))
        finally:
            stream.close()


class TableStore:
    """Tables under ``root``, each a series of immutable versions, switched by manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    # -- manifests --
    def _manifest_names(self) -> list[str]:
        return [n for n in self._fs.names(MANIFESTS) if n.endswith(".json") and not n.startswith(".")]

    def manifest(self) -> dict:
        names = self._manifest_names()
        if not names:
            return {"version": 0, "tables": {}}
        return json.loads(self._fs.read_text(MANIFESTS, names[-1]))

    def tables(self) -> dict:
        return self.manifest()["tables"]

    def has(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str) -> DataFrame:
        tables = self.tables()
        if name not in tables:
            raise StoreError(f"table {name!r} does not exist in {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{name}/{folder}" for folder in tables[name]])

    # -- writes --
    def _write_version(self, name: str, df: DataFrame, partition_by: list[str] | None) -> str:
        existing = [n for n in self._fs.names(name) if n.startswith("v=")]
        number = 1 + max((int(n[2:]) for n in existing), default=0)
        folder = f"v={number:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/{folder}")
        if not self._fs.exists(name, folder, "_SUCCESS"):
            raise StoreError(f"write of {name} did not commit")
        return folder

    def commit(self, frames: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
               append: dict[str, DataFrame] | None = None) -> dict:
        """Write new versions of the given tables, then publish them together in one manifest.

        Tables in ``append`` keep their folders and gain one with the given rows, which must
        have the columns and types that the table has; a table that does not exist is created.
        """
        partition_by = partition_by or {}
        current = self.manifest()
        tables = dict(current["tables"])
        for name, df in frames.items():
            tables[name] = [self._write_version(name, df, partition_by.get(name))]
        for name, df in (append or {}).items():
            if name in tables:
                have, given = ([(f.name, f.dataType.simpleString()) for f in d.schema] for d in (self.read(name), df))
                if have != given:
                    raise StoreError(f"rows for {name} have columns {given}, not {have}")
            tables[name] = [*tables.get(name, []), self._write_version(name, df, partition_by.get(name))]
        manifest = {"version": current["version"] + 1, "tables": tables, "committed_at": time.time()}
        self._fs.write_text(json.dumps(manifest, sort_keys=True), MANIFESTS, f"m={manifest['version']:08d}.json")
        return manifest

    def create_if_absent(self, empties: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
        """Create the given tables, empty, when they do not exist yet."""
        missing = {n: df.limit(0) for n, df in empties.items() if not self.has(n)}
        if missing:
            self.commit(missing, partition_by)
