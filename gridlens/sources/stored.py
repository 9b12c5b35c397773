"""Stored tables that change as a whole or by partition, and never half way.

Every write goes to a new folder below ``data``. A small manifest then names
the folders that make up the table, and appears under its final name in one
step, as the last act of the write. A run that stops earlier changes nothing,
and readers keep the folders that they opened. Former manifests and folders
stay until someone deletes them, so a former version can still be read."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources.tables import file_system


@dataclass(frozen=True)
class Manifest:
    """One version of a table: its folders below ``data``, and what the writer noted about it."""

    version: int
    folders: list[str]
    schema: T.StructType
    about: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """The table at ``path``, with a folder per value of ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()):
        self.spark, self.path, self.partition_by = spark, path, partition_by
        self._fs, self._path = file_system(spark, path)

    def _names(self, folder: str) -> list[str]:
        at = self._path(f"{self.path}/{folder}")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(at)) if self._fs.exists(at) else []

    def manifest(self, version: int | None = None) -> Manifest | None:
        """The newest version, or the given one; None before the first write."""
        found = [n for n in self._names("manifests") if n.endswith(".json")]
        if not found:
            return None
        name = found[-1] if version is None else f"{version:010d}.json"
        stream = self._fs.open(self._path(f"{self.path}/manifests/{name}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        told = json.loads(text)
        return Manifest(int(name[:-5]), told["folders"], T.StructType.fromJson(told["schema"]), told["about"])

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of one version."""
        m = self.manifest(version)
        if m is None:
            raise ValueError(f"nothing has been stored at {self.path}")
        if not m.folders:
            return self.spark.createDataFrame([], m.schema)
        files = self.spark.read.schema(m.schema).option("basePath", f"{self.path}/data")
        return files.parquet(*[f"{self.path}/data/{f}" for f in m.folders]).select(*m.schema.names)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out so that few tasks hold rows of any one partition. Spark splits large ones over several tasks."""
        return rows.hint("rebalance", *map(F.col, self.partition_by))

    def replace(self, rows: DataFrame, about: dict[str, Any] | None = None, order: tuple[str, ...] = (), dealt: bool = False) -> Manifest:
        """Make ``rows`` the whole table. ``dealt`` tells that they are dealt out already."""
        return self._write(rows, about, order, keep=False, dealt=dealt)

    def rewrite(self, rows: DataFrame, about: dict[str, Any] | None = None, order: tuple[str, ...] = (),
                gone: tuple[str, ...] = (), dealt: bool = False) -> Manifest:
        """Replace the partitions that occur in ``rows``; all others stay as they
        are, except those in ``gone`` (as ``column=value``), which may now be empty.
        With ``dealt``, few tasks hold rows of any one partition already."""
        return self._write(rows, about, order, keep=True, gone=gone, dealt=dealt)

    def _write(self, rows: DataFrame, about: dict[str, Any] | None, order: tuple[str, ...], keep: bool,
               gone: tuple[str, ...] = (), dealt: bool = False) -> Manifest:
        before = self.manifest()
        version = before.version + 1 if before else 1
        load = f"load={version:010d}-{uuid.uuid4().hex[:8]}"
        parts = self.partition_by
        if parts and not dealt:
            rows = self.dealt(rows)
        if parts or order:
            rows = rows.sortWithinPartitions(*parts, *order)
        rows.write.partitionBy(*parts).parquet(f"{self.path}/data/{load}")
        folders = [load]
        for _ in parts:
            folders = [f"{f}/{n}" for f in folders for n in self._names(f"data/{f}") if "=" in n]
        if keep and before:
            new = {f.split("/", 1)[1] for f in folders}.union(gone)
            folders = [f for f in before.folders if f.split("/", 1)[1] not in new] + folders
        made = Manifest(version, folders, T.StructType.fromJson(rows.schema.jsonValue()), about or {})
        self._publish(made)
        return made

    def _publish(self, m: Manifest) -> None:
        text = json.dumps({"folders": m.folders, "schema": m.schema.jsonValue(), "about": m.about})
        draft, final = (self._path(f"{self.path}/manifests/{n}") for n in (f"_{uuid.uuid4().hex}", f"{m.version:010d}.json"))
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text, "utf-8"))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"another run changed {self.path} at the same time; run again")
