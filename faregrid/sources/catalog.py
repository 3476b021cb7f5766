"""Warehouse layers as catalog schemas, with versioned tables of Parquet folders.

A layer (``raw``, ``silver``, ``gold``, ``mart``, ...) is a catalog schema; a
model is a table in it.  A version of a table is a list of folders, and nothing
in a listed folder ever changes: a write stores new folders first, then a new
list.  Readers of the version before keep their files, and a write that stops
midway changes nothing.

A table can be replaced as a whole (:meth:`Warehouse.write`) or grow by named
batches (:meth:`Warehouse.add_batch`), which a later delivery can replace.
Batches can be divided by month, and a read of some months skips the others.

The lists are small files, so later sessions, whose catalog starts empty, find
them.  Batches of one table are added by one run at a time.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faregrid.session import compilable_methods

LAYERS = ("raw", "silver", "gold", "mart")
#: Name of the month in the folders of a batch.
MONTH_KEY = "month"
# Replacing a catalog entry is two steps; runs in one session take turns.
_catalog_lock = threading.Lock()


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Part:
    """A folder of a table, below the layer's; ``month`` is its first day, or None for any."""

    folder: str
    batch: str | None = None
    month: str | None = None


@dataclass(frozen=True)
class Version:
    """``note`` can name what the version was made from; ``rows`` is None if they were not counted."""

    key: str
    dated: date
    parts: tuple[Part, ...]
    note: str | None = None
    rows: int | None = None


class Warehouse:
    """Catalog-backed layers rooted at ``root`` (default: the session's warehouse folder)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self._written: dict[tuple[str, str], Version] = {}  # what this run reads back
        self._made: set[str] = set()  # folders and lists that this run stored

    # Names and places -------------------------------------------------------

    @staticmethod
    def layer_name(layer: str) -> str:
        """The layer name as stored: trimmed, with no prefix."""
        name = layer.strip()
        if not name:
            raise ValueError("a layer name is required")
        return name

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{self.layer_name(layer)}.db"

    def qualified(self, layer: str, name: str) -> str:
        return f"{_quote(self.layer_name(layer))}.{_quote(name.strip())}"

    def _lists(self, layer: str, name: str) -> str:
        return f"{self.layer_path(layer)}/_versions/{name.strip()}"

    def _fs(self, path: str):
        """The file system of ``path``, and the path as it takes it."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def folder_names(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``; none if it does not exist."""
        fs, folder = self._fs(path)
        return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []

    # Layers -----------------------------------------------------------------

    def create_layers(self, layers=LAYERS) -> list[str]:
        """Create the layer schemas; safe to repeat."""
        made = []
        for layer in layers:
            name = self.layer_name(layer)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote(name)} LOCATION '{self.layer_path(name)}'"
            )
            made.append(name)
        return made

    # Versions ---------------------------------------------------------------

    def _load_version(self, layer: str, name: str, key: str) -> Version:
        fs, path = self._fs(f"{self._lists(layer, name)}/{key}")
        stream = fs.open(path)
        try:
            found = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(key, date.fromisoformat(found["dated"]), tuple(Part(**p) for p in found["parts"]), found["note"], found.get("rows"))

    def versions(self, layer: str, name: str) -> list[Version]:
        """All versions still listed, oldest first."""
        keys = sorted(k for k in self.folder_names(self._lists(layer, name)) if not k.startswith("."))
        return [self._load_version(layer, name, k) for k in keys]

    def _newest(self, layer: str, name: str) -> Version | None:
        """The newest complete version, whichever run stored it."""
        keys = [k for k in self.folder_names(self._lists(layer, name)) if not k.startswith(".")]
        return self._load_version(layer, name, max(keys)) if keys else None

    def current(self, layer: str, name: str) -> Version | None:
        """The version this run stored, else the newest one; None if there is none."""
        layer, name = self.layer_name(layer), name.strip()
        return self._written.get((layer, name)) or self._newest(layer, name)

    def _publish(self, layer: str, name: str, parts: list[Part], dated: date | None, note: str | None, rows: int | None = None) -> Version:
        """List ``parts`` as the current version of the table, also for later sessions."""
        version = Version(f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}", dated or date.today(), tuple(parts), note, rows)
        folder = self._lists(layer, name)
        text = json.dumps({"dated": str(version.dated), "note": note, "rows": rows, "parts": [asdict(p) for p in parts]})
        fs, unfinished = self._fs(f"{folder}/.{version.key}")
        stream = fs.create(unfinished)
        stream.write(bytearray(text.encode()))
        stream.close()
        fs.rename(unfinished, self._fs(f"{folder}/{version.key}")[1])
        self._made.add(f"{folder}/{version.key}")
        self._written[layer, name] = version
        self.create_layers([layer])
        place = f"{self.layer_path(layer)}/{{{','.join(p.folder for p in parts)}}}" if len(parts) > 1 else self._paths(layer, parts)[0]
        with _catalog_lock:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS SELECT * FROM parquet.{_quote(place)}")
        return version

    def _paths(self, layer: str, parts) -> list[str]:
        return [f"{self.layer_path(layer)}/{p.folder}" for p in parts]

    # Tables -----------------------------------------------------------------

    def _store(self, df: DataFrame, layer: str, name: str, month: Column | None = None) -> tuple[str, list[str]]:
        """Write ``df`` to a new folder; returns its name and those of its months."""
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        path = f"{self.layer_path(layer)}/{folder}"
        self._made.add(path)
        with compilable_methods(self.spark):
            if month is None:
                df.write.parquet(path)
                return folder, []
            # Rows of a month come together first, so it has few files.
            months = df.withColumn(MONTH_KEY, month).hint("rebalance", F.col(MONTH_KEY))
            months.write.partitionBy(MONTH_KEY).parquet(path)
        return folder, [f for f in self.folder_names(path) if f.startswith(f"{MONTH_KEY}=")]

    def write(
        self, df: DataFrame, layer: str, name: str, dated: date | None = None, note: str | None = None, count: bool = False
    ) -> str:
        """Store ``df`` as ``layer.name``, replacing any earlier table of that name.

        With ``count``, rows are counted as they are written, so that
        :meth:`row_count` need not read them.
        """
        layer, name = self.layer_name(layer), name.strip()
        counted = Observation() if count else None
        folder, _ = self._store(df.observe(counted, F.count(F.lit(1)).alias("n")) if counted else df, layer, name)
        self._publish(layer, name, [Part(folder)], dated, note, counted.get["n"] if counted else None)
        return f"{layer}.{name}"

    def _month_parts(self, df: DataFrame, layer: str, name: str, month: Column, batch: str | None = None) -> list[Part]:
        """Store ``df`` divided by ``month``; without rows, one file that gives the table its columns."""
        folder, months = self._store(df, layer, name, month)
        if not months:
            return [Part(self._store(df.limit(0), layer, name)[0], batch)]
        return [Part(f"{folder}/{m}", batch, m.partition("=")[2]) for m in months]

    def add_batch(
        self, df: DataFrame, layer: str, name: str, batch: str, month: Column | None = None, dated: date | None = None, note: str | None = None
    ) -> Version:
        """Add the rows of ``batch`` to ``layer.name``, in place of those that it brought before.

        ``month``, a date, divides them.  Repeating a batch after a stop adds nothing twice.
        """
        layer, name = self.layer_name(layer), name.strip()
        current = self._newest(layer, name)
        kept = [p for p in current.parts if p.batch != batch] if current else []
        if month is None:
            added = [Part(self._store(df, layer, name)[0], batch)]
        else:
            added = self._month_parts(df, layer, name, month, batch)
        return self._publish(layer, name, kept + added, dated, note)

    def replace_months(self, df: DataFrame, layer: str, name: str, month: Column, months: set[str], dated: date | None = None) -> Version:
        """Replace the rows of ``months`` (first days) by those of ``df``; other months stay as stored.

        ``df`` must have the rows of all months, since a table that was last
        written as a whole is divided by month first.
        """
        layer, name = self.layer_name(layer), name.strip()
        current = self._newest(layer, name)
        kept = []
        if current and all(p.month for p in current.parts):
            kept = [p for p in current.parts if p.month not in months]
            df = df.filter(month.cast("string").isin(sorted(months)))
        return self._publish(layer, name, kept + self._month_parts(df, layer, name, month), dated, None)

    def batches(self, layer: str, name: str) -> set[str]:
        """Names of the batches that the table consists of."""
        current = self.current(layer, name)
        return {p.batch for p in current.parts if p.batch is not None} if current else set()

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def read(
        self, layer: str, name: str, batch: str | None = None, months: tuple[date, date] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a source or an earlier model by layer and name.

        With ``batch``: only the rows that it brought.  With ``months``: only
        the folders that can have rows from the first to the last of them,
        which are all folders of parts that are not divided by month.
        """
        version = version or self.current(layer, name)
        if version is None:
            return self.spark.table(self.qualified(layer, name))
        parts = [p for p in version.parts if batch is None or p.batch == batch]
        if months:
            first, last = (str(m.replace(day=1)) for m in months)
            found = [p for p in parts if p.month is None or first <= p.month <= last]
            if not found:
                return self.spark.read.parquet(*self._paths(layer, parts[:1])).limit(0)
            parts = found
        return self.spark.read.parquet(*self._paths(layer, parts))

    def row_count(self, layer: str, name: str) -> int:
        """Rows of the table, which is read only if they were not counted when it was written."""
        version = self.current(layer, name)
        return self.read(layer, name).count() if version is None or version.rows is None else version.rows

    # Expiry -----------------------------------------------------------------

    def expire_versions(self, layer: str, name: str, before: date) -> set[str]:
        """Remove versions of a table dated earlier than ``before``, but for its newest one.

        Folders that a version left still lists stay.  Only what this run
        stored is deleted.  The folders of expired versions from earlier runs
        are returned, for the storage's own retention rules.
        """
        versions = self.versions(layer, name)
        expired = [v for v in versions[:-1] if v.dated < before]
        left = {p.folder.partition("/")[0] for v in versions if v not in expired for p in v.parts}
        others: set[str] = set()
        for version in expired:
            listed = f"{self._lists(layer, name)}/{version.key}"
            folders = {f"{self.layer_path(layer)}/{f}" for f in {p.folder.partition("/")[0] for p in version.parts} - left}
            if listed in self._made:
                for path in [listed, *sorted(folders & self._made)]:
                    fs, p = self._fs(path)
                    fs.delete(p, True)
                    self._made.discard(path)
                folders = {f for f in folders if self.folder_names(f)}
            others |= folders
        return others
