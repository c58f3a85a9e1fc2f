"""Pipeline state as Parquet tables under one root folder.

Parquet files cannot be updated in place, and Spark cannot overwrite a table it
is reading, so each write of a keyed table goes to a fresh version folder.  A
version becomes current only when a row naming it is appended to a small
commit log.  Writes made during a run are held as pending commits (visible to
the run itself) and :meth:`TableStore.flush` appends them to the log in one
small write, so a run's tables become current together and a run that fails
half-way leaves every previous version current.  Append-only tables
(quarantine) add one folder per write and read as the union of committed
folders.  Continuing from the written copy also cuts the lineage, so a lost
executor never recomputes earlier steps of a run.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from telemart.sources.tables import empty

# Hidden column that names a row's partition folder; the data keeps its own columns.
PART_COLUMN = "_part"

# Tables of ids and times take about a quarter less space than with Spark's default.
COMPRESSION = "zstd"

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class TableStore:
    """Versioned Parquet tables below ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the store at ``root``; ``new=True`` for a folder this run just
        chose, which has no commit log to read yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_path = f"{self.root}/_commits"
        self._committed: list[tuple[str, int, str, str]] | None = [] if new else None
        self._pending: list[tuple[str, int, str, str]] = []
        self._lock = threading.Lock()

    # -- commit log -------------------------------------------------------
    def _load_log(self) -> list[tuple[str, int, str, str]]:
        if self._committed is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path).collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._committed = sorted((r.table_name, r.seq, r.path, r.mode) for r in rows)
        return self._committed

    def _entries(self) -> list[tuple[str, int, str, str]]:
        with self._lock:
            return self._load_log() + list(self._pending)

    def _paths(self, name: str, partitions: set[str] | None = None) -> list[str]:
        """Current folders of ``name``.  A plain table is its last replace plus
        later appends; a partitioned table is, per partition value, the folder
        of that value's latest write after the last truncate."""
        entries = sorted((s, p, m) for t, s, p, m in self._entries() if t == name)
        if not entries:
            return []
        last_replace = max((s for s, _, m in entries if m in ("replace", "truncate")), default=0)
        parts: dict[str, str] = {}
        paths = []
        for s, p, m in entries:
            if s < last_replace:
                continue
            if m.startswith("part:"):
                parts[m[5:]] = p
            elif m == "append" or (m == "replace" and s == last_replace):
                paths.append(p)
        if partitions is not None:
            return [p for v, p in sorted(parts.items()) if v in partitions and p]
        return paths + [p for _, p in sorted(parts.items()) if p]

    def flush(self, only: list[str] | None = None) -> None:
        """Make pending writes current, in one append to the commit log.  With
        ``only``, just those tables' writes are committed and the rest dropped."""
        with self._lock:
            keep = [e for e in self._pending if only is None or e[0] in only]
            self._pending = []
            if not keep:
                return
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rows = [(t, s, p, m, now) for t, s, p, m in keep]
            self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
            self._committed = sorted(self._load_log() + keep)

    def discard(self, name: str | None = None) -> None:
        """Forget pending writes, or only those to table ``name``; their folders are never read."""
        with self._lock:
            self._pending = [e for e in self._pending if name is not None and e[0] != name]

    # -- public API -------------------------------------------------------
    def current_partitions(self, name: str) -> set[str]:
        """Partition values of a partitioned table that currently hold rows."""
        entries = sorted((s, p, m) for t, s, p, m in self._entries() if t == name)
        last_reset = max((s for s, _, m in entries if m in ("replace", "truncate")), default=0)
        parts: dict[str, str] = {}
        for s, p, m in entries:
            if s >= last_reset and m.startswith("part:"):
                parts[m[5:]] = p
        return {v for v, p in parts.items() if p}

    def exists(self, name: str) -> bool:
        return bool(self._paths(name))

    def read(self, name: str, schema: T.StructType, partitions=None) -> DataFrame:
        """The current content of ``name`` (pending writes included); an empty
        table when never written.  ``partitions`` limits a partitioned table to
        those partition values, reading only their folders."""
        paths = self._paths(name, None if partitions is None else {str(v) for v in partitions})
        if not paths:
            return empty(self.spark, schema)
        with self._listing_on_driver(len(paths) + 1):
            return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def _listing_on_driver(self, threshold: int):
        """For a store on the local file system, list folders on the driver:
        faster there than the distributed listing job Spark starts for many
        paths.  Remote stores keep Spark's setting."""
        if not (self.root.startswith("file:") or "://" not in self.root):
            yield
            return
        key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
        with self._lock:
            before = self.spark.conf.get(key)
            self.spark.conf.set(key, str(max(threshold, int(before))))
            try:
                yield
            finally:
                self.spark.conf.set(key, before)

    def _write_partitioned(self, name: str, df: DataFrame, part, known_present=None, arranged=False) -> tuple[str, set[str]]:
        path = f"{self.root}/{name}/part-{uuid.uuid4().hex[:12]}"
        # Rebalance on the partition column: AQE groups each partition's rows into
        # tasks of the advisory size (splitting large days, merging small ones),
        # so a partition is a few files instead of one file per task.
        tagged = df.withColumn(PART_COLUMN, part.cast("string"))
        if not arranged:
            tagged = tagged.hint("rebalance", PART_COLUMN)
        tagged.write.mode("error").partitionBy(PART_COLUMN).parquet(path, compression=COMPRESSION)
        if known_present is not None:
            return path, {str(v) for v in known_present}
        schema = T.StructType(df.schema.fields + [T.StructField(PART_COLUMN, T.StringType())])
        with self._listing_on_driver(10_000):
            written = self.spark.read.schema(schema).parquet(path)
        present = {r[0] for r in written.select(PART_COLUMN).distinct().collect()}
        return path, present

    def _commit_parts(self, name: str, path: str, present: set[str], touched: set[str], truncate: bool) -> None:
        with self._lock:
            seq = max((s for t, s, _, _ in self._load_log() + self._pending if t == name), default=0)
            if truncate:
                seq += 1
                self._pending.append((name, seq, "", "truncate"))
            for v in sorted(touched | present):
                seq += 1
                leaf = f"{path}/{PART_COLUMN}={v}" if v in present else ""
                self._pending.append((name, seq, leaf, f"part:{v}"))

    def replace_partitioned(self, name: str, df: DataFrame, part, arranged: bool = False) -> DataFrame:
        """Make ``df`` the whole content of a table partitioned by the column
        expression ``part`` (one folder per value), and return it read back.
        ``arranged`` rows come from a table with the same partitions and are
        written where they are read, without a shuffle."""
        path, present = self._write_partitioned(name, df, part, arranged=arranged)
        self._commit_parts(name, path, present, set(), truncate=True)
        return self.read(name, df.schema)

    def replace_partitions(self, name: str, df: DataFrame, part, touched, non_empty=None, arranged: bool = False) -> DataFrame:
        """Rewrite only the partitions ``touched`` of a partitioned table with
        the rows of ``df`` (which must hold every row those partitions keep);
        a touched partition without rows becomes empty and every other
        partition stays as it is.  Returns the whole table read back.

        ``non_empty`` names touched partitions known to keep rows; when it
        covers every touched partition, the check of which partitions the write
        produced is skipped.  ``arranged`` is as in :meth:`replace_partitioned`."""
        touched_s = {str(v) for v in touched}
        known = {str(v) for v in non_empty} if non_empty is not None else None
        known = known if known is not None and touched_s <= known else None
        path, present = self._write_partitioned(name, df, part, known, arranged)
        extra = present - touched_s
        if extra:
            raise ValueError(f"rows outside the touched partitions: {sorted(extra)[:5]}")
        self._commit_parts(name, path, present, touched_s, truncate=False)
        return self.read(name, df.schema)

    def _write(self, name: str, df: DataFrame, mode: str) -> str:
        path = f"{self.root}/{name}/{mode}-{uuid.uuid4().hex[:12]}"
        df.write.mode("error").parquet(path, compression=COMPRESSION)
        with self._lock:
            seq = max((s for t, s, _, _ in self._load_log() + self._pending if t == name), default=0) + 1
            self._pending.append((name, seq, path, mode))
        return path

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        self._write(name, df, "replace")
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to ``name`` and return just these, read back; earlier rows stay."""
        return self.spark.read.schema(df.schema).parquet(self._write(name, df, "append"))


_POOL: ThreadPoolExecutor | None = None
_POOL_LOCK = threading.Lock()
_WORKER_PREFIX = "telemart-writer"


def _pool() -> ThreadPoolExecutor:
    """One long-lived pool: each Python thread holds its own gateway connection
    to the JVM, so reusing threads avoids opening and closing one per step."""
    global _POOL
    with _POOL_LOCK:
        if _POOL is None:
            _POOL = ThreadPoolExecutor(max_workers=8, thread_name_prefix=_WORKER_PREFIX)
        return _POOL


def in_parallel(*steps):
    """Run independent steps (each usually one table write) as concurrent
    Spark jobs and return their results in order.  Spark schedules jobs from
    several threads side by side, so small writes overlap instead of queueing.
    Called from inside a step, the steps run one after another instead, so
    nested use can never exhaust the pool."""
    if len(steps) == 1 or threading.current_thread().name.startswith(_WORKER_PREFIX):
        return [s() for s in steps]
    futures = [_pool().submit(s) for s in steps]
    wait(futures)  # a failed step is raised once no other can write any more
    return [f.result() for f in futures]
