"""A warehouse kept as a sequence of immutable run directories.

Parquet tables cannot be updated in place, and overwriting a path that a
job is still reading destroys it.  So every top-level call (a staging run,
a core run, a full load, a calendar load, a reset) writes the tables it
changes into a fresh directory ``<root>/run-<seq>-<id>/<table>/`` and, only
after every table is written, appends one row to the manifest
``<root>/_manifest``.  A table is read from the newest *committed* run that
holds it.  A run that stops midway leaves no manifest row, so its files are
never read and a retry starts from the last complete state; nothing is
overwritten or deleted.  One writer at a time is assumed.

Two kinds of tables hold more than one run wrote.  A table in parts (one per
month, say) takes each part from the newest run that wrote it, so a run
rewrites only the parts it changes.  A log is all that any run added to it.

All file access goes through Spark's readers and writers, so the root can
be any Hadoop-compatible path shared by the cluster.  Tables are compressed
with zstd, as every load writes them anew: ids and times take about a third less
space than with Spark's default.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starwright.functions.common import ntz_text

COMPRESSION = "zstd"
MANIFEST_SCHEMA = (
    "seq long, run_dir string, label string, run_ts string, tables array<string>, "
    "committed_at timestamp_ntz"
)


class Warehouse:
    """Committed tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshot: tuple[dict[str, str], int] | None = None
        # schemas of the tables this process wrote, so reading them back needs
        # no footer-reading job
        self._schemas: dict[str, T.StructType] = {}

    def _read(self, path: str) -> DataFrame:
        schema = self._schemas.get(path)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        """One row per committed run."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def _read_manifest(self) -> tuple[dict[str, str], int]:
        """Newest committed directory of every table and the last run number.

        One small manifest read, kept until this process commits again
        (one writer at a time is assumed).
        """
        if self._snapshot is None:
            rows = self.manifest().select("seq", "run_dir", "tables").collect()
            newest: dict[str, tuple[int, str]] = {}
            for r in rows:
                for t in r["tables"]:
                    if t not in newest or newest[t][0] < r["seq"]:
                        newest[t] = (r["seq"], r["run_dir"])
            last = max((r["seq"] for r in rows), default=0)
            self._snapshot = ({t: v[1] for t, v in newest.items()}, last)
        return self._snapshot

    def _path(self, run_dir: str, name: str) -> str:
        """Where a run keeps ``name``; runs of another warehouse are listed with their full path."""
        return f"{run_dir}/{name}" if "/" in run_dir else f"{self.root}/{run_dir}/{name}"

    def follow(self, other: Warehouse, until=None) -> None:
        """Commit here the runs of ``other`` that are not here yet, up to load time ``until``, without copying a table.

        ``other`` must be kept as long as this warehouse is used.
        """
        here = {r["run_dir"] for r in self.manifest().select("run_dir").collect()}
        rows, seq = [], self.next_seq()
        for r in other.manifest().orderBy("seq").collect():
            run_dir = r["run_dir"] if "/" in r["run_dir"] else f"{other.root}/{r['run_dir']}"
            if run_dir not in here:
                rows.append((seq + len(rows), run_dir, r["label"], r["run_ts"], r["tables"], r["committed_at"]))
            if until is not None and r["run_ts"] == ntz_text(until):
                break
        self._schemas.update(other._schemas)
        self._publish(rows)

    def _publish(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)
        self._snapshot = None

    def _locations(self) -> dict[str, str]:
        return dict(self._read_manifest()[0])

    def next_seq(self) -> int:
        return self._read_manifest()[1] + 1

    def has(self, name: str) -> bool:
        return name in self._locations()

    def table(self, name: str) -> DataFrame | None:
        """The committed table ``name``, or None if no run has written it."""
        run_dir = self._locations().get(name)
        if run_dir is None:
            return None
        return self._read(self._path(run_dir, name))

    def table_or(self, name: str, default: DataFrame, before: int | None = None) -> DataFrame:
        """The committed table ``name``, or ``default``; with ``before``, as it was before that run number."""
        if before is None:
            found = self.table(name)
            return found if found is not None else default
        newest = (
            self.manifest()
            .where(F.array_contains("tables", name) & (F.col("seq") < before))
            .agg(F.max_by("run_dir", "seq"))
            .first()[0]
        )
        return default if newest is None else self._read(self._path(newest, name))

    def history(self, name: str) -> list[tuple[str | None, DataFrame]]:
        """Every committed version of ``name``, oldest first, with its run's load time."""
        rows = (
            self.manifest()
            .where(F.array_contains("tables", name))
            .select("seq", "run_dir", "run_ts")
            .orderBy("seq")
            .collect()
        )
        return [(r["run_ts"], self._read(self._path(r["run_dir"], name))) for r in rows]

    def versions(self, name: str) -> list[tuple[int, DataFrame]]:
        """Every committed version of ``name``, oldest first, with its run number."""
        rows = self.manifest().where(F.array_contains("tables", name)).select("seq", "run_dir").orderBy("seq").collect()
        return [(r["seq"], self._read(self._path(r["run_dir"], name))) for r in rows]

    def log(self, name: str, schema: str | T.StructType, after: int = 0) -> DataFrame:
        """All rows that committed runs wrote to ``name``, of runs numbered over ``after``."""
        rows = self.manifest().where(F.array_contains("tables", name) & (F.col("seq") > after)).select("run_dir").collect()
        return self._read_all([self._path(r["run_dir"], name) for r in rows], schema)

    def parts(self, name: str, schema: str | T.StructType, values: Collection | None = None) -> DataFrame:
        """The newest parts of ``name`` as one table; with ``values``, only the parts of these values."""
        wanted = None if values is None else {str(v) for v in values}
        paths = [
            self._path(run_dir, part)
            for part, run_dir in self._locations().items()
            if part.startswith(f"{name}/") and (wanted is None or part.rpartition("=")[2] in wanted)
        ]
        return self._read_all(paths, schema)

    def _read_all(self, paths: list[str], schema: str | T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def begin(self, label: str, run_ts=None) -> Run:
        """Start a run; nothing it writes is visible until ``commit``."""
        return Run(self, self.next_seq(), label, run_ts)


class Run:
    """Tables written by one top-level call, visible only once committed."""

    def __init__(self, warehouse: Warehouse, seq: int, label: str, run_ts=None):
        self.warehouse = warehouse
        self.run_ts = None if run_ts is None else ntz_text(run_ts)
        self.spark = warehouse.spark
        self.seq = seq
        self.label = label
        self.run_dir = f"run-{seq:06d}-{uuid.uuid4().hex[:12]}"
        self.written: list[str] = []
        self._observations: dict[str, Observation] = {}
        self._lock = threading.Lock()
        self._committed = warehouse._locations()

    def path(self, name: str) -> str:
        return f"{self.warehouse.root}/{self.run_dir}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``name`` into this run and return it read back (lineage cut)."""
        df.write.mode("errorifexists").parquet(self.path(name), compression=COMPRESSION)
        with self._lock:
            if name not in self.written:
                self.written.append(name)
            self.warehouse._schemas[self.path(name)] = df.schema
        return self.warehouse._read(self.path(name))

    def write_parts(self, name: str, df: DataFrame, by: str, values: Collection) -> None:
        """Replace the parts of ``name`` for ``values`` of column ``by`` with the rows of ``df``.

        ``df`` should be in ranges of ``by``, so that each task writes few parts.
        Values without rows leave an empty part.  All other parts stay as they are.
        """
        df.write.mode("errorifexists").partitionBy(by).parquet(self.path(name), compression=COMPRESSION)
        stored = self.spark.read.schema(df.schema).parquet(self.path(name)).select(by).distinct().collect()
        for value in set(values) - {r[by] for r in stored}:
            df.drop(by).limit(0).write.parquet(f"{self.path(name)}/{by}={value}")
        with self._lock:
            self.written += [f"{name}/{by}={value}" for value in values]

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result of this run, which is not committed, and return it read back.

        Unlike a checkpoint's, its size is known, so joins with a small one move only that.
        """
        path = self.path(f"_kept/{name}")
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def counting(self, label: str, df: DataFrame, **counts: Column) -> DataFrame:
        """``df``, whose ``rows`` and other aggregates are counted while it is written (see ``counted``).

        Count what a write passes on directly, not what feeds a shuffle: a
        task that reruns after its executor is lost would count there twice.
        """
        observation = Observation()
        with self._lock:
            self._observations[label] = observation
        counts = {"rows": F.count(F.lit(1)), **counts}
        return df.observe(observation, *[column.alias(name) for name, column in counts.items()])

    def counted(self, label: str) -> dict[str, int]:
        """The counts taken under ``label``; its rows must have been written."""
        return self._observations[label].get

    def write_all(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs; values may be thunks.

        Small tables leave most of a cluster idle when written one after
        another; submitted together, the scheduler interleaves their tasks.
        """

        def one(item):
            name, df = item
            return name, self.write(name, df() if callable(df) else df)

        with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
            return dict(pool.map(one, tables.items()))

    def read(self, name: str) -> DataFrame | None:
        """``name`` as this run sees it: its own write, else the last committed one."""
        if name in self.written:
            return self.warehouse._read(self.path(name))
        run_dir = self._committed.get(name)
        if run_dir is None:
            return None
        return self.warehouse._read(self.warehouse._path(run_dir, name))

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        found = self.read(name)
        return found if found is not None else default

    def commit(self) -> None:
        """Publish every table written by this run at once."""
        self.warehouse._publish([(self.seq, self.run_dir, self.label, self.run_ts, list(self.written), _dt.datetime.now())])
