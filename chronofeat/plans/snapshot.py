"""Latest-value snapshots: versioned Parquet folders with a manifest.

A snapshot holds the newest version per entity key. Every write goes to a new version folder
beside the earlier ones; the manifest entry that makes a version visible is created only after the
Parquet write committed, so readers never see a partial version and the version being read is never
overwritten. Each entry records the materialization window end (and, for streams, the micro-batch
id), which is where the next incremental run or a restarted stream resumes.

Manifest entries are one small JSON file per version under ``_manifest/``, written through the
Hadoop FileSystem of the store's path (a temporary name renamed into place), so publishing a
version costs no Spark job. One writer per store at a time is assumed.

A large snapshot can be split into parts by a hash of its keys. A merge then rewrites only the parts that
its batch touches; the new version goes on using the folders of all the others.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from typing import Optional, Sequence, Union

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from chronofeat.functions.time import is_positive, ts_literal
from chronofeat.operators.latest import latest_per_key, merge_newest

TimeArg = Union[str, datetime, None]
PART = "_part"


def _text(t: TimeArg) -> Optional[str]:
    if t is None:
        return None
    if isinstance(t, datetime):
        return t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(t)


def _parse(t: Optional[str]) -> Optional[datetime]:
    if t is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return datetime.strptime(t, fmt)
        except ValueError:
            continue
    raise ValueError(f"bad time {t!r}")


@dataclass(frozen=True)
class SnapshotVersion:
    version: int
    path: str
    window_start: Optional[str]
    window_end: Optional[str]
    batch_id: Optional[int]
    #: Folder of each part, for a snapshot in parts.
    parts: Optional[dict[str, str]] = None
    #: Folders with the changes that led here, oldest first (see :mod:`chronofeat.plans.feed`).
    changes: list[str] = field(default_factory=list)

    @property
    def folders(self) -> list[str]:
        return [self.path] if self.parts is None else list(self.parts.values())


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class SnapshotStore:
    """A folder of snapshot versions for one view.

    ``keys``, ``event_time`` and ``created_time`` describe the rows; ``schema`` is the row schema,
    used to read an empty snapshot before the first write. Versions are divided into folders by the
    columns ``partition_by``. With ``parts``, merges keep the snapshot in so many parts by key hash;
    a store keeps the number of parts that it began with.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        event_time: str,
        created_time: Optional[str] = None,
        schema: Optional[StructType] = None,
        partition_by: Sequence[str] = (),
        parts: int = 0,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.event_time = event_time
        self.created_time = created_time
        self.schema = schema
        self.partition_by = list(partition_by)
        self.parts = parts
        self._versions: Optional[list[SnapshotVersion]] = None
        self._made: dict[int, list[str]] = {}  # folders written by this object, by version

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def refresh(self) -> list[SnapshotVersion]:
        """Re-read the manifest (another process may have published versions)."""
        fs, mp = _fs_and_path(self.spark, self.manifest_path)
        known = {v.version: v for v in self._versions or []}  # published entries never change
        found = []
        if fs.exists(mp):
            for st in fs.listStatus(mp):
                name = st.getPath().getName()
                if not name.endswith(".json"):
                    continue
                if int(name.removesuffix(".json")) in known:
                    found.append(known[int(name.removesuffix(".json"))])
                    continue
                stream = fs.open(st.getPath())
                try:
                    reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                        self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
                    )
                    text = reader.readLine()
                finally:
                    stream.close()
                found.append(SnapshotVersion(**json.loads(text)))
        self._versions = sorted(found, key=lambda v: v.version)
        return list(self._versions)

    def versions(self) -> list[SnapshotVersion]:
        if self._versions is None:
            self.refresh()
        return list(self._versions)

    def latest(self) -> Optional[SnapshotVersion]:
        vs = self.versions()
        return vs[-1] if vs else None

    def read(self, version: Optional[int] = None) -> DataFrame:
        vs = self.versions()
        if version is not None:
            vs = [v for v in vs if v.version == version]
            if not vs:
                raise ValueError(f"no snapshot version {version}")
        if not vs:
            if self.schema is None:
                raise ValueError("empty snapshot store and no schema given")
            return self.spark.createDataFrame([], self.schema)
        return self._rows(vs[-1].folders)

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            # Every version has the store's schema, so no file footer needs to be inspected.
            reader = reader.schema(self.schema)
        return reader.parquet(*folders)

    def _publish(self, v: SnapshotVersion) -> None:
        fs, final = _fs_and_path(self.spark, f"{self.manifest_path}/{v.version:09d}.json")
        _, tmp = _fs_and_path(self.spark, f"{self.manifest_path}/.{v.version:09d}.json.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(asdict(v)).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            raise IOError(f"could not publish snapshot version {v.version}")

    def _next(self) -> tuple[int, str]:
        """Number and folder of the next version. Every attempt has its own folder."""
        prev = self.latest()
        n = (prev.version if prev else 0) + 1
        return n, f"{self.root}/v{n:09d}-{uuid.uuid4().hex[:12]}"

    def _add(
        self,
        n: int,
        path: str,
        parts: Optional[dict[str, str]],
        *,
        window_start: TimeArg = None,
        window_end: TimeArg = None,
        batch_id: Optional[int] = None,
        changes: Optional[str] = None,
    ) -> SnapshotVersion:
        prev = self.latest()
        if window_end is None and prev is not None:
            window_end = prev.window_end
        known = [*(prev.changes if prev else []), *([changes] if changes else [])]
        v = SnapshotVersion(n, path, _text(window_start), _text(window_end), batch_id, parts, known)
        self._publish(v)
        self._versions = self.versions() + [v]
        return v

    def write(self, df: DataFrame, **manifest) -> SnapshotVersion:
        """Write ``df`` as the next version, then publish it in the manifest.

        ``manifest`` may hold ``window_start``, ``window_end``, ``batch_id`` and ``changes``. A run that
        stopped before publishing never blocks the next one. A write without a window keeps the window
        end reached so far.
        """
        if self.parts:
            raise ValueError("a snapshot in parts is changed by merges only")
        n, path = self._next()
        df.write.mode("errorifexists").parquet(path, partitionBy=self.partition_by or None)
        self._made[n] = [path]
        v = self._add(n, path, None, **manifest)
        if self.schema is None:
            self.schema = self.spark.read.parquet(path).schema
        return v

    def merge(self, incoming: DataFrame, **manifest) -> SnapshotVersion:
        """Newest-wins upsert of ``incoming`` rows (incoming wins full ties), as a new version."""
        prev = self.latest()
        if self.schema is None:
            stored = prev.folders if prev else []
            self.schema = self.spark.read.parquet(stored[0]).schema if stored else incoming.schema
        if self.parts:
            return self._merge_parts(incoming, **manifest)
        merged = merge_newest(self.read(), incoming, self.keys, self.event_time, self.created_time)
        return self.write(merged, **manifest)

    def _merge_parts(self, incoming: DataFrame, **manifest) -> SnapshotVersion:
        """Write the batch by part first: the folders it fills name the parts to merge and rewrite."""
        n, path = self._next()
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        aligned = incoming.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields))
        newest = latest_per_key(aligned, self.keys, self.event_time, self.created_time)

        def by_part(rows: DataFrame, folder: str) -> dict[str, str]:
            # Each part is written by one task, or by several if it is large, not by every task.
            rows.withColumn(PART, part).hint("rebalance", PART).write.parquet(folder, partitionBy=PART)
            fs, p = _fs_and_path(self.spark, folder)
            names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
            return {x.removeprefix(f"{PART}="): f"{folder}/{x}" for x in names if x.startswith(f"{PART}=")}

        self._made[n] = [f"{path}/batch"]
        batch = by_part(newest, f"{path}/batch")
        prev = self.latest()
        parts = dict(prev.parts or {}) if prev else {}
        if batch:
            stored = self._rows([parts[p] for p in batch if p in parts])
            merged = merge_newest(stored, self._rows(list(batch.values())), self.keys, self.event_time, self.created_time)
            new = by_part(merged, f"{path}/rows")
            self._made[n] += new.values()
            parts |= new
        return self._add(n, path, parts, **manifest)

    def expire(self, keep: int = 2) -> list[int]:
        """Remove old versions but the newest ``keep``, and return their numbers.

        Only what this object wrote itself is removed; versions of earlier runs stay, and so does every
        folder that a remaining version uses. Call it when nothing reads the old versions any more.
        """
        if keep < 1:
            raise ValueError("the newest version must stay")
        gone = [v.version for v in self.versions()[:-keep] if v.version in self._made]
        for n in gone:  # first out of sight, then off the disk
            fs, entry = _fs_and_path(self.spark, f"{self.manifest_path}/{n:09d}.json")
            fs.delete(entry, False)
        self._versions = [v for v in self.versions() if v.version not in gone]
        used = {f for v in self._versions for f in v.folders}
        for n in [n for n in self._made if n not in {v.version for v in self._versions[-keep:]}]:
            for folder in [f for f in self._made[n] if f not in used]:
                fs, p = _fs_and_path(self.spark, folder)
                fs.delete(p, True)
                self._made[n].remove(folder)
        return gone


def window_filter(df: DataFrame, event_time: str, start: TimeArg, end: TimeArg) -> DataFrame:
    """Rows with event time in ``[start, end)``; a missing bound is open."""
    dtype = df.schema[event_time].dataType
    out = df.where(F.col(event_time).isNotNull())
    if start is not None:
        out = out.where(F.col(event_time) >= ts_literal(start, dtype))
    if end is not None:
        out = out.where(F.col(event_time) < ts_literal(end, dtype))
    return out


def materialize(
    store: SnapshotStore,
    history: DataFrame,
    start: TimeArg,
    end: TimeArg,
) -> SnapshotVersion:
    """Load the newest version per key with event time in ``[start, end)`` into a new version.

    The window's newest rows are merged into the current snapshot (newest wins, incoming on a tie)
    and the window end is recorded with the version.
    """
    window = window_filter(history, store.event_time, start, end)
    return store.merge(window, window_start=start, window_end=end)


def materialize_incremental(
    store: SnapshotStore,
    history: DataFrame,
    end: TimeArg,
    ttl: Optional[timedelta] = None,
) -> SnapshotVersion:
    """Bring the snapshot up to ``end``, starting where the previous run ended.

    The first run starts at ``end - ttl`` (unbounded without a TTL). A stopped sequence of runs
    resumes from the end recorded with the newest version, so rerunning gives the same snapshot.
    """
    prev = store.latest()
    end_dt = _parse(_text(end))
    if prev is not None and prev.window_end is not None:
        start = _parse(prev.window_end)
        if start >= end_dt:
            return prev
    elif is_positive(ttl):
        start = end_dt - ttl
    else:
        start = None
    return materialize(store, history, start, end_dt)


def lookup(
    requests: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    request_keys: Optional[Sequence[str]] = None,
    rename: Optional[dict] = None,
) -> DataFrame:
    """Left-join each request row to the snapshot row of its key; null or unknown keys give nulls.

    The snapshot has one row per key, so there is no fan-out. Spark broadcasts the snapshot when its
    size statistics are under the broadcast threshold, and otherwise shuffles; adaptive execution
    splits a request key that dominates the input.
    """
    request_keys = list(request_keys) if request_keys is not None else list(keys)
    rename = rename or {}
    snap = snapshot.select(
        *[F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(rename.get(c, c)) for c in columns],
    )
    cond = None
    for i, rk in enumerate(request_keys):
        c = requests[rk] == snap[f"_lk{i}"]
        cond = c if cond is None else cond & c
    joined = requests.join(snap, cond, "left")
    return joined.select(*[requests[c] for c in requests.columns], *[snap[rename.get(c, c)] for c in columns])


def ranks_above(t_new, c_new, t_old, c_old):
    """True when version (t_new, c_new) is newer than (t_old, c_old); a null created ranks lowest."""
    created_newer = (c_new.isNotNull() & c_old.isNull()) | (c_new > c_old)
    return (t_new > t_old) | ((t_new == t_old) & F.coalesce(created_newer, F.lit(False)))


def snapshot_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], event_time: str, created_time: Optional[str] = None
) -> DataFrame:
    """Classify each key of ``new`` as ``added``, ``updated`` or ``unchanged`` against ``old``.

    Returns keys, ``status``, ``old_event_time`` and ``new_event_time``. Both snapshots hold one row
    per key, so the join has no fan-out.
    """
    keys = list(keys)
    o = old.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        F.col(event_time).alias("_ot"),
        (F.col(created_time) if created_time else F.lit(None).cast("timestamp_ntz")).alias("_oc"),
    )
    cond = None
    for i, k in enumerate(keys):
        c = new[k] == o[f"_o{i}"]
        cond = c if cond is None else cond & c
    j = new.join(o, cond, "left")
    nc = F.col(created_time) if created_time else F.lit(None).cast("timestamp_ntz")
    status = (
        F.when(F.col("_o0").isNull(), F.lit("added"))
        .when(ranks_above(F.col(event_time), nc, F.col("_ot"), F.col("_oc")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        *[new[k] for k in keys],
        status.alias("status"),
        F.col("_ot").alias("old_event_time"),
        F.col(event_time).alias("new_event_time"),
    )
