"""Versioned table snapshots with an atomic multi-table commit.

Plain Parquet has no transactions, so a job writes every new piece of a table
into a folder of its own (``<root>/<table>/segment=<id>``) and then records one
commit: a small manifest listing, for each table it changes, the segments that
now make up that table. Readers follow the newest committed manifest.

* Replacing a table commits one new segment.
* Appending commits the current segments plus one more, so a large history is
  never rewritten to add a day of rows.
* A job stopped midway never commits; readers keep the previous tables and a
  rerun writes and commits again.

* Deleting rows rewrites only the files that hold them: the commit lists a
  touched segment's other files one by one, next to a segment of what was kept.

Files that no manifest mentions any more are left in place for a retention
policy outside the job, except those that a store object wrote itself and is
asked to drop.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.layout import CURVE, with_curve
from reelrank.sources.tables import conform

COMMITS = "_commits"
UNTYPED_FORMATS = ("json", "csv")

_MANIFEST = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("format", T.StringType()),
    ]
)


def new_version() -> str:
    """A sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _local(path: str) -> str:
    """A path without the different ways to write the scheme of a local file."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith(("file:", "/")) else path


class TableStore:
    """Tables kept as committed lists of Parquet (or text) segments under one root."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the store at ``root``; ``new=True`` for a folder no one has written yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[str, tuple[list[str], str]] | None = {} if new else None
        self._written: set[str] = set()

    def segment_path(self, name: str, segment: str) -> str:
        if "/" in segment:
            return segment
        return f"{self.root}/{name}/segment={segment}"

    def adopt(self, name: str, path: str) -> str:
        """Commit an existing Parquet table at ``path`` as table ``name``, without copying it.

        Later appends add segments beside it; the adopted files are only read.
        """
        return self.commit({name: [path]})

    def stage(
        self,
        name: str,
        df: DataFrame,
        segment: str | None = None,
        cluster_by: str | tuple[str, ...] | None = None,
        fmt: str = "parquet",
        max_records_per_file: int | None = None,
        range_partition: bool = True,
        options: dict[str, str] | None = None,
    ) -> str:
        """Write ``df`` as a new segment of ``name``; invisible until committed.

        With ``cluster_by`` rows are range-partitioned and sorted on that key, so
        each file covers a narrow key range and Parquet min/max statistics let a
        lookup by that key skip the other files. A hash of the row splits the
        ranges further, so that a key with very many rows gets several files.
        Several keys are laid out along a space-filling curve, which serves
        lookups by any of them. A small appended segment can
        skip the range partitioning (and its sampling pass) with
        ``range_partition=False``: sorted files still let row groups be skipped.
        ``fmt`` is any format Spark can write; ``options`` go to its writer unchanged.
        """
        segment = segment or new_version()
        if cluster_by is not None:
            columns = df.columns
            if isinstance(cluster_by, tuple):
                df, cluster_by = with_curve(df, cluster_by), CURVE
            if range_partition:
                df = df.repartitionByRange(F.col(cluster_by), F.xxhash64(*columns))
            df = df.sortWithinPartitions(cluster_by).select(*columns)
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.save(self.segment_path(name, segment))
        self._written.add(self.segment_path(name, segment))
        return segment

    def stage_many(
        self,
        tables: dict[str, DataFrame],
        cluster_by: dict[str, str | tuple[str, ...]] | None = None,
        formats: dict[str, str] | None = None,
        parallelism: int = 4,
        range_partition: bool = True,
        options: dict[str, dict[str, str]] | None = None,
    ) -> dict[str, str]:
        """Stage independent tables as concurrent Spark jobs; returns their segment ids.

        Spark schedules jobs submitted from several driver threads side by side,
        so small writes no longer wait for one another.
        """
        def one(item):
            name, df = item
            return name, self.stage(
                name,
                df,
                cluster_by=(cluster_by or {}).get(name),
                fmt=(formats or {}).get(name, "parquet"),
                range_partition=range_partition,
                options=(options or {}).get(name),
            )

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            return dict(pool.map(one, tables.items()))

    def commit(self, tables: dict[str, list[str]], formats: dict[str, str] | None = None) -> str:
        """Make the listed segments the contents of their tables, all at once."""
        commit_id = new_version()
        rows = [(name, segs, (formats or {}).get(name, "parquet")) for name, segs in sorted(tables.items())]
        known = self.manifest()
        (
            self.spark.createDataFrame(rows, _MANIFEST)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/{COMMITS}/commit={commit_id}")
        )
        self._known = {**known, **{name: (list(segs), fmt) for name, segs, fmt in rows}}
        return commit_id

    def manifest(self, refresh: bool = False) -> dict[str, tuple[list[str], str]]:
        """Table name to (segments, format) of its newest commit.

        Read once per store object and then kept up to date by its own
        commits; ``refresh`` rereads it to see commits made elsewhere.
        """
        if self._known is not None and not refresh:
            return dict(self._known)
        self._known = self._read_manifest()
        return dict(self._known)

    def _read_manifest(self) -> dict[str, tuple[list[str], str]]:
        try:
            manifests = self.spark.read.schema(
                "table string, segments array<string>, format string, commit string"
            ).json(f"{self.root}/{COMMITS}")
            rows = (
                manifests.groupBy("table")
                .agg(F.max(F.struct("commit", "segments", "format")).alias("last"))
                .select("table", "last.segments", "last.format")
                .collect()
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        return {r["table"]: (list(r["segments"]), r["format"]) for r in rows}

    def replace(
        self,
        tables: dict[str, DataFrame],
        cluster_by: dict[str, str | tuple[str, ...]] | None = None,
        formats: dict[str, str] | None = None,
        options: dict[str, dict[str, str]] | None = None,
    ) -> dict[str, str]:
        """Stage every table, then commit them together; returns their paths."""
        staged = self.stage_many(tables, cluster_by, formats, options=options)
        self.commit({name: [seg] for name, seg in staged.items()}, formats)
        return {name: self.segment_path(name, seg) for name, seg in staged.items()}

    def compact(self, name: str, cluster_by: str | None = None, schema: T.StructType | None = None) -> str:
        """Rewrite all segments of ``name`` as one segment, clustered by ``cluster_by``.

        Daily appends leave one small segment per run; compacting now and then
        keeps scans to a few large, key-ordered files. The rewrite is one
        commit, so readers see either the old segments or the new one.
        """
        fmt = self.manifest().get(name, ([], "parquet"))[1]
        segment = self.stage(name, self.read(name, schema), cluster_by=cluster_by, fmt=fmt)
        self.commit({name: [segment]}, formats={name: fmt})
        return segment

    def stage_without(self, name: str, gone: Column, cluster_by: str | None = None) -> tuple[list[str], list[str]]:
        """Table ``name`` without the rows for which ``gone`` is true: (its new segments, files they supersede).

        Only files that hold such rows are read in full and written anew; the
        result must still be committed. A table without such rows keeps its segments.
        """
        fmt = self.manifest()[name][1]
        rows = self.read(name).where(gone).select("_metadata.file_path").distinct()
        holding = {unquote(r[0]) for r in rows.collect()}
        if not holding:
            return self.segments(name), []
        segments, superseded = [], []
        for segment in self.segments(name):
            path = self.segment_path(name, segment)
            files = [unquote(f) for f in self.spark.read.format(fmt).load(path).inputFiles()]
            touched = [f for f in files if _local(f) in {_local(h) for h in holding}]
            segments += [f for f in files if f not in touched] if touched else [segment]
            superseded += touched
        kept = self.spark.read.format(fmt).load(superseded).where(~F.coalesce(gone, F.lit(False)))
        return [*segments, self.stage(name, kept, cluster_by=cluster_by, fmt=fmt)], superseded

    def drop(self, files: list[str]) -> list[str]:
        """Delete superseded ``files`` that this object wrote; returns those it did not, for a retention policy.

        Call it after the commit that stopped listing them.
        """
        own = tuple(_local(path) + "/" for path in self._written)
        foreign = []
        for file in files:
            if not _local(file).startswith(own):
                foreign.append(file)
                continue
            path = self.spark._jvm.org.apache.hadoop.fs.Path(file)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, False)
        return foreign

    def segments(self, name: str) -> list[str]:
        entry = self.manifest().get(name)
        return list(entry[0]) if entry else []

    def paths(self, name: str) -> list[str]:
        entry = self.manifest().get(name)
        if entry is None:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        return [self.segment_path(name, s) for s in entry[0]]

    def exists(self, name: str) -> bool:
        return name in self.manifest()

    def read(self, name: str, schema: T.StructType | None = None, options: dict[str, str] | None = None) -> DataFrame:
        """The committed table, read with ``options``; with a schema, checked and conformed.

        Options are not stored, as they may hold credentials: pass those that
        the table was written with. JSON and CSV files have no types of their
        own and are read as the schema says.
        """
        entry = self.manifest().get(name)
        if entry is None:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        segs, fmt = entry
        reader = self.spark.read.format(fmt).options(**(options or {}))
        if schema is not None and fmt in UNTYPED_FORMATS:
            reader = reader.schema(schema)
        df = reader.load([self.segment_path(name, s) for s in segs])
        return conform(df, schema, name) if schema is not None else df
