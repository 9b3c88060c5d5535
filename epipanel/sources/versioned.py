"""Versioned Parquet tables with atomic writes.

Overwriting a directory in place loses the table if the job fails midway. Each write therefore goes
to a new directory, numbered by version and attempt, and is committed by its ``_SUCCESS`` marker::

    marts/dim_country/0000000003-0000-full-9f1c.../     full snapshot
    live/state_deltas/0000000017-0001-delta-52ab.../    appended or upserted rows

Readers use the latest committed ``full`` snapshot and the ``delta`` commits after it, taking the
last committed attempt of each version. Nothing is ever deleted, so running queries keep their
files; :meth:`VersionLog.superseded` lists what a retention job may remove. Concurrent writers to a
table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from epipanel.functions.dates import is_in_days, month_start
from epipanel.operators.frames import local_frame
from epipanel.operators.matching import split_by_bloom_filter
from epipanel.operators.sizing import is_small
from epipanel.scratch import PARQUET_CODEC

FULL, DELTA = "full", "delta"

_FOLDER = re.compile(rf"(\d+)-(\d+)-({FULL}|{DELTA})-\w+-?(.*)")
_CHANGE_COLUMNS = "_version bigint, _removed boolean"
_COMPACT_FROM_DELTAS = 16
_COMPACT_FROM_SHARE = 0.1


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, as the catalog resolves relative paths against its own root."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return str(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
            hadoop_path
        )
    )


@dataclass(frozen=True)
class Commit:
    """A committed version directory. ``writer`` is the ID of the stream that owns the table."""

    version: int
    attempt: int
    kind: str
    writer: str
    path: str


class VersionLog:
    """The commit history of a path. New commits record ``writer``, or inherit the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.writer = ""
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _newest_first(self, before: int | None = None) -> Iterator[Commit]:
        """Yield commits from newest to oldest, checking ``_SUCCESS`` markers lazily."""
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/[0-9]*")) or []
        )
        for status in reversed(statuses):
            name = status.getPath().getName()
            if not (match := _FOLDER.fullmatch(name)):
                raise ValueError(
                    f"{self.path}/{name} is not a version that this release can read."
                )
            commit = Commit(
                int(match[1]), int(match[2]), match[3], match[4], f"{self.path}/{name}"
            )
            marker = self._hadoop_path(f"{commit.path}/_SUCCESS")
            if (before is None or commit.version < before) and self._files.exists(
                marker
            ):
                yield commit

    def newest(self, before: int | None = None) -> Commit | None:
        """Return the latest commit, if any, optionally limited to those ``before`` a version."""
        return next(self._newest_first(before), None)

    def current(self, before: int | None = None) -> list[Commit]:
        """Return the commits that make up the current state, or the state ``before`` a version."""
        commits: dict[int, Commit] = {}
        for commit in self._newest_first(before):
            if commits.setdefault(commit.version, commit).kind == FULL:
                break
        return list(reversed(commits.values()))

    def latest(self) -> str:
        """Return the path of the latest commit."""
        if not (commit := self.newest()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return commit.path

    def superseded(self) -> list[str]:
        """Return the paths of commits no longer needed by new readers or restarted streams."""
        retained = {*self.current(), *self.current(before=self.next_version() - 1)}
        return [
            commit.path for commit in self._newest_first() if commit not in retained
        ]

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return commit.version + 1 if (commit := self.newest()) else 0

    def commit(
        self,
        write_fn: Callable[[str], None],
        kind: str = FULL,
        version: int | None = None,
    ) -> str:
        """Call ``write_fn`` on a new directory, mark it as committed and return its path."""
        version = self.next_version() if version is None else version
        previous = self.newest(before=version + 1)
        attempt = (
            previous.attempt + 1 if previous and previous.version == version else 0
        )
        writer = self.writer or (previous.writer if previous else "")
        name = (
            f"{version:010d}-{attempt:04d}-{kind}-{uuid.uuid4().hex}-{writer}".rstrip(
                "-"
            )
        )
        write_fn(path := f"{self.path}/{name}")
        # Spark's file writers usually create the marker themselves, but its ML model writers don't.
        self._files.createNewFile(self._hadoop_path(f"{path}/_SUCCESS"))
        return path

    def size(self, commit: Commit) -> int:
        """Return the size of a commit's directory in bytes."""
        return self._files.getContentSummary(self._hadoop_path(commit.path)).getLength()


class Table:
    """A Parquet table that supports overwrites and either appends or, with a ``key``, upserts.

    With a declared ``schema``, rows are cast to it and an unwritten table reads as empty. Rewriting
    an explicit ``version`` replaces that commit, so replaying a micro-batch is idempotent.

    Files are partitioned by the month of the date column ``day``, if given, and sorted by the key,
    so a filter on either skips most of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        day: str | None = None,
    ):
        self.spark = spark
        self.versions = VersionLog(spark, path)
        self.schema = StructType.fromDDL(schema) if schema else None
        self.key = list(key)
        self.day = day

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has any commit, optionally ``before`` a version."""
        return self.versions.newest(before) is not None

    def replace(
        self, df: DataFrame, version: int | None = None, gather: bool = True
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        If ``gather`` is false, the shuffle is skipped and each task writes one file per month in
        its input.
        """
        return self._write(self._conform(df), FULL, version, gather)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` without modifying existing rows and return the newly stored rows."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends.")
        return self._write(self._conform(df), DELTA, version)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        notes: Sequence[str] = (),
        removed: Column | bool = False,
    ) -> DataFrame:
        """Upsert ``df``, replacing all rows with matching keys, and return the newly stored rows.

        Only the incoming rows are written, regardless of table size. Rows flagged by ``removed``
        are tombstones. ``notes`` lists extra columns that are stored in the delta but are not part
        of the table schema.
        """
        if not self.key or self.schema is None:
            raise ValueError("Upserts need a table with a key and a declared schema.")
        version = self.versions.next_version() if version is None else version
        metadata_columns = {
            "_version": lit(version).cast("bigint"),
            "_removed": lit(removed),
        }
        changes_df = self._conform(
            df.withColumns(metadata_columns), [*notes, *metadata_columns]
        )
        return self._write(changes_df, DELTA, version).drop(*metadata_columns)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        months: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state ``before`` a version.

        ``where`` is pushed down to every file before upserts are merged, which Spark cannot do for
        a filter on the result. If it matches a row, it must also match every row that replaces it,
        as any predicate on the key does. ``months`` selects the partitions to read, each identified
        by the ``unix_date`` of its first day.
        """
        commits = self.versions.current(before)
        scan = partial(self._scan, where)
        if not self.key or len(commits) <= 1:
            return scan(months, commits, self.schema)
        delta_schema = StructType([*self.schema, *StructType.fromDDL(_CHANGE_COLUMNS)])
        # Unless the date column is part of the key, an upsert can move a row to another partition.
        scan_all_months = months is not None and self.day not in self.key
        scan_changes = partial(
            scan, None if scan_all_months else months, schema=delta_schema
        )
        merged_df = self._resolve(
            scan(months, commits[:1], self.schema), commits[1:], scan_changes
        )
        month_expr = f"trunc({self.day}, 'month')"
        return (
            merged_df.filter(is_in_days(month_expr, months))
            if scan_all_months
            else merged_df
        )

    def resolution(self, num_deltas: int) -> str:
        """Build SQL that merges ``{base}`` (the first commit) with ``{changes}`` (the rest)."""
        columns = ", ".join(self.schema.names)
        key = ", ".join(self.key)
        if not self.key:
            return f"SELECT {columns} FROM {{base}} UNION ALL SELECT {columns} FROM {{changes}}"
        join_condition = " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
        rank_expr = (
            f"rank() OVER (PARTITION BY {key} ORDER BY _version DESC)"
            if num_deltas > 1
            else "1"
        )
        return f"""
            SELECT {columns} FROM {{base}} AS old ANTI JOIN {{changes}} AS new ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {rank_expr} AS _age FROM {{changes}})
            WHERE _age = 1 AND NOT _removed
        """

    def compact(self) -> None:
        """Compact the deltas into a full snapshot without changing the data or its version."""
        commits = self.versions.current()
        if len(commits) > 1:
            self.replace(self.read(), commits[-1].version)

    def compact_if_due(self) -> None:
        """Every ``_COMPACT_FROM_DELTAS`` deltas, compact if their size justifies a rewrite."""
        commits = self.versions.current()
        if len(commits) > 1 and len(commits) % _COMPACT_FROM_DELTAS == 1:
            base_size, *delta_sizes = map(self.versions.size, commits)
            if sum(delta_sizes) >= _COMPACT_FROM_SHARE * base_size:
                self.compact()

    def _resolve(
        self,
        base_df: DataFrame,
        deltas: Sequence[Commit],
        scan: Callable[[Sequence[Commit]], DataFrame],
    ) -> DataFrame:
        changes_df = scan(deltas)
        if is_small(base_df) or is_small(changes_df):
            return self.spark.sql(
                self.resolution(len(deltas)), base=base_df, changes=changes_df
            )
        # The changes are too large to broadcast, so a direct join would shuffle the whole table.
        affected_df, unaffected_df = split_by_bloom_filter(
            base_df, changes_df, self.key
        )
        # Apply the last delta separately: nothing supersedes it, so it needs no shuffle to rank it.
        for delta_group in filter(None, (deltas[:-1], deltas[-1:])):
            changes_df = scan(delta_group)
            # Spark estimates size from compressed data and would broadcast millions of keys.
            affected_df = (
                affected_df if is_small(changes_df) else affected_df.hint("merge")
            )
            affected_df = self.spark.sql(
                self.resolution(len(delta_group)), base=affected_df, changes=changes_df
            )
        return unaffected_df.unionByName(affected_df)

    def _scan(
        self,
        where: Column | None,
        months: Collection[int] | None,
        commits: Sequence[Commit],
        schema: StructType | None,
    ) -> DataFrame:
        if not commits:
            if schema is None:
                raise FileNotFoundError(
                    f"Nothing has been written to {self.versions.path}."
                )
            return local_frame(self.spark, [], schema)
        # Without this option, Spark refuses to read multiple partitioned directories as one table.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        if schema is not None:
            partition_schema = StructType.fromDDL("_month date") if self.day else []
            reader = reader.schema(StructType([*schema, *partition_schema]))
        df = reader.parquet(*(commit.path for commit in commits))
        df = df if months is None else df.filter(is_in_days("_month", months))
        return (df if where is None else df.filter(where)).drop("_month")

    def _conform(self, df: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        if self.schema is None:
            return df
        schema = StructType([*self.schema, *(df.schema[name] for name in notes)])
        # Select first so that a missing column raises; ``to`` alone would fill it with nulls.
        return df.selectExpr(*schema.names).to(schema)

    def _write(
        self, df: DataFrame, kind: str, version: int | None, gather: bool = True
    ) -> DataFrame:
        output_df = df
        partition_columns = ["_month"] if self.day else []
        if self.day:
            output_df = df.withColumn("_month", month_start(self.day))
            output_df = output_df.hint("rebalance", "_month") if gather else output_df
        if self.key:
            output_df = output_df.sortWithinPartitions(*partition_columns, *self.key)
        writer = output_df.write.option("compression", PARQUET_CODEC)
        write_fn = partial(writer.parquet, partitionBy=partition_columns or None)
        path = self.versions.commit(write_fn, kind, version)
        return self.spark.read.schema(df.schema).parquet(path).drop("_month")
