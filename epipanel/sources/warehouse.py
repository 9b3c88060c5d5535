"""Manage the warehouse directory for job outputs and its Spark catalog entries."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epipanel.scratch import scratch_path
from epipanel.sources.versioned import Commit, Table, VersionLog, absolute_path

_catalog_lock = threading.Lock()


class Warehouse:
    """Tables, raw files, fitted models and streaming checkpoints under one root directory.

    Names have the form ``layer.name``. Published tables are registered in the Spark catalog under
    the schema ``catalog_prefix + layer``.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = absolute_path(spark, root)
        self.catalog_prefix = catalog_prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"), catalog_prefix="scratch_")

    def path(self, name: str) -> str:
        """Return the directory path for ``name``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self,
        name: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        day: str | None = None,
    ) -> Table:
        """Return a handle to the named Parquet table, which need not exist yet."""
        return Table(self.spark, self.path(name), schema, key, day)

    def files(self, name: str) -> VersionLog:
        """Return the version log for ``name``, used to store non-Parquet files."""
        return VersionLog(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and update its catalog entry so that SQL users see the new rows."""
        stored_df = self.table(name).replace(df)
        self._register(name, stored_df.schema)
        return stored_df

    def attach(self, name: str) -> None:
        """Register a table in the catalog if an earlier session published it."""
        table = self.table(name)
        if table.exists():
            self._register(name, table.read().schema)

    def offer(self, table: Table, grain: str, comments: Mapping[str, str]) -> None:
        """Register a catalog view over a table and its deltas, with view and column comments."""
        name = table.versions.path.removeprefix(f"{self.root}/").replace("/", ".")
        commits = table.versions.current()
        metadata_columns = ["_version", "_removed"] if table.key else []
        query = table.resolution(len(commits) - 1).format(
            base=_files(table, commits[:1]),
            changes=_files(table, commits[1:], metadata_columns),
        )
        columns = ", ".join(
            f"{n} COMMENT {_sql_string_literal(comments[n])}"
            for n in table.schema.names
        )
        with _catalog_lock:
            view = (
                f"{self._entry(name)} ({columns}) COMMENT {_sql_string_literal(grain)}"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _register(self, name: str, schema: StructType) -> None:
        location = self.files(name).latest()
        with _catalog_lock:
            self._point_catalog(name, location, schema)

    def _entry(self, name: str) -> str:
        """Return a table's qualified name, creating its catalog schema if it does not exist."""
        layer = name.split(".")[0]
        if not self.spark.catalog.databaseExists(self.catalog_prefix + layer):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.catalog_prefix}{layer} "
                f"LOCATION {_sql_string_literal(self.path(layer))}"
            )
        return self.catalog_prefix + name

    def _point_catalog(self, name: str, location: str, schema: StructType) -> None:
        qualified_name = self._entry(name)
        catalog = self.spark.catalog
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and does not belong to a warehouse."
                )
            if self.spark.table(qualified_name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {_sql_string_literal(location)}"
                )
                return
            # Dropping an external table does not delete its data files.
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(
            qualified_name, path=location, source="parquet", schema=schema
        )


def publish(name: str, df: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    """Publish ``df`` to the warehouse, or to a scratch warehouse if none is given."""
    return (warehouse or Warehouse.scratch(df.sparkSession)).publish(name, df)


def _files(
    table: Table, commits: Sequence[Commit], metadata_columns: Sequence[str] = ()
) -> str:
    """Build a subquery that unions the commits, keeping the table's types even without files."""
    columns = ", ".join([*table.schema.names, *metadata_columns])
    nulls = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) {f.name}" for f in table.schema
    )
    paths = (
        commit.path.replace("`", "``")
        for commit in commits
        if table.versions.size(commit)
    )
    sources = [f"(SELECT {nulls}, 0L _version, true _removed LIMIT 0)"]
    sources += [f"parquet.`{path}`" for path in paths]
    return (
        "("
        + " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)
        + ")"
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
