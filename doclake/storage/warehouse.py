"""A warehouse of published tables, laid out as ``<root>/<namespace>/<table>/``.

Overwriting a Parquet table deletes the old data before the new data is committed. To avoid this,
each write goes to a new folder, and the table is a view that is repointed once the write completes.
The view definition is also saved alongside the data, so any other session can register the table
given only the root path. Catalogs that replace tables atomically need none of this, so
:class:`CatalogTable` delegates to the catalog.
"""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from doclake.functions.sql_text import quote_name
from doclake.operators.rows import write_and_count
from doclake.storage import files
from doclake.storage.catalog import (
    SESSION_CATALOG,
    count_table,
    ensure_namespace,
    list_namespaces,
    list_tables,
    scan_table,
)
from doclake.threads import map_in_parallel

# Placeholder for the table's data folder in saved definitions, so that a warehouse can be moved.
_DATA_FOLDER = "<data>"

_STATE_PROPERTY = "doclake.state"


class InvalidNameError(ValueError):
    """A database or collection name is not a valid namespace or table name."""


class CountMismatchError(RuntimeError):
    """A table's pending or published row count differs from its source's document count."""


def is_valid_name(name: str) -> bool:
    """Return whether ``name`` is safe to use unescaped in any catalog or file system."""
    return re.fullmatch("[a-z0-9_]+", name) is not None


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root folder.

    ``prefix`` is prepended to each namespace in the catalog, so warehouses can share a session.
    ``catalog`` may name a configured table catalog, which then manages table storage; previews,
    markers and staging copies are still written under ``root``.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    catalog: str = SESSION_CATALOG

    def table(self, namespace: str, name: str) -> Table:
        """Return a handle to the named table, whether or not it has been published."""
        _validate_names(namespace, name)
        table_cls = FolderTable if self.catalog == SESSION_CATALOG else CatalogTable
        return table_cls(self, namespace, name)

    def branch(self, name: str) -> Warehouse:
        """Return the warehouse for a branch. Its writes are isolated from other branches.

        Copies the versioned catalog's configuration and pins the copy to the branch through its
        ``ref`` setting. Folder-based warehouses do not support branches.
        """
        _validate_names(name)
        root = files.join(self.root, f"branch-{name}")
        if self.catalog == SESSION_CATALOG:
            raise ValueError("a branch needs a versioned catalog")
        conf_prefix = f"spark.sql.catalog.{self.catalog}"
        for key, value in {
            **self.spark.conf.getAll,
            f"{conf_prefix}.ref": name,
        }.items():
            if key == conf_prefix or key.startswith(f"{conf_prefix}."):
                self.spark.conf.set(
                    key.replace(conf_prefix, f"{conf_prefix}__{name}", 1), value
                )
        return Warehouse(self.spark, root, self.prefix, f"{self.catalog}__{name}")

    def tables(self) -> list[Table]:
        """Return every table with a folder under the root, whether or not it has been published."""
        return [
            self.table(namespace, name)
            for namespace in self._folders()
            for name in self._folders(namespace)
        ]

    def attach_all(self) -> list[Table]:
        """Register and return all published tables under the root. No data is copied."""
        tables = self.tables()
        results = map_in_parallel(self.spark, lambda table: table.attach(), tables)
        return [table for table, is_attached in zip(tables, results) if is_attached]

    def detach_all(self) -> None:
        """Unregister the tables under the root without deleting their files."""
        for table in self.tables():
            table.detach()

    def list_namespaces(self) -> DataFrame:
        """List the registered namespaces, with the prefix removed."""
        return self._unprefixed(list_namespaces(self.spark, self.catalog, self.prefix))

    def list_tables(self, namespace: str | None = None) -> DataFrame:
        """List the registered tables in one or all namespaces, with the prefix removed."""
        namespaces = None if namespace is None else [self.prefix + namespace]
        return self._unprefixed(
            list_tables(self.spark, namespaces, self.catalog, self.prefix)
        )

    def _folders(self, *parents: str) -> list[str]:
        names = files.list_folders(self.spark, files.join(self.root, *parents))
        return list(filter(is_valid_name, names))

    def _unprefixed(self, listing_df: DataFrame) -> DataFrame:
        namespace_expr = f"substring(namespace, {len(self.prefix) + 1}) AS namespace"
        return listing_df.selectExpr(namespace_expr, *listing_df.columns[1:])


@dataclass(frozen=True)
class Table(ABC):
    """A table that supports full replacement and exposes the paths of its auxiliary outputs."""

    warehouse: Warehouse
    namespace: str
    name: str

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def catalog_namespace(self) -> str:
        """The namespace in the catalog, including the warehouse prefix."""
        return self.warehouse.prefix + self.namespace

    @property
    def identifier(self) -> str:
        """The quoted three-part name, for use in SQL."""
        return quote_name(self.warehouse.catalog, self.catalog_namespace, self.name)

    @property
    def staging_path(self) -> str:
        return self.path("parquet")

    @property
    def preview_path(self) -> str:
        return self.path("preview")

    @property
    def marker_path(self) -> str:
        return self.path("_job_marker")

    def path(self, *segments: str) -> str:
        """Return a path inside the table's folder."""
        return files.join(self.warehouse.root, self.namespace, self.name, *segments)

    def sibling(self, suffix: str) -> Table:
        """Return the table ``<name>_<suffix>`` in the same namespace."""
        return self.warehouse.table(self.namespace, f"{self.name}_{suffix}")

    def is_registered(self) -> bool:
        """Return whether the table is registered in this session's catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Read the table by its catalog identifier."""
        return scan_table(self.spark, self.identifier)

    def count(self) -> int | None:
        """Return the row count from a SQL query, or None if the table is not registered."""
        if not self.is_registered():
            return None
        return count_table(self.spark, self.identifier).collect()[0].row_count

    @abstractmethod
    def ensure_namespace(self) -> None:
        """Create the table's namespace if it does not exist."""

    @abstractmethod
    def replace(
        self,
        rows: DataFrame,
        state: dict[str, Any] | None = None,
        n_rows: int | None = None,
    ) -> None:
        """Create the table, or replace its data and schema. A failure leaves the old table intact.

        ``state`` is saved with the data for later jobs. If ``n_rows`` is given and differs from the
        actual row count, :class:`CountMismatchError` is raised before readers can see the data.
        """

    @abstractmethod
    def state(self) -> dict[str, Any]:
        """Return the state saved with the latest published version."""

    @abstractmethod
    def attach(self) -> bool:
        """Create or update the table's registration. Return False if it was never published."""

    @abstractmethod
    def detach(self) -> None:
        """Unregister the table if :meth:`attach` can restore it. No data is deleted."""

    def _require_count(self, actual: int, expected: int | None) -> None:
        if expected not in (None, actual):
            raise CountMismatchError(
                f"{self.identifier} would get {actual} rows, not {expected}"
            )


class CatalogTable(Table):
    """A table that a configured catalog stores, replaces and shares between sessions."""

    def ensure_namespace(self) -> None:
        ensure_namespace(self.spark, self.catalog_namespace, self.warehouse.catalog)

    def replace(
        self,
        rows: DataFrame,
        state: dict[str, Any] | None = None,
        n_rows: int | None = None,
    ) -> None:
        if n_rows is not None:
            # The catalog writes and commits in one step, so validate the row count first.
            self._require_count(rows.count(), n_rows)
        self.ensure_namespace()
        writer = rows.writeTo(self.identifier)
        writer.tableProperty(_STATE_PROPERTY, json.dumps(state or {})).createOrReplace()

    def state(self) -> dict[str, Any]:
        if not self.is_registered():
            return {}
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        return json.loads(properties.get(_STATE_PROPERTY, "{}"))

    def attach(self) -> bool:
        return self.is_registered()

    def detach(self) -> None:
        """Do nothing, since removing the catalog entry would drop the table itself."""


class FolderTable(Table):
    """A view over immutable Parquet folders. Supports only one writer at a time."""

    def ensure_namespace(self) -> None:
        location = files.join(self.warehouse.root, self.namespace)
        ensure_namespace(self.spark, self.catalog_namespace, location=location)

    def replace(
        self,
        rows: DataFrame,
        state: dict[str, Any] | None = None,
        n_rows: int | None = None,
    ) -> None:
        folder, n_written = write_and_count(rows, self.write)
        self._require_count(n_written, n_rows)
        self.publish(f"SELECT * FROM {self.relation(folder)}", state)

    def attach(self) -> bool:
        query = self.definition()
        if query:
            self._register(query)
        return bool(query)

    def detach(self) -> None:
        if self.definition() and self.is_registered():
            self.spark.sql(f"DROP VIEW {self.identifier}")

    def write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write a new data folder and return its name. Readers see it only once it is published."""
        folder = uuid.uuid4().hex
        rows.write.parquet(self.path("data", folder), partitionBy=partition_by)
        return folder

    def relation(self, *folders: str) -> str:
        """Return a SQL relation that reads data folders with the same schema in a single scan."""
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        return f"parquet.{quote_name(self.path('data', pattern))}"

    def publish(self, query: str, state: dict[str, Any] | None = None) -> None:
        """Atomically commit ``query`` as the table's definition, together with ``state``."""
        metadata = {
            "query": query.replace(self.path("data"), _DATA_FOLDER),
            "state": state or {},
        }
        path = self._version_path(self._current_number() + 1)
        files.create_text_file(self.spark, path, json.dumps(metadata))
        self._register(query)

    def definition(self) -> str:
        """Return the latest published query, or an empty string if there is none."""
        return (
            self._current_version()
            .get("query", "")
            .replace(_DATA_FOLDER, self.path("data"))
        )

    def state(self) -> dict[str, Any]:
        return self._current_version().get("state", {})

    def unused_folders(self) -> list[str]:
        """List the data folders that were superseded or never published.

        They are not deleted automatically because running queries may still read them. Delete them
        only after those queries finish and while no job is writing to the table.
        """
        query = self.definition()
        folders = files.list_folders(self.spark, self.path("data"))
        return [self.path("data", folder) for folder in folders if folder not in query]

    def _register(self, query: str) -> None:
        self.ensure_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier} AS {query}")

    def _version_path(self, version: int) -> str:
        return self.path("versions", f"{version:010d}.json")

    def _current_number(self) -> int:
        # Versions are contiguous from 1, so exponential search finds the latest one quickly.
        def version_exists(version: int) -> bool:
            return files.exists(self.spark, self._version_path(version))

        latest, step = 0, 1
        while version_exists(latest + step):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if version_exists(latest + step):
                latest += step
        return latest

    def _current_version(self) -> dict[str, Any]:
        version = self._current_number()
        return (
            json.loads(files.read_text(self.spark, self._version_path(version)))
            if version
            else {}
        )


def _validate_names(*names: str) -> None:
    for name in names:
        if not is_valid_name(name):
            raise InvalidNameError(f"{name!r} must consist of a-z, 0-9 and underscores")
