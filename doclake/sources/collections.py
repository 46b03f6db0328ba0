"""Read a full collection, identified by database and collection name, as a typed DataFrame."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from doclake.functions.fields import Fields
from doclake.operators.documents import count_lines, read_documents
from doclake.operators.inference import profile_collection
from doclake.operators.rows import is_empty, normalize_id
from doclake.operators.schemas import DocumentSchema
from doclake.sources.parquet import scan_parquet
from doclake.storage import files
from doclake.storage.scratch import scratch_path
from doclake.threads import run_in_parallel

# Columns that identify a collection in a server dump.
COLLECTION_COLUMNS = ("db_name", "collection_name")

# Placeholder for an empty name, since directory names cannot be empty.
_EMPTY_NAME_PLACEHOLDER = "%"


@dataclass(frozen=True)
class Collection:
    """A collection's rows and any metadata gathered while resolving their schema."""

    rows: DataFrame
    schema: DocumentSchema | None = None
    documents: int | None = None
    damaged_lines: int | None = None

    @property
    def state(self) -> dict[str, Any]:
        """Metadata to persist with the table so it can be read back using a declared schema."""
        return self.schema.to_state() if self.schema else {}

    def is_empty(self) -> bool:
        """Return whether the collection has no rows or no columns."""
        return not self.schema.fields if self.schema else is_empty(self.rows)


class Source(Protocol):
    """Interface for reading collections during a full refresh."""

    def scan(self, spark: SparkSession, database: str, collection: str) -> Collection:
        """Read all documents and fields in a collection, with ``_id`` as a string."""


@dataclass(frozen=True)
class JsonLinesSource:
    """Source for JSON Lines exports stored under ``<root>/<database>/<collection>/``.

    If ``fields`` is set, only those fields are read. Otherwise the schema is inferred from all
    documents, with optional overrides from ``pinned``; see :class:`DocumentSchema`.
    Characters that are invalid in directory names are percent-encoded in the path.
    """

    root: str
    fields: Fields | None = None
    pinned: Fields | None = None

    def path(self, database: str, collection: str) -> str:
        """Return the directory path of a collection."""
        return files.join(
            self.root, _encode_folder_name(database), _encode_folder_name(collection)
        )

    def list_collections(self, spark: SparkSession) -> list[tuple[str, str]]:
        """List all ``(database, collection)`` pairs under the root."""
        return [
            (_decode_folder_name(database), _decode_folder_name(collection))
            for database in files.list_folders(spark, self.root)
            for collection in files.list_folders(spark, files.join(self.root, database))
        ]

    def lines(self, spark: SparkSession, database: str, collection: str) -> DataFrame:
        """Read the collection's raw lines into a ``doc`` column."""
        return spark.read.text(self.path(database, collection)).toDF("doc")

    def scan(self, spark: SparkSession, database: str, collection: str) -> Collection:
        lines_df = self.lines(spark, database, collection)
        if self.fields is None:
            return decode_types(lines_df, self.pinned)
        counts = count_lines(lines_df).first()
        # If no document has any fields, treat the source as empty to avoid all-null rows.
        schema = DocumentSchema(declared=self.fields if counts.has_fields else None)
        documents_df = read_documents(lines_df, self.fields)
        return Collection(documents_df, schema, counts.documents, counts.damaged_lines)


@dataclass(frozen=True)
class ConnectorSource:
    """Adapter for any Spark data source, such as a connector to a live document database.

    ``database`` and ``collection`` are passed as reader options. For path-based sources, the
    ``{database}`` and ``{collection}`` placeholders are substituted in all ``options`` values.
    Options may contain credentials, so they are never displayed or logged. If the source returns
    JSON strings instead of typed rows, set ``text_column`` to the column that contains them.
    """

    format: str
    options: Mapping[str, str] = dataclasses.field(default_factory=dict, repr=False)
    text_column: str | None = None

    def scan(self, spark: SparkSession, database: str, collection: str) -> Collection:
        options = {"database": database, "collection": collection}
        for name, value in self.options.items():
            value_with_database = value.replace("{database}", database)
            options[name] = value_with_database.replace("{collection}", collection)
        source_df = spark.read.format(self.format).options(**options).load()
        if not self.text_column:
            return Collection(normalize_id(source_df))
        # A live source may change between reads; snapshot it so inference and decoding agree.
        snapshot_path = scratch_path(spark, "snapshot")
        source_df.select(
            source_df[self.text_column].cast("string").alias("doc")
        ).write.parquet(snapshot_path)
        return decode_types(scan_parquet(spark, snapshot_path, "doc string"))


def scan_collection(
    spark: SparkSession, source: Source, database: str, collection: str
) -> DataFrame:
    """Read all documents and fields in a collection as a typed DataFrame."""
    return source.scan(spark, database, collection).rows


def decode_types(lines_df: DataFrame, pinned: Fields | None = None) -> Collection:
    """Infer a schema from all input lines and decode them, including type tags at any depth."""
    profile = profile_collection(lines_df)
    schema = DocumentSchema(profile.sightings, pinned=pinned or {})
    return Collection(
        schema.decode(lines_df), schema, profile.documents, profile.damaged_lines
    )


def land_collection(
    lines_df: DataFrame, root: str, database: str, collection: str
) -> JsonLinesSource:
    """Write the non-null ``doc`` values as a JSON Lines export of one collection."""
    source = JsonLinesSource(root)
    lines_df.filter("doc IS NOT NULL").select("doc").write.text(
        source.path(database, collection)
    )
    return source


def land_dump(dump_df: DataFrame, root: str) -> JsonLinesSource:
    """Split a server dump (``db_name``, ``collection_name``, ``doc``) into per-collection exports.

    Documents are read and written once, regardless of the number of collections. A null ``doc``
    only indicates that its collection exists.
    """
    spark = dump_df.sparkSession
    staging_dir = files.join(root, "split")
    source = JsonLinesSource(files.join(root, "exports"))
    keyed_df = dump_df.selectExpr("*", "md5(md5(db_name) || collection_name) AS key")
    writer = (
        keyed_df.filter("doc IS NOT NULL").select("key", "doc").write.partitionBy("key")
    )
    collections_df = keyed_df.select(*COLLECTION_COLUMNS, "key").distinct()
    collection_rows, _ = run_in_parallel(
        spark, collections_df.collect, lambda: writer.text(staging_dir)
    )
    for row in collection_rows:
        partition_dir = files.join(staging_dir, f"key={row.key}")
        files.make_folder(spark, partition_dir)
        files.rename(
            spark, partition_dir, source.path(row.db_name, row.collection_name)
        )
    return source


def _encode_folder_name(name: str) -> str:
    encoded = quote(name, safe="")
    return (
        encoded
        if encoded.strip(".")
        else encoded.replace(".", "%2E") or _EMPTY_NAME_PLACEHOLDER
    )


def _decode_folder_name(folder: str) -> str:
    return "" if folder == _EMPTY_NAME_PLACEHOLDER else unquote(folder)
