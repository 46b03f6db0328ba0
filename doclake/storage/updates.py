"""Incremental table updates: append rows or overwrite partitions without a full rewrite.

Each update writes a new Parquet folder and publishes a view over the union of the active folders,
which makes it atomic. A merge by key overwrites the partitions that contain those keys. Data is
never compacted automatically; see :mod:`doclake.jobs.compaction`. Existing folders keep the
schema they were written with, and the view widens them as the schema evolves.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from doclake.functions.fields import Field
from doclake.functions.sql_text import quote_name
from doclake.operators.schemas import DocumentSchema
from doclake.storage.scratch import materialized
from doclake.storage.warehouse import FolderTable, Table

# Partition column of tables that are hash-partitioned by key. Hidden from readers.
_BUCKET_COLUMN = "bucket_5d1c9a7e"

# Maximum number of ranges used to look up a batch's offsets.
_RANGES = 32

# Job progress metadata: explicit values, or an Observation on the DataFrame being written.
ProgressMetadata = Mapping[str, Any] | Observation | None

# A bucket ID or days since the Unix epoch. None is the null date, or a whole unpartitioned table.
Partition = int | None


@dataclass(frozen=True)
class PartitionSpec:
    """Date partitioning on ``column``, or hash partitioning on it if ``n_buckets`` is set."""

    column: str
    n_buckets: int | None = None

    @classmethod
    def by_key(
        cls, table: Table, key: str, n_buckets: int | None = None
    ) -> PartitionSpec:
        """Hash-partition by ``key``. Defaults to one bucket per core so full loads use them all."""
        return cls(key, n_buckets or table.spark.sparkContext.defaultParallelism)

    @property
    def of_row(self) -> str:
        """SQL expression that computes a row's partition ID."""
        column = quote_name(self.column)
        if self.n_buckets:
            return f"int(pmod(xxhash64({column}), {self.n_buckets}))"
        return f"unix_date(CAST({column} AS DATE))"

    @property
    def of_folder(self) -> str:
        """SQL expression for the partition ID from the folder name, enabling partition pruning."""
        return _BUCKET_COLUMN if self.n_buckets else self.of_row

    @property
    def folder_column(self) -> str:
        return _BUCKET_COLUMN if self.n_buckets else self.column


@dataclass(frozen=True)
class OffsetRanges:
    """The feed offset ranges covered by a batch. Rows with the same offset are duplicates."""

    column: str
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, batch_df: DataFrame, column: str) -> OffsetRanges:
        """Compute a batch's offset ranges, scanning only ``column``.

        Offsets are grouped into equal-width bins and empty bins are omitted, so a redelivered old
        row does not extend the lookup to every offset between it and the new rows.
        """
        bounds = F.min(column), F.max(column)
        low, high = batch_df.agg(*bounds).first()
        if low is None:
            return cls(column, [])
        bin_id = F.expr(f"{quote_name(column)} DIV {(high - low) // (_RANGES - 1) + 1}")
        return cls(
            column,
            sorted(row[1:] for row in batch_df.groupBy(bin_id).agg(*bounds).collect()),
        )

    @property
    def condition(self) -> str:
        """SQL predicate matching the ranges, enabling data skipping via Parquet statistics."""
        predicates = (
            f"{quote_name(self.column)} BETWEEN {low} AND {high}"
            for low, high in self.ranges
        )
        return " OR ".join(predicates) or "false"


@dataclass(frozen=True)
class TableSegment:
    """Folders sharing the schema version identified by ``n_sightings``; see :class:`DocumentSchema`.

    For a partitioned table, ``partitions`` lists the partitions still read from this segment.
    """

    folders: list[str]
    n_sightings: int
    partitions: list[Partition] | None = None


class IncrementalTable:
    """An incrementally updated warehouse table. Create a new instance for each job run.

    ``notes`` holds the job's progress metadata. It is committed atomically with the data, so the
    two stay consistent after a failure.
    """

    def __init__(self, table: Table, afresh: bool = False):
        """Load the table's saved state, or ignore it with ``afresh`` to rebuild the table."""
        if not isinstance(table, FolderTable):
            raise TypeError(
                f"{table.identifier} belongs to a catalog; use its MERGE and INSERT"
            )
        state = {} if afresh else table.state()
        if not afresh and "parts" not in state and table.definition():
            raise ValueError(
                f"{table.identifier} is refreshed whole, not kept up in steps"
            )
        self.table = table
        self.schema = DocumentSchema.from_state(state) if "parts" in state else None
        self.division = (
            PartitionSpec(**state["division"]) if state.get("division") else None
        )
        self.notes: dict[str, Any] = state.get("notes", {})
        self._parts = [TableSegment(**segment) for segment in state.get("parts", [])]

    def exists(self) -> bool:
        """Return whether the table has published incremental state."""
        return self.schema is not None

    def require_published(self) -> None:
        """Raise an error unless the table :meth:`exists`."""
        if not self.exists():
            raise ValueError(f"{self.table.identifier} has not been published yet")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the latest version, optionally only ``partitions``. Registration is not required."""
        self.require_published()
        if partitions is None or not self.division:
            return self.table.spark.sql(self._query(self._parts))
        segments = self._narrowed(set(partitions).__contains__)
        return (
            self.table.spark.sql(self._query(segments))
            if segments
            else self.read().limit(0)
        )

    def read_field(self, name: str, target_field: Field) -> str:
        """Return a SQL expression that reads a top-level field as declared by ``target_field``."""
        self.require_published()
        return self.schema.read_field(name, target_field)

    def data_files(self) -> DataFrame:
        """List the ``partition``, ``file_path`` and ``file_size`` of each file with live rows."""
        self.require_published()
        queries = (
            f"SELECT {self.division.of_folder if segment.partitions else 'int(NULL)'} AS partition,"
            f" _metadata.file_path, _metadata.file_size FROM {self._rows_of(segment)}"
            for segment in self._parts
        )
        return self.table.spark.sql(" UNION ALL ".join(queries)).distinct()

    def rewrite(
        self,
        df: DataFrame,
        schema: DocumentSchema | None = None,
        division: PartitionSpec | None = None,
        notes: ProgressMetadata = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the entire table with ``df``.

        Rebalancing produces few files per partition while still splitting partitions too large
        for one task. Without it, every task writes a file for each partition it has rows for.
        """
        schema = schema or DocumentSchema(carried=tuple(df.columns))
        self.division = division
        segment, _ = self._write(df, schema, rebalance)
        self._publish(schema, [segment], notes)

    def append(
        self,
        df: DataFrame,
        schema: DocumentSchema | None = None,
        notes: ProgressMetadata = None,
    ) -> None:
        """Append ``df``, allowing schema evolution. Empty input leaves an existing table as is."""
        if not self.exists():
            self.rewrite(df, schema, notes=notes)
            return
        schema = schema or self.schema
        segment, n_rows = self._write(df, schema)
        *earlier, last = self._parts
        segments = [*self._parts, segment]
        if (
            schema.earlier(last.n_sightings).fields == schema.fields
            and not self.division
        ):
            segments = [
                *earlier,
                TableSegment(last.folders + segment.folders, segment.n_sightings),
            ]
        if n_rows:
            self._publish(schema, segments, notes)

    def append_unseen(
        self,
        df: DataFrame,
        offsets: OffsetRanges,
        schema: DocumentSchema | None = None,
        notes: ProgressMetadata = None,
    ) -> None:
        """Deduplicate ``df`` by offset and append the rows whose offset is not yet in the table."""
        new_df = df.dropDuplicates([offsets.column])
        if self.exists():
            existing_offsets_df = (
                self.read().filter(offsets.condition).select(offsets.column)
            )
            new_df = new_df.join(existing_offsets_df, offsets.column, "left_anti")
        self.append(new_df, schema, notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        schema: DocumentSchema | None = None,
        notes: ProgressMetadata = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving all other files untouched."""
        schema = schema or self.schema
        replaced = set(partitions)
        segment, _ = self._write(df, schema, rebalance)
        self._publish(
            schema, [*self._narrowed(lambda p: p not in replaced), segment], notes
        )

    def merge(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: DocumentSchema | None = None,
        notes: ProgressMetadata = None,
    ) -> None:
        """Replace the rows matching ``keys_df`` with the result of applying ``transform`` to them.

        ``keys_df`` must contain only the partition key column and include the keys of any rows
        that ``transform`` inserts. Only the affected partitions are read and rewritten.
        """
        schema, (key,) = schema or self.schema, keys_df.columns
        if not self.division or self.division.column != key:
            raise ValueError(f"{self.table.identifier} is not divided by {key}")
        # Materialize the keys so that Spark knows their size when choosing a join strategy.
        with materialized(keys_df.distinct()) as keys_df:
            affected_partitions = keys_df.selectExpr(
                f"collect_set({self.division.of_row})"
            ).first()[0]
            existing_df = self.read(affected_partitions).selectExpr(
                *schema.widening(self.schema)
            )
            updated_df = transform(existing_df.join(keys_df, key, "left_semi"))
            merged_df = existing_df.join(keys_df, key, "left_anti").unionByName(
                updated_df
            )
            self.replace_partitions(merged_df, affected_partitions, schema, notes)

    def _narrowed(self, predicate: Callable[[Partition], bool]) -> list[TableSegment]:
        segments = (
            dataclasses.replace(
                segment, partitions=list(filter(predicate, segment.partitions or []))
            )
            for segment in self._parts
        )
        return [segment for segment in segments if segment.partitions]

    def _write(
        self, df: DataFrame, schema: DocumentSchema, rebalance: bool = True
    ) -> tuple[TableSegment, int]:
        observation = Observation()
        metric_exprs = [F.expr("count(*) AS n_rows")]
        output_df = df
        partition_column = self.division and self.division.folder_column
        if self.division:
            if self.division.n_buckets:
                output_df = df.withColumn(
                    partition_column, F.expr(self.division.of_row)
                )
            output_df = (
                output_df.hint("rebalance", partition_column)
                if rebalance
                else output_df
            )
            metric_exprs.append(
                F.expr(f"collect_set(array({self.division.of_folder})) AS partitions")
            )
        folder = self.table.write(
            output_df.observe(observation, *metric_exprs), partition_column
        )
        metrics = observation.get
        partitions = [
            partition for (partition,) in metrics.get("partitions", [])
        ] or None
        if self.division and not partitions:
            # An empty partitioned write produces no files for the view to infer a schema from.
            folder = self.table.write(df.limit(0))
        return (
            TableSegment([folder], len(schema.sightings), partitions),
            metrics["n_rows"],
        )

    def _publish(
        self,
        schema: DocumentSchema,
        segments: list[TableSegment],
        notes: ProgressMetadata,
    ) -> None:
        self.schema, self._parts = schema, segments
        self.notes |= notes.get if isinstance(notes, Observation) else notes or {}
        state = {
            **schema.to_state(),
            "notes": self.notes,
            "parts": [dataclasses.asdict(segment) for segment in segments],
            "division": self.division and dataclasses.asdict(self.division),
        }
        self.table.publish(self._query(segments), state)

    def _query(self, segments: list[TableSegment]) -> str:
        return " UNION ALL ".join(map(self._part_query, segments))

    def _part_query(self, segment: TableSegment) -> str:
        columns = self.schema.widening(self.schema.earlier(segment.n_sightings))
        if self.division and not self.division.n_buckets:
            # Spark cannot infer the column type if a folder contains only the null partition.
            date_column = quote_name(self.division.column)
            columns[columns.index(date_column)] = (
                f"CAST({date_column} AS DATE) AS {date_column}"
            )
        return f"SELECT {', '.join(columns)} FROM {self._rows_of(segment)}"

    def _rows_of(self, segment: TableSegment) -> str:
        relation = self.table.relation(*segment.folders)
        if not segment.partitions:
            return relation
        partition_ids = ", ".join(str(p) for p in segment.partitions if p is not None)
        or_null = (
            f" OR {self.division.of_folder} IS NULL"
            if None in segment.partitions
            else ""
        )
        return f"{relation} WHERE {self.division.of_folder} IN ({partition_ids or 'NULL'}){or_null}"
