"""Compaction of the small files created by repeated appends."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import functions as F

from doclake.functions.sql_text import quote_name
from doclake.storage.updates import IncrementalTable, Partition
from doclake.storage.warehouse import Table

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """File statistics for one partition before and after compaction."""

    partition: Partition
    files_before: int
    bytes_before: int
    rewritten: bool
    files_after: int


def compact_table(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Rewrite only the partitions that have more files than needed at the target file size.

    Rows and types are unchanged. The new files are published atomically, so an interrupted
    compaction leaves the table intact and is safe to retry.
    """
    target = IncrementalTable(table)
    before = _get_partition_stats(target)
    target_counts = {
        partition: math.ceil(size / target_bytes)
        for partition, (_, size) in before.items()
    }
    to_compact = {
        partition: n
        for partition, n in target_counts.items()
        if before[partition][0] > n
    }
    if to_compact:
        partition = F.expr(target.division.of_row if target.division else "int(NULL)")
        file_count_map = F.from_json(F.lit(json.dumps(to_compact)), "map<string, int>")
        n_files = file_count_map[F.coalesce(partition.cast("string"), F.lit("null"))]
        file_index = F.pmod(
            F.xxhash64(*map(quote_name, target.schema.carried)), n_files
        )
        compacted_df = target.read(to_compact).repartition(
            sum(to_compact.values()), partition, file_index
        )
        target.replace_partitions(compacted_df, to_compact, rebalance=False)
    after = _get_partition_stats(target) if to_compact else before
    return [
        CompactionResult(key, *before[key], key in to_compact, after[key][0])
        for key in before
    ]


def _get_partition_stats(table: IncrementalTable) -> dict[Partition, tuple[int, int]]:
    """Return the file count and total bytes for each partition."""
    stats_df = (
        table.data_files().groupBy("partition").agg(F.count("*"), F.sum("file_size"))
    )
    return {
        partition: (n_files, size) for partition, n_files, size in stats_df.collect()
    }
