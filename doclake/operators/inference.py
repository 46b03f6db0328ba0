"""Infer a single table schema from all of a collection's schemaless documents.

Spark's built-in JSON inference is unsuitable: it does not recognize type tags, merges field names
that differ in case, and reads ``12`` and ``"12"`` as the same string once a field has both.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doclake.functions.contents import count_observed_types
from doclake.functions.fields import SCALARS
from doclake.functions.sql_text import string_array_literal
from doclake.functions.text import format_path
from doclake.functions.values import NUMBER_KINDS, PLAIN
from doclake.operators.schemas import (
    MIXED_TYPE_LEVELS,
    REFERENCE_NAME_PATTERN,
    MAX_STRUCT_COLUMNS,
    MAX_STRUCT_DEPTH,
    DocumentSchema,
    FieldObservation,
)
from doclake.storage.scratch import materialize

# Up to this many field observations are collected to the driver directly. Above it, the executors
# first collapse the objects that become maps, since the schema does not need their nested fields.
SIGHTINGS_AT_ONCE = 20_000

# An object has dynamic keys if it has at least this many distinct keys and, on average, each
# instance contains only a small fraction of them.
_DYNAMIC_KEY_COUNT_THRESHOLD = 16
_DYNAMIC_KEY_SHARE_THRESHOLD = 1 / 8

_PARENT_PATH_SQL = "slice(steps, 1, size(steps) - 1) AS steps"

# Display names for SQL types in the schema report.
_TYPE_NAMES = {"DECIMAL(38,18)": "decimal", "TIMESTAMP_LTZ": "timestamp"}


@dataclass(frozen=True)
class CollectionProfile:
    """Record counts and field observations from a single scan of a collection."""

    documents: int
    damaged_lines: int
    sightings: tuple[FieldObservation, ...]


def profile_collection(lines: DataFrame) -> CollectionProfile:
    """Count documents and malformed lines and collect every field path and type in one pass."""
    counts = count_field_observations(lines)
    rows = counts.take(SIGHTINGS_AT_ONCE + 1)
    if len(rows) > SIGHTINGS_AT_ONCE:
        counts = _collapse_dynamic_key_objects(_limit_struct_depth(materialize(counts)))
        rows = collapse_wide_objects(counts).collect()
    totals = {row.kind: row.n for row in rows if not row.steps}
    observations = to_field_observations([*rows, *_find_dynamic_key_objects(rows)])
    return CollectionProfile(
        totals.get("document", 0), totals.get("damaged", 0), observations
    )


def count_field_observations(lines: DataFrame) -> DataFrame:
    """Return the value count ``n`` for each :class:`FieldObservation`, with no row limit."""
    return (
        count_observed_types(lines)
        .groupBy(*FieldObservation._fields)
        .agg(F.sum("n").alias("n"))
    )


def to_field_observations(rows: Sequence[tuple]) -> tuple[FieldObservation, ...]:
    """Convert collected counts to field observations, sorted independently of input order."""
    observations = {
        FieldObservation(tuple(steps), *rest) for steps, *rest, _ in rows if steps
    }
    return tuple(sorted(observations, key=_field_sort_key))


def collapse_wide_objects(counts: DataFrame, keep_arrays: bool = False) -> DataFrame:
    """Replace each wide object's nested paths in materialized ``counts`` with one map marker.

    An object is wide if it exceeds the struct column limit, counting each nested wide object as one
    column. With ``keep_arrays``, used for flat tables, every path counts as a column, and array
    elements are not treated as part of the enclosing object.
    """
    ancestors_sql = _ancestor_objects_sql(keep_arrays)
    while True:
        paths = counts.selectExpr("steps", "1 AS width").distinct()
        path_ancestors = (
            paths if keep_arrays else _count_direct_columns(counts)
        ).selectExpr("width", ancestors_sql)
        widths = path_ancestors.groupBy("object").agg(F.sum("width").alias("width"))
        wide_objects = materialize(widths.filter(f"width > {MAX_STRUCT_COLUMNS}"))
        if wide_objects.isEmpty():
            return counts
        wide_ancestors = wide_objects.selectExpr("object AS steps").selectExpr(
            ancestors_sql
        )
        counts = _collapse_to_maps(
            counts,
            wide_objects.join(wide_ancestors, "object", "left_anti"),
            keep_arrays,
        )


def infer_schema(
    lines: DataFrame, sampling_ratio: float = 1.0, seed: int = 0
) -> DocumentSchema:
    """Infer the schema from all ``lines``, or from a random sample for a quick preview.

    A sampled schema may miss fields, so use its ``fields`` as a declared schema instead of calling
    :meth:`DocumentSchema.decode`.
    """
    sampled_lines = lines if sampling_ratio >= 1 else lines.sample(sampling_ratio, seed)
    return evolve_schema(DocumentSchema(), sampled_lines)


def evolve_schema(schema: DocumentSchema, lines: DataFrame) -> DocumentSchema:
    """Return ``schema`` widened to also store every document in ``lines`` losslessly."""
    return schema.grown(profile_collection(lines).sightings)


def describe_schemas(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report the inferred ``data_type`` and non-null ``n_values`` per ``path`` and ``by`` group.

    A single pass covers any number of collections, and the result stays distributed. Paths nested
    under a field that is stored as a string are omitted.
    """
    ancestors_sql = f"transform(steps, (step, n) -> IF(n > 0, {format_path('slice(steps, 1, n)')}, NULL))"
    counts = materialize(
        count_observed_types(lines, by)
        .filter("size(steps) > 0")
        .groupBy(*by, "steps", "kind")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            *by,
            f"{format_path('steps')} AS path",
            f"{ancestors_sql} AS above",
            "kind",
            "n",
        )
    )
    observed_paths = counts.selectExpr(
        *by, "path", "nullif(kind, 'null') AS kind", "n", "false AS parent"
    )
    parent_paths = counts.filter("size(above) > 1").selectExpr(
        *by, "element_at(above, -1) AS path", "NULL AS kind", "0 AS n", "true AS parent"
    )
    path_types = (
        observed_paths.union(parent_paths)
        .groupBy(*by, "path")
        .agg(
            F.collect_set("kind").alias("kinds"),
            F.bool_or("parent").alias("has_members"),
            F.expr("sum(IF(kind IS NULL, 0, n)) AS n_values"),
        )
        .selectExpr(*by, "path", f"{_data_type_sql()} AS data_type", "n_values")
    )
    path_ancestors = counts.select(*by, "path", "above")
    string_paths = path_types.filter("data_type = 'string'").selectExpr(
        *by, "path AS ancestor"
    )
    string_descendants = path_ancestors.selectExpr(
        "*", "explode(above) AS ancestor"
    ).join(string_paths, [*by, "ancestor"], "left_semi")
    reachable_paths = path_ancestors.join(
        string_descendants, path_ancestors.columns, "left_anti"
    )
    return path_types.join(reachable_paths, [*by, "path"], "left_semi")


def _data_type_sql() -> str:
    """Build SQL that resolves a path's data type name from its ``kinds`` and ``has_members``."""
    scalar_cases = (
        f"WHEN size(array_except(kinds, {string_array_literal(scalar.kinds)})) = 0 "
        f"THEN '{_TYPE_NAMES.get(scalar.sql_type, scalar.sql_type.lower())}'"
        for scalar in SCALARS.values()
    )
    return f"""
        CASE WHEN size(kinds) = 0 THEN 'string'
             WHEN kinds = array('array') THEN 'array'
             WHEN kinds = array('object') AND has_members THEN 'struct'
             {" ".join(scalar_cases)}
             ELSE 'string' END"""


def _ancestor_objects_sql(keep_arrays: bool) -> str:
    """Build SQL that explodes ``steps`` into one row per enclosing ``object``."""
    path_suffix = "slice(steps, n + 1, size(steps))"
    is_inside = (
        f"forall({path_suffix}, name -> name IS NOT NULL)"
        if keep_arrays
        else "step IS NOT NULL"
    )
    ancestor_path = f"IF(n > 0 AND {is_inside}, slice(steps, 1, n), NULL)"
    return f"explode(array_compact(transform(steps, (step, n) -> {ancestor_path}))) AS object"


def _collapse_to_maps(
    counts: DataFrame, map_paths: DataFrame, keep_arrays: bool = False
) -> DataFrame:
    marked_counts = counts.union(
        map_paths.select("object", *map(F.lit, ("object", PLAIN, "object", 0)))
    )
    path_ancestors = counts.selectExpr("steps", _ancestor_objects_sql(keep_arrays))
    return materialize(
        marked_counts.join(
            path_ancestors.join(map_paths, "object", "left_semi"), "steps", "left_anti"
        )
    )


def _aggregate_by_path(counts: DataFrame) -> DataFrame:
    """Aggregate the ``kinds``, value count ``n`` and object count ``n_objects`` by ``steps``."""
    grouped_by_path = counts.filter("size(steps) > 0").groupBy("steps")
    return grouped_by_path.agg(
        F.expr("collect_set(nullif(kind, 'null')) AS kinds"),
        F.expr("sum(n) AS n"),
        F.expr("sum(IF(kind = 'object', n, 0)) AS n_objects"),
    )


def _limit_struct_depth(counts: DataFrame) -> DataFrame:
    """Drop paths inside containers that are stored as maps because of their nesting depth."""
    ancestors_sql = (
        "explode(transform(steps, (step, n) -> slice(steps, 1, n))) AS above"
    )
    path_stats = _aggregate_by_path(counts)
    levels_sql = f"IF(size(kinds) > 1, {MIXED_TYPE_LEVELS}, 1) AS own"
    levels = path_stats.selectExpr("steps AS above", levels_sql)
    candidate_paths = path_stats.filter(
        f"size(steps) * {MIXED_TYPE_LEVELS} > {MAX_STRUCT_DEPTH}"
    )
    ancestor_levels = (
        candidate_paths.selectExpr("steps", ancestors_sql)
        .join(levels, "above")
        .groupBy("steps")
    )
    too_deep_paths = ancestor_levels.agg(F.sum("own").alias("depth")).filter(
        f"depth > {MAX_STRUCT_DEPTH}"
    )
    return materialize(counts.join(too_deep_paths, "steps", "left_anti"))


def _collapse_dynamic_key_objects(counts: DataFrame) -> DataFrame:
    """Collapse the objects :func:`_find_dynamic_key_objects` would find, without collecting keys."""
    path_stats = _aggregate_by_path(counts)
    members = path_stats.filter("element_at(steps, -1) IS NOT NULL").selectExpr(
        _PARENT_PATH_SQL, "n"
    )
    key_counts = members.groupBy("steps").agg(
        F.count("*").alias("n_names"), F.sum("n").alias("n_held")
    )
    candidates = path_stats.join(
        key_counts.filter(f"n_names >= {_DYNAMIC_KEY_COUNT_THRESHOLD}"), "steps"
    )
    sparse_objects = candidates.filter(
        F.expr("try_divide(n_held, n_names * n_objects)")
        <= _DYNAMIC_KEY_SHARE_THRESHOLD
    )
    return _collapse_to_maps(
        counts, materialize(sparse_objects.selectExpr("steps AS object"))
    )


def _count_direct_columns(counts: DataFrame) -> DataFrame:
    """Return rows whose ``width`` sums to each path's column count, excluding nested paths.

    Each type takes one column, as does each derived value (number or id) of a mixed-type field.
    Containers that have children take none of their own.
    """
    is_reference = F.expr("element_at(array_compact(steps), -1)").rlike(
        REFERENCE_NAME_PATTERN.pattern
    )
    is_mixed_numeric = F.expr(
        f"size(array_intersect(kinds, {string_array_literal(NUMBER_KINDS)})) > 1"
    )
    n_derived_columns = is_reference.cast("int") + is_mixed_numeric.cast("int")
    width = F.when(F.size("kinds") > 1, F.size("kinds") + n_derived_columns).otherwise(
        1
    )
    parents = counts.filter("size(steps) > 1").selectExpr(
        _PARENT_PATH_SQL, "element_at(steps, -1) IS NULL"
    )
    container_adjustments = parents.distinct().selectExpr("steps", "-1")
    return (
        _aggregate_by_path(counts)
        .select("steps", width.alias("width"))
        .union(container_adjustments)
    )


def _find_dynamic_key_objects(rows: Sequence[Row]) -> Iterator[tuple]:
    """Yield a map marker for each object that uses data as keys, even below the column limit."""
    n_objects = Counter()
    n_members = Counter()
    keys_by_path = defaultdict(set)
    for row in rows:
        steps = tuple(row.steps)
        n_objects[steps] += row.n * (row.kind == "object")
        if len(steps) > 1 and steps[-1] is not None:
            n_members[steps[:-1]] += row.n
            keys_by_path[steps[:-1]].add(steps[-1])
    for steps, keys in keys_by_path.items():
        fill_rate = n_members[steps] / (len(keys) * n_objects[steps])
        if (
            len(keys) >= _DYNAMIC_KEY_COUNT_THRESHOLD
            and fill_rate <= _DYNAMIC_KEY_SHARE_THRESHOLD
        ):
            yield steps, "object", PLAIN, "object", 0


def _field_sort_key(observation: FieldObservation) -> tuple:
    path_key = [(step is None, step or "") for step in observation.steps]
    return (
        observation.steps[0] != "_id",
        path_key,
        [value or "" for value in observation[1:]],
    )
