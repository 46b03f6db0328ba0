"""Derive a document table's schema from the types observed in its documents.

This stage of schema inference reads no data. The document scan is implemented in
:mod:`doclake.operators.inference`.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from doclake.functions.conversions import convert
from doclake.functions.fields import (
    CONTAINER_KINDS,
    Field,
    Fields,
    InferredField,
    MixedField,
    column_names,
)
from doclake.functions.sql_text import quote_name
from doclake.functions.values import NUMBER_KINDS, PLAIN, SCALAR_KINDS
from doclake.functions.walk import PathSteps
from doclake.operators.documents import read_documents

# Structs that are wider or more deeply nested than these limits would make the table unusable.
# Such a container is stored as a map keyed by path instead, which holds the same decoded values.
MAX_STRUCT_COLUMNS = 500
MAX_STRUCT_DEPTH = 24

# In the query plan, one mixed-type level is as deep as this many single-type levels.
MIXED_TYPE_LEVELS = 4

REFERENCE_NAME_PATTERN = re.compile(r"(?:^|_)ids?$|I[dD]s?$")


class FieldObservation(NamedTuple):
    """A value type (``kind``) and its encoding (``form``) observed at a field path (``steps``).

    ``needs`` names a declaration that must override the default for that type.
    """

    steps: PathSteps
    kind: str
    form: str = PLAIN
    needs: str | None = None


@dataclass
class SchemaNode:
    """A schema tree node holding the observations for one field path and its descendants."""

    name: str = ""
    kinds: set[str] = dataclasses.field(default_factory=set)
    forms: set[str] = dataclasses.field(default_factory=set)
    needs: dict[str, str] = dataclasses.field(default_factory=dict)
    members: dict[str, SchemaNode] = dataclasses.field(default_factory=dict)
    element: SchemaNode | None = None

    @classmethod
    def of(cls, observations: Iterable[FieldObservation]) -> SchemaNode:
        """Build a schema tree from field observations."""
        root = cls()
        for observation in observations:
            root.add(observation)
        return root

    def add(self, observation: FieldObservation) -> None:
        """Add an observation whose path is relative to this node."""
        node = self
        for step in observation.steps:
            if step is None:
                node.element = node.element or SchemaNode(node.name)
                node = node.element
            else:
                node = node.members.setdefault(step, SchemaNode(step))
        if observation.kind != "null":
            node.kinds.add(observation.kind)
            node.forms.add(observation.form)
        if observation.needs:
            node.needs[observation.kind] = observation.needs

    def declaration(self, override: Field | None = None, depth: int = 0) -> Field:
        """Return a declaration that preserves the type and precision of every observed value."""
        if override == "id":
            return "id"
        observed_kinds = [
            kind for kind in (*SCALAR_KINDS, *CONTAINER_KINDS) if kind in self.kinds
        ]
        depth += MIXED_TYPE_LEVELS if len(observed_kinds) > 1 else 1
        declarations = {
            kind: self._declaration_of(kind, override, depth) for kind in observed_kinds
        }
        if len(declarations) <= 1:
            return next(iter(declarations.values()), "null")
        derived_columns = {
            "number": len(self.kinds.intersection(NUMBER_KINDS)) > 1,
            "id": REFERENCE_NAME_PATTERN.search(self.name),
        }
        return MixedField(
            declarations,
            {name: name for name, is_needed in derived_columns.items() if is_needed},
        )

    def member_declarations(self, overrides: Fields, depth: int = 0) -> Fields:
        """Return the declaration of each child field."""
        members = self.members.items()
        return {
            name: member.declaration(overrides.get(name), depth)
            for name, member in members
        }

    def with_forms(self, field: Field) -> Field:
        """Annotate each leaf of this node's declaration with its observed encodings."""
        if isinstance(field, list):
            return [(self.element or SchemaNode()).with_forms(field[0])]
        if isinstance(field, dict):
            return {name: self.members[name].with_forms(field[name]) for name in field}
        if isinstance(field, MixedField):
            parts = field.kinds.items(), field.readings.items()
            return MixedField(
                *(
                    {name: self.with_forms(subfield) for name, subfield in part}
                    for part in parts
                )
            )
        if field == "id" and self.kinds <= {"string", "objectid"}:
            field = "text"
        return (
            field
            if field in CONTAINER_KINDS
            else InferredField(field, tuple(sorted(self.forms)))
        )

    def _declaration_of(self, kind: str, override: Field | None, depth: int) -> Field:
        if (
            kind not in CONTAINER_KINDS
            or kind in self.needs
            or kind == override
            or depth > MAX_STRUCT_DEPTH
        ):
            return self.needs.get(kind, kind)
        if kind == "array":
            element_override = override[0] if isinstance(override, list) else None
            return [(self.element or SchemaNode()).declaration(element_override, depth)]
        members = self.member_declarations(
            override if isinstance(override, dict) else {}, depth
        )
        return members if 0 < _count_columns(members) <= MAX_STRUCT_COLUMNS else kind


@dataclass(frozen=True)
class DocumentSchema:
    """The schema of a document table.

    ``carried`` lists passthrough columns that come from the input lines rather than the documents.
    ``pinned`` overrides inference for fields it declares as ``id``, which are stored as id strings
    like ``_id``, or as ``object``, which are always maps. ``declared`` replaces inference entirely.
    Observations are append-only, so column names and order stay stable as the schema evolves.
    """

    sightings: tuple[FieldObservation, ...] = ()
    carried: tuple[str, ...] = ()
    pinned: Fields = dataclasses.field(default_factory=dict)
    declared: Fields | None = None

    @classmethod
    def keyed(
        cls, passthrough_cols: Sequence[str] = (), overrides: Fields | None = None
    ) -> DocumentSchema:
        """Create a schema that has an ``_id`` column even before any documents are loaded."""
        return cls(
            (FieldObservation(("_id",), "null"),),
            tuple(passthrough_cols),
            overrides or {},
        )

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> DocumentSchema:
        """Restore the schema from a table's state; see :meth:`to_state`."""
        schema_state = state["schema"]
        observations = tuple(
            FieldObservation(tuple(steps), *rest)
            for steps, *rest in schema_state["sightings"]
        )
        return cls(
            observations,
            tuple(schema_state["carried"]),
            schema_state["pinned"],
            schema_state["declared"],
        )

    def to_state(self) -> dict[str, Any]:
        """Serialize the schema to table state so later jobs know how the documents were stored."""
        return {"schema": dataclasses.asdict(self)}

    @cached_property
    def tree(self) -> SchemaNode:
        """The field observations as a tree that mirrors the document structure."""
        return SchemaNode.of(self.sightings)

    @cached_property
    def fields(self) -> Fields:
        """The declaration of every top-level field."""
        return self.declared or self.tree.member_declarations(
            {**self.pinned, "_id": "id"}
        )

    @cached_property
    def inferred_fields(self) -> Fields:
        """:attr:`fields` optimized for reading the lines that the schema was inferred from."""
        return self.tree.with_forms(self.fields)

    @cached_property
    def columns(self) -> dict[str, str]:
        """The mapping from top-level field names to column names."""
        ordered_fields = sorted(self.fields, key=lambda name: name != "_id")
        column_mapping = column_names(ordered_fields, self.carried)
        return {name: column_mapping[name] for name in self.fields}

    def grown(self, observations: Iterable[FieldObservation]) -> DocumentSchema:
        """Return this schema widened to also cover ``observations``.

        Paths inside maps are ignored; otherwise a source that keeps producing new keys would make
        the schema grow without bound.
        """
        relevant_observations = (
            obs for obs in observations if not _is_inside_map(self.fields, obs.steps)
        )
        merged = tuple(dict.fromkeys([*self.sightings, *relevant_observations]))
        return dataclasses.replace(self, sightings=merged)

    def earlier(self, n_observations: int) -> DocumentSchema:
        """Return the earlier version of this schema built from its first ``n_observations``."""
        return dataclasses.replace(self, sightings=self.sightings[:n_observations])

    def decode(self, lines: DataFrame) -> DataFrame:
        """Decode each document to a typed row, keeping any passthrough columns in ``lines``.

        The schema must have been inferred from these lines.
        """
        passthrough_cols = [name for name in self.carried if name in lines.columns]
        decoded_df = read_documents(
            lines, self.inferred_fields, passthrough_cols, inferred=True
        )
        return decoded_df.toDF(*passthrough_cols, *self.columns.values())

    def read_field(self, name: str, target_type: Field) -> str:
        """Build SQL that reads a top-level field from this schema's rows as ``target_type``."""
        if name not in self.fields:
            return convert("NULL", "null", target_type)
        return convert(quote_name(self.columns[name]), self.fields[name], target_type)

    def read(
        self, df: DataFrame, fields: Fields, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Read ``fields`` from this schema's rows as declared, regardless of their inferred types."""
        field_exprs = (
            f"{self.read_field(name, fields[name])} AS {quote_name(column)}"
            for name, column in column_names(fields, passthrough_cols).items()
        )
        return df.selectExpr(*map(quote_name, passthrough_cols), *field_exprs)

    def widening(self, old_schema: DocumentSchema) -> list[str]:
        """Build the select expressions that migrate rows from ``old_schema`` to this schema."""
        field_exprs = (
            f"{old_schema.read_field(name, self.fields[name])} AS {quote_name(column)}"
            for name, column in self.columns.items()
        )
        return [*map(quote_name, self.carried), *field_exprs]


def _count_columns(field: Field) -> int:
    if isinstance(field, MixedField):
        return _count_columns(field.members)
    if isinstance(field, dict):
        return sum(map(_count_columns, field.values()))
    return _count_columns(field[0]) if isinstance(field, list) else 1


def _is_inside_map(field: Field | None, steps: PathSteps) -> bool:
    """Return whether the path is nested inside a container stored as a map keyed by path."""
    for step in steps:
        kind = "array" if step is None else "object"
        field = field.kinds.get(kind) if isinstance(field, MixedField) else field
        if not isinstance(field, list if step is None else dict):
            return field == kind
        field = field[0] if step is None else field.get(step)
    return False
