"""Clickstream files to a Bronze table in which every field of the stored schema is a column."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    reverse,
    struct,
    when,
)

from tillhouse.catalog import (
    EVENT_FIELDS,
    EVENT_VALUE_KINDS,
    INFERRED_EVENT_FIELDS,
    LINEAGE_FIELDS,
)
from tillhouse.feeds import CLICKSTREAM
from tillhouse.jobs.handover import is_up_to_date
from tillhouse.operators.conform import as_ddl
from tillhouse.sources.landing import parse_lines, stream_landed_lines
from tillhouse.sources.schema_drift import (
    aggregate_value_kinds,
    infer_types,
    publish_inferred_fields,
    classify_json_values,
)
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.spec import TableSpec
from tillhouse.streaming.bronze import IngestionTimestampStore
from tillhouse.streaming.sweep import process_available_batches

_DECLARED_FIELDS = {**EVENT_FIELDS, **LINEAGE_FIELDS}


@dataclass(frozen=True)
class InferredField:
    """A key that the tracker has added, with its inferred kind and, for an object, its members."""

    name: str
    kind: str
    members: tuple[InferredField, ...] = ()

    @property
    def column(self) -> str:
        """The key itself if it is a plain lower-case name; otherwise a unique one like it."""
        if (
            re.fullmatch("[a-z][a-z0-9_]*", self.name)
            and self.name not in _DECLARED_FIELDS
        ):
            return self.name
        plain = re.sub("[^a-z0-9]", "_", self.name.lower())[:40]
        return f"_{plain}_{hashlib.sha256(self.name.encode()).hexdigest()[:12]}"

    @property
    def sql_type(self) -> str:
        """Array elements, and objects whose members are not known, are kept as text."""
        if self.members:
            return f"struct<{as_ddl({member.column: member.sql_type for member in self.members})}>"
        return {"array": "array<string>", "struct": "string"}.get(self.kind, self.kind)

    def read(self, texts: Column) -> Column:
        """The field's value in the map of an object's members; of a repeated key, the last."""
        place = array_position(reverse(map_keys(texts)), self.name).cast("int")
        text = get(reverse(map_values(texts)), place - 1)
        if self.members:
            inner = _parse_json_members(text)
            values = (
                member.read(inner).alias(member.column) for member in self.members
            )
            return when(text.isNotNull(), struct(*values))
        if self.kind == "array":
            return from_json(text, self.sql_type)
        return text.try_cast(self.sql_type)


def update_inferred_schema(lake: Lakehouse) -> None:
    """Add the clickstream files that inference has not seen to the stored schema."""

    def count(lines: DataFrame, load: str) -> None:
        kinds = lake.table(EVENT_VALUE_KINDS)
        if kinds.notes.get("last_load") != load:
            both = kinds.read().unionByName(classify_json_values(lines))
            kinds.replace(aggregate_value_kinds(both), notes={"last_load": load})

    process_available_batches(
        lake, EVENT_VALUE_KINDS.name, stream_landed_lines(lake, CLICKSTREAM), count
    )
    if not is_up_to_date(
        lake.table(INFERRED_EVENT_FIELDS), [lake.table(EVENT_VALUE_KINDS)]
    ):
        publish_inferred_fields(lake)


def read_inferred_fields(lake: Lakehouse) -> list[InferredField]:
    """The undeclared fields of the stored schema."""
    limit = lake.config.max_typed_fields
    inferred = infer_types(lake.read(EVENT_VALUE_KINDS)).filter(~col("is_declared"))
    types = inferred.select("field_name", "member", "inferred_type")
    rows = types.orderBy("field_name", "member").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"The events have over {limit} added fields; see max_typed_fields"
        )

    def members_of(name: str) -> tuple[InferredField, ...]:
        return tuple(
            InferredField(*row[1:])
            for row in rows
            if row[0] == name and row[1] is not None
        )

    return [
        InferredField(name, kind, members_of(name) if kind == "struct" else ())
        for name, member, kind in rows
        if member is None
    ]


def read_typed_events_spec(lake: Lakehouse) -> TableSpec:
    """The typed table as the last sweep declared it."""
    notes = lake.table(INFERRED_EVENT_FIELDS).notes
    name = f"bronze.typed_clickstream_{notes.get('generation', 1)}"
    return TableSpec(
        name, {**_DECLARED_FIELDS, **notes.get("columns", {})}, append_only=True
    )


def load_typed_events(lake: Lakehouse) -> int:
    """Append each new clickstream file to the typed table, once, and return the rows loaded.

    A field that the schema gains is null in earlier rows. One that changes its type cannot be read
    from the earlier Parquet files, so the next generation of the table is loaded from all files.
    """
    fields = read_inferred_fields(lake)
    _commit_schema(lake, fields)
    table = lake.append_only(read_typed_events_spec(lake))
    stamp = IngestionTimestampStore(lake, table.spec.name, table)

    def load_batch(lines: DataFrame, load: str) -> int:
        members = _parse_json_members(col("raw_line"))
        extras = {"ingestion_timestamp": lit(stamp.get()), "texts": members}
        parsed = parse_lines(lines.withColumns(extras), CLICKSTREAM)
        texts = when(~col("reason").eqNullSafe("not_json_object"), col("texts"))
        typed = (field.read(texts).alias(field.column) for field in fields)
        return table.append(parsed.select(*_DECLARED_FIELDS, *typed), load)

    with stamp:
        return sum(
            process_available_batches(
                lake,
                table.spec.name,
                stream_landed_lines(lake, CLICKSTREAM),
                load_batch,
            )
        )


def _commit_schema(lake: Lakehouse, fields: list[InferredField]) -> None:
    schema = lake.table(INFERRED_EVENT_FIELDS)
    types = {
        field.column: "struct" if field.members else field.sql_type for field in fields
    }
    for field in fields:
        types |= {
            f"{field.column}.{member.column}": member.sql_type
            for member in field.members
        }
    is_retyped = not schema.notes.get("types", {}).items() <= types.items()
    generation = schema.notes.get("generation", 1) + is_retyped
    columns = {field.column: field.sql_type for field in fields}
    schema.commit(notes={"generation": generation, "types": types, "columns": columns})


def _parse_json_members(json: Column) -> Column:
    """An object's members: the content of each string, and any other value as compact JSON."""
    return from_json(json, "map<string, string>")
