"""Table specs: columns, types and the constraints that Parquet cannot express."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import StructType

ID = "id"
"""The serial primary key of a table."""

ORD = "ord"
"""The arrival position of an input row. Loads treat rows as if inserted one by one in this order."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark type name and ``max_length`` is measured in code points."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    defaults_to_load_time: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. With ``serial``, a generated 64-bit primary key ``id`` precedes ``fields``."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    serial: bool = True

    def __post_init__(self) -> None:
        field_names = {field.name for field in self.fields}
        if len(field_names) < len(self.fields):
            raise ValueError(f"Table {self.name} declares a column twice.")
        if self.serial and field_names & {ID, ORD}:
            raise ValueError(
                f"Table {self.name} cannot declare {ID!r} or {ORD!r}: loads fill them."
            )
        if (
            unknown_columns := {column for key in self.unique for column in key}
            - field_names
        ):
            raise ValueError(
                f"Table {self.name} has a unique key on undeclared columns {sorted(unknown_columns)}."
            )

    @property
    def all_fields(self) -> tuple[Field, ...]:
        return (
            (Field(ID, "bigint", required=True), *self.fields)
            if self.serial
            else self.fields
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.all_fields]

    def is_nullable(self, key: tuple[str, ...]) -> bool:
        """Return whether any column in ``key`` is nullable."""
        return any(not field.required for field in self.all_fields if field.name in key)

    def natural_key(self) -> str:
        """Return the natural key column. The table must have exactly one unique key, on a single required column."""
        if [len(key) for key in self.unique] != [1] or self.is_nullable(self.unique[0]):
            raise ValueError(
                f"Table {self.name} must have exactly one unique key, on one required column."
            )
        return self.unique[0][0]

    @classmethod
    def plain(cls, name: str, schema: StructType) -> TableSpec:
        """Build a spec from a Spark schema, with no serial key or constraints."""
        return cls(
            name,
            tuple(Field(f.name, f.dataType.simpleString()) for f in schema),
            serial=False,
        )

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> TableSpec:
        """Deserialize a spec from the output of ``dataclasses.asdict``."""
        fields = tuple(Field(**field) for field in data["fields"])
        return cls(
            data["name"], fields, tuple(map(tuple, data["unique"])), data["serial"]
        )


MAX_TEXT_LENGTH = 120
"""The maximum length of a name or email address in the registry."""

_CREATED_AT = Field(
    "created_at", "timestamp", required=True, defaults_to_load_time=True
)

VISITS = TableSpec("visits", (Field("message", required=True), _CREATED_AT))

USERS = TableSpec(
    "users",
    (
        Field("full_name", required=True, max_length=MAX_TEXT_LENGTH),
        Field("email", required=True, max_length=MAX_TEXT_LENGTH),
        Field("age", "int"),
        _CREATED_AT,
    ),
    unique=(("email",),),
)

CONTACTS = TableSpec("contacts", (Field("name"), Field("email")))

NOTES = TableSpec("notes", (Field("text"),))

TRIAL_NOTES = TableSpec("test", (Field("note"),))
