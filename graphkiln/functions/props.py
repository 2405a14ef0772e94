"""The store's property types and column-level type coercion."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from graphkiln.functions.numbers import parse_double, parse_integer, shortest_text


class SchemaError(ValueError):
    """Raised when a declared schema or column type is invalid for a load, regardless of the row values."""


@dataclass(frozen=True)
class PropType:
    """A declared property type: its storage type, default for nulls, and converters by source type family."""

    stored_as: str
    default: object
    converters: dict[str, Callable[[Column], Column]]


def _identity(value: Column) -> Column:
    return value


_INTEGER = PropType(
    "long", 0, {"boolean": _identity, "integer": _identity, "text": parse_integer}
)
PROP_TYPES = {
    "bool": PropType(
        "boolean", False, {"boolean": _identity, "integer": lambda value: value != 0}
    ),
    "int": _INTEGER,
    "timestamp": _INTEGER,
    "double": PropType(
        "double", 0.0, {"integer": _identity, "real": _identity, "text": parse_double}
    ),
    "string": PropType(
        "string", "", {"integer": _identity, "real": shortest_text, "text": _identity}
    ),
}

# Maps each Spark type to its type family. Unlisted types are not supported as properties.
TYPE_FAMILIES = {
    "boolean": "boolean",
    "byte": "integer",
    "short": "integer",
    "integer": "integer",
    "long": "integer",
    "float": "real",
    "double": "real",
    "string": "text",
    "binary": "text",
}

# Maps each Spark type to the declared types it is compatible with without conversion.
COMPATIBLE_TYPES = {
    "boolean": ("bool",),
    "integer": ("int", "timestamp"),
    "long": ("int", "timestamp"),
    "float": ("float",),
    "double": ("double",),
    "string": ("string",),
    "binary": ("string",),
}


def get_prop_type(name: str) -> PropType:
    """Look up a property type by its case-sensitive name."""
    if name not in PROP_TYPES:
        raise SchemaError(
            f"unknown property type {name!r}; choose from {', '.join(PROP_TYPES)}"
        )
    return PROP_TYPES[name]


def get_type_family(source_type: DataType) -> str | None:
    return TYPE_FAMILIES.get(source_type.typeName())


def coerce(value: Column, source_type: DataType, declared_type: str) -> Column:
    """Convert a column to a declared type.

    Nulls are replaced with the type's default, so a null result always indicates unparseable text. Binary columns
    declared as ``string`` stay binary, because they may not be valid UTF-8.
    """
    target_type = get_prop_type(declared_type)
    storage_type = (
        "binary"
        if (declared_type, source_type.typeName()) == ("string", "binary")
        else target_type.stored_as
    )
    default = F.lit(target_type.default).cast(storage_type)
    if source_type.typeName() == "void":
        return default
    if get_type_family(source_type) not in target_type.converters:
        raise SchemaError(
            f"a {source_type.simpleString()} value cannot be a property of type {declared_type}"
        )
    convert = target_type.converters[get_type_family(source_type)]
    converted = convert(
        value.cast("string") if get_type_family(source_type) == "text" else value
    )
    return F.when(value.isNull(), default).otherwise(converted.cast(storage_type))


def widen(value: Column, source_type: DataType) -> Column:
    """Upcast a numeric column with no declared type to its 64-bit storage type. Other supported types are unchanged."""
    if get_type_family(source_type) is None:
        raise SchemaError(f"a {source_type.simpleString()} value cannot be a property")
    widened_type = {"integer": "long", "real": "double"}.get(
        get_type_family(source_type)
    )
    return value.cast(widened_type) if widened_type else value


def check_type_compatibility(source_type: DataType, declared_type: str) -> str | None:
    """Return None if a Spark type matches a declared type (case-insensitive), else ``unsupported`` or ``mismatch``."""
    if source_type.typeName() not in COMPATIBLE_TYPES:
        return "unsupported"
    return (
        None
        if declared_type.lower() in COMPATIBLE_TYPES[source_type.typeName()]
        else "mismatch"
    )
