"""Serialize and deserialize record values, which hold a record's properties as a single UTF-8 JSON object.

This lets records with different schemas share a file. Binary data is base64-encoded, and NaN and the infinities
are written as quoted strings, so every property round-trips exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from graphkiln.functions.columns import ColumnLike, as_column, first_match
from graphkiln.functions.props import PROP_TYPES, coerce, get_type_family, get_prop_type

EMPTY_VALUE = b"{}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

# Maps each storage type to the Spark variant types accepted for it when parsing JSON.
_VARIANT_TYPES = {
    "boolean": ("BOOLEAN",),
    "long": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
    "string": ("STRING",),
}


def serialize_props(props: ColumnLike) -> Column:
    """Serialize a struct of converted properties to JSON bytes."""
    return F.to_json(props).cast("binary")


def deserialize_props(value: ColumnLike, schema: StructType | str) -> Column:
    """Deserialize a value written by this library into a struct of properties. Missing properties are null.

    Most values contain no escape sequences, so their fields can be extracted with substring operations, which is
    four times as fast as parsing the JSON.
    """
    text = as_column(value).cast("string")
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def extract_field(field: StructField) -> Column:
        field_prefix = f'"{field.name}":'
        remainder = F.substring_index(text, field_prefix, -1)
        if get_type_family(field.dataType) == "text":
            unquoted = F.btrim(F.substring_index(remainder, '"', 2), F.lit('"'))
            field_value = (
                F.unbase64(unquoted) if field.dataType == BinaryType() else unquoted
            )
        else:
            field_value = F.btrim(
                F.substring_index(remainder, ",", 1), F.lit('"}')
            ).try_cast(field.dataType)
        return F.when(text.contains(field_prefix), field_value).alias(field.name)

    return F.when(text.contains("\\"), F.from_json(text, struct_type)).otherwise(
        F.struct(*map(extract_field, struct_type))
    )


def deserialize_props_as_text(value: ColumnLike) -> Column:
    """Return the properties of a serialized value as an array of strings, in their stored order."""
    return F.map_values(
        F.from_json(as_column(value).cast("string"), "map<string, string>")
    )


def convert_raw_values(raw_values: ColumnLike, declared_types: ColumnLike) -> Column:
    """Convert an array of strings using a parallel array of type names, which may vary by row.

    Each element of the result is the converted property formatted as a string, or null if conversion fails.
    """

    def convert_value(raw_value: Column, type_name: str) -> Column:
        if "text" in PROP_TYPES[type_name].converters:
            return coerce(raw_value, StringType(), type_name)
        return F.when(raw_value.isNull(), PROP_TYPES[type_name].default)

    def convert_and_format(raw_value: Column, declared_type: Column) -> Column:
        return first_match(
            (declared_type == name, convert_value(raw_value, name).cast("string"))
            for name in PROP_TYPES
        )

    return F.zip_with(raw_values, declared_types, convert_and_format)


def serialize_props_by_position(
    converted_values: ColumnLike, declared_types: ColumnLike
) -> Column:
    """Serialize ``convert_raw_values`` output like ``serialize_props``, naming the fields ``p1``, ``p2`` and so on."""

    def format_field(text: Column, index: Column) -> Column:
        needs_quotes = (F.get(declared_types, index) == "string") | text.isin(
            *_NON_FINITE_LITERALS
        )
        literal = F.when(
            needs_quotes, F.btrim(F.to_json(F.array(text)), F.lit("[]"))
        ).otherwise(text)
        return F.concat(F.lit('"p'), (index + 1).cast("string"), F.lit('":'), literal)

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(converted_values, format_field), ","),
        F.lit("}"),
    ).cast("binary")


def parse_untrusted_fields(value: ColumnLike, field_names: list[str]) -> Column:
    """Parse the named fields of an untrusted value as variants. Return null unless it is a single UTF-8 JSON object.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect that, the text is wrapped
    in an array that ends with its checksum: the checksum is the second element only if nothing followed the object.
    """
    value = as_column(value)
    text = value.cast("string")
    checksum = F.xxhash64(value).cast("string")
    envelope = F.concat(
        F.lit("["), text, F.lit(f',{{"{field_names[0]}":'), checksum, F.lit("}]")
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in field_names)
    parsed = F.from_json(envelope, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)

    def extract_single_object(objects: Column) -> Column:
        return F.when(
            F.get(objects, 1)[field_names[0]].try_cast("string") == checksum,
            F.get(objects, 0),
        )

    return F.when(
        F.is_valid_utf8(text), F.transform(F.array(parsed), extract_single_object)[0]
    )


def cast_variant_field(variant: Column, declared_type: str) -> Column:
    """Cast a variant to a declared type. Missing or null values get the type's default; type mismatches return null."""
    target_type = get_prop_type(declared_type)
    actual_type = F.substring_index(
        F.coalesce(F.schema_of_variant(variant), F.lit("VOID")), "(", 1
    )
    is_compatible = actual_type.isin(*_VARIANT_TYPES[target_type.stored_as])
    if target_type.stored_as == "double":
        is_compatible |= variant.try_cast("string").isin(*_NON_FINITE_LITERALS)
    default = F.lit(target_type.default).cast(target_type.stored_as)
    return F.when(actual_type == "VOID", default).when(
        is_compatible, variant.try_cast(target_type.stored_as)
    )
