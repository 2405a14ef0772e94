"""Validate, convert and serialize the property columns of a DataFrame.

A column has the same type in every row, so types are validated once against the schema, and a mismatch raises
:class:`SchemaError`. Only nulls and string values are validated row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from graphkiln.functions.columns import quoted_col, first_match
from graphkiln.functions.props import (
    SchemaError,
    coerce,
    get_prop_type,
    check_type_compatibility,
    widen,
)
from graphkiln.functions.values import EMPTY_VALUE, serialize_props
from graphkiln.operators.checks import INPUT_ROW, input_row, with_validation_result

PropSchema = Mapping[str, str]


def build_prop_schema(columns: Sequence[str], types: Sequence[str]) -> PropSchema:
    """Pair property columns with declared type names, by position."""
    _require_arity(columns, types)
    if len(set(columns)) != len(columns):
        raise SchemaError(f"a property is declared twice in {', '.join(columns)}")
    for type_name in types:
        get_prop_type(type_name)
    return dict(zip(columns, types))


def get_column_type(df: DataFrame, name: str) -> DataType:
    if name not in df.columns:
        raise SchemaError(f"the table has no column {name!r}")
    return df.schema[name].dataType


def coerce_props(df: DataFrame, schema: PropSchema) -> DataFrame:
    """Convert each column in ``schema`` to its declared type and add the validation result.

    Nulls are replaced with the type's default. Strings that cannot be converted become null, and the leftmost such
    column is reported as the row's reason.
    """
    converted = {
        name: coerce(quoted_col(name), get_column_type(df, name), dtype)
        for name, dtype in schema.items()
    }
    return _flag_first_null(
        df.select("*", input_row()).withColumns(converted), list(schema)
    )


def widen_props(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Widen undeclared properties to their storage types and add the validation result.

    Undeclared properties have no defaults, so nulls fail validation.
    """
    widened = {
        name: widen(quoted_col(name), get_column_type(df, name)) for name in columns
    }
    return _flag_first_null(df.select("*", input_row()).withColumns(widened), columns)


def fill_prop_defaults(df: DataFrame, schema: PropSchema) -> DataFrame:
    """Replace nulls with the declared type's default. The columns must not require type conversion."""
    filled = {}
    for name, declared_type in schema.items():
        source_type = get_column_type(df, name)
        if check_type_compatibility(source_type, declared_type):
            raise SchemaError(
                f"{name} is {source_type.simpleString()} and must be converted to {declared_type} first"
            )
        filled[name] = F.coalesce(
            quoted_col(name),
            F.lit(get_prop_type(declared_type).default).cast(source_type),
        )
    return df.withColumns(filled)


def check_props_strict(
    df: DataFrame, columns: Sequence[str], types: Sequence[str]
) -> DataFrame:
    """Enforce the declared types without conversion and add the validation result. Nulls fail validation."""
    _require_arity(columns, types)
    for name, declared_type in zip(columns, types):
        if error := check_type_compatibility(get_column_type(df, name), declared_type):
            raise SchemaError(
                f"{error}: {name} is {get_column_type(df, name).simpleString()}, declared as {declared_type}"
            )
    return _flag_first_null(df.select("*", input_row()), columns)


def validate_props(
    df: DataFrame, *schemas: tuple[Sequence[str], Sequence[str]]
) -> DataFrame:
    """Validate every row against each schema, given as a pair of columns and type names, without conversion.

    Returns one row per input row and schema, with the 1-based schema number in ``declaration``. ``verdict`` is
    ``arity`` if the column and type counts differ, the error for the leftmost invalid value (``null``,
    ``unsupported`` or ``mismatch``, at the 0-based ``prop_index``), or ``ok``.
    """
    results = [
        _build_verdict_column(df, columns, types).withField(
            "declaration", F.lit(schema_no)
        )
        for schema_no, (columns, types) in enumerate(schemas, start=1)
    ]
    return df.select("*", F.inline(F.array(*results)))


def pack_props(df: DataFrame) -> DataFrame:
    """Replace the ``props`` struct with the serialized ``value``."""
    return df.withColumn("value", serialize_props("props")).drop("props")


def fill_empty_values(records: DataFrame) -> DataFrame:
    """Replace a null ``value`` with the encoding of an empty property list."""
    return records.withColumn("value", F.coalesce("value", F.lit(EMPTY_VALUE)))


def _require_arity(columns: Sequence[str], types: Sequence[str]) -> None:
    if len(columns) != len(types):
        raise SchemaError(
            f"{len(types)} types are declared for {len(columns)} properties"
        )


def _flag_first_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_checks = {name: quoted_col(name).isNull() for name in columns}
    reason = first_match((is_null, name) for name, is_null in null_checks.items())
    detail = first_match(
        (is_null, F.col(INPUT_ROW)[name].cast("string"))
        for name, is_null in null_checks.items()
    )
    return with_validation_result(df, reason, detail)


def _build_verdict_column(
    df: DataFrame, columns: Sequence[str], types: Sequence[str]
) -> Column:
    def build_result(status: str, index: int | None = None) -> Column:
        return F.struct(
            F.lit(status).alias("verdict"), F.lit(index).cast("int").alias("prop_index")
        )

    if len(columns) != len(types):
        return build_result("arity")
    cases = []
    for index, (name, declared_type) in enumerate(zip(columns, types)):
        cases.append((quoted_col(name).isNull(), build_result("null", index)))
        if error := check_type_compatibility(get_column_type(df, name), declared_type):
            return first_match(cases).otherwise(build_result(error, index))
    return first_match([*cases, (F.lit(True), build_result("ok"))])
