"""Tests for property schemas, validation and type coercion."""

import random
import struct
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from graphkiln import SchemaError, accepted, rejected, require_valid
from graphkiln.operators import props
from tests import awkward_tables
from tests.model import LONG_MIN
from tests.support import collect_rows

INTEGER_TYPES = ["tinyint", "smallint", "int", "bigint"]
OTHER_TYPES = [
    "timestamp",
    "timestamp_ntz",
    "date",
    "decimal(5,2)",
    "array<int>",
    "struct<a:int>",
]
CONVERTIBLE_TYPES = {
    "bool": ["boolean", *INTEGER_TYPES],
    "int": ["boolean", *INTEGER_TYPES, "string", "binary"],
    "timestamp": ["boolean", *INTEGER_TYPES, "string", "binary"],
    "double": [*INTEGER_TYPES, "float", "double", "string", "binary"],
    "string": [*INTEGER_TYPES, "float", "double", "string", "binary"],
    "float": [],
    "INT": [],
}
DEFAULTS = {
    "bool": [False],
    "int": [0],
    "timestamp": [0],
    "double": [0.0],
    "string": ["", b""],
}


def column(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


def make_null_column_df(spark, data_type):
    return spark.range(1, numPartitions=1).select(
        F.lit(None).cast(data_type).alias("x")
    )


def coerce_values(spark, values, data_type, declared_type):
    checked_df = props.coerce_props(
        column(spark, values, data_type), {"x": declared_type}
    )
    return [row.x for row in checked_df.select("x").collect()]


@pytest.mark.parametrize("declared", CONVERTIBLE_TYPES)
@pytest.mark.parametrize(
    "source",
    ["boolean", *INTEGER_TYPES, "float", "double", "string", "binary", *OTHER_TYPES],
)
def test_coercion_fills_default_or_raises_for_incompatible_type(
    spark, source, declared
):
    if source in CONVERTIBLE_TYPES[declared]:
        value = (
            require_valid(
                props.coerce_props(make_null_column_df(spark, source), {"x": declared})
            )
            .first()
            .x
        )
        assert repr(value) in map(repr, DEFAULTS[declared])
    else:
        with pytest.raises(SchemaError):
            props.coerce_props(make_null_column_df(spark, source), {"x": declared})


def test_nonzero_integers_coerce_to_true(spark):
    assert coerce_values(spark, [0, -3, 256, 2**32], "long", "bool") == [
        False,
        True,
        True,
        True,
    ]


@pytest.mark.parametrize("declared", ["int", "timestamp"])
def test_coerces_strings_binary_and_booleans_to_integers(spark, declared):
    cases = {
        "": 0,
        "+7": 7,
        "007": 7,
        "-0": 0,
        "18446744073709551615": -1,
        "09223372036854775808": LONG_MIN,
    }
    cases |= dict.fromkeys([*awkward_tables.BAD_INTEGERS, "12x", "7\n"])
    assert coerce_values(spark, cases, "string", declared) == list(cases.values())
    assert coerce_values(spark, [b"12", b"", b"\xff"], "binary", declared) == [
        12,
        0,
        None,
    ]
    assert coerce_values(spark, [True, False], "boolean", declared) == [1, 0]


def test_coerces_strings_to_doubles(spark):
    cases = {
        "": 0.0,
        " 1.5 ": 1.5,
        "\x001.5d\n": 1.5,
        "0.1f": 0.1,
        "8.": 8.0,
        ".5": 0.5,
        "0x1.8p1": 3.0,
        "-0": -0.0,
    }
    cases |= {
        "0X.8P+1f": 1.0,
        "1e999": float("inf"),
        "-Infinity": float("-inf"),
        "+NaN": float("nan"),
    }
    cases |= dict.fromkeys(
        [*awkward_tables.BAD_DOUBLES, "infinity", "1" * 100_000 + "x"]
    )
    assert repr(coerce_values(spark, cases, "string", "double")) == repr(
        list(cases.values())
    )


def test_numbers_widen_to_nearest_double(spark):
    assert coerce_values(spark, [0.1], "float", "double") == [0.10000000149011612]
    assert coerce_values(spark, [2**53 + 1], "long", "double") == [2.0**53]


def test_numbers_are_formatted_in_java_notation(spark):
    cases = {
        5.0: "5.0",
        -0.0: "-0.0",
        0.001: "0.001",
        0.00025: "2.5E-4",
        1e7: "1.0E7",
        2e23: "2.0E23",
    }
    cases |= {
        5e-324: "4.9E-324",
        -1e-300: "-1.0E-300",
        float("nan"): "NaN",
        float("-inf"): "-Infinity",
    }
    assert coerce_values(spark, cases, "double", "string") == list(cases.values())
    assert coerce_values(spark, [0.1, 1e10], "float", "string") == ["0.1", "1.0E10"]
    assert coerce_values(spark, [LONG_MIN], "long", "string") == [str(LONG_MIN)]
    assert coerce_values(spark, [b"\xff"], "binary", "string") == [b"\xff"]


@pytest.mark.parametrize(
    ("data_type", "code", "kind"),
    [("float", "f", np.float32), ("double", "d", np.float64)],
)
def test_numbers_use_shortest_representation_with_at_least_two_digits(
    spark, data_type, code, kind
):
    numbers = struct.unpack(
        f"3000{code}", random.Random(6).randbytes(3000 * struct.calcsize(code))
    )
    finite = [number for number in numbers if np.isfinite(number)]
    finite += [
        multiple * float(np.finfo(kind).smallest_subnormal)
        for multiple in range(-30, 1000)
    ]
    formatted = coerce_values(spark, finite, data_type, "string")
    shortest = [np.format_float_scientific(kind(number)) for number in finite]
    expected = [
        f"{number:.1e}" if ".e" in text else text
        for number, text in zip(finite, shortest)
    ]
    assert list(map(Decimal, formatted)) == list(map(Decimal, expected))


def test_invalid_value_is_reported_with_column_name(spark):
    df = spark.createDataFrame([("1", "2"), ("3", "4x")], "a string, b string")
    checked_df = props.coerce_props(df, {"a": "int", "b": "int"})
    assert (collect_rows(accepted(checked_df)), collect_rows(rejected(checked_df))) == (
        [(1, 2)],
        [("3", "4x", "b")],
    )
    with pytest.raises(PySparkException, match=r"\(b\): '4x'"):
        require_valid(checked_df).select("a").collect()


@pytest.mark.parametrize(
    ("columns", "types"),
    [("a b", "int"), ("a", "int int"), ("a", "Int"), ("a a", "int int")],
)
def test_invalid_prop_schema_raises(columns, types):
    with pytest.raises(SchemaError):
        props.build_prop_schema(columns.split(), types.split())


def test_widening_preserves_values_and_rejects_nulls(spark):
    df = spark.createDataFrame(
        [(-128, 0.1, "a"), (1, None, "b")], "small tinyint, real float, text string"
    )
    checked_df = props.widen_props(df, df.columns)
    assert accepted(checked_df).dtypes == [
        ("small", "bigint"),
        ("real", "double"),
        ("text", "string"),
    ]
    assert collect_rows(accepted(checked_df)) == [(-128, 0.10000000149011612, "a")]
    assert collect_rows(rejected(checked_df)) == [(1, None, "b", "real")]


@pytest.mark.parametrize("source", OTHER_TYPES)
def test_widening_raises_for_unsupported_types(spark, source):
    with pytest.raises(SchemaError):
        props.widen_props(make_null_column_df(spark, source), ["x"])


def test_fill_prop_defaults_does_not_coerce_types(spark):
    assert (
        props.fill_prop_defaults(make_null_column_df(spark, "binary"), {"x": "string"})
        .first()
        .x
        == b""
    )
    with pytest.raises(SchemaError):
        props.fill_prop_defaults(make_null_column_df(spark, "string"), {"x": "int"})


def test_strict_check_requires_exact_schema_match(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 1), (None, 2.0, 2)], "n int, real float, small short"
    )
    checked_df = props.check_props_strict(df, ["n", "real"], ["INT", "float"])
    assert (collect_rows(accepted(checked_df)), collect_rows(rejected(checked_df))) == (
        [(1, 1.0, 1)],
        [(None, 2.0, 2, "n")],
    )
    for columns, types in [
        (["n"], []),
        (["real"], ["double"]),
        (["small"], ["int"]),
        (["absent"], ["int"]),
    ]:
        with pytest.raises(SchemaError):
            props.check_props_strict(df, columns, types)


def test_validation_reports_first_invalid_property(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 1), (None, 1.0, None)], "n long, real float, small short"
    )
    schemas = [
        (["n", "real"], ["TimeStamp", "FLOAT"]),
        (["real", "n"], ["double", "int"]),
        (["small"], ["int"]),
    ]
    result_df = props.validate_props(df, *schemas, (["n"], []), ([], []))
    assert collect_rows(result_df.select("verdict", "prop_index")) == [
        *[
            ("ok", None),
            ("mismatch", 0),
            ("unsupported", 0),
            ("arity", None),
            ("ok", None),
        ],
        *[("null", 0), ("mismatch", 0), ("null", 0), ("arity", None), ("ok", None)],
    ]
