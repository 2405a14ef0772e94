"""Tests for date parsing, hashing, size formatting, wrapping sums, binary search and property serialization."""

import bisect
import itertools
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from graphkiln.functions import dates
from graphkiln.functions.columns import with_bisect_right
from graphkiln.functions.hashing import hashed_id
from graphkiln.functions.integers import wrapping_sum
from graphkiln.functions.numbers import readable_size
from graphkiln.functions.values import serialize_props, deserialize_props
from tests import awkward_tables, model
from tests.model import LONG_MAX, LONG_MIN
from tests.support import apply, get_physical_plan, settings

KNOWN_DATES = {
    "1970": 0,
    "2020": 1577836800,
    "20203": 1583020800,
    "202003": 1583020800,
    "20200230": 1583020800,
    "20200300": 1582934400,
    "202013": 1609459200,
    "20200323": 1584921600,
    "2020032312": 1584964800,
    "202003231230": 1584966600,
    "20200323123045": 1584966645,
    "19691231235959": -1,
}


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kathmandu"])
def test_parses_known_dates(spark, session_zone):
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert apply(spark, dates.epoch_seconds, KNOWN_DATES, "string") == list(
            KNOWN_DATES.values()
        )


def test_invalid_dates_parse_to_null(spark):
    assert set(
        apply(spark, dates.epoch_seconds, awkward_tables.BAD_DATES, "string")
    ) == {None}


def test_out_of_range_date_fields_roll_over(spark):
    def to_epoch_seconds(date_str):
        month, day, hour, minute, second = (
            int(date_str[i : i + 2] or i < 8) for i in range(4, 14, 2)
        )
        year_offset, month = divmod(month - 1, 12)
        month_start = datetime(
            int(date_str[:4]) + year_offset, month + 1, 1, tzinfo=timezone.utc
        )
        return int(
            (
                month_start
                + timedelta(days=day - 1, hours=hour, minutes=minute, seconds=second)
            ).timestamp()
        )

    rng = random.Random(4)
    date_strs = [
        f"{rng.randrange(1583, 9900)}{rng.randrange(10**10):010}"[: rng.randint(4, 14)]
        for _ in range(2000)
    ]
    assert apply(spark, dates.epoch_seconds, date_strs, "string") == [
        to_epoch_seconds(date_str) for date_str in date_strs
    ]


def test_parses_dates_in_given_time_zone(spark):
    actual = apply(
        spark,
        lambda col: dates.epoch_seconds(col, "Europe/Berlin"),
        ["2020", "202007"],
        "string",
    )
    assert actual == [1577836800 - 3600, 1593561600 - 7200]


def test_versions_decrease_over_time_and_wrap_before_epoch(spark):
    versions = apply(spark, dates.version_at, [0, 1584921600, -1], "long")
    assert versions == [LONG_MAX, 9221787115254775807, -9223372036853775809]
    assert apply(spark, dates.version_micros, [*versions, 0], "long") == [
        0,
        1584921600 * 10**6,
        -(10**6),
        None,
    ]


def test_days_start_at_utc_midnight(spark):
    assert apply(spark, dates.utc_day, [-1, 0, 86_399_999_999], "long") == [
        date(1969, 12, 31),
        *[date(1970, 1, 1)] * 2,
    ]


@pytest.mark.parametrize(("kind", "zone"), [("timestamp_ntz", ""), ("timestamp", "Z")])
def test_epoch_micros_ignores_session_time_zone_and_dst(spark, kind, zone):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = spark.sql(f"SELECT {kind}'2024-03-10 02:30:00.000001{zone}' AS at")
        assert (
            df.select(dates.epoch_micros("at", df.schema["at"].dataType)).first()[0]
            == 1710037800000001
        )


def test_hashed_id_matches_known_values(spark):
    cases = {
        "": 6142509188972423790,
        "a": 4993892634952068459,
        "abcdefg": -2382852594718506321,
        "abcdefgh": 8664279048047335611,
        "abcdefghi": -5409788147785758033,
        "Customer#000000001": 136885218890711657,
        "é图": -4266896270942335111,
        None: None,
    }
    assert apply(spark, hashed_id, cases, "string") == list(cases.values())


def test_hashed_id_matches_reference_for_any_key_length(spark):
    rng = random.Random(5)
    keys = [rng.randbytes(length) for length in [*range(70), 30_001] * 3]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert apply(spark, hashed_id, keys, "binary") == [
            model.murmur64a(key) for key in keys
        ]


def test_readable_size_formats_byte_counts(spark):
    cases = {
        -5: "0 B",
        0: "0 B",
        26: "26.000 B",
        1023: "1023.000 B",
        1024: "1.000 kB",
        1088: "1.063 kB",
    }
    cases |= {
        2**20 - 1: "1023.999 kB",
        2**30 - 1: "1024.000 MB",
        2**40: "1.000 TB",
        LONG_MAX: "8.000 EB",
        None: None,
    }
    assert apply(spark, readable_size, cases, "long") == list(cases.values())


@pytest.mark.parametrize(
    "values", [[LONG_MAX, 1], [LONG_MIN] * 3, [LONG_MAX] * 1000 + [-5], [2, -3]]
)
def test_sum_wraps_on_overflow(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x long")
    assert df.agg(wrapping_sum("x")).first()[0] == model.to_signed_int64(sum(values))


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9])
def test_binary_search_matches_bisect_right(spark, length):
    boundaries = [2 * i for i in range(length)]
    search_values = range(-1, 20)
    result_df = with_bisect_right(
        spark.range(-1, 20),
        "n",
        F.lit(boundaries).cast("array<int>"),
        F.col("id"),
        length,
    )
    assert [row.n for row in result_df.collect()] == [
        bisect.bisect_right(boundaries, value) for value in search_values
    ]


def test_filter_on_binary_search_does_not_duplicate_expressions(spark):
    df = spark.range(5).withColumn(
        "cuts", F.when(F.col("id") < 4, F.array(F.lit(1), F.lit(3)))
    )
    result_df = with_bisect_right(df, "n", F.col("cuts"), F.col("id"), 31)
    assert [row.n for row in result_df.collect()] == [0, 1, 1, 2, None]
    assert get_physical_plan(result_df.filter(F.col("n") > 0)).count("element_at") == 5


def test_property_serialization_round_trips(spark):
    schema = "flag boolean, count long, real double, text string, data binary"
    doubles = [float("nan"), float("inf"), float("-inf"), -0.0, 5e-324, 2e23, 0.1]
    strings = [
        "",
        "NaN",
        '"\\\n\x00',
        "\U0001f33f",
        "null",
        " ",
        "x" * 100_000,
        "count",
        ",}{:",
        '"count":7,',
    ]
    props = list(
        itertools.product(
            [True], [LONG_MIN], doubles, strings, [b"", bytes(range(256))]
        )
    )
    actual = apply(
        spark,
        lambda struct: deserialize_props(serialize_props(struct), schema),
        props,
        f"struct<{schema}>",
    )
    assert [repr(tuple(row)) for row in actual] == [repr(row) for row in props]
