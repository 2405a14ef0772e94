"""Read edge lists: text files with one edge per line, ``src,dst,property,...``, without a header or quoting."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from graphkiln.functions.columns import first_match
from graphkiln.functions.dates import UNDATED_VERSION
from graphkiln.functions.keys import MAX_TYPE_ID
from graphkiln.functions.numbers import parse_id
from graphkiln.functions.props import coerce
from graphkiln.operators.checks import (
    VALIDATION_COLUMNS,
    input_row,
    with_validation_result,
)
from graphkiln.operators.graph import EDGE_FIELDS
from graphkiln.operators.props import PropSchema
from graphkiln.storage import Workspace


@dataclass(frozen=True)
class LineFormat:
    """Schema of the properties after ``src`` and ``dst``, plus the type, rank and version assigned to every edge."""

    props: PropSchema = field(default_factory=lambda: {"name": "string", "cnt": "int"})
    edge_type: int = 1
    edge_rank: int = 0
    version: int = UNDATED_VERSION

    def __post_init__(self) -> None:
        if not 1 <= self.edge_type <= MAX_TYPE_ID:
            raise ValueError(
                f"edge_type must be between 1 and {MAX_TYPE_ID}, not {self.edge_type}"
            )


NAME_AND_COUNT_FORMAT = LineFormat()


def read_edge_list(
    spark: SparkSession,
    path: str | list[str],
    line_format: LineFormat = NAME_AND_COUNT_FORMAT,
    work: Workspace | None = None,
) -> DataFrame:
    """Read and validate edges from text files. Given a workspace, materialise the lines there and add ``line_no``."""
    if work is None:
        return parse_edge_lines(select_lines(spark.read.text(path)), line_format)
    lines = work.save(read_lines_with_positions(spark, path))
    return parse_edge_lines(number_lines(lines, among=lines), line_format)


def select_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name, line_text`` from a batch or streaming scan of text files."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def read_lines_with_positions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines with the start offset of their input ``split`` and a ``serial`` ID that is consecutive within it."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )


def number_lines(lines: DataFrame, among: DataFrame) -> DataFrame:
    """Replace ``split`` and ``serial`` with ``line_no``, the 1-based line number within each file.

    ``among`` is the materialised output of ``read_lines_with_positions`` that ``lines`` was derived from. Only its
    per-split aggregates are shuffled.
    """
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        F.zeroifnull(F.sum(F.count("*")).over(preceding_splits)) + 1 - F.min("serial")
    )
    split_offsets = among.groupBy("file_name", "split").agg(offset.alias("shift"))
    numbered_df = lines.join(split_offsets, ["file_name", "split"]).withColumn(
        "line_no", F.col("serial") + F.col("shift")
    )
    return numbered_df.drop("split", "serial", "shift")


def parse_edge_lines(
    lines: DataFrame, line_format: LineFormat = NAME_AND_COUNT_FORMAT
) -> DataFrame:
    """Parse and validate edges from the ``line_text`` column, preserving the input columns.

    Lines are split on every comma without trimming. Trailing empty fields are not counted, and fields beyond
    the schema are ignored. The rejection reason is ``fields`` if there are too few, otherwise the name of the
    first field that fails to parse.
    """
    num_fields = 2 + len(line_format.props)
    split_df = lines.select(
        "*", input_row(), F.split("line_text", ",", num_fields + 1).alias("_fields")
    )
    src, dst, *values, remainder = [F.get("_fields", i) for i in range(num_fields + 1)]
    props = [
        coerce(text, StringType(), prop_type).alias(name)
        for text, (name, prop_type) in zip(values, line_format.props.items())
    ]
    parsed_df = split_df.withColumns(
        {
            "src": parse_id(src),
            "edge_type": F.lit(line_format.edge_type),
            "edge_rank": F.lit(line_format.edge_rank).cast("long"),
            "dst": parse_id(dst),
            "version": F.lit(line_format.version).cast("long"),
            "props": F.struct(*props),
        }
    )
    has_all_fields = (F.get("_fields", num_fields - 1) != "") | remainder.rlike("[^,]")
    rejection_rules = [
        (~F.coalesce(has_all_fields, F.lit(False)), "fields"),
        *[(F.col(name).isNull(), name) for name in ("src", "dst")],
        *[(F.col("props")[name].isNull(), name) for name in line_format.props],
    ]
    validated_df = with_validation_result(
        parsed_df, first_match(rejection_rules), F.col("line_text")
    )
    return validated_df.select(
        *EDGE_FIELDS, "props", *lines.columns, *VALIDATION_COLUMNS
    )
