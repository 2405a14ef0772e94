"""Checked rows: parsed input with a per-row validation result, so the caller can decide how to handle invalid rows.

In addition to its parsed columns, a checked DataFrame has:

``reject_reason``
    why the row cannot be loaded, or null if it is valid
``reject_detail``
    context to include in the error message
``input_row``
    the original input row, as a struct
"""

from __future__ import annotations

import contextlib
import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.columns import with_pushdown_barrier

REASON = "reject_reason"
DETAIL = "reject_detail"
INPUT_ROW = "input_row"
VALIDATION_COLUMNS = (REASON, DETAIL, INPUT_ROW)

_BAD_ROW_MESSAGE = "bad input row"


class BadRowError(ValueError):
    """Raised when a row fails validation and the job has no quarantine output for rejected rows."""


def input_row() -> Column:
    return F.struct("*").alias(INPUT_ROW)


def with_validation_result(
    parsed: DataFrame, reason: Column, detail: Column
) -> DataFrame:
    """Add the reject reason and detail columns to parsed rows, which must already include ``input_row()``."""
    checked = parsed.withColumns(
        {REASON: reason.cast("string"), DETAIL: detail.cast("string")}
    )
    return checked.withColumn(REASON, with_pushdown_barrier(F.col(REASON)))


def accepted(checked: DataFrame) -> DataFrame:
    """Return the parsed columns of the valid rows."""
    return checked.filter(F.isnull(REASON)).drop(*VALIDATION_COLUMNS)


def rejected(checked: DataFrame) -> DataFrame:
    """Return the invalid rows in their original input form, each with its ``reject_reason``."""
    invalid_rows = checked.filter(F.isnotnull(REASON))
    return invalid_rows.select(
        F.col(INPUT_ROW).withField(REASON, F.col(REASON)).alias("row")
    ).select("row.*")


def require_valid(checked: DataFrame) -> DataFrame:
    """Return the parsed columns of all rows. Any Spark job that evaluates an invalid row will fail."""
    message = F.format_string(f"{_BAD_ROW_MESSAGE} (%s): '%s'", REASON, DETAIL)
    return checked.filter(
        F.when(F.isnull(REASON), True).otherwise(F.raise_error(message))
    ).drop(*VALIDATION_COLUMNS)


def as_bad_row_error(exc: BaseException | None) -> BadRowError | None:
    """Convert a Spark failure caused by ``require_valid`` to a :class:`BadRowError`. Return None for other errors."""
    if not isinstance(exc, (PySparkException, Py4JJavaError)):
        return None
    match = re.search(
        rf"\[USER_RAISED_EXCEPTION\] ({_BAD_ROW_MESSAGE} .*?) SQLSTATE",
        str(exc),
        re.DOTALL,
    )
    return match and BadRowError(match[1])


@contextlib.contextmanager
def reporting_bad_rows() -> Iterator[None]:
    """Re-raise Spark failures caused by ``require_valid`` as :class:`BadRowError`. Other errors propagate unchanged."""
    try:
        yield
    except Exception as exc:
        if bad_row_error := as_bad_row_error(exc):
            raise bad_row_error from exc
        raise


def prune_valid_row_details(checked: DataFrame) -> DataFrame:
    """Set ``input_row`` and ``reject_detail`` to null on valid rows to reduce storage size."""
    return checked.withColumns(
        {name: F.when(F.isnotnull(REASON), F.col(name)) for name in (INPUT_ROW, DETAIL)}
    )
