"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from graphkiln.functions.columns import quoted_col

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_NUM_HASH_VALUES = 1 << 53


def text_or_empty(col_name: str) -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(quoted_col(col_name).cast("string"), F.lit(""))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few config rows. Unlike ``createDataFrame``, reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, taking those with the lowest key hashes.

    Rows are pre-filtered by hash, so only slightly more than ``max_rows`` are shuffled.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_NUM_HASH_VALUES))
    fraction = min(1.0, 1.25 * max_rows / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _NUM_HASH_VALUES))
        .distinct()
        .orderBy(key_hash)
        .limit(max_rows)
    )


def make_arrow_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to each value in a batch.

    Spark's default batch size is too large for whole documents, because several copies of a batch are held off-heap.
    It is lowered to 1 MB for the session, unless it has already been set explicitly.
    """
    limit_arrow_batches(spark)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [function(value) for value in values.to_numpy(zero_copy_only=False)],
            arrow_type,
        )

    return F.arrow_udf(process_batch, data_type)


def limit_arrow_batches(spark: SparkSession) -> None:
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "1m")
