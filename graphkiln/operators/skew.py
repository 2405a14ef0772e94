"""Skew-aware deduplication, joins and window functions that keep tasks balanced when the data has hot keys.

See :mod:`graphkiln.settings` for the skew and broadcast thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from graphkiln.functions.columns import (
    ColumnLike,
    as_column,
    quoted_col,
    unique_column_name,
    with_bisect_right,
)
from graphkiln.settings import (
    get_max_broadcast_bytes,
    get_max_broadcast_rows,
    get_skew_row_threshold,
    get_shuffle_task_count,
)
from graphkiln.storage import Workspace

_SAMPLES_PER_CHUNK = 16
_CHUNKS_PER_TASK = 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def dedup_by_min(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Deduplicate on ``key_cols``, returning the key and value columns of the minimum row by ``order_by``.

    Ties are broken by ``value_cols``, so the result is deterministic. Because this is an aggregation, each task
    combines its own duplicates before the shuffle.
    """
    min_rows = df.groupBy(*key_cols).agg(
        F.min(build_ordering_struct(value_cols, order_by)).alias("_least")
    )
    return min_rows.select(
        *key_cols, *[F.col("_least")[name].alias(name) for name in value_cols]
    )


def build_ordering_struct(
    value_cols: Sequence[str], order_by: Sequence[ColumnLike]
) -> Column:
    """Build a struct that contains ``value_cols`` and sorts by ``order_by`` first."""
    return F.struct(
        *[as_column(column).alias(f"_rank{i}") for i, column in enumerate(order_by)],
        *value_cols,
    )


def fits_broadcast(table: DataFrame, row_count: int | None = None) -> bool:
    """Return whether a table is small enough to broadcast, by both row count and measured uncompressed size.

    Passing a known upper bound as ``row_count`` skips the scan if all columns are fixed-width.
    """
    length_exprs = [
        _byte_length(field)
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    column_bytes = []
    if length_exprs or row_count is None:
        row_count, *column_bytes = table.agg(
            F.count("*"), *[F.zeroifnull(F.sum(length)) for length in length_exprs]
        ).first()
    total_bytes = 8 * len(table.columns) * row_count + sum(column_bytes)
    return row_count <= get_max_broadcast_rows(
        table
    ) and total_bytes <= get_max_broadcast_bytes(table)


def _byte_length(field: StructField) -> Column:
    column = quoted_col(field.name)
    return F.octet_length(
        column if isinstance(field.dataType, BinaryType) else column.cast("string")
    )


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[ColumnLike],
) -> DataFrame:
    """Inner- or left-join ``df``, which may be heavily skewed, to ``table``, which must have few rows per key.

    ``table`` is broadcast if its measured size allows. Otherwise ``df`` is salted with the hash of ``spread_by``,
    and each table row is replicated only for the salt values that occur with its key. Both sides are read twice,
    so they should be plain scans.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(join_keys), how)
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, F.pmod(F.xxhash64(*spread_by), get_shuffle_task_count(df))
    )
    replicated = (
        salted.select(*join_keys, salt_col).distinct().join(table, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, salt_col], how).drop(salt_col)


class LookupTable:
    """A narrow table with one row per key, for joining to DataFrames with skewed join keys.

    A small table is broadcast. A large one is shuffled, and hot keys detected by sampling are salted. Only the
    table rows for those keys are replicated across salt values.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str = "vid",
        row_count: int | None = None,
        work: Workspace | None = None,
    ) -> None:
        """Pass a known upper bound as ``row_count`` to avoid counting the table.

        Hot keys are materialized in ``work`` if given, otherwise in the shared folder until the process exits.
        """
        self._table = table
        self._key = key
        self._work = work
        self._is_small = fits_broadcast(table, row_count)

    def join(self, df: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table, using its column ``on`` as the join key."""
        return self._join(df, on, how, "", self._common_keys(df, [on]).get(on))

    def join_each(
        self, df: DataFrame, columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table once for each of ``columns``, such as both endpoints of an edge.

        Lookup columns are prefixed with the join column's name, so ``x`` becomes ``src_x`` and ``dst_x``.
        """
        hot_keys_by_column = self._common_keys(df, columns)
        for on in columns:
            df = self._join(df, on, how, f"{on}_", hot_keys_by_column.get(on))
        return df

    def _common_keys(
        self, df: DataFrame, columns: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Map each skewed column to a DataFrame of its hot keys and their salt bucket counts, ``_salts``."""
        if self._is_small:
            return {}
        sampled = _sample_rows(df.select(*columns)).select(
            F.posexplode(F.array(*columns)).alias("index", "key")
        )
        hot_key_counts = (
            sampled.groupBy("index", "key")
            .count()
            .filter(F.col("count") >= _SAMPLES_PER_CHUNK)
        )
        work = self._work or Workspace(df.sparkSession)
        saved_counts = work.save(hot_key_counts)
        skewed_indices = [
            index for index, in saved_counts.select("index").distinct().collect()
        ]
        if not skewed_indices and not self._work:
            work.remove()
        num_salts = F.least(
            F.floor(2 * F.col("count") / _SAMPLES_PER_CHUNK),
            F.lit(_max_chunks_per_group(df)),
        ).alias("_salts")
        return {
            columns[i]: saved_counts.filter(F.col("index") == i).select(
                "key", num_salts
            )
            for i in skewed_indices
        }

    def _join(
        self, df: DataFrame, on: str, how: str, prefix: str, hot_keys: DataFrame | None
    ) -> DataFrame:
        table = self._table.toDF(
            *[
                on if name == self._key else prefix + name
                for name in self._table.columns
            ]
        )
        if self._is_small:
            return df.join(F.broadcast(table), on, how)
        # Force a sort-merge join: Spark estimates the table from its compressed size and might still broadcast it.
        if hot_keys is None:
            return df.join(table.hint("merge"), on, how)
        hot_keys = hot_keys.withColumnRenamed("key", on)
        num_salts = F.when(F.isnull(on), _max_chunks_per_group(df)).otherwise(
            F.coalesce("_salts", F.lit(1))
        )
        with_salt_counts = skew_aware_join(
            df, hot_keys, [on], "left", spread_by=df.columns
        )
        salted = with_salt_counts.withColumn(
            "_salt", F.pmod(F.hash(*df.columns), num_salts)
        ).drop("_salts")
        replicated = table.join(hot_keys, on, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(
            replicated.drop("_salts").hint("merge"), [on, "_salt"], how
        ).drop("_salt")


def apply_skew_aware_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    running: Sequence[str] = (),
    largest_group: int | None = None,
    work: Workspace | None = None,
) -> DataFrame:
    """Apply window functions over ordered groups without sending a whole large group to a single task.

    Adds ``position`` (the 1-based row number within each group) and ``previous_x`` (lag), ``following_x`` (lead) or
    ``running_x`` (running sum) for each listed column. ``order_by`` must be unique within a group, and neither
    ``partition_by`` nor ``order_by`` may contain nulls.

    Large groups are split into chunks at sampled split points. Each chunk is windowed independently and then
    corrected using summaries of the other chunks, so the result is exact for any split points. Passing a known upper
    bound on group size as ``largest_group`` can skip the sampling pass. Split points and summaries are materialized
    in ``work`` if given, otherwise in the shared folder until the process exits.
    """
    all_groups_small = (
        largest_group is not None and largest_group <= get_skew_row_threshold(df)
    )
    chunked = df
    if not all_groups_small:
        work = work or Workspace(df.sparkSession)
        chunked = _split_large_groups(df, partition_by, order_by, work)
    window = Window.partitionBy(
        *partition_by, *([] if chunked is df else ["_piece"])
    ).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = chunked.withColumns(
        {"position": F.row_number().over(window).cast("long")}
        | {f"previous_{name}": F.lag(name).over(window) for name in previous}
        | {f"following_{name}": F.lead(name).over(window) for name in following}
        | {f"running_{name}": F.sum(name).over(running_window) for name in running}
    )
    if chunked is df:
        return windowed

    chunk_window = Window.partitionBy(*partition_by).orderBy("_piece")
    preceding_chunks = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    sort_key = F.struct(*order_by)
    chunk_summaries = (
        chunked.filter(F.col("_piece").isNotNull())
        .groupBy(*partition_by, "_piece")
        .agg(
            F.count("*").alias("_rows"),
            F.sum(F.count("*")).over(preceding_chunks).alias("_rows_before"),
            *[
                F.lag(F.max_by(name, sort_key))
                .over(chunk_window)
                .alias(f"_before_{name}")
                for name in previous
            ],
            *[
                F.lead(F.min_by(name, sort_key))
                .over(chunk_window)
                .alias(f"_after_{name}")
                for name in following
            ],
            *[
                F.sum(F.sum(name)).over(preceding_chunks).alias(f"_sum_{name}")
                for name in running
            ],
        )
    )
    position = F.col("position")

    def correct_at_boundary(
        boundary: Column, adjacent_col: str, local_col: str
    ) -> Column:
        return F.when(position == boundary, F.col(adjacent_col)).otherwise(
            F.col(local_col)
        )

    corrections = (
        {"position": position + F.zeroifnull("_rows_before")}
        | {
            f"previous_{x}": correct_at_boundary(
                F.lit(1), f"_before_{x}", f"previous_{x}"
            )
            for x in previous
        }
        | {
            f"following_{x}": correct_at_boundary(
                F.col("_rows"), f"_after_{x}", f"following_{x}"
            )
            for x in following
        }
        | {
            f"running_{x}": F.col(f"running_{x}") + F.zeroifnull(f"_sum_{x}")
            for x in running
        }
    )
    joined = windowed.join(
        work.save(chunk_summaries), [*partition_by, "_piece"], "left"
    )
    return joined.withColumns(corrections).select(
        *dict.fromkeys([*df.columns, *corrections])
    )


def _split_large_groups(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], work: Workspace
) -> DataFrame:
    """Add ``_piece``, the chunk index for rows in large groups and null otherwise. Return ``df`` if no group is large.

    The sample of a very large group is downsampled to the size its chunks need before a single task sorts it. The
    binary search over split points adds a plan step each time their number doubles, so its depth is limited to what
    the largest group requires.
    """
    sample = work.save(
        _sample_rows(df.select(*partition_by, F.struct(*order_by).alias("_place")))
    )
    large_groups = (
        sample.groupBy(*partition_by)
        .agg(F.count("*").alias("_drawn"))
        .filter(F.col("_drawn") >= _SAMPLES_PER_CHUNK)
    )
    max_sample_count = large_groups.agg(F.max("_drawn")).first()[0]
    if max_sample_count is None:
        return df
    keep_sample = F.pmod(
        F.xxhash64("_place"), F.col("_drawn")
    ) < _SAMPLES_PER_CHUNK * _max_chunks_per_group(df)
    downsampled = skew_aware_join(
        sample, large_groups, partition_by, spread_by=["_place"]
    ).filter(keep_sample)
    split_points_expr = F.filter(
        F.sort_array(F.collect_list("_place")),
        lambda _, i: (i + 1) % _SAMPLES_PER_CHUNK == 0,
    )
    split_points = work.save(
        downsampled.groupBy(*partition_by).agg(split_points_expr.alias("_cuts"))
    )

    joined = skew_aware_join(df, split_points, partition_by, "left", spread_by=order_by)
    max_split_points = min(
        max_sample_count // _SAMPLES_PER_CHUNK, 2 * _max_chunks_per_group(df)
    )
    return with_bisect_right(
        joined, "_piece", F.col("_cuts"), F.struct(*order_by), max_split_points
    ).drop("_cuts")


def _max_chunks_per_group(df: DataFrame) -> int:
    """Return the chunk limit for one group. Beyond a few chunks per task, more would not improve parallelism."""
    return _CHUNKS_PER_TASK * get_shuffle_task_count(df)


def _sample_rows(df: DataFrame) -> DataFrame:
    """Sample uniformly, at a rate high enough to detect every group worth splitting regardless of input size."""
    return df.filter(F.rand(0) < _SAMPLES_PER_CHUNK / get_skew_row_threshold(df))
