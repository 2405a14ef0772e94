"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each *tile* (one query block paired with one candidate
block) is scored by matrix multiplication. The full score matrix is never shuffled. Instead, tiles emit histograms,
which are summed to find the bin containing each query's kth score. Each pass subdivides that bin until it is a single
value, and a final pass selects the candidates that meet this threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphkiln.functions.columns import quoted_col
from graphkiln.storage import Workspace

_QUERY_BATCH_SIZE = 128
_MAX_EXACT_DOUBLE_INT = 1 << 53
_MAX_SCORE = 1 << 61

ColumnArrays = dict[str, np.ndarray]


def quantized(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, computed in double precision.

    A vector with a null or non-finite component becomes null.
    """
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    workspace: Workspace,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = 8192,
    bin_bits: int = 12,
) -> DataFrame:
    """Return ``query_id, rank, match_id, score`` for each query's ``k`` highest inner products, or all if fewer.

    Both inputs need an integer ``key`` and an integer-array ``vector``; see :func:`quantized`. Ranks start at 1, and
    ties are broken by the smaller id. A task holds about ``block_rows`` vectors from each side, and each pass resolves
    ``bin_bits`` bits of the kth score. Neither setting affects the result.

    Rows with a null key, vector or component are ignored. Shorter vectors are treated as zero-padded. Rows are
    deduplicated by key, keeping the lexicographically smallest vector. If either input is empty, so is the result.
    Other columns are not read. Raises ``ValueError`` if components are so large that a score could exceed 2^61.
    """
    if k < 1 or block_rows < 1 or not 1 <= bin_bits <= 16:
        raise ValueError(
            "k and block_rows must be at least 1, and bin_bits from 1 to 16"
        )
    query_vectors, candidate_vectors = (
        workspace.save(_prepare_vectors(df, key, vector))
        for df in (queries, candidates)
    )
    grid = _TileGrid.covering(query_vectors, candidate_vectors, block_rows, skip_own_id)

    # Per-query invariant: the kth score is at least `low`, and has rank `wanted` within the current range.
    state = query_vectors.withColumns(
        {"low": F.lit(-grid.bound).cast("long"), "wanted": F.lit(k).cast("long")}
    )
    remaining_bits = (2 * grid.bound).bit_length()
    while remaining_bits:
        pass_bits = min(bin_bits, remaining_bits)
        remaining_bits -= pass_bits
        counts = grid.scan(
            state,
            candidate_vectors,
            _make_histogram_fn(remaining_bits, 1 << pass_bits),
            ["id", "bin", "count"],
        )
        state = workspace.save(_narrow_score_ranges(state, counts, remaining_bits))

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    top_candidates = grid.scan(
        state,
        candidate_vectors,
        _select_top_candidates,
        ["query_id", "match_id", "score"],
    )
    ranked = top_candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "match_id", "score"
    )


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        quoted_col(key).cast("long").alias("id"),
        quoted_col(vector).cast("array<long>").alias("v"),
    )
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("id").agg(F.min("v").alias("vector"))


def _narrow_score_ranges(state: DataFrame, counts: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's score range to the lowest bin that has fewer than ``wanted`` scores above it."""
    higher_bins_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_counts = counts.groupBy("id", "bin").agg(
        F.zeroifnull(F.sum(F.sum("count")).over(higher_bins_window)).alias("above")
    )
    histograms = cumulative_counts.groupBy("id").agg(
        F.collect_list(F.struct("bin", "above")).alias("bins")
    )
    selected_bin = F.array_min(
        F.filter("bins", lambda entry: entry.above < F.col("wanted"))
    )
    updates = {
        "low": F.col("low") + F.shiftleft(selected_bin.bin, shift),
        "wanted": F.col("wanted") - selected_bin.above,
    }
    return state.join(histograms, "id").withColumns(updates).drop("bins")


def _make_histogram_fn(shift: int, num_bins: int) -> Callable:
    def compute_histogram(
        queries: ColumnArrays, _: np.ndarray, scores: np.ndarray
    ) -> list[np.ndarray]:
        """Count scores per bin, omitting bins that cannot be selected.

        A bin cannot be selected if this tile alone has at least ``wanted`` scores above it.
        """
        bin_indices = (scores - queries["low"][:, None]) >> shift
        in_range = (bin_indices >= 0) & (bin_indices < num_bins)
        bin_indices += num_bins * np.arange(len(scores))[:, None]
        counts = np.bincount(
            bin_indices[in_range], minlength=num_bins * len(scores)
        ).reshape(-1, num_bins)
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, eligible_bins = np.nonzero(
            (counts > 0) & (counts_above < queries["wanted"][:, None])
        )
        return [queries["id"][rows], eligible_bins, counts[rows, eligible_bins]]

    return compute_histogram


def _select_top_candidates(
    queries: ColumnArrays, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select all candidates above the kth score, plus up to ``wanted`` that tie with it, in ascending id order."""
    kth_score = queries["low"][:, None]
    is_tied = scores == kth_score
    rows, columns = np.nonzero(
        (scores > kth_score)
        | is_tied & (is_tied.cumsum(axis=1) <= queries["wanted"][:, None])
    )
    return [queries["id"][rows], ids[columns], scores[rows, columns]]


@dataclass(frozen=True)
class _TileGrid:
    """A grid of tiles covering all query-candidate pairs. ``bound`` is an upper bound on any absolute score."""

    query_blocks: int
    candidate_blocks: int
    bound: int
    skip_own_id: bool

    @classmethod
    def covering(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        block_rows: int,
        skip_own_id: bool,
    ) -> _TileGrid:
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        stats = [
            df.agg(F.count("*"), F.zeroifnull(F.max(squared_norm))).first()
            for df in (queries, candidates)
        ]
        (query_count, max_query_sq_norm), (candidate_count, max_candidate_sq_norm) = (
            stats
        )
        bound = math.ceil(1.001 * math.sqrt(max_query_sq_norm * max_candidate_sq_norm))
        if bound >= _MAX_SCORE:
            raise ValueError("the components are too large for scores of 64 bits")
        return cls(
            query_count // block_rows + 1,
            candidate_count // block_rows + 1,
            bound,
            skip_own_id,
        )

    def scan(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        reduce_fn: Callable,
        output_cols: list[str],
    ) -> DataFrame:
        """Score every tile and return the ``long`` columns produced by ``reduce_fn(queries, candidate_ids, scores)``."""

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            replica_col: str,
            num_replicas: int,
        ):
            bucketed = df.withColumn(
                block_col, F.pmod(F.xxhash64("id"), num_blocks).cast("int")
            )
            replicated = bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            return replicated.groupBy("row", "column")

        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = [
                [np.empty(0, np.int64)] * len(output_cols),
                *(
                    reduce_fn(*batch)
                    for batch in self._scores(query_block, candidate_block)
                ),
            ]
            return pa.table(
                [np.concatenate(column) for column in zip(*results)], names=output_cols
            )

        grouped_queries = group_by_tile(
            queries, "row", self.query_blocks, "column", self.candidate_blocks
        )
        grouped_candidates = group_by_tile(
            candidates, "column", self.candidate_blocks, "row", self.query_blocks
        )
        return grouped_queries.cogroup(grouped_candidates).applyInArrow(
            process_tile, ", ".join(f"{name} long" for name in output_cols)
        )

    def _scores(
        self, query_block: pa.Table, candidate_block: pa.Table
    ) -> Iterator[tuple[ColumnArrays, np.ndarray, np.ndarray]]:
        if not len(query_block) or not len(candidate_block):
            return
        exact_dtype = np.float64 if self.bound < _MAX_EXACT_DOUBLE_INT else np.int64
        candidate_block = candidate_block.sort_by("id")
        ids = candidate_block["id"].to_numpy()
        candidate_matrix = _to_matrix(candidate_block["vector"], exact_dtype)
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE):
            batch = query_block.slice(start, _QUERY_BATCH_SIZE)
            queries = {name: batch[name].to_numpy() for name in ("id", "low", "wanted")}
            query_matrix = _to_matrix(batch["vector"], exact_dtype)
            dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
            scores = (query_matrix[:, :dim] @ candidate_matrix[:, :dim].T).astype(
                np.int64
            )
            if self.skip_own_id:
                scores[queries["id"][:, None] == ids] = -self.bound - 1
            yield queries, ids, scores


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
