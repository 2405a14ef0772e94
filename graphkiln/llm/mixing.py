"""Mix data sources to target weights using Pfair scheduling.

Each source's documents are shuffled and split into blocks. The mixed stream holds one block per *slot*. Block ``k``
(zero-based) of a source with weight ``w`` is released at slot ``floor(k / w)`` and is due before slot
``ceil((k + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After any ``t`` slots,
every source's block count differs from ``w * t`` by less than one (Baruah et al., "Proportionate Progress", 1996).

Weights are integer *shares*, so the schedule repeats with a period equal to the sum of the shares. One period is
computed in parallel as a table with one row per block, so it can be as long as the corpus. Each document's slot is then
derived with arithmetic and a join. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphkiln.functions.columns import quoted_col, unique_column_name
from graphkiln.llm.deadlines import earliest_deadline_first
from graphkiln.llm.tables import create_literal_df
from graphkiln.operators.skew import fits_broadcast
from graphkiln.settings import get_shuffle_task_count
from graphkiln.storage import Workspace

# Blocks are generated in runs of this size so that a large source is spread across many tasks.
_BLOCKS_PER_RUN = 1024

# Prefixes for the non-null source join key. They make the null source sort before named sources.
_UNNAMED, _NAMED = "01"


def build_fixed_shares(
    spark: SparkSession, weights: Mapping[str | None, float], resolution: int = 5040
) -> DataFrame:
    """Return ``source, share`` for the given weights, normalized and rounded to multiples of ``1 / resolution``."""
    if (
        not weights
        or min(weights.values()) < 0
        or not 0 < sum(weights.values()) < math.inf
    ):
        raise ValueError("weights must be finite, not negative, and not all zero")
    shares = [
        round(weight / sum(weights.values()) * resolution)
        for weight in weights.values()
    ]
    divisor = max(math.gcd(*shares), 1)
    return create_literal_df(
        spark,
        zip(weights, [share // divisor for share in shares]),
        "source string, share long",
    )


def compute_temperature_shares(
    docs: DataFrame,
    *,
    temperature: float = 2.0,
    block_size: int = 1,
    source: str = "source",
) -> DataFrame:
    """Return ``source, share`` rows that downsample large sources without oversampling small ones.

    The total document count is allocated in proportion to ``size ** (1 / temperature)``, with each quota capped at
    the source's size. A share is that quota in blocks, so one period covers every quota in full. Every source gets
    its own share, regardless of its size or the number of sources.
    """
    if temperature <= 0:
        raise ValueError(f"temperature must be positive, not {temperature}")
    sizes = docs.groupBy(_source_as_string(source).alias("source")).agg(
        F.count("*").alias("size")
    )
    weight = F.ceil(1000 * F.pow("size", 1 / temperature))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    quotas = sizes.withColumn(
        "quota",
        F.least("size", F.ceil(weight * ((total_size or 0) / (total_weight or 1)))),
    )
    return quotas.select("source", F.ceil(F.col("quota") / block_size).alias("share"))


def schedule_sources(
    docs: DataFrame,
    shares: DataFrame,
    work: Workspace,
    *,
    block_size: int = 1,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Add ``target_weight``, ``block``, ``release``, ``deadline``, ``slot``, ``position`` and ``selected`` columns.

    ``shares`` has any number of ``source, share`` rows. The mixed stream is the selected documents ordered by
    ``position``. It ends at the first slot whose source is exhausted, so every prefix has the target mix. A source's
    last block may be partial. Within a source, documents are ordered by a hash of ``seed`` and ``key``.

    Each input row appears exactly once, and empty input gives empty output. Null is treated as a regular source. A
    source without a positive share gets weight 0, no slots and no selected rows. Shares without documents are ignored,
    and duplicate shares are summed. Deadline ties are broken by source sort order. Rows with duplicate or null keys get
    consecutive ranks. Text is not read. Other columns pass through unless overwritten by an output of the same name.
    """
    scheduled, output_cols, temp_cols = _build_schedule(
        docs, shares, work, block_size, seed, source, key
    )
    return scheduled.withColumns(output_cols).drop(*temp_cols)


def mix_sources(
    docs: DataFrame,
    shares: DataFrame,
    work: Workspace,
    *,
    block_size: int = 1,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows selected by :func:`schedule_sources` in stream order, preserving the input schema."""
    scheduled, output_cols, temp_cols = _build_schedule(
        docs, shares, work, block_size, seed, source, key
    )
    return (
        scheduled.filter(output_cols["selected"])
        .orderBy(output_cols["position"])
        .drop(*temp_cols)
    )


def _build_schedule(
    docs: DataFrame,
    shares: DataFrame,
    work: Workspace,
    block_size: int,
    seed: int,
    source: str,
    key: str,
) -> tuple[DataFrame, dict[str, Column], list[str]]:
    """Return the documents with temporary columns, the output expressions over them, and the temporary column names.

    Each source is range-partitioned by its sort hash. Each range is ranked in one task and offset by the total size
    of the preceding ranges, so a large source is ranked in parallel.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, not {block_size}")
    temp_cols = (
        source_key_col,
        prefix_col,
        range_info_col,
        rank_col,
        slot_key_col,
        offset_col,
    ) = [
        unique_column_name(docs, base_name)
        for base_name in ("source", "bits", "facts", "rank", "turn", "offset")
    ]
    sort_hash = F.xxhash64(F.lit(seed), quoted_col(key))
    range_keys = [source_key_col, prefix_col]
    hash_prefix = F.shiftright(
        sort_hash, 64 - (4 * get_shuffle_task_count(docs)).bit_length()
    )
    bucketed = docs.withColumns(
        {source_key_col: _source_join_key(source), prefix_col: hash_prefix}
    )
    range_sizes = work.save(bucketed.groupBy(range_keys).count()).withColumn(
        "source", F.col(source_key_col)
    )

    block_counts = range_sizes.groupBy("source").agg(
        F.ceil(F.sum("count") / block_size).alias("blocks")
    )
    sources = work.save(block_counts.join(_aggregate_positive_shares(shares), "source"))
    period = sources.agg(F.sum("share")).first()[0] or 0
    period_schedule = work.save(_schedule_first_period(sources, period, work))
    exhaustion_slots = period_schedule.filter(
        F.col("nth") == F.col("blocks") % F.col("share")
    )
    end_slot = exhaustion_slots.agg(
        F.min(
            _integer_divide(F.col("blocks"), F.col("share")) * period + F.col("offset")
        )
    ).first()[0]

    preceding_window = (
        Window.partitionBy("source")
        .orderBy(prefix_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_starts = range_sizes.withColumn(
        "start", F.zeroifnull(F.sum("count").over(preceding_window))
    ).join(sources, "source", "left")
    ranges = range_starts.select(
        *range_keys, F.struct("start", "share").alias(range_info_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_keys).orderBy(sort_hash, quoted_col(key))
    )
    locally_ranked = bucketed.withColumn(rank_col, row_number - 1).join(
        ranges, range_keys
    )
    ranked = locally_ranked.withColumn(
        rank_col, F.col(range_info_col).start + F.col(rank_col)
    )

    share = F.col(range_info_col).share
    block = _integer_divide(F.col(rank_col), F.lit(block_size))
    slots = period_schedule.select(
        F.struct("source", "nth").alias(slot_key_col), F.col("offset").alias(offset_col)
    )
    block_in_period = F.coalesce(block % share, block)
    keyed = ranked.withColumn(
        slot_key_col,
        F.struct(F.col(source_key_col).alias("source"), block_in_period.alias("nth")),
    )
    scheduled = keyed.join(
        F.broadcast(slots) if fits_broadcast(slots) else slots, slot_key_col, "left"
    )

    slot = _integer_divide(block, share) * period + F.col(offset_col)
    output_cols = {
        "target_weight": F.zeroifnull(share / max(period, 1)),
        "block": block,
        "release": _release_slot(block, share, period),
        "deadline": _deadline_slot(block, share, period),
        "slot": slot,
        "position": slot * block_size + F.col(rank_col) % block_size,
        "selected": F.coalesce(slot < (end_slot or 0), F.lit(False)),
    }
    return scheduled, output_cols, temp_cols


def _aggregate_positive_shares(shares: DataFrame) -> DataFrame:
    """Sum shares by source and return ``source, share`` for the sources with a positive total."""
    by_source = shares.groupBy(_source_join_key("source").alias("source"))
    return by_source.agg(F.sum("share").cast("long").alias("share")).filter(
        F.col("share") > 0
    )


def _schedule_first_period(
    sources: DataFrame, period: int, work: Workspace
) -> DataFrame:
    """Return one row per block of the first period, with its source, index (``nth``) and slot (``offset``).

    Blocks due only after every source is exhausted cannot delay an existing block, so they are omitted.
    """
    block_index, share = F.col("nth"), F.col("share")
    horizon = (
        sources.agg(
            F.max(_deadline_slot(F.least("blocks", share - 1), share, period))
        ).first()[0]
        or 0
    )
    block_ranges = sources.withColumn(
        "last",
        _integer_divide(_widen_to_decimal(share) * horizon, F.lit(max(period, 1))) - 1,
    )
    runs = block_ranges.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(_BLOCKS_PER_RUN)))
    )
    run_indices = F.sequence(
        "first", F.least(F.col("first") + _BLOCKS_PER_RUN - 1, "last")
    )
    blocks = runs.repartition(get_shuffle_task_count(sources)).select(
        *sources.columns, F.explode(run_indices).alias("nth")
    )
    jobs = blocks.withColumns(
        {
            "release": _release_slot(block_index, share, period),
            "deadline": _deadline_slot(block_index, share, period),
        }
    )
    scheduled = earliest_deadline_first(jobs, horizon, "source", work)
    return scheduled.select(*sources.columns, "nth", F.col("slot").alias("offset"))


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _integer_divide(_widen_to_decimal(block) * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return _integer_divide(_widen_to_decimal(block + 1) * period + share - 1, share)


def _widen_to_decimal(value: Column) -> Column:
    """Cast an integer to decimal so that products can exceed 64 bits without overflow."""
    return value.cast("decimal(19, 0)")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _source_as_string(col_name: str) -> Column:
    return quoted_col(col_name).cast("string")


def _source_join_key(col_name: str) -> Column:
    return F.coalesce(
        F.concat(F.lit(_NAMED), _source_as_string(col_name)), F.lit(_UNNAMED)
    )
