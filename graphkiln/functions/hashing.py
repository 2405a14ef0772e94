"""Hash natural keys to vertex ids with MurmurHash64A."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from graphkiln.functions.columns import ColumnLike, as_column

# SEED matches the store's seed for natural keys. MULTIPLIER and SHIFT are the MurmurHash64A constants.
SEED = 0xC70F6907
MULTIPLIER = 0xC6A4A7935BD1E995
SHIFT = 47


def hashed_id(natural_key: ColumnLike) -> Column:
    """Hash a string (as UTF-8) or binary key to a signed 64-bit id. Null input returns null.

    Spark has neither a built-in for this hash nor wrapping multiplication, so it is vectorised in NumPy,
    processing one word position at a time across the whole Arrow batch.
    """

    # Nested so that it is pickled by value: executors do not need this package installed.
    def murmur64a(keys: pa.Array) -> pa.Array:
        multiplier = np.uint64(MULTIPLIER)
        shift = np.uint64(SHIFT)
        filled_keys = keys.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = filled_keys.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            filled_keys.offset : filled_keys.offset + len(filled_keys) + 1
        ]
        data = bytes(data_buffer or b"") + bytes(8)
        word_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=1)

        cursor, end = offsets[:-1].copy(), offsets[1:]
        state = np.uint64(SEED) ^ ((end - cursor).astype(np.uint64) * multiplier)
        active_rows = np.flatnonzero(end - cursor >= 8)
        while active_rows.size:
            word = word_view[cursor[active_rows]] * multiplier
            state[active_rows] = (
                state[active_rows] ^ ((word ^ (word >> shift)) * multiplier)
            ) * multiplier
            cursor[active_rows] += 8
            active_rows = active_rows[end[active_rows] - cursor[active_rows] >= 8]

        tail_bits = (8 * (end - cursor)).astype(np.uint64)
        tail = word_view[cursor] & ((np.uint64(1) << tail_bits) - np.uint64(1))
        state = np.where(tail_bits > 0, (state ^ tail) * multiplier, state)
        state = (state ^ (state >> shift)) * multiplier
        state ^= state >> shift
        return pa.array(
            state.view(np.int64), mask=keys.is_null().to_numpy(zero_copy_only=False)
        )

    return F.arrow_udf(murmur64a, "long")(as_column(natural_key).cast("binary"))
