"""Assign records to storage partitions and to shards (files) within each partition."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column

from graphkiln.functions.columns import ColumnLike
from graphkiln.functions.integers import divide, unsigned_mod

MAX_PARTITIONS = 2**23 - 1
MAX_SHARDS = 2**31 - 1


class LayoutError(ValueError):
    """Raised when the partition count of the stored records differs from the one configured for the job."""


@dataclass(frozen=True)
class Layout:
    """A storage layout of ``partitions`` partitions, each written as at most ``sub_partitions`` files (shards).

    Partition ids are 1-based. Shard ids are 0-based and global to the export, so partition ``p`` contains the
    ``sub_partitions`` shards starting at ``(p - 1) * sub_partitions``.

    By default, a record's shard is derived from its owning vertex id, so a vertex never spans files. If
    ``file_records`` is set, each partition is instead split by key range into files of that many records, or more
    if it would run out of shards. This spreads even a single very large vertex across many files and tasks.
    """

    partitions: int
    sub_partitions: int = 1
    file_records: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.partitions <= MAX_PARTITIONS:
            raise ValueError(
                f"partitions must be between 1 and {MAX_PARTITIONS}, not {self.partitions}"
            )
        if self.sub_partitions < 1:
            raise ValueError(
                f"sub_partitions must be at least 1, not {self.sub_partitions}"
            )
        if self.shards > MAX_SHARDS:
            raise ValueError(
                f"a layout has at most {MAX_SHARDS} shards, not {self.shards}"
            )
        if self.file_records is not None and self.file_records < 1:
            raise ValueError(
                f"file_records must be at least 1, not {self.file_records}"
            )

    def __str__(self) -> str:
        return f"{self.partitions}x{self.sub_partitions}"

    @classmethod
    def ranged(cls, partitions: int, file_records: int) -> Layout:
        """Create a layout that splits each partition by key range into files of ``file_records`` records."""
        return cls(partitions, MAX_SHARDS // max(partitions, 1), file_records)

    @classmethod
    def parse(cls, text: str) -> Layout:
        """Parse a layout string such as ``"100x4"``, or ``"100"`` for one file per partition."""
        match = re.fullmatch(r"([0-9]+)(?:x([0-9]+))?", text)
        if not match:
            raise ValueError(f"a layout looks like '100x4', not {text!r}")
        return cls(int(match[1]), int(match[2] or 1))

    @property
    def shards(self) -> int:
        return self.partitions * self.sub_partitions

    def partition_of(self, vertex_id: ColumnLike) -> Column:
        """Return the partition for a vertex id, treating the id as an unsigned 64-bit integer."""
        return (unsigned_mod(vertex_id, self.partitions) + 1).cast("int")

    def shard_of(self, vertex_id: ColumnLike) -> Column:
        """Return the shard for a vertex id, treating the id as an unsigned 64-bit integer."""
        bucket = unsigned_mod(vertex_id, self.shards)
        return (
            bucket % self.partitions * self.sub_partitions
            + divide(bucket, self.partitions)
        ).cast("int")

    def partition_of_shard(self, shard: ColumnLike) -> Column:
        """Return the partition that contains a shard."""
        return (divide(shard, self.sub_partitions) + 1).cast("int")
