"""Replay archived tables as input files for batch loaders and streaming jobs, for backfills and test runs."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.storage import Folder, Workspace

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line_text`` column as text files that round-trip exactly.

    The reader strips a byte order mark (BOM) at the start of a file, so an extra one is prepended to any first line
    that starts with a BOM.
    """
    text = F.col("line_text")
    is_first_line = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    bom_prefix = F.when(
        is_first_line & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    lines.select(F.concat(bom_prefix, text)).write.option("maxRecordsPerFile", 0).text(
        path
    )


class StreamReplay:
    """Stage a table as files range-partitioned by ``order``. Each ``deliver`` call moves the next batch to ``inbox``."""

    def __init__(
        self,
        table: DataFrame,
        order: Sequence[str],
        num_batches: int,
        work: Workspace,
        name: str,
        as_text: bool = False,
    ) -> None:
        spark = table.sparkSession
        self._waiting = Folder(spark, work.child(f"{name}-waiting"))
        self._inbox = Folder(spark, work.child(name))
        self._inbox.create()
        self.inbox = self._inbox.path
        partitioned_df = table.repartitionByRange(
            num_batches * spark.sparkContext.defaultParallelism, *order
        )
        if as_text:
            write_lines(partitioned_df, self._waiting.path)
        else:
            partitioned_df.write.parquet(self._waiting.path)
        files = [
            file_name
            for file_name in self._waiting.names()
            if file_name.startswith("part-")
        ]
        self._files = iter(files)
        self._per_delivery = math.ceil(len(files) / num_batches)

    def deliver(self) -> None:
        for file_name in itertools.islice(self._files, self._per_delivery):
            self._waiting.hand_over(file_name, self._inbox)
