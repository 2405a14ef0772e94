"""Output directories for query runs and helpers for reading the results back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.values import deserialize_props
from graphkiln.operators.graph import EDGE_FIELDS
from graphkiln.operators.records import decode_edge_keys, decode_mixed_keys
from graphkiln.sources.export import read_export, summarise_shards
from graphkiln.storage import Workspace

POSITION_COLUMNS = ("part", "shard", "pos", "key_hex")
SIMPLE_EDGE_COLUMNS = (*POSITION_COLUMNS, "src", "edge_type", "dst", "props.*")
VERSIONED_EDGE_COLUMNS = (*POSITION_COLUMNS, *EDGE_FIELDS, "props.*")


def as_hex(name: str) -> Column:
    return F.hex(name).alias(f"{name}_hex")


class QueryRun(Workspace):
    """Working directories for a single query run, with methods for reading its export."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark)
        self._spark = spark
        self.output = self.child("output")
        self.rejects = self.child("rejects")
        self.checkpoint = self.child("checkpoint")

    def export(self, metadata_schema: str | None = None) -> DataFrame:
        return read_export(self._spark, self.output, metadata_schema).select(
            "*", as_hex("key")
        )

    def records(self, metadata_field: str | None = None) -> DataFrame:
        """Return each record's position, key and value, plus an optional metadata field given as ``"name type"``."""
        return self.export(metadata_field).select(
            *POSITION_COLUMNS,
            as_hex("value"),
            *(metadata_field.split()[:1] if metadata_field else []),
        )

    def edges(self, props_schema: str = "name string, cnt long") -> DataFrame:
        """Read an edge-only export, decoding the keys and deserializing the values into ``props``."""
        return decode_edge_keys(self.export()).withColumn(
            "props", deserialize_props("value", props_schema)
        )

    def mixed(self, props_schema: str) -> DataFrame:
        """Read an export that includes vertices, decoding the keys and deserializing the values into ``props``."""
        return decode_mixed_keys(self.export()).withColumn(
            "props", deserialize_props("value", props_schema)
        )

    def shards(self) -> DataFrame:
        """Return the file count, record count and key range of each shard."""
        summary = summarise_shards(self._spark, self.output)
        return summary.select(
            "part", "shard", "files", "records", as_hex("first_key"), as_hex("last_key")
        )
