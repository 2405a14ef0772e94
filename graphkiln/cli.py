"""Command-line interface. Run it with ``python -m graphkiln <command> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.layout import Layout
from graphkiln.operators import store_audits
from graphkiln.operators.graph import EdgeMapping, VertexMapping
from graphkiln.operators.props import PropSchema, build_prop_schema
from graphkiln.plans import loads, maintenance
from graphkiln.sources.edge_list import NAME_AND_COUNT_FORMAT, LineFormat
from graphkiln.sources.export import (
    IncompleteExportError,
    export_manifest,
    read_exports,
)
from graphkiln.streaming.exports import stream_load_edge_files
from graphkiln.streaming.runner import read_line_stream

Handler = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 if the job or verification fails, and 2 on a usage error."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"graphkiln {options.command}").getOrCreate()
    try:
        return options.handler(spark, options) or 0
    except (
        AnalysisException,
        FileExistsError,
        IncompleteExportError,
        ValueError,
    ) as error:
        print(f"graphkiln: {error}", file=sys.stderr)
        return 1


def _load_edges(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load edge-list text files."""
    loads.bulk_load_edges(
        spark,
        options.inputs,
        line_format=_build_line_format(options),
        **_output_options(options),
    )


def _load_edge_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a Parquet table as edges."""
    mapping = EdgeMapping(
        options.src,
        options.dst,
        options.edge_type,
        options.rank_by or 0,
        **_mapping_options(options),
    )
    loads.bulk_load_table(
        spark.read.parquet(*options.inputs), mapping, **_output_options(options)
    )


def _load_vertex_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a Parquet table as vertices."""
    mapping = VertexMapping(options.vid, options.tag_id, **_mapping_options(options))
    loads.bulk_load_table(
        spark.read.parquet(*options.inputs), mapping, **_output_options(options)
    )


def _load_feeds(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a vertex and an edge change feed together."""
    input_dfs = [
        spark.read.parquet(path)
        for path in (options.vertices, options.edges, options.tag_schemas)
    ]
    loads.bulk_load_graph(*input_dfs, **_output_options(options))


def _load_records(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a Parquet table of ready-made keys and values."""
    loads.bulk_load_records(
        spark.read.parquet(*options.inputs), **_output_options(options)
    )


def _stream_edges(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge edge-list files into an export as they appear in a folder."""
    lines_df = read_line_stream(spark, options.inbox)
    settings = {
        "line_format": _build_line_format(options),
        "rejects": options.rejects,
        "interval": options.interval,
    }
    stream_load_edge_files(
        lines_df, options.output, options.checkpoint, options.layout, **settings
    ).awaitTermination()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a Parquet table of keys and values into earlier exports."""
    updates_df = spark.read.parquet(options.records)
    maintenance.merge_into_export(
        read_exports(spark, options.inputs), updates_df, **_output_options(options)
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold exports into one that keeps only the newest versions."""
    maintenance.compact_versions(
        read_exports(spark, options.inputs), **_output_options(options)
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a patch that gives every edge two directions that agree."""
    maintenance.repair_reverse_edges(
        read_exports(spark, options.inputs), **_output_options(options)
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite exports without some vertices and their edges."""
    vertices_df = spark.read.parquet(options.vertices)
    maintenance.erase_vertices(
        read_exports(spark, options.inputs), vertices_df, **_output_options(options)
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the neighbourhood of some vertices."""
    seeds_df = spark.read.parquet(options.vertices)
    maintenance.extract_subgraph(
        read_exports(spark, options.inputs),
        seeds_df,
        max_hops=options.hops,
        **_output_options(options),
    )


def _reshard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite exports for a store with another layout."""
    stored_df = read_exports(spark, options.inputs)
    maintenance.reshard_export(
        stored_df,
        options.output,
        options.old_layout,
        _layout(options),
        **_write_policy_options(options),
    )


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite exports with one edge type converted to a new schema."""
    stored_df = read_exports(spark, options.inputs)
    maintenance.migrate_edge_schema(
        stored_df,
        options.edge_type,
        options.old_props,
        options.new_props,
        **_output_options(options),
    )


def _rekey(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite exports with new vertex ids."""
    id_mapping_df = spark.read.parquet(options.new_ids)
    maintenance.rekey_stored_graph(
        read_exports(spark, options.inputs), id_mapping_df, **_output_options(options)
    )


def _manifest(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files of an export with their records and sizes."""
    manifest_df = export_manifest(spark, options.export).orderBy("shard")
    for row in manifest_df.select(
        "part", "shard", "records", "file_size", "file"
    ).toLocalIterator():
        print(*row, sep="\t")


def _verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check exports for misplaced records, unsorted files and one-sided edges."""
    stored_df = read_exports(spark, options.inputs)
    layout = _layout(options)
    mismatch_count = (
        F.col("value_differs") + F.col("missing_reverse") + F.col("missing_forward")
    )
    violations: dict[str, DataFrame] = {
        "misplaced records": store_audits.check_placement(stored_df, layout),
        "files out of order": store_audits.verify_export_order(stored_df).filter(
            ~F.col("ok")
        ),
        "edge types with unmatched directions": store_audits.check_reverse_edges(
            stored_df, layout
        ).filter(mismatch_count > 0),
    }
    counts = {name: df.count() for name, df in violations.items()}
    for name, count in counts.items():
        print(f"{name}: {count}")
    return int(any(counts.values()))


def _layout(options: argparse.Namespace) -> Layout:
    return dataclasses.replace(options.layout, file_records=options.file_records)


def _output_options(options: argparse.Namespace) -> dict:
    return {
        "output": options.output,
        "layout": _layout(options),
        **_write_policy_options(options),
    }


def _write_policy_options(options: argparse.Namespace) -> dict:
    return {"rejects": options.rejects, "replace": options.replace}


def _mapping_options(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name)
        for name in ("props", "dated_by", "zone", "natural_keys")
    }


def _build_line_format(options: argparse.Namespace) -> LineFormat:
    return LineFormat(
        options.props, options.edge_type, options.edge_rank, options.version
    )


def _parse_declaration(text: str) -> PropSchema:
    pairs = [item.partition(":") for item in text.split(",") if item]
    return build_prop_schema(
        [name for name, _, _ in pairs], [type_name for _, _, type_name in pairs]
    )


def _with_argparse_errors(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a parse function so that argparse reports the message of any ``ValueError`` it raises."""

    def wrapper(text: str) -> object:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return wrapper


def _build_parser() -> argparse.ArgumentParser:
    parse_layout = _with_argparse_errors(Layout.parse)
    parse_props = _with_argparse_errors(_parse_declaration)
    arg_specs = {
        "inputs": {"nargs": "+", "help": "input paths; name exports oldest first"},
        "export": {"help": "the folder of an export"},
        "inbox": {"help": "the folder in which files appear"},
        "--output": {"required": True, "help": "the folder to write"},
        "--layout": {
            "type": parse_layout,
            "required": True,
            "metavar": "PxS",
            "help": "partitions and files in each",
        },
        "--old-layout": {
            "type": parse_layout,
            "required": True,
            "metavar": "PxS",
            "help": "the layout of the inputs",
        },
        "--file-records": {
            "type": int,
            "help": "cut partitions by key range into files of this many records",
        },
        "--replace": {"action": "store_true", "help": "write over an earlier export"},
        "--rejects": {"help": "set bad rows aside in this folder instead of failing"},
        "--checkpoint": {
            "required": True,
            "help": "the folder in which the stream keeps its progress",
        },
        "--interval": {
            "help": "keep running, with a batch this often, such as '5 minutes'"
        },
        "--props": {
            "type": parse_props,
            "default": {},
            "metavar": "NAME:TYPE,...",
            "help": "the properties",
        },
        "--old-props": {
            "type": parse_props,
            "required": True,
            "metavar": "NAME:TYPE,...",
        },
        "--new-props": {
            "type": parse_props,
            "required": True,
            "metavar": "NAME:TYPE,...",
        },
        "--new-ids": {
            "required": True,
            "help": "a Parquet table with vid and new_vid columns",
        },
        "--edge-type": {"type": int, "default": 1},
        "--edge-rank": {"type": int, "default": 0},
        "--version": {"type": int, "default": 0, "help": "the version of every edge"},
        "--tag-id": {"type": int, "default": 1},
        "--src": {"required": True, "metavar": "COLUMN"},
        "--dst": {"required": True, "metavar": "COLUMN"},
        "--vid": {"required": True, "metavar": "COLUMN"},
        "--rank-by": {
            "metavar": "COLUMN",
            "help": "take each edge's rank from this column",
        },
        "--dated-by": {
            "metavar": "COLUMN",
            "help": "take versions from this column of yyyyMMddHHmmss dates",
        },
        "--zone": {"default": "UTC", "help": "the time zone of those dates"},
        "--natural-keys": {
            "action": "store_true",
            "help": "hash text or binary keys to vertex ids",
        },
        "--vertices": {"required": True, "help": "a Parquet table with a vid column"},
        "--edges": {"required": True, "help": "the edge change feed"},
        "--tag-schemas": {
            "required": True,
            "help": "the declared property types of each tag",
        },
        "--records": {
            "required": True,
            "help": "a Parquet table with key and value columns",
        },
        "--hops": {"type": int, "default": 3},
    }
    output_args = "--output --layout --file-records --replace --rejects"
    format_args = "--props --edge-type --edge-rank --version"
    mapping_args = "--props --dated-by --zone --natural-keys"
    commands: dict[str, tuple[Handler, str]] = {
        "load-edges": (_load_edges, f"inputs {output_args} {format_args}"),
        "load-edge-table": (
            _load_edge_table,
            f"inputs {output_args} --src --dst --edge-type --rank-by {mapping_args}",
        ),
        "load-vertex-table": (
            _load_vertex_table,
            f"inputs {output_args} --vid --tag-id {mapping_args}",
        ),
        "load-feeds": (_load_feeds, f"--vertices --edges --tag-schemas {output_args}"),
        "load-records": (_load_records, f"inputs {output_args}"),
        "follow-edges": (
            _stream_edges,
            f"inbox --output --layout --checkpoint --interval --rejects {format_args}",
        ),
        "merge": (_merge, f"inputs --records {output_args}"),
        "compact": (_compact, f"inputs {output_args}"),
        "repair": (_repair, f"inputs {output_args}"),
        "erase": (_erase, f"inputs --vertices {output_args}"),
        "extract": (_extract, f"inputs --vertices --hops {output_args}"),
        "reshard": (_reshard, f"inputs --old-layout {output_args}"),
        "migrate": (
            _migrate,
            f"inputs --edge-type --old-props --new-props {output_args}",
        ),
        "rekey": (_rekey, f"inputs --new-ids {output_args}"),
        "manifest": (_manifest, "export"),
        "verify": (_verify, "inputs --layout --file-records"),
    }
    parser = argparse.ArgumentParser(
        prog="graphkiln", description="Build and maintain property-graph exports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        subparser.set_defaults(handler=handler)
        if format_args in arg_names:
            subparser.set_defaults(props=NAME_AND_COUNT_FORMAT.props)
    return parser
