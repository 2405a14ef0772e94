"""Build, maintain and audit bulk-load exports for a partitioned, versioned property graph, with PySpark."""

from graphkiln.functions.props import SchemaError
from graphkiln.layout import Layout, LayoutError
from graphkiln.operators.checks import BadRowError, accepted, rejected, require_valid
from graphkiln.operators.graph import EdgeMapping, VertexMapping
from graphkiln.plans.loads import (
    bulk_load_edges,
    bulk_load_graph,
    bulk_load_ranged_edges,
    bulk_load_records,
    bulk_load_table,
    bulk_load_tables,
    bulk_load_versioned_edges,
    bulk_load_vertices,
)
from graphkiln.sources.edge_list import LineFormat, read_edge_list
from graphkiln.sources.export import (
    IncompleteExportError,
    export_manifest,
    read_export,
    read_exports,
)

__all__ = [
    "BadRowError",
    "EdgeMapping",
    "IncompleteExportError",
    "Layout",
    "LayoutError",
    "LineFormat",
    "SchemaError",
    "VertexMapping",
    "accepted",
    "bulk_load_edges",
    "bulk_load_graph",
    "bulk_load_ranged_edges",
    "bulk_load_records",
    "bulk_load_table",
    "bulk_load_tables",
    "bulk_load_versioned_edges",
    "bulk_load_vertices",
    "export_manifest",
    "read_edge_list",
    "read_export",
    "read_exports",
    "rejected",
    "require_valid",
]
