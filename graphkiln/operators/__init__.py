"""DataFrame transformations used to compose jobs.

The operators share a few common schemas:

edges
    ``src, edge_type, edge_rank, dst, version, props``
vertices
    ``vid, tag_id, version, props``
records
    ``key, value``, both binary; *partitioned* records also have ``part`` and ``shard``
stored records
    ``load_no, folder_no, file_no, row_no, key, value``: rows read from previous exports
checked rows
    any DataFrame with a per-row validation result; see :mod:`graphkiln.operators.checks`
"""
