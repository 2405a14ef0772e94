"""DuckDB reference SQL for the expected results of the individual load steps."""

from graphkiln.queries import tables_sql as t

_STORED_ROW_COLUMNS = "load_no, folder_no, file_no, row_no, key_part AS part"

EDGE_LIST_EDGES = f"SELECT src, dst, name, cnt FROM {t.VALID_LINES}"

ORDER_PART_EDGES = """
    SELECT l_orderkey AS src, 2 AS edge_type, l_linenumber::BIGINT AS edge_rank, l_partkey AS dst, 0::BIGINT AS version,
        coalesce(l_quantity, 0) AS l_quantity, coalesce(l_returnflag, '') AS l_returnflag
    FROM lineitem WHERE l_linenumber IS NOT NULL AND l_partkey IS NOT NULL"""

BIDIRECTIONAL_CHANGES = f"""
    SELECT change_id, src, edge_type, edge_rank, dst, version, name, cnt FROM {t.with_reverse_edges(t.VALID_EDGE_CHANGES)}"""

ACCOUNT_PARTITIONS = f"SELECT account_no, {t.part('account_no')} AS part FROM accounts"

CHANGE_SHARDS = (
    f"SELECT change_id, src, {t.shard('src')} AS shard FROM {t.VALID_EDGE_CHANGES}"
)

EDGE_KEYS = f"SELECT change_id, {t.part('src')} AS part, {t.edge_key()} AS key_hex FROM {t.VALID_EDGE_CHANGES}"

VERTEX_KEYS = f"SELECT change_id, {t.part('vid')} AS part, {t.vertex_key()} AS key_hex FROM {t.VALID_VERTEX_CHANGES}"

STORED_EDGE_FIELDS = f"""
    SELECT {_STORED_ROW_COLUMNS}, vid AS src, edge_type, edge_rank, dst, version FROM {t.STORED_RECORDS} WHERE kind = 'edge'"""

STORED_VERTEX_FIELDS = f"""
    SELECT {_STORED_ROW_COLUMNS}, vid, tag_id, version, {t.version_to_micros("version")} AS epoch_micros
    FROM {t.STORED_RECORDS} WHERE kind = 'vertex'"""

PENDING_KINDS = f"SELECT key_hex, kind, vid FROM {t.PENDING_RECORDS}"

MIN_PENDING_VALUES = f"SELECT key_hex, min(value_hex) AS value_hex FROM {t.PENDING_RECORDS} GROUP BY key_hex"

PENDING_SHARD_SIZES = f"""
    SELECT part, shard, count(*) AS records, 1::BIGINT AS tasks FROM {t.export(t.DEDUPED_PENDING_RECORDS)} GROUP BY part, shard"""

PENDING_KEY_POSITIONS = (
    f"SELECT part, shard, pos, key_hex FROM {t.export(t.DEDUPED_PENDING_RECORDS)}"
)
