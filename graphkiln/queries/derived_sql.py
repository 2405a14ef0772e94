"""Expected results of the derived load and ID dictionary queries in DuckDB SQL."""

from graphkiln.queries import tables_sql as t

RANKED_EDGE_EXPORT = f"""
    WITH ranked AS (
        SELECT * REPLACE (row_number() OVER (PARTITION BY src, dst ORDER BY file_name, line_no) - 1 AS edge_rank)
        FROM {t.VALID_LINES})
    SELECT part, shard, pos, key_hex, src, edge_type, edge_rank, dst, name, cnt
    FROM {t.export(t.edge_records("ranked"))}"""

WEIGHTED_EDGE_EXPORT = f"""
    WITH summed AS (
        SELECT src, edge_type, edge_rank, dst, version, count(*) AS line_count, {t.wrap_to_int64("sum(cnt)")} AS cnt
        FROM {t.VALID_LINES} GROUP BY ALL)
    SELECT part, shard, pos, key_hex, src, edge_type, dst, line_count, cnt
    FROM {t.export(t.edge_records("summed"), subs=1)}"""

CAPPED_EDGE_EXPORT = f"""
    WITH kept AS (
        FROM {t.LATEST_EDGES}
        QUALIFY row_number() OVER (PARTITION BY src, edge_type ORDER BY seconds DESC, dst, edge_rank) <= 100)
    SELECT part, shard, pos, key_hex, src, edge_type, edge_rank, dst, version, name, cnt
    FROM {t.export(t.edge_records("kept"))}"""

DEGREE_TAGS = f"""
    WITH ends AS (
        SELECT src AS vid, dst AS other, true AS leaves FROM {t.EDGE_LIST_PAIRS}
        UNION ALL SELECT dst, src, false FROM {t.EDGE_LIST_PAIRS}),
    vertices AS (
        SELECT vid, 20 AS tag_id, 0 AS version, count(*) FILTER (leaves) AS out_degree,
            count(*) FILTER (NOT leaves) AS in_degree, count(DISTINCT other) FILTER (other <> vid) AS neighbors
        FROM ends GROUP BY vid)
    SELECT part, pos, key_hex, vid, out_degree, in_degree, neighbors
    FROM {t.export(t.vertex_records("vertices"), subs=1)}"""

NATURAL_KEY_USES = """
    SELECT 'account' AS kind, hex(encode(handle)) AS natural_hex FROM accounts WHERE handle IS NOT NULL
    UNION ALL SELECT 'account', hex(encode(handle)) FROM device_logins WHERE handle IS NOT NULL
    UNION ALL SELECT 'device', hex(device_key) FROM device_logins WHERE device_key IS NOT NULL"""

HASHED_IDS = f"""
    SELECT natural_hex, vid, {t.part("vid")} AS part, uses, count(*) OVER (PARTITION BY vid) AS keys_with_vid
    FROM (SELECT *, {t.murmur_hash64("natural_hex")} AS vid
        FROM (SELECT natural_hex, count(*) AS uses FROM ({NATURAL_KEY_USES}) GROUP BY natural_hex))"""
