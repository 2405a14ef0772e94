"""DuckDB reference SQL for the expected output of the streaming jobs once all input is processed."""

from graphkiln.queries import tables_sql as t

LATEST_EDGE_TABLE = f"""
    SELECT src, edge_type, edge_rank, dst, {t.part("src")} AS part, version, change_id, name, cnt
    FROM {t.with_reverse_edges(t.LATEST_EDGES)}"""

DAILY_EXPORT_FILES = f"""
    SELECT strftime(arrived_at, '%Y-%m-%d') AS arrival_day, {t.part("vid")} AS part,
        count(DISTINCT key_hex) FILTER (kind = 'vertex') AS vertex_records,
        count(DISTINCT key_hex) FILTER (kind = 'edge') AS edge_records,
        min(key_hex) AS first_key_hex, max(key_hex) AS last_key_hex
    FROM {t.FEED_RECORDS} GROUP BY ALL"""

HOURLY_TRAFFIC = f"""
    SELECT floor(seconds / 3600)::BIGINT * 3600 AS hour_start, {t.part("src")} AS part, count(*) AS records,
        count(*) FILTER (epoch_us(arrived_at) - seconds * 1000000 > 3600000000) AS late_records
    FROM {t.with_reverse_edges(t.first_row_per_group(t.VALID_EDGE_CHANGES, "change_id", "change_id"))} GROUP BY ALL"""

EDGE_RELEASES = f"""
    WITH known AS (SELECT vid, min(arrived_at) AS since FROM {t.VALID_VERTEX_CHANGES} GROUP BY vid)
    SELECT DISTINCT change_id, src, dst, if(tail.since IS NULL OR head.since IS NULL, 'held', 'released') AS status,
        if(status = 'held', NULL, epoch_us(greatest(arrived_at, tail.since, head.since))) AS released_micros
    FROM {t.VALID_EDGE_CHANGES} LEFT JOIN known tail ON tail.vid = src LEFT JOIN known head ON head.vid = dst"""
