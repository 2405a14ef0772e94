"""Expected results of the audit queries in DuckDB SQL. Approximate queries are checked against exact values."""

from graphkiln.queries import tables_sql as t

MALFORMED_LINES = f"SELECT file_name, line_no, line_text, reason FROM {t.CHECKED_LINES} WHERE reason IS NOT NULL"

UNUSABLE_CHANGES = f"""
    SELECT 'edge' AS feed, change_id, reason, NULL::INT AS prop_no
    FROM {t.CHECKED_EDGE_CHANGES} WHERE reason IS NOT NULL
    UNION SELECT 'vertex', change_id, reason, if(reason = 'value', bad_prop_no, NULL)::INT
    FROM {t.CHECKED_VERTEX_CHANGES} WHERE reason IS NOT NULL"""

CONFLICTING_DUPLICATES = f"""
    SELECT src, edge_type, edge_rank, dst, version, count(DISTINCT change_id) AS changes,
        count(DISTINCT (name, cnt)) AS variants, min(change_id) AS first_change_id, max(change_id) AS last_change_id
    FROM {t.VALID_EDGE_CHANGES} GROUP BY ALL HAVING variants > 1"""

DANGLING_EDGES = f"""
    WITH known AS (SELECT vid FROM {t.VALID_VERTEX_CHANGES}),
    flagged AS (
        SELECT *, src NOT IN (FROM known) AS src_missing, dst NOT IN (FROM known) AS dst_missing FROM {t.VALID_EDGE_CHANGES})
    SELECT src, edge_type, edge_rank, dst, src_missing, dst_missing, count(DISTINCT version) AS versions
    FROM flagged WHERE src_missing OR dst_missing GROUP BY ALL"""

LAYOUT_COMPARISON = f"""
    WITH ends AS (SELECT src, dst FROM {t.EDGE_LIST_PAIRS} UNION ALL SELECT dst, src FROM {t.EDGE_LIST_PAIRS}),
    tried AS (SELECT *, unnest([64, 100, 100, 101, 256, 1000]) AS p, unnest([1, 1, 4, 4, 2, 1]) AS s FROM ends),
    shards AS (
        SELECT p, s, {t.shard("src", "p", "s")} AS shard, count(*) AS records,
            count(*) FILTER ({t.part("src", "p")} <> {t.part("dst", "p")}) AS cut
        FROM tried GROUP BY ALL)
    SELECT p AS partitions, s AS sub_partitions, count(*) AS used_shards, max(records) AS max_records,
        first(shard ORDER BY records DESC, shard) AS fullest_shard,
        max(records) / (sum(records) / (p * s)) AS skew, sum(cut) / sum(records) AS cut_share
    FROM shards GROUP BY p, s"""

SUPERNODES = f"""
    WITH owners AS (
        SELECT vid, part, shard, count(*) AS records, count(*) FILTER (edge_type > 0) AS out_records,
            count(*) FILTER (edge_type < 0) AS in_records, count(DISTINCT dst) AS neighbors
        FROM {t.export(t.edge_records(t.VALID_EDGE_CHANGES))} GROUP BY ALL)
    SELECT (row_number() OVER (ORDER BY records DESC, vid))::INT AS place, vid, part, shard, out_records, in_records,
        neighbors, records / sum(records) OVER (PARTITION BY shard) AS shard_share
    FROM owners QUALIFY place <= 100"""

EXACT_PARTITION_COUNTS = f"""
    SELECT {t.part("vid")} AS part, count(*) AS emitted, count(DISTINCT key_hex) AS records,
        count(DISTINCT vid) AS owners
    FROM {t.edge_records(t.VALID_EDGE_CHANGES)} GROUP BY ALL"""

SORTED_DEGREES = f"""
    SELECT edge_type, list(degree ORDER BY degree) AS degrees
    FROM (SELECT edge_type, count(DISTINCT (edge_rank, dst)) AS degree
        FROM {t.with_reverse_edges(t.VALID_EDGE_CHANGES)} GROUP BY edge_type, src)
    GROUP BY edge_type"""

STORED_FILE_SIZES = f"""
    SELECT count(*) FILTER (kind = 'edge') AS edge_records, count(*) FILTER (kind = 'vertex') AS vertex_records,
        sum(length(key_hex || value_hex) // 2)::BIGINT AS payload_bytes
    FROM {t.STORED_RECORDS} WHERE kind <> 'other' GROUP BY load_no, folder_no, file_no"""

INCOMING_SHARD_RECORDS = f"""
    SELECT shard, count(*) FILTER (kind = 'edge') AS edge_records, count(*) FILTER (kind = 'vertex') AS vertex_records
    FROM {t.export(t.FEED_RECORDS)} GROUP BY shard"""

MISPLACED_RECORDS = f"""
    SELECT load_no, folder_no, file_no, row_no,
        CASE WHEN kind = 'other' THEN 'key_length' WHEN key_part <> expected_part THEN 'key_partition'
            WHEN folder_no <> expected_part THEN 'wrong_folder'
            WHEN file_no <> expected_shard THEN 'wrong_file' END AS problem,
        key_part, expected_part, expected_shard
    FROM (SELECT *, {t.part("vid")} AS expected_part, {t.shard("vid")} AS expected_shard FROM {t.STORED_RECORDS})
    WHERE problem IS NOT NULL"""

FILE_ORDER = f"""
    SELECT *, repeats = 0 AND inversions = 0 AND bad_lengths = 0 AND key_parts = 1 AS ok
    FROM (SELECT load_no, folder_no, file_no, count(*) AS records, count(*) FILTER (key_hex = previous) AS repeats,
            count(*) FILTER (key_hex < previous) AS inversions,
            min(row_no) FILTER (key_hex <= previous) AS first_bad_row,
            count(*) FILTER (kind = 'other') AS bad_lengths, count(DISTINCT key_part) AS key_parts
        FROM (SELECT *, lag(key_hex) OVER (PARTITION BY load_no, folder_no, file_no ORDER BY row_no) AS previous
            FROM {t.STORED_RECORDS})
        GROUP BY ALL)"""

DIRECTION_COUNTS = f"""
    WITH edges AS (
        FROM {t.first_row_per_group(t.VALID_STORED_RECORDS, "load_no, key_hex", "folder_no, file_no, row_no")} WHERE kind = 'edge'),
    forwards AS (
        SELECT load_no, vid AS tail, edge_type, edge_rank, dst AS head, version, value_hex AS there
        FROM edges WHERE edge_type > 0),
    reverses AS (
        SELECT load_no, dst AS tail, -e.edge_type AS edge_type, edge_rank, vid AS head, version, value_hex AS back
        FROM edges e WHERE e.edge_type < 0)
    SELECT load_no, edge_type, count(*) FILTER (there = back) AS matched,
        count(*) FILTER (there <> back) AS value_differs, count(*) FILTER (back IS NULL) AS missing_reverse,
        count(*) FILTER (there IS NULL) AS missing_forward
    FROM forwards FULL JOIN reverses USING (load_no, tail, edge_type, edge_rank, head, version) GROUP BY ALL"""

OVERLAPPING_FILES = f"""
    WITH sound AS MATERIALIZED {t.VALID_STORED_RECORDS},
    ranges AS (SELECT load_no, folder_no, file_no, min(key_hex) AS low, max(key_hex) AS high FROM sound GROUP BY ALL),
    pairs AS (
        SELECT load_no, folder_no, a.file_no AS file_a, b.file_no AS file_b,
            greatest(a.low, b.low) AS from_key_hex, least(a.high, b.high) AS to_key_hex
        FROM ranges a JOIN ranges b USING (load_no, folder_no) WHERE a.file_no < b.file_no)
    SELECT pairs.*, count(*) AS records_inside FROM pairs JOIN sound USING (load_no, folder_no)
    WHERE file_no IN (file_a, file_b) AND key_hex BETWEEN from_key_hex AND to_key_hex GROUP BY ALL"""

TYPE_STATISTICS = f"""
    SELECT kind, edge_type AS type_id, count(*) AS records, count(DISTINCT identity_hex) AS identities,
        count(DISTINCT vid) AS owners, sum(length(key_hex || value_hex) // 2)::BIGINT AS payload_bytes,
        max(length(value_hex) // 2) AS max_value_bytes, count(*) FILTER (value_hex = '7B7D') AS empty_values
    FROM {t.LIVE_RECORDS} GROUP BY ALL"""

SOURCE_STORE_DIFFERENCES = f"""
    WITH held AS (
        SELECT vid AS src, dst, name, cnt, is_readable FROM {t.with_name_and_count(t.LIVE_RECORDS)}
        WHERE edge_type = 1 AND edge_rank = 0 AND version = 0)
    SELECT src, dst, CASE WHEN count(is_readable) = 0 THEN 'missing' WHEN count(line_no) = 0 THEN 'extra'
            WHEN NOT bool_or(is_readable) THEN 'unreadable' ELSE 'different' END AS status,
        count(line_no) AS source_lines
    FROM {t.VALID_LINES} listed FULL JOIN held USING (src, dst) GROUP BY src, dst
    HAVING count(*) FILTER (is_readable AND held.name = listed.name AND held.cnt = listed.cnt) = 0"""

LOAD_COUNTS = f"""
    SELECT part, count(key_hex) AS emitted, count(DISTINCT key_hex) FILTER (edge_type > 0) AS forward_written,
        count(DISTINCT key_hex) FILTER (edge_type < 0) AS reverse_written,
        count(key_hex) - count(DISTINCT key_hex) AS dropped, count(DISTINCT vid) AS owners
    FROM (SELECT range::INT AS part FROM range(1, 101))
    LEFT JOIN {t.edge_records(t.VALID_LINES)} ON part = {t.part("vid")} GROUP BY part"""
