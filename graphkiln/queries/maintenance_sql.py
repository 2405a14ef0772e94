"""DuckDB reference SQL for the expected output of the maintenance jobs."""

from graphkiln.queries import tables_sql as t

_RECORD_COLUMNS = "part, shard, pos, key_hex, value_hex"


def _requested_vids(purpose: str) -> str:
    return f"(SELECT DISTINCT vid FROM vertex_requests WHERE purpose = '{purpose}' AND vid IS NOT NULL)"


MERGED_EXPORT = f"""
    WITH merged AS (
        SELECT key_hex, vid, coalesce(ready.value_hex, live.value_hex) AS value_hex,
            CASE WHEN live.value_hex IS NULL THEN 'inserted' WHEN ready.value_hex IS NULL THEN 'kept'
                WHEN ready.value_hex = live.value_hex THEN 'unchanged' ELSE 'updated' END AS outcome
        FROM {t.LIVE_RECORDS} live FULL JOIN {t.DEDUPED_PENDING_RECORDS} ready USING (key_hex, vid))
    SELECT {_RECORD_COLUMNS}, outcome FROM {t.export("merged")}"""

DELTA_EXPORT = f"""
    WITH judged AS (
        SELECT ready.*, CASE WHEN live.key_hex IS NULL THEN 'new' WHEN ready.value_hex = live.value_hex THEN NULL
            WHEN ready.key_hex < live.key_hex THEN 'newer'
            WHEN ready.key_hex = live.key_hex THEN 'replaced' END AS reason
        FROM {t.first_row_per_group(t.DEDUPED_PENDING_RECORDS, "identity_hex", "key_hex")} ready
        LEFT JOIN {t.LATEST_LIVE_RECORDS} live USING (identity_hex))
    SELECT {_RECORD_COLUMNS}, reason FROM {t.export("(FROM judged WHERE reason IS NOT NULL)")}"""

COMPACTED_EXPORT = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY identity_hex) - 1 AS dropped_versions FROM {t.LIVE_RECORDS})
    SELECT {_RECORD_COLUMNS}, dropped_versions FROM {t.export(t.first_row_per_group("counted", "identity_hex", "key_hex"))}"""

RESHARDED_EXPORT = f"""
    WITH moved AS (
        SELECT {t.header("vid", 256)} || substr(key_hex, 9) AS key_hex, vid, value_hex, key_part AS old_part
        FROM {t.LIVE_RECORDS})
    SELECT {_RECORD_COLUMNS}, old_part FROM {t.export("moved", 256, 2)}"""

EXPORT_AFTER_ERASURE = f"""
    WITH kept AS (
        FROM {t.LIVE_RECORDS} WHERE vid NOT IN {_requested_vids("erase")} AND (dst IS NULL OR dst NOT IN {_requested_vids("erase")}))
    SELECT {_RECORD_COLUMNS} FROM {t.export("kept")}"""

REVERSE_EDGE_PATCH = f"""
    WITH edges AS (FROM {t.LIVE_RECORDS} WHERE kind = 'edge'),
    opposites AS (
        SELECT *, src AS vid, {t.edge_key()} AS key_hex
        FROM (SELECT e.dst AS src, -e.edge_type AS edge_type, edge_rank, e.vid AS dst, version, value_hex
            FROM edges e)),
    patch AS (
        SELECT wanted.*, CASE WHEN edges.value_hex IS NOT NULL THEN 'value_differs'
            WHEN wanted.edge_type < 0 THEN 'missing_reverse' ELSE 'missing_forward' END AS reason
        FROM opposites wanted LEFT JOIN edges USING (key_hex)
        WHERE edges.value_hex IS NULL OR (wanted.edge_type < 0 AND wanted.value_hex <> edges.value_hex))
    SELECT {_RECORD_COLUMNS}, reason FROM {t.export("patch")}"""

THREE_HOP_EXPORT = f"""
    WITH RECURSIVE live AS MATERIALIZED {t.LIVE_RECORDS},
    walked(vid, hops) AS (
        SELECT vid, 0 FROM {_requested_vids("extract")}
        UNION SELECT dst, hops + 1 FROM walked JOIN live USING (vid)
        WHERE kind = 'edge' AND edge_type > 0 AND hops < 3),
    reached AS (SELECT vid, min(hops) AS hops FROM walked GROUP BY vid),
    inside AS (FROM live JOIN reached USING (vid) WHERE kind = 'vertex' OR dst IN (SELECT vid FROM reached))
    SELECT {_RECORD_COLUMNS}, hops FROM {t.export("inside")}"""

MIGRATED_EXPORT = f"""
    WITH readable AS (
        SELECT *, kind = 'edge' AND abs(edge_type) = 1 AS is_rewritten FROM {t.with_name_and_count(t.LIVE_RECORDS)}
        WHERE is_readable OR NOT is_rewritten)
    SELECT part, shard, pos, key_hex, if(is_rewritten, name, NULL) AS name, if(is_rewritten, cnt::DOUBLE, NULL) AS cnt,
        if(is_rewritten, false, NULL) AS archived, if(is_rewritten, NULL, value_hex) AS value_hex
    FROM {t.export("readable")}"""

REKEYED_EXPORT = f"""
    WITH ids AS MATERIALIZED (
        SELECT account_no, {t.murmur_hash64("hex(encode(handle))")} AS new_vid FROM accounts WHERE handle IS NOT NULL),
    moved AS MATERIALIZED (
        SELECT coalesce(owners.new_vid, live.vid) AS vid, coalesce(ends.new_vid, live.dst) AS dst, kind, tag_id,
            edge_type, edge_rank, version, value_hex
        FROM {t.LIVE_RECORDS} live LEFT JOIN ids owners ON owners.account_no = live.vid
        LEFT JOIN ids ends ON ends.account_no = live.dst),
    merged AS (
        SELECT vid, if(kind = 'edge', {t.edge_key(src="vid")}, {t.vertex_key()}) AS key_hex,
            min(value_hex) AS value_hex, count(*) AS source_records
        FROM moved GROUP BY vid, key_hex)
    SELECT {_RECORD_COLUMNS}, source_records FROM {t.export("merged")}"""

MID_2023_SNAPSHOT = f"""
    WITH visible AS (
        FROM {t.LIVE_RECORDS} WHERE edge_type >= 0 AND (version = 0 OR {t.version_to_micros("version")} <= 1688169600000000))
    SELECT key_hex, kind, vid, edge_type AS type_id, edge_rank, dst, version, value_hex
    FROM {t.first_row_per_group("visible", "identity_hex", "key_hex")}"""

VERSION_HISTORY = f"""
    SELECT identity_hex, valid_from, row_number() OVER history AS version_no, lead(valid_from) OVER history AS valid_to,
        value_hex IS DISTINCT FROM lag(value_hex) OVER history AS value_changed
    FROM (SELECT *, {t.version_to_micros("version")} AS valid_from FROM {t.LIVE_RECORDS} WHERE edge_type >= 0 AND version <> 0)
    WINDOW history AS (PARTITION BY identity_hex ORDER BY valid_from)"""

REQUESTED_VERTICES = f"""
    SELECT vid, if(key_hex IS NULL, 0, row_number() OVER (PARTITION BY vid ORDER BY key_hex)) AS seq,
        CASE WHEN key_hex IS NULL THEN 'none' WHEN newest.kind = 'vertex' THEN 'tag'
            WHEN edge_type > 0 THEN 'out' ELSE 'in' END AS kind,
        abs(edge_type) AS type_id, edge_rank, dst AS neighbor, version, value_hex
    FROM {_requested_vids("lookup")} LEFT JOIN {t.LATEST_LIVE_RECORDS} newest USING (vid)"""

DUMPED_LINES = rf"""
    SELECT vid AS src, dst, concat_ws(',', vid, dst, name, cnt) AS line_text
    FROM {t.with_name_and_count(t.LATEST_LIVE_RECORDS)}
    WHERE edge_type = 1 AND edge_rank = 0 AND is_readable AND NOT regexp_matches(name, '[,\r\n]')"""
