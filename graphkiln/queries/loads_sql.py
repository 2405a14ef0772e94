"""DuckDB reference SQL for the expected output of the bulk load jobs."""

from graphkiln.queries import tables_sql as t

_SIMPLE_EDGE_COLUMNS = "part, shard, pos, key_hex, src, edge_type, dst, name, cnt"


def _format_bytes(size: str) -> str:
    power = f"((length(bin({size})) - 1) // 10)"
    unit = f"(1::HUGEINT << (10 * {power}))"
    thousandths = f"(({size}::HUGEINT * 2000 + {unit}) // (2 * {unit}))::BIGINT"
    return f"""printf('%d.%03d %s', {thousandths} // 1000, {thousandths} % 1000,
        ['B', 'kB', 'MB', 'GB', 'TB', 'PB', 'EB'][{power} + 1])"""


def _hash_row_id(table: str, key: str) -> str:
    return t.murmur_hash64(f"hex(encode('{table}:' || {key}))")


EDGE_LIST_EXPORT = f"SELECT {_SIMPLE_EDGE_COLUMNS} FROM {t.export(t.edge_records(t.VALID_LINES), subs=1, winner='name, cnt')}"

STRICT_LOAD_COUNTS = f"""
    WITH checked AS (SELECT *, bool_and(reason IS NULL) OVER (PARTITION BY file_name) AS clean FROM {t.CHECKED_LINES})
    SELECT run, count(DISTINCT file_name) AS files, count(file_name) AS lines,
        if(count(reason) > 0, 'failed', 'loaded') AS outcome,
        if(count(reason) > 0, 0, 2 * count(DISTINCT src || ',' || dst)) AS records
    FROM (VALUES ('all'), ('clean')) runs(run) LEFT JOIN checked ON run = 'all' OR clean GROUP BY run"""

VERSIONED_EDGE_EXPORT = f"""SELECT part, shard, pos, key_hex, src, edge_type, edge_rank, dst, version, name, cnt
    FROM {t.export(t.edge_records(t.VALID_EDGE_CHANGES), winner="change_id DESC")}"""

RANGED_EDGE_EXPORT = f"""
    SELECT part, (number // per_file)::INT AS file_no, number % per_file AS pos, key_hex, src, edge_type, edge_rank,
        dst, version, name, cnt
    FROM (SELECT *, {t.part("vid")} AS part, row_number() OVER (PARTITION BY part ORDER BY key_hex) - 1 AS number,
            (SELECT (count(DISTINCT change_id) + 199) // 200 FROM edge_changes) AS per_file
        FROM {t.first_row_per_group(t.edge_records(t.VALID_EDGE_CHANGES), "key_hex", "change_id DESC")})"""

WIDENED_GRAPH_EXPORT = f"""
    WITH vertices AS (
        FROM (SELECT account_no AS vid, 1 AS tag_id, 0 AS version, 'vertex' AS kind, verified, tier::BIGINT AS tier,
                area_code::BIGINT AS area_code, login_days::BIGINT AS login_days, trust::DOUBLE::VARCHAR AS trust_text,
                hex(legacy_code) AS code_hex FROM accounts)
        WHERE COLUMNS(*) IS NOT NULL),
    edges AS (
        SELECT src, edge_type, edge_rank, dst, version, 'edge' AS kind, change_id, name, cnt FROM {t.VALID_EDGE_CHANGES}
        WHERE change_id IN (SELECT change_id FROM edge_changes WHERE props.name IS NOT NULL AND props.cnt IS NOT NULL)),
    records AS (FROM {t.vertex_records("vertices")} UNION ALL BY NAME FROM {t.edge_records("edges")})
    SELECT part, shard, pos, key_hex, kind, verified, tier, area_code, login_days, trust_text::DOUBLE AS trust,
        code_hex, name, cnt
    FROM {t.export("records", winner="change_id DESC")}"""

VERTEX_EXPORT_PROPS = f"""
    SELECT part, shard, pos, key_hex, vid, type_id AS tag_id, version, prop_no::INT AS prop_no,
        if(declared IN ('int', 'timestamp'), {t.parse_integer("raw")}, NULL) AS long_value,
        if(declared = 'double', {t.parse_double("raw")}, NULL) AS double_value,
        if(declared = 'bool', false, NULL) AS bool_value,
        if(declared = 'string', raw, NULL) AS string_value
    FROM (SELECT *, prop_types[prop_no] AS declared, coalesce(prop_values[prop_no], '') AS raw
        FROM (SELECT *, unnest(range(least(1, len(prop_types)), len(prop_types) + 1)) AS prop_no
            FROM {t.export(t.vertex_records(t.VALID_VERTEX_CHANGES), winner="change_id DESC")}))"""

GRAPH_EXPORT = f"SELECT part, shard, pos, key_hex, kind, vid, type_id, prop_count FROM {t.export(t.FEED_RECORDS)}"

NATURAL_KEY_EXPORT = f"""
    WITH named AS (
        SELECT hex(encode(handle)) AS natural_hex, 1 AS tag_id FROM accounts
        UNION SELECT hex(device_key), 2 FROM device_logins),
    vertices AS (
        SELECT {t.murmur_hash64("natural_hex")} AS vid, tag_id, 0::BIGINT AS version FROM named WHERE natural_hex IS NOT NULL),
    logins AS (
        SELECT hex(encode(handle)) AS handle_hex, hex(device_key) AS device_hex, channel,
            {t.parse_epoch_seconds("login_at")} AS seconds FROM device_logins),
    edges AS (
        SELECT {t.murmur_hash64("handle_hex")} AS src, 1 AS edge_type, 0 AS edge_rank, {t.murmur_hash64("device_hex")} AS dst,
            {t.seconds_to_version("seconds")} AS version, coalesce(channel, '') AS channel
        FROM logins WHERE handle_hex IS NOT NULL AND device_hex IS NOT NULL AND seconds IS NOT NULL),
    records AS (FROM {t.vertex_records("vertices")} UNION ALL BY NAME FROM {t.edge_records("edges")})
    SELECT part, shard, pos, key_hex, vid, type_id, version, dst, channel
    FROM {t.export("records", winner="channel")}"""

ACCOUNT_EXPORT = f"""
    WITH filled AS (
        SELECT * REPLACE (coalesce(quota_text, '') AS quota_text, coalesce(rate_text, '') AS rate_text,
            coalesce(joined_at, '1970') AS joined_at) FROM accounts),
    converted AS (
        SELECT account_no AS vid, 1 AS tag_id, 0 AS version, coalesce(verified, false) AS verified,
            coalesce(tier <> 0, false) AS has_tier, coalesce(points, 0) AS points,
            {t.parse_integer("quota_text")} AS quota, coalesce(trust::DOUBLE, 0) AS trust,
            {t.parse_double("rate_text")} AS rate, coalesce(login_days::VARCHAR, '') AS login_days,
            coalesce(hex(legacy_code), '') AS code_hex, {t.parse_epoch_seconds("joined_at")} AS joined FROM filled),
    vertices AS (FROM converted WHERE quota IS NOT NULL AND rate IS NOT NULL AND joined IS NOT NULL)
    SELECT part, pos, key_hex, vid, verified, has_tier, points, quota, trust, rate, login_days, code_hex, joined
    FROM {t.export(t.vertex_records("(SELECT vid, tag_id, version FROM vertices)"), subs=1)}
    JOIN vertices USING (vid)"""

SUPPLIER_PART_EXPORT = f"""
    WITH edges AS (
        SELECT l_suppkey AS src, 1 AS edge_type, 0 AS edge_rank, l_partkey AS dst, 0 AS version,
            coalesce(l_returnflag, '') AS name, coalesce(l_linenumber, 0)::BIGINT AS cnt
        FROM lineitem WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL)
    SELECT {_SIMPLE_EDGE_COLUMNS} FROM {t.export(t.edge_records("edges"), subs=1, winner="name, cnt")}"""

RELATIONAL_EXPORT = f"""
    WITH vertices AS (
        SELECT {_hash_row_id("customer", "c_custkey")} AS vid, 1 AS tag_id, 0 AS version, c_acctbal AS given FROM customer
        UNION ALL SELECT {_hash_row_id("orders", "o_orderkey")}, 2, 0, o_totalprice FROM orders
        UNION ALL SELECT {_hash_row_id("part", "p_partkey")}, 3, 0, p_retailprice FROM part),
    edges AS (
        SELECT {_hash_row_id("customer", "o_custkey")} AS src, 1 AS edge_type, 0 AS edge_rank,
            {_hash_row_id("orders", "o_orderkey")} AS dst, 0 AS version, o_totalprice AS given
        FROM orders WHERE o_custkey IS NOT NULL
        UNION ALL
        SELECT {_hash_row_id("orders", "l_orderkey")}, 2, l_linenumber, {_hash_row_id("part", "l_partkey")}, 0, l_quantity
        FROM lineitem WHERE l_partkey IS NOT NULL AND l_linenumber IS NOT NULL),
    records AS (
        SELECT *, coalesce(given, 0) AS amount
        FROM (FROM {t.vertex_records("vertices")} UNION ALL BY NAME FROM {t.edge_records("edges")}))
    SELECT part, shard, pos, key_hex, vid, type_id, amount FROM {t.export("records", winner="amount")}"""

PENDING_EXPORT = f"SELECT part, shard, pos, key_hex, value_hex FROM {t.export(t.DEDUPED_PENDING_RECORDS)}"

PENDING_EXPORT_SIZES = f"""
    SELECT *, {_format_bytes("payload_bytes")} AS payload_size
    FROM (SELECT part, shard, count(*) AS records, sum(length(key_hex || value_hex) // 2)::BIGINT AS payload_bytes
        FROM {t.export(t.DEDUPED_PENDING_RECORDS)} GROUP BY part, shard)"""

REPLACED_EXPORT_SHARDS = t.summarise_shards(
    t.export(t.edge_records(t.VALID_LINES, 64), 64, 1)
)
