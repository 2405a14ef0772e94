"""DuckDB SQL fragments for key encoding, string parsing and views over the source tables.

Keys and values are represented as uppercase hex strings, which sort in the same order as the underlying bytes.
"""

from __future__ import annotations


def to_uint64(value: str) -> str:
    return f"((({value})::HUGEINT + {2**64}) % {2**64})"


def wrap_to_int64(value: str) -> str:
    return f"(((({value})::HUGEINT + {2**63}) % {2**64} + {2**64}) % {2**64} - {2**63})::BIGINT"


def part(vertex_id: str, partitions: int | str = 100) -> str:
    return f"({to_uint64(vertex_id)} % {partitions} + 1)::INT"


def shard(vertex_id: str, partitions: int | str = 100, subs: int | str = 4) -> str:
    unsigned_id = to_uint64(vertex_id)
    return f"({subs} * ({unsigned_id} % {partitions}) + ({unsigned_id} % ({partitions} * {subs})) // {partitions})::INT"


def _big_endian_hex(value: str) -> str:
    return f"lpad(hex(({value})::BIGINT), 16, '0')"


def _reverse_bytes(hex64: str) -> str:
    return rf"regexp_replace({hex64}, '(..)(..)(..)(..)(..)(..)(..)(..)', '\8\7\6\5\4\3\2\1')"


def _encode_int64(value: str) -> str:
    return _reverse_bytes(_big_endian_hex(value))


def _encode_int32(value: str) -> str:
    return f"left({_encode_int64(value)}, 8)"


def header(vertex_id: str, partitions: int = 100) -> str:
    return _encode_int32(f"{part(vertex_id, partitions)} * 256 + 1")


def edge_key(partitions: int = 100, src: str = "src") -> str:
    fields = [
        header(src, partitions),
        _encode_int64(src),
        _encode_int32(f"edge_type | {2**30}"),
        _encode_int64("edge_rank"),
        _encode_int64("dst"),
    ]
    return " || ".join([*fields, _big_endian_hex("version")])


def vertex_key() -> str:
    return " || ".join(
        [
            header("vid"),
            _encode_int64("vid"),
            _encode_int32(f"tag_id & {~(2**30)}"),
            _big_endian_hex("version"),
        ]
    )


def _hex_to_int64(hex64: str) -> str:
    return wrap_to_int64(f"try_cast('0x' || {hex64} AS UBIGINT)")


def _decode_int64_at(offset: int) -> str:
    return _hex_to_int64(_reverse_bytes(f"substr(key_hex, {2 * offset + 1}, 16)"))


def _decode_int32_at(offset: int) -> str:
    shifted_hex = _reverse_bytes(f"'00000000' || substr(key_hex, {2 * offset + 1}, 8)")
    return f"({_hex_to_int64(shifted_hex)} >> 32)::INT"


def parse_id(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def parse_integer(text: str) -> str:
    return f"""CASE WHEN {text} = '' THEN 0
        WHEN regexp_full_match({text}, '[0-9]+') THEN {wrap_to_int64(f"try_cast({text} AS UBIGINT)")}
        ELSE {parse_id(text)} END"""


def parse_double(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    hex_pattern = (
        r"'^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[dDfF]?$'"
    )
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({trimmed}, {hex_pattern}, {i})" for i in (1, 2, 3, 4)
    )
    return rf"""CASE WHEN {text} = '' THEN 0::DOUBLE
        WHEN regexp_full_match({trimmed}, '[+-]?NaN') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match({trimmed}, '[+-]?Infinity') THEN try_cast({trimmed} AS DOUBLE)
        WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
            THEN try_cast(rtrim({trimmed}, 'dDfF') AS DOUBLE)
        ELSE if({sign} = '-', -1, 1) * try_cast('0x' || {integer_part} || {fraction} AS UBIGINT)::DOUBLE
            * pow(2, try_cast({exponent} AS INT) - 4 * length({fraction})) END"""


def parse_epoch_seconds(text: str) -> str:
    def field(start: int, default: int, width: int = 2) -> str:
        return f"coalesce(try_cast(substr({text}, {start}, {width}) AS INT), {default})"

    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4,14}}') AND {field(1, 0, 4)} >= 1583 THEN epoch(
        make_timestamp({field(1, 0, 4)}, 1, 1, 0, 0, 0) + to_months({field(5, 1)} - 1) + to_days({field(7, 1)} - 1)
        + to_hours({field(9, 0)}) + to_minutes({field(11, 0)}) + to_seconds({field(13, 0)}))::BIGINT END"""


def seconds_to_version(seconds: str) -> str:
    return wrap_to_int64(f"{2**63 - 1} - ({seconds})::HUGEINT * 1000000")


def version_to_micros(version: str) -> str:
    return wrap_to_int64(f"{2**63 - 1} - nullif({version}, 0)::HUGEINT")


def murmur_hash64(key_hex: str) -> str:
    """Compute MurmurHash64A of hex-encoded bytes, using the graph store's seed."""

    def multiply(value: str) -> str:
        return f"(({value})::UHUGEINT * {0xC6A4A7935BD1E995}::UHUGEINT % {2**64}::UHUGEINT)"

    def xor_shift(value: str) -> str:
        return f"xor({value}, {value} >> 47::UHUGEINT)"

    def decode_block(digits: str) -> str:
        padded = f"rpad({digits}, 16, '0')"
        return f"('0x' || {_reverse_bytes(padded)})::UBIGINT::UHUGEINT"

    initial_hash = f"xor({0xC70F6907}::UHUGEINT, {multiply(f'length({key_hex}) // 2')})"
    blocks = f"list_transform(regexp_extract_all({key_hex}, '.{{16}}'), lambda w: {multiply(xor_shift(multiply(decode_block('w'))))})"
    body = f"list_reduce(list_prepend({initial_hash}, {blocks}), lambda h, k: {multiply('xor(h, k)')})"
    tail = decode_block(f"right({key_hex}, length({key_hex}) % 16)")
    mixed = (
        f"if(length({key_hex}) % 16 = 0, {body}, {multiply(f'xor({body}, {tail})')})"
    )
    return wrap_to_int64(
        f"list_transform([{mixed}], lambda state: {xor_shift(multiply(xor_shift('state')))})[1]"
    )


def with_reverse_edges(edges: str) -> str:
    return f"""(SELECT * FROM {edges} UNION ALL
        SELECT e.* REPLACE (e.dst AS src, -e.edge_type AS edge_type, e.src AS dst) FROM {edges} e)"""


def edge_records(edges: str, partitions: int = 100) -> str:
    return f"(SELECT *, src AS vid, edge_type AS type_id, {edge_key(partitions)} AS key_hex FROM {with_reverse_edges(edges)})"


def vertex_records(vertices: str) -> str:
    return (
        f"(SELECT *, tag_id::INT AS type_id, {vertex_key()} AS key_hex FROM {vertices})"
    )


def first_row_per_group(relation: str, partition_by: str, order_by: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1)"


def export(
    records: str, partitions: int = 100, subs: int = 4, winner: str = "key_hex"
) -> str:
    """Deduplicate by key, keeping the first record in ``winner`` order, and add ``part``, ``shard`` and ``pos``."""
    return f"""(SELECT *, {part("vid", partitions)} AS part, {shard("vid", partitions, subs)} AS shard,
            row_number() OVER (PARTITION BY shard ORDER BY key_hex) - 1 AS pos
        FROM {first_row_per_group(records, "key_hex", winner)})"""


def summarise_shards(records: str) -> str:
    return f"""SELECT part, shard, 1::BIGINT AS files, count(*) AS records,
        min(key_hex) AS first_key_hex, max(key_hex) AS last_key_hex FROM {records} GROUP BY part, shard"""


def _decode_records(table: str) -> str:
    return f"""(SELECT *, CASE kind
                WHEN 'vertex' THEN tag_id BETWEEN 0 AND {2**30 - 1} AND key_hex = {vertex_key()}
                WHEN 'edge' THEN abs(edge_type::BIGINT) BETWEEN 1 AND {2**30 - 1} AND key_hex = {edge_key(src="vid")}
                ELSE false END AS is_sound
        FROM (SELECT *, CASE length(key_hex) WHEN 48 THEN 'vertex' WHEN 80 THEN 'edge' ELSE 'other' END AS kind,
                left(key_hex, -16) AS identity_hex,
                if(kind = 'other', NULL, {_decode_int32_at(0)} >> 8) AS key_part,
                if(kind = 'other', NULL, {_decode_int64_at(4)}) AS vid,
                if(kind = 'other', NULL, {_decode_int32_at(12)}) AS tag_id,
                if(tag_id > 0, tag_id & {~(2**30)}, tag_id)::INT AS edge_type,
                if(kind = 'edge', {_decode_int64_at(16)}, NULL) AS edge_rank,
                if(kind = 'edge', {_decode_int64_at(24)}, NULL) AS dst,
                {_hex_to_int64("right(key_hex, 16)")} AS version
            FROM (SELECT *, hex(rec_key) AS key_hex, coalesce(hex(rec_value), '7B7D') AS value_hex FROM {table})))"""


CHECKED_LINES = f"""(SELECT file_name, line_no, line_text, {parse_id("f[1]")} AS src, 1 AS edge_type,
        0::BIGINT AS edge_rank, {parse_id("f[2]")} AS dst, 0::BIGINT AS version, f[3] AS name,
        {parse_integer("f[4]")} AS cnt,
        CASE WHEN len(f) < 4 THEN 'fields' WHEN src IS NULL THEN 'src' WHEN dst IS NULL THEN 'dst'
            WHEN cnt IS NULL THEN 'cnt' END AS reason
    FROM (SELECT *, string_split(rtrim(line_text, ','), ',') AS f FROM edge_lines))"""
VALID_LINES = f"(SELECT * FROM {CHECKED_LINES} WHERE reason IS NULL)"
EDGE_LIST_PAIRS = f"(SELECT DISTINCT src, dst FROM {VALID_LINES})"

CHECKED_EDGE_CHANGES = f"""(SELECT * EXCLUDE (props), coalesce(props.name, '') AS name, coalesce(props.cnt, 0) AS cnt,
        {seconds_to_version("seconds")} AS version,
        CASE WHEN src IS NULL OR edge_type IS NULL OR edge_rank IS NULL OR dst IS NULL THEN 'null_key'
            WHEN edge_type NOT BETWEEN 1 AND {2**30 - 1} THEN 'type_range'
            WHEN seconds IS NULL THEN 'date' END AS reason
    FROM (SELECT *, {parse_epoch_seconds("changed_at")} AS seconds FROM edge_changes))"""
VALID_EDGE_CHANGES = f"(SELECT * FROM {CHECKED_EDGE_CHANGES} WHERE reason IS NULL)"
LATEST_EDGES = first_row_per_group(
    VALID_EDGE_CHANGES, "src, edge_type, edge_rank, dst", "seconds DESC, change_id DESC"
)

CHECKED_VERTEX_CHANGES = f"""(SELECT *, {seconds_to_version("seconds")} AS version,
        CASE WHEN vid IS NULL OR tag_id IS NULL THEN 'null_key'
            WHEN tag_id NOT BETWEEN 0 AND {2**30 - 1} THEN 'type_range' WHEN seconds IS NULL THEN 'date'
            WHEN prop_types IS NULL THEN 'unknown_tag'
            WHEN len(prop_values) IS DISTINCT FROM len(prop_types) THEN 'arity'
            WHEN bad_prop_no IS NOT NULL THEN 'value' END AS reason
    FROM (SELECT *, {parse_epoch_seconds("changed_at")} AS seconds,
            list_position(list_transform(list_zip(prop_values, prop_types), lambda p: CASE
                WHEN p[2] = 'string' THEN true
                WHEN p[2] = 'bool' THEN p[1] IS NULL
                WHEN p[2] IN ('int', 'timestamp') THEN p[1] IS NULL OR ({parse_integer("p[1]")}) IS NOT NULL
                WHEN p[2] = 'double' THEN p[1] IS NULL OR ({parse_double("p[1]")}) IS NOT NULL
                ELSE false END), false) AS bad_prop_no
        FROM vertex_changes LEFT JOIN tag_schemas USING (tag_id)))"""
VALID_VERTEX_CHANGES = f"(SELECT * FROM {CHECKED_VERTEX_CHANGES} WHERE reason IS NULL)"

FEED_RECORDS = f"""(
    SELECT key_hex, 'vertex' AS kind, vid, type_id, len(prop_types)::INT AS prop_count, arrived_at
    FROM {vertex_records(VALID_VERTEX_CHANGES)}
    UNION ALL SELECT key_hex, 'edge', vid, type_id, 2, arrived_at FROM {edge_records(VALID_EDGE_CHANGES)})"""

STORED_RECORDS = _decode_records("stored_records")
VALID_STORED_RECORDS = f"(SELECT * FROM {STORED_RECORDS} WHERE is_sound)"
LIVE_RECORDS = first_row_per_group(
    VALID_STORED_RECORDS, "key_hex", "load_no DESC, folder_no, file_no, row_no"
)
LATEST_LIVE_RECORDS = first_row_per_group(LIVE_RECORDS, "identity_hex", "key_hex")

PENDING_RECORDS = _decode_records("pending_records")
DEDUPED_PENDING_RECORDS = first_row_per_group(
    f"(SELECT * FROM {PENDING_RECORDS} WHERE is_sound)", "key_hex", "value_hex"
)


def with_name_and_count(records: str) -> str:
    """Add ``name``, ``cnt`` and ``is_readable`` by parsing each record's JSON value."""
    return f"""(SELECT *, coalesce(doc ->> '$.name', '') AS name,
            if(doc ->> '$.cnt' IS NULL, 0, {parse_id("(doc ->> '$.cnt')")}) AS cnt,
            coalesce(json_type(doc) = 'OBJECT', false) AND cnt IS NOT NULL
                AND coalesce(json_type(doc, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
                AND coalesce(json_type(doc, '$.cnt'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AS is_readable
        FROM (SELECT *, try_cast(try(decode(rec_value)) AS JSON) AS doc FROM {records}))"""
