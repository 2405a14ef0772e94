"""DuckDB reference SQL for the expected results of property validation and type coercion."""

from graphkiln.queries import tables_sql as t

_ACCOUNTS_WITH_TEXT = """(SELECT * REPLACE (coalesce(quota_text, '') AS quota_text, coalesce(rate_text, '') AS rate_text),
    if(legacy_code IS NULL, '', try(decode(legacy_code))) AS code_text FROM accounts)"""


def _format_java_number(number: str) -> str:
    """Return SQL that converts DuckDB's shortest float representation to Java's, which has at least two digits."""
    has_one_digit = f"regexp_full_match(abs({number})::VARCHAR, '[1-9]e-[0-9]+')"
    formatted = f"if({has_one_digit}, printf('%.1e', abs({number})::DOUBLE), abs({number})::VARCHAR)"
    int_part, frac_part = (
        rf"regexp_extract({formatted}, '^([0-9]+)\.?([0-9]*)', {i})" for i in (1, 2)
    )
    digits = f"trim({int_part} || {frac_part}, '0')"
    exponent = f"""coalesce(try_cast(split_part({formatted}, 'e', 2) AS INT), 0)
        + length(ltrim({int_part} || {frac_part}, '0')) - length({frac_part}) - 1"""
    return f"""CASE WHEN {number} IS NULL THEN '' WHEN isnan({number}) THEN 'NaN'
        WHEN isinf({number}) THEN if({number} < 0, '-Infinity', 'Infinity')
        WHEN {number} = 0 OR (abs({number})::DOUBLE >= 1e-3 AND abs({number}) < 1e7) THEN {number}::VARCHAR
        ELSE if({number} < 0, '-', '') || left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0')
            || 'E' || ({exponent}) END"""


SCHEMA_VALIDATION_RESULTS = """
    WITH declared AS (
        SELECT account_no, 1 AS declaration, 'ok' AS otherwise, NULL::INT AS at_index,
            [verified IS NULL, login_days IS NULL, points IS NULL, trust IS NULL, balance IS NULL, bio IS NULL,
                legacy_code IS NULL] AS nulls FROM accounts
        UNION ALL SELECT account_no, 2, 'ok', NULL, [points IS NULL, handle IS NULL] FROM accounts
        UNION ALL SELECT account_no, 3, 'mismatch', 1, [login_days IS NULL, trust IS NULL] FROM accounts
        UNION ALL SELECT account_no, 4, 'unsupported', 1, [verified IS NULL, tier IS NULL] FROM accounts
        UNION ALL SELECT account_no, 5, 'arity', NULL, [] FROM accounts)
    SELECT account_no, declaration, if(list_contains(nulls, true), 'null', otherwise) AS verdict,
        coalesce(list_position(nulls, true) - 1, at_index)::INT AS prop_index FROM declared"""

WIDENED_ACCOUNTS = """
    FROM (SELECT account_no, verified, tier::BIGINT AS tier, area_code::BIGINT AS area_code,
            login_days::BIGINT AS login_days, points, trust::DOUBLE AS trust, balance,
            hex(encode(handle)) AS handle_hex, hex(legacy_code) AS code_hex FROM accounts)
    WHERE COLUMNS(*) IS NOT NULL"""

ACCOUNTS_WITH_DEFAULTS = """
    SELECT account_no, coalesce(verified, false) AS verified, coalesce(login_days, 0) AS login_days,
        coalesce(points, 0) AS points, coalesce(balance, 0) AS balance, coalesce(bio, '') AS bio FROM accounts"""

ACCOUNTS_AS_BOOL = """
    SELECT account_no, coalesce(verified, false) AS verified, coalesce(tier <> 0, false) AS tier,
        coalesce(area_code <> 0, false) AS area_code, coalesce(login_days <> 0, false) AS login_days,
        coalesce(points <> 0, false) AS points FROM accounts"""

ACCOUNTS_AS_INT = f"""
    SELECT account_no, coalesce(verified::BIGINT, 0) AS verified, coalesce(tier::BIGINT, 0) AS tier,
        coalesce(area_code::BIGINT, 0) AS area_code, coalesce(login_days::BIGINT, 0) AS login_days,
        coalesce(points, 0) AS points, {t.parse_integer("quota_text")} AS quota, {t.parse_integer("code_text")} AS code,
        quota IS NOT NULL AND code IS NOT NULL AS ok FROM {_ACCOUNTS_WITH_TEXT}"""

ACCOUNTS_AS_DOUBLE = f"""
    SELECT account_no, coalesce(tier::DOUBLE, 0) AS tier, coalesce(login_days::DOUBLE, 0) AS login_days,
        coalesce(points::DOUBLE, 0) AS points, coalesce(trust::DOUBLE, 0) AS trust, coalesce(balance, 0) AS balance,
        {t.parse_double("rate_text")} AS rate, {t.parse_double("code_text")} AS code,
        rate IS NOT NULL AND code IS NOT NULL AS ok FROM {_ACCOUNTS_WITH_TEXT}"""

ACCOUNTS_AS_STRING = f"""
    SELECT account_no, coalesce(tier::VARCHAR, '') AS tier, coalesce(points::VARCHAR, '') AS points,
        {_format_java_number("trust")} AS trust, {_format_java_number("balance")} AS balance, coalesce(bio, '') AS bio,
        coalesce(hex(legacy_code), '') AS code_hex FROM accounts"""

PACKED_ACCOUNTS = """
    SELECT account_no AS vid, hex(encode(json_object(
        'verified', coalesce(verified, false), 'points', coalesce(points, 0),
        'login_days', coalesce(login_days::VARCHAR, ''), 'legacy_code', coalesce(base64(legacy_code), '')
    )::VARCHAR)) AS value_hex FROM accounts"""

PENDING_WITH_VALUES = f"SELECT key_hex, value_hex FROM {t.PENDING_RECORDS}"

ACCOUNT_JOIN_TIMES = f"""
    SELECT account_no, {t.parse_epoch_seconds("joined_at")} AS epoch_seconds, {t.seconds_to_version("epoch_seconds")} AS version
    FROM accounts"""

CHANGE_VERSIONS = f"SELECT change_id, changed_at, version FROM {t.CHECKED_EDGE_CHANGES}"
