"""URL filtering with site rules and wildcard patterns, indexed by their rarest literal token.

A *token* is a lowercased run of ASCII letters and digits. A URL can only match a rule if it contains all of the rule's
complete tokens, so each rule is indexed by the token that occurs in the fewest URLs. An equi-join on tokens then yields
a few candidate rules per URL, and only their regexes are evaluated. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.columns import quoted_col, unique_column_name
from graphkiln.llm.tables import create_literal_df, text_or_empty
from graphkiln.operators.skew import skew_aware_join
from graphkiln.storage import Workspace

ALLOW, BLOCK = "allow", "block"

# Domain keywords and URL patterns that identify pages unlikely to contain useful training text.
_BLOCKED_KEYWORDS = "ads adserver adult bets betting casino escort payday pills porn spam viagra warez xxx".split()
COMMON_PATTERNS = (
    ("/adclick^", BLOCK),
    ("/banners/", BLOCK),
    ("/cgi-bin/", BLOCK),
    ("/wp-admin/", BLOCK),
    ("/wp-login.php^", BLOCK),
    ("/login^", BLOCK),
    ("/logout^", BLOCK),
    ("/signup^", BLOCK),
    ("/cart^", BLOCK),
    ("/checkout^", BLOCK),
    ("/search?*q=", BLOCK),
    ("^sessionid=", BLOCK),
    ("^phpsessid=", BLOCK),
    ("^replytocom=", BLOCK),
    *(
        (f".{extension}|", BLOCK)
        for extension in "css js gif jpg png mp3 mp4 exe".split()
    ),
    *(
        (template.format(keyword), BLOCK)
        for keyword in _BLOCKED_KEYWORDS
        for template in ("||{}.", "||{}-", "-{}.")
    ),
    ("/docs/", ALLOW),
    ("/help/", ALLOW),
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_DOMAIN_ANCHOR_PATTERN = r"\A(?:[^/?]*\.)?"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9_.%-]|\z)"
_SITE, _EXCEPTION, _PATTERN = 2, 1, 0


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile ``host, path, verdict`` rows into rules that match a path prefix on the host and all its subdomains.

    A null or empty path matches every URL on the host. Rows with a null host or verdict are ignored.
    """
    host = _lower_ascii(F.col("host"))
    path = text_or_empty("path")
    regex = F.concat(
        F.lit(_DOMAIN_ANCHOR_PATTERN),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    literal = F.concat(F.lit("|"), host, F.lit("|"), path)
    return _compile_rules(sites, F.concat(host, path), regex, literal, F.lit(_SITE))


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile ``pattern, verdict`` rows written in Adblock-style filter syntax. Rows containing a null are ignored.

    Patterns are matched against a URL's host, path and query, ignoring ASCII case. ``*`` matches any text, and ``^``
    matches a separator or the end of the URL. A leading ``||`` anchors the pattern to the start of a domain, and a
    trailing ``|`` anchors it to the end of the URL.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\||\|\z", ""))
    body = F.replace(
        F.replace(body, F.lit(r"\*"), F.lit(".*")),
        F.lit(r"\^"),
        F.lit(_SEPARATOR_PATTERN),
    )
    prefix = F.when(pattern.startswith("||"), _DOMAIN_ANCHOR_PATTERN)
    suffix = F.when(pattern.endswith("|"), r"\z")
    tier = F.when(F.col("verdict") == ALLOW, _EXCEPTION).otherwise(_PATTERN)
    return _compile_rules(
        patterns,
        pattern,
        F.concat_ws("", F.lit("(?is)"), prefix, body, suffix),
        pattern,
        tier,
    )


def build_rule_table(
    spark: SparkSession,
    sites: Iterable[tuple[str, str, str]] = (),
    patterns: Iterable[tuple[str, str]] = COMMON_PATTERNS,
) -> DataFrame:
    """Compile small in-memory rule lists into a rule table.

    For large rule sets, pass DataFrames to :func:`compile_site_rules` and :func:`compile_pattern_rules`.
    """
    compiled_sites = compile_site_rules(
        create_literal_df(spark, sites, "host string, path string, verdict string")
    )
    return compiled_sites.union(
        compile_pattern_rules(
            create_literal_df(spark, patterns, "pattern string, verdict string")
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    work: Workspace,
    *,
    url: str = "url",
    key: str = "page_id",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict``, and the site ``rule`` or ``pattern`` that determined the verdict.

    The longest matching site rule takes precedence, followed by the longest allow pattern, then the longest block
    pattern. If nothing matches, the verdict is ``default``. Ties are broken in favour of blocking, then by the
    lexicographically greatest rule text.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Long URLs are not truncated.
    ``key`` is only used to salt frequent URLs across tasks, and may be null or duplicated. Each input row produces
    exactly one output row, so empty input gives empty output. Other columns pass through unless an output column of
    the same name overwrites them.
    """
    host, path, query = (
        F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = _lower_ascii(host)
    page_col = unique_column_name(pages, "page")
    best_match_col = unique_column_name(pages, "best")
    join_key = F.struct(
        F.xxhash64(quoted_col(key)).alias("key"),
        F.concat(host, path, query).alias("address"),
    )
    keyed_pages = pages.withColumn(page_col, join_key)

    tokens = keyed_pages.select(
        page_col, F.explode(_tokenize_url(F.col(page_col).address)).alias("token")
    )
    rule_index = work.save(_index_by_rarest_token(rules, tokens, page_col))
    candidates = skew_aware_join(tokens, rule_index, ["token"], spread_by=[page_col])
    matches = candidates.filter(
        F.regexp_instr(F.col(page_col).address, F.col("regex")) > 0
    )
    joined = keyed_pages.join(
        matches.groupBy(page_col).agg(F.max("ruling").alias(best_match_col)),
        page_col,
        "left",
    )

    best_match = F.col(best_match_col)
    output_columns = {
        "host": host,
        "path": path,
        "rule": F.when(best_match.tier == _SITE, best_match.text),
        "pattern": F.when(best_match.tier != _SITE, best_match.text),
        "verdict": F.coalesce(best_match.verdict, F.lit(default)),
    }
    return joined.withColumns(output_columns).drop(page_col, best_match_col)


def _index_by_rarest_token(
    rules: DataFrame, url_tokens: DataFrame, page_col: str
) -> DataFrame:
    """Return ``regex, ruling`` and the rarest ``token`` for each rule.

    Rules without a complete token are indexed by the empty token, which every URL contains.
    """
    rule_tokens = rules.select(
        "regex", "ruling", F.explode_outer("tokens").alias("token")
    ).fillna({"token": ""})
    occurrences = skew_aware_join(
        url_tokens,
        rule_tokens.select("token").distinct(),
        ["token"],
        spread_by=[page_col],
    )
    with_counts = rule_tokens.join(
        occurrences.groupBy("token").count(), "token", "left"
    )
    sort_key = F.struct(
        F.zeroifnull("count").alias("urls"),
        (-F.length("token")).alias("brevity"),
        "token",
    )
    return with_counts.groupBy("regex", "ruling").agg(
        F.min(sort_key).token.alias("token")
    )


def _compile_rules(
    rules: DataFrame, text: Column, regex: Column, literal: Column, tier: Column
) -> DataFrame:
    """Validate each rule's verdict and return ``regex, tokens, ruling``.

    Only complete tokens are extracted from ``literal``: those with a separator, not a wildcard, on both sides.
    """
    verdict = F.col("verdict")
    message = F.concat(
        F.lit("the verdict of rule "),
        text,
        F.lit(f" must be {ALLOW} or {BLOCK}, not "),
        verdict,
    )
    checked = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(message)
    )
    tokens = F.regexp_extract_all(
        _lower_ascii(literal), F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )
    ruling = F.struct(
        tier.alias("tier"),
        F.length(text).alias("length"),
        checked.alias("verdict"),
        text.alias("text"),
    )
    non_null_rules = rules.filter(text.isNotNull() & verdict.isNotNull())
    return non_null_rules.select(
        regex.alias("regex"), tokens.alias("tokens"), ruling.alias("ruling")
    )


def _tokenize_url(url: Column) -> Column:
    normalized = F.lower(
        F.regexp_replace(F.concat(F.lit(" "), url), "[^A-Za-z0-9]+", " ")
    )
    return F.array_distinct(F.split(normalized, " "))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
