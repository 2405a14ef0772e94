"""Quality rules: a table of thresholds on length, symbol, stop-word and line ratios, compiled into one projection.

All rules are row-level built-in Spark expressions, so they need no shuffle and no Python UDF.
A *word* is a run of characters other than ASCII whitespace. A *line* is delimited by line feeds and contains at
least one word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.columns import let, unique_column_name
from graphkiln.llm.tables import text_or_empty

REPEAT_WINDOW = 8

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it was for on are as with be by at this from have or an not but they we you he she
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er sie
    le la les de des du un une et est en que qui dans pour pas sur au par avec il ne se ce
    el la los las de del y que en un una es se no por con para su al lo como
    """.split())

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = rf"[^{_WHITESPACE_CHARS}]+"
_HASH_BASE = 1_000_003
_LOW_31_BITS = (1 << 31) - 1


@dataclass(frozen=True)
class _TokenizedText:
    whole: Column
    words: Column
    lines: Column
    stop_words: Sequence[str]

    def matches(self, pattern: str) -> Column:
        return F.regexp_count(self.whole, F.lit(pattern))

    def lines_like(self, pattern: str) -> Column:
        return F.size(F.filter(self.lines, lambda line: line.rlike(pattern)))


def _count_chars(parts: Column) -> Column:
    return F.length(F.array_join(parts, ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any window of ``REPEAT_WINDOW`` words that occurs more than once.

    Building a window's text is expensive, so only windows with matching hashes are compared as text.
    """

    def materialize_window(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_31_BITS).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda window_hash, start: F.shiftleft(window_hash, 31) + start
        )
        candidates = _find_duplicate_entries(
            packed, lambda entry: F.shiftright(entry, 31)
        )
        duplicates = _find_duplicate_entries(
            F.transform(candidates, materialize_window), lambda window: window.text
        )
        has_candidates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_candidates, let(F.sort_array(duplicates.start), count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW,
        let(_hash_windows(words, REPEAT_WINDOW), count_from_hashes),
    ).otherwise(0)


def _hash_windows(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words (a power of two) by combining the hashes of its halves."""
    if width == 1:
        return F.transform(words, lambda word: F.crc32(word.cast("binary")))
    half = width // 2
    weight = pow(_HASH_BASE, half, _LOW_31_BITS + 1)

    def combine_halves(half_hashes: Column) -> Column:
        slices = [
            F.slice(half_hashes, start, F.size(half_hashes) - half)
            for start in (1, half + 1)
        ]
        return F.zip_with(
            *slices,
            lambda left, right: (left * weight + right).bitwiseAND(_LOW_31_BITS),
        )

    return let(_hash_windows(words, half), combine_halves)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(F.get(sorted_entries, i - 1)) == key(entry)) | (
                key(F.get(sorted_entries, i + 1)) == key(entry)
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)


COUNT_EXPRESSIONS: dict[str, Callable[[_TokenizedText], Column]] = {
    "n_words": lambda text: F.size(text.words),
    "word_chars": lambda text: _count_chars(text.words),
    "n_distinct_words": lambda text: F.size(F.array_distinct(text.words)),
    "n_stop_words": lambda text: F.size(
        F.filter(text.words, lambda word: word.isin(*text.stop_words))
    ),
    "n_repeat_words": lambda text: _count_repeated_words(text.words),
    "n_echo_words": lambda text: F.size(
        F.filter(text.words, lambda word, i: word == F.get(text.words, i - 1))
    ),
    "n_letterless_words": lambda text: text.matches(
        rf"(?<![^{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}\p{{L}}]++(?![^{_WHITESPACE_CHARS}])"
    ),
    "n_symbols": lambda text: text.matches(r"[#*$%&|<>]"),
    "n_capitals": lambda text: text.matches(r"\p{Lu}"),
    "n_lines": lambda text: F.size(text.lines),
    "line_chars": lambda text: _count_chars(text.lines),
    "n_dup_lines": lambda text: F.size(text.lines)
    - F.size(F.array_distinct(text.lines)),
    "dup_line_chars": lambda text: _count_chars(text.lines)
    - _count_chars(F.array_distinct(text.lines)),
    "n_bullet_lines": lambda text: text.lines_like(r"\A\s*[-*•‣◦▪]\s"),
    "n_ellipsis_lines": lambda text: text.matches(r"(?:\.\.\.|…)[\x20\t\r]*+(?:\n|\z)"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count from ``COUNT_EXPRESSIONS``, or on the ratio of two counts.

    A ratio with a zero denominator never fails the rule.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = (
            counts[self.count]
            if self.per is None
            else F.try_divide(counts[self.count], counts[self.per])
        )
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


# Rules that apply to any language with space-delimited words.
BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
)

# Mostly based on Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("letterless_words", "n_letterless_words", per="n_words", most=0.3),
    Rule("capitals", "n_capitals", per="word_chars", most=0.3),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("echoed_words", "n_echo_words", per="n_words", most=0.3),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("duplicate_line_text", "dup_line_chars", per="line_chars", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def text_counts(
    text: Column, names: Iterable[str], stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct of the named ``COUNT_EXPRESSIONS`` for a non-null text.

    The text is split into words and lines only once. Stop words match both as given and capitalized.
    """
    names = list(dict.fromkeys(names))
    if unknown := set(names) - set(COUNT_EXPRESSIONS):
        raise ValueError(
            f"unknown counts {sorted(unknown)}; there are {', '.join(COUNT_EXPRESSIONS)}"
        )
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def compute_counts(parts: Column) -> Column:
        tokenized = _TokenizedText(text, parts.words, parts.lines, stop_word_variants)
        return F.struct(
            *[
                COUNT_EXPRESSIONS[name](tokenized).cast("long").alias(name)
                for name in names
            ]
        )

    return let(words_and_lines, compute_counts)


def compile_rules(
    text: Column, rules: Sequence[Rule], stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Compile the rules into a single expression: a struct of the ``counts`` they use and the ``failed_rules``."""
    if not rules:
        raise ValueError("there must be at least one rule")

    def evaluate_rules(counts: Column) -> Column:
        failures = F.array(
            *[F.when(rule.is_broken(counts), rule.name) for rule in rules]
        )
        return F.struct(
            counts.alias("counts"), F.array_compact(failures).alias("failed_rules")
        )

    return let(text_counts(text, _get_count_names(rules), stop_words), evaluate_rules)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    text: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add a column for each count the rules use, plus ``failed_rules`` (names, in rule order) and ``kept``.

    Texts are never truncated. A null text is treated as empty, so all its counts are 0. Rows are evaluated
    independently, so duplicate rows get the same results and empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless an output column of the same name overwrites them.
    """
    temp_col_name = unique_column_name(docs, "verdict")
    evaluation = F.col(temp_col_name)
    output_cols = {
        count_name: evaluation.counts[count_name]
        for count_name in _get_count_names(rules)
    }
    output_cols |= {
        "failed_rules": evaluation.failed_rules,
        "kept": F.size(evaluation.failed_rules) == 0,
    }
    return (
        docs.withColumn(
            temp_col_name, compile_rules(text_or_empty(text), rules, stop_words)
        )
        .withColumns(output_cols)
        .drop(temp_col_name)
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    text: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`apply_rules` marks as ``kept``, with the input schema unchanged."""
    return docs.filter(
        F.size(compile_rules(text_or_empty(text), rules, stop_words).failed_rules) == 0
    )


def _get_count_names(rules: Sequence[Rule]) -> list[str]:
    return [name for rule in rules for name in (rule.count, rule.per) if name]
