"""Secret scanning: regex patterns for credentials, plus a trained classifier for random-looking tokens.

The classifier uses the log-likelihood ratio of two character-level Markov chains, one for random strings and one for
ordinary identifiers. Training is a grouped count and scanning is a projection; both use only Spark built-ins.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.columns import quoted_col, let
from graphkiln.llm.tables import bounded_sample, text_or_empty

ALPHABET = string.ascii_letters + string.digits + "+/_-"
MIN_TOKEN_LENGTH = 20
MIN_DISTINCT_CHARS = 8

# Span kinds, in tie-break order for spans with the same start offset. The last kind is detected by the model.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_TOKEN_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}={{0,2}}"

# Markov states: 0 for the start of a token and for out-of-alphabet characters, then one per alphabet character.
_NUM_STATES = len(ALPHABET) + 1

# Words that are common in the names of variables, files and web pages.
_IDENTIFIER_WORDS = """
    abstract access account add address api application array async auth backup base batch buffer build builder cache
    callback check class client column command config connection content context controller count create current data
    database default delete description device directory document download element entry environment error event
    exception execute export factory field file filter find format function get group handler header helper http id
    image impl import index info input instance interface item java job json key layout length library list load local
    log manager map max message method model module name network new node number object of offset option output package
    page parse path policy private process product project property provider proxy public query queue read record
    request resource response result row schema search server service session set settings size source src start state
    status storage stream string system table task template test text thread time to type update url user util
    validate value version view window with worker write xml zone
""".split()


@dataclass(frozen=True)
class TokenModel:
    """The log2 likelihood ratio of each state transition, for random strings versus identifiers."""

    weights: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in bits, that a token is random. It is negative for ordinary identifiers."""
        weights = F.split(
            F.lit(",".join(f"{weight:.3f}" for weight in self.weights)), ","
        ).cast("array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + F.get(weights, index),
        )


def train_token_model(samples: DataFrame, smoothing: float = 0.5) -> TokenModel:
    """Fit both Markov chains to labelled ``token, is_random`` rows. Rows containing a null are ignored.

    Counting runs on the executors, so the data collected to the driver is at most quadratic in the alphabet size.
    With empty input the chains are identical, and no token is classified as random.
    """
    transitions = samples.select(
        "is_random", F.explode(_transition_indices(F.col("token"))).alias("step")
    ).dropna()
    counts = Counter(
        {
            (label, index): n
            for label, index, n in transitions.groupBy("is_random", "step")
            .count()
            .collect()
        }
    )
    totals = Counter()
    for (label, index), n in counts.items():
        totals[label, index // _NUM_STATES] += n

    def transition_prob(label: bool, index: int) -> float:
        return (counts[label, index] + smoothing) / (
            totals[label, index // _NUM_STATES] + smoothing * _NUM_STATES
        )

    return TokenModel(
        tuple(
            math.log2(transition_prob(True, index) / transition_prob(False, index))
            for index in range(_NUM_STATES**2)
        )
    )


def generate_labelled_tokens(
    docs: DataFrame,
    *,
    text: str = "text",
    num_generated: int = 20_000,
    max_sample_docs: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Generate ``token, is_random`` training samples for a corpus with no hand-labelled data.

    Produces ``num_generated`` random strings in common key encodings, and the same number of identifiers built from
    common programming words. Additional identifiers are built from the words of at most ``max_sample_docs``
    documents, so that long words in the corpus's own languages are not classified as random.
    """
    spark = docs.sparkSession
    sampled = bounded_sample(
        docs.select(text_or_empty(text).alias("text")), F.col("text"), max_sample_docs
    )
    trigrams = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[a-z]{2,30} [a-z]{2,30} [a-z]{2,30}(?!\S)"), 0
    )
    phrases = sampled.select(F.explode(trigrams).alias("phrase")).union(
        _generate_identifier_phrases(spark, num_generated, seed)
    )
    identifiers = phrases.select(
        _format_identifier(F.col("phrase")).alias("token"),
        F.lit(False).alias("is_random"),
    )
    return identifiers.union(
        spark.range(num_generated).select(
            _random_string(F.col("id"), seed), F.lit(True)
        )
    )


def secret_spans(
    text: Column, model: TokenModel, min_bits: float = 10.0, *, with_names: bool = False
) -> Column:
    """Return the secrets in a non-null text as an array of ``kind, start, end``, sorted by start and then by kind.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Spans of different kinds may overlap.

    - ``assign``: a value of 12 or more characters that is assigned to a password, secret, token or API key.
      ``with_names`` extends the span to the full match, from the name to the end of the value.
    - ``access``: ``AKIA`` followed by 14 or more uppercase letters and digits.
    - ``hex``: a run of 16 or more lowercase hex digits.
    - ``random``: a token with at least ``MIN_TOKEN_LENGTH`` characters, ``MIN_DISTINCT_CHARS`` distinct characters
      and a log-likelihood ratio of ``min_bits`` or more, unless a pattern already matched exactly that span.
    """

    def looks_random(token: Column) -> Column:
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(token, ""))) >= MIN_DISTINCT_CHARS
        )
        return has_enough_distinct_chars & (model.log_ratio(token) >= min_bits)

    def has_min_length(value: Column) -> Column:
        return F.length(value) >= _MIN_ASSIGNED_LENGTH

    pattern_spans = F.array(
        _find_match_spans(
            text, _ASSIGNMENT_PATTERN, group=2, accept=has_min_length, whole=with_names
        ),
        _find_match_spans(text, _ACCESS_KEY_PATTERN),
        _find_match_spans(text, _HEX_PATTERN),
    )
    model_spans = _find_match_spans(text, _TOKEN_PATTERN, accept=looks_random)
    spans_by_kind = let(
        pattern_spans,
        lambda matched: F.array_append(
            matched, F.array_except(model_spans, F.flatten(matched))
        ),
    )

    def unpack_span(packed: Column, kind: Column) -> Column:
        start = F.shiftright(packed, 32).cast("int")
        end = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))

    def resolve_kind_name(span: Column) -> Column:
        kind = F.get(F.lit(list(SECRET_KINDS)), span.kind)
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    spans = F.transform(
        spans_by_kind,
        lambda packed_spans, kind: F.transform(
            packed_spans, lambda packed: unpack_span(packed, kind)
        ),
    )
    return F.transform(F.sort_array(F.flatten(spans)), resolve_kind_name)


def find_secrets(
    docs: DataFrame,
    model: TokenModel,
    *,
    text: str = "text",
    min_bits: float = 10.0,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column containing the spans from :func:`secret_spans`.

    Texts are never truncated, and a null or empty text has no spans. Rows are scanned independently, so duplicate
    rows get the same results and empty input gives empty output. Other columns pass through unchanged, including
    nulls; an existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets",
        secret_spans(text_or_empty(text), model, min_bits, with_names=with_names),
    )


def redact_secrets(
    docs: DataFrame,
    model: TokenModel,
    *,
    text: str = "text",
    min_bits: float = 10.0,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in the text column with ``mask``, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    original = quoted_col(text)

    def redact(spans: Column) -> Column:
        max_ends = _prefix_scan(spans.end, F.greatest)
        state = F.struct(F.split(original, "").alias("chars"), max_ends.alias("reach"))
        return F.when(
            F.size(spans) > 0,
            let(state, lambda s: _mask_spans(s.chars, spans, s.reach, mask)),
        )

    return docs.withColumn(
        text,
        F.coalesce(
            let(secret_spans(text_or_empty(text), model, min_bits), redact), original
        ),
    )


def _mask_spans(chars: Column, spans: Column, max_ends: Column, mask: str) -> Column:
    """Replace the spans with ``mask``. ``max_ends`` is the running maximum of the span end offsets.

    The text is sliced as a character array, which allows constant-time access by offset.
    """

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(chars, start + 1, end - start), "")

    def render_gap_and_mask(span: Column, i: Column) -> Column:
        prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
        return F.when(
            (i == 0) | (span.start > prev_end),
            F.concat(slice_text(prev_end, span.start), F.lit(mask)),
        )

    return F.concat(
        F.array_join(F.transform(spans, render_gap_and_mask), ""),
        slice_text(F.element_at(max_ends, -1), F.size(chars)),
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int = 0,
    accept: Callable[[Column], Column] | None = None,
    whole: bool = False,
) -> Column:
    """Return the span of capture group ``group`` in each accepted match, packed as ``start << 32 | end``.

    The group must be at the end of the match. With ``whole``, the group only determines whether a match is accepted,
    and the span covers the full match.

    Spark returns matches but not their offsets. These are derived from the lengths of the matches and of the gaps
    between them, which are computed only if the text has an accepted match.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), group)
    lengths = F.transform(
        values,
        lambda value: (
            F.when(accept(value), F.length(value)) if accept else F.length(value)
        ),
    )
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    offset_deltas = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )
    ends = _prefix_scan(
        offset_deltas.cast("array<long>"),
        lambda end, prev: end + F.coalesce(prev, F.lit(0)),
    )

    def get_match_length(length: Column, match: Column) -> Column:
        return F.when(length.isNotNull(), F.length(match))

    def pack_spans(lengths: Column) -> Column:
        span_lengths = (
            F.zip_with(lengths, matches, get_match_length) if whole else lengths
        )
        packed_spans = F.zip_with(
            ends, span_lengths, lambda end, length: F.shiftleft(end - length, 32) + end
        )
        return F.when(
            F.array_max(lengths).isNotNull(), F.array_compact(packed_spans)
        ).otherwise(F.array().cast("array<long>"))

    return let(lengths, pack_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in O(n log n). ``combine`` receives null for indices before the start.

    Appending to an array copies it, so a naive fold would be quadratic in the number of matches in a text.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals, lambda total, i: combine(total, F.get(totals, i - stride))
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def _transition_indices(token: Column) -> Column:
    """Return, for each character, the index of the transition from the previous state to that character's state."""
    states = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char)
    )

    def encode_transitions(state_seq: Column) -> Column:
        return F.transform(
            state_seq,
            lambda state, i: F.coalesce(F.get(state_seq, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    return let(states, encode_transitions)


def _random_choice(choices: list[Column], selector: Column) -> Column:
    return F.get(F.array(*choices), F.pmod(selector, len(choices)).cast("int"))


def _random_string(row_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(seed), row_id), 384)
    base64 = F.base64(F.unhex(digest))
    encodings = [
        base64,
        F.translate(base64, "+/", "-_"),
        F.regexp_replace(base64, "[+/]", ""),
        F.regexp_replace(base64, "[^a-z0-9]", ""),
        F.regexp_replace(base64, "[^A-Z0-9]", ""),
        _random_choice([digest, F.upper(digest)], F.hash(digest)),
    ]
    return F.left(_random_choice(encodings, row_id), F.lit(40))


def _generate_identifier_phrases(
    spark: SparkSession, count: int, seed: int
) -> DataFrame:
    vocabulary = F.split(F.lit(" ".join(_IDENTIFIER_WORDS)), " ")
    word_indices = [
        F.pmod(
            F.xxhash64("id", F.lit(position), F.lit(seed)), len(_IDENTIFIER_WORDS)
        ).cast("int")
        for position in range(4)
    ]
    return spark.range(count).select(
        F.concat_ws(" ", *[F.get(vocabulary, index) for index in word_indices])
    )


def _format_identifier(phrase: Column) -> Column:
    """Join lowercase words using a common naming convention, sometimes appending a year or version number."""
    bucket = F.pmod(F.hash(phrase), 40)
    suffix = F.when(bucket < 4, F.pmod(F.crc32(phrase.cast("binary")), 50) + 1980).when(
        bucket < 10, bucket - 3
    )
    words = F.concat_ws(" ", phrase, suffix)
    pascal_case = F.replace(F.initcap(words), F.lit(" "))
    styles = [
        F.replace(words, F.lit(" "), F.lit(separator))
        for separator in ("_", "-", "/", "")
    ]
    camel_case = F.concat(F.left(words, F.lit(1)), F.substr(pascal_case, F.lit(2)))
    return _random_choice(
        [*styles, F.upper(styles[0]), pascal_case, camel_case], F.xxhash64(phrase)
    )
