"""Byte-level BPE encoding and decoding, producing the same ids as applying a tokenizer's merges sequentially.

The encoder does not apply merges directly. A token sequence is the BPE encoding of its bytes if and only if every
adjacent pair is *compatible*, meaning that BPE would encode the pair's bytes as those same two tokens. The encoder
greedily takes the longest match at each position, found with an Aho-Corasick automaton, and backtracks to shorter
tokens when a pair is incompatible. Dead-end positions are never retried, so the runtime is linear in the text length.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.functions.columns import (
    quoted_col,
    with_pushdown_barrier,
    unique_column_name,
)
from graphkiln.llm.tables import make_arrow_udf, text_or_empty

_NUM_BYTE_TOKENS = 256
# The encoder caches new pre-tokens and token pairs up to the first limit (about 100 MB). Frequent entries appear
# early, so the full caches are kept until the second limit, then cleared in case the input distribution has shifted.
_REMEMBERED_TOKENS = 1_500_000
_TOKENS_BEFORE_FORGETTING = 20_000_000

# Byte-level pre-tokenization regex, with placeholders for Unicode properties. Tokens never span pre-token boundaries.
_PRETOKENIZER_TEMPLATE = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{Space}{L}{N}]+|[{Space}]+(?![^{Space}])|[{Space}]+"
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Letters and digits added after Unicode 16. The tokenizers library does not recognize them and treats them as symbols.
_RECENT_UNICODE_CHARS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary indexed by *rank*: the 256 byte tokens, followed by one token per merge in merge order.

    ``halves`` holds the pair of ranks joined by each merge, ``ids`` maps each rank to its public token id, and
    ``specials`` maps special tokens, which are never split, to their ids.
    """

    halves: list[tuple[int, int]]
    ids: list[int]
    specials: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config.get("added_tokens") or []
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ranks = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        merge_pairs = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"{path}: the merge of {left!r} and {right!r} must make a new token of earlier ones"
                )
            merge_pairs.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        return cls(
            merge_pairs,
            [model["vocab"][token] for token in ranks],
            {x["content"]: x["id"] for x in added_tokens},
        )


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Tokenize the text column into ``token_ids``, without truncating, padding or inserting special tokens.

    Special tokens that appear in the text are mapped to their ids. There is no length limit, and null or empty text
    yields an empty array. Rows are encoded independently without a shuffle, so duplicate rows get identical results
    and empty input yields empty output. Other columns pass through unchanged, including nulls; an existing
    ``token_ids`` column is overwritten.
    """
    encoded = _apply_codec(
        docs_df.sparkSession, Encoder, vocabulary, text_or_empty(text), "array<int>"
    )
    return docs_df.withColumn("token_ids", with_pushdown_barrier(encoded))


def decode_ids(
    docs_df: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, including special tokens, into a ``decoded`` text column.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    Rows and other columns are handled as in :func:`encode_texts`.
    """
    decoded = _apply_codec(
        docs_df.sparkSession, Decoder, vocabulary, quoted_col(token_ids), "string"
    )
    return docs_df.withColumn("decoded", decoded)


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply the equivalent of :func:`encode_texts` followed by :func:`decode_ids` in a single Python UDF."""
    result_struct = _apply_codec(
        docs_df.sparkSession,
        _build_round_trip_codec,
        vocabulary,
        text_or_empty(text),
        "ids array<int>, text string",
    )
    temp_col = unique_column_name(docs_df, "both")
    output_cols = {"token_ids": F.col(temp_col).ids, "decoded": F.col(temp_col).text}
    return (
        docs_df.withColumn(temp_col, result_struct)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _build_round_trip_codec(
    vocabulary: Vocabulary,
) -> Callable[[str], tuple[np.ndarray, str]]:
    encode = Encoder(vocabulary)
    decode = Decoder(vocabulary)
    return lambda text: (ids := encode(text), decode(ids))


def _apply_codec(
    spark: SparkSession,
    build: Callable,
    vocabulary: Vocabulary,
    values: Column,
    result_type: str,
) -> Column:
    """Apply an encoder or decoder as a UDF, building it once per worker and caching it in the broadcast value."""
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": vars(vocabulary)})

    def convert(value):
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = build(
                Vocabulary(**broadcast_state.value["vocabulary"])
            )
        return broadcast_state.value["built"](value)

    return make_arrow_udf(spark, convert, result_type)(values)


class Encoder(dict):
    """Callable that encodes text to token ids. The underlying dict is a bounded cache of packed ids by pre-token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids, self._worked_out = vocabulary.ids, 0
        self._halves = [None] * _NUM_BYTE_TOKENS + vocabulary.halves
        self._merged: list[dict[int, int]] = [{} for _ in self._halves]
        for rank, (left, right) in enumerate(vocabulary.halves, _NUM_BYTE_TOKENS):
            self._merged[left][right] = rank
        # Compatibility cache by left and right token. Filled lazily, as there are too many pairs to precompute.
        self._fits: list[dict[int, bool]] = [{} for _ in self._halves]
        token_strings = [token.decode("latin-1") for token in _token_bytes(vocabulary)]
        self._lengths = [len(token_string) for token_string in token_strings]

        # A token is reachable only if BPE encodes its bytes as that same token.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        reachable_ranks = set()
        for rank, merge_pair in enumerate(self._halves):
            if (
                merge_pair is None
                or reachable_ranks.issuperset(merge_pair)
                and self._compatible(*merge_pair, rank)
            ):
                reachable_ranks.add(rank)
                self._automaton.add_word(token_strings[rank], rank)
        self._automaton.make_automaton()
        self._shorter = [
            self._longest_proper_prefix(token_string) for token_string in token_strings
        ]

        self._specials = {
            text: array("i", [id_]).tobytes()
            for text, id_ in vocabulary.specials.items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Non-BMP letters are rare and make the regex much slower, so keep a BMP-only variant. Letters end at plane 3.
        self._plain_piece = _compile_pretokenizer(0x10000)
        self._any_piece = _compile_pretokenizer(0x40000)

    def __call__(self, text: str) -> np.ndarray:
        packed_ids = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                packed_ids.append(self._specials[segment])
            else:
                pretokenizer = (
                    self._any_piece
                    if _NON_BMP_PATTERN.search(segment)
                    else self._plain_piece
                )
                packed_ids.append(
                    b"".join(map(self.__getitem__, pretokenizer.findall(segment)))
                )
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def __missing__(self, pretoken: str) -> bytes:
        ranks = self._backtrack(pretoken.encode().decode("latin-1"))
        packed_ids = array("i", [self._ids[rank] for rank in ranks]).tobytes()
        self._worked_out += len(ranks)
        if self._worked_out <= _REMEMBERED_TOKENS:
            self[pretoken] = packed_ids
        elif self._worked_out > _TOKENS_BEFORE_FORGETTING:
            self._worked_out = 0
            for cache in (self, *self._fits):
                cache.clear()
        return packed_ids

    def _backtrack(self, pretoken: str) -> list[int]:
        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._fits
        longest_match = [0] * (len(pretoken) + 1)
        for last_index, rank in self._automaton.iter(pretoken):
            longest_match[last_index + 1 - lengths[rank]] = rank

        dead_end = bytearray(len(pretoken) + 1)
        tokens, start, token = [], 0, longest_match[0]
        while start < len(pretoken):
            end = start + lengths[token]
            is_compatible = pair_cache[tokens[-1]].get(token) if tokens else True
            if is_compatible is None:
                is_compatible = self._compatible(tokens[-1], token, len(pair_cache))
                if self._worked_out + len(tokens) <= _REMEMBERED_TOKENS:
                    pair_cache[tokens[-1]][token] = is_compatible
            if is_compatible and not dead_end[end]:
                tokens.append(token)
                start, token = end, longest_match[end]
            elif token >= _NUM_BYTE_TOKENS:
                token = longest_prefix[token]
            else:
                dead_end[start] = True
                token = tokens.pop()
                start -= lengths[token]
        return tokens

    def _compatible(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below ``rank_limit`` applies across the boundary between two tokens.

        Undoes the merges along the boundary in reverse order and looks up each resulting boundary pair. A pair would
        be merged if its merge precedes the one just undone; ties go to the leftmost occurrence.
        """
        merge_ranks = self._merged
        merge_pairs = self._halves
        while merge_ranks[left].get(right, rank_limit) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                rank_limit = right + 1
                right = merge_pairs[right][0]
        return False

    def _longest_proper_prefix(self, token_string: str) -> int | None:
        ranks = (
            self._automaton.get(token_string[:end], None)
            for end in range(len(token_string) - 1, 0, -1)
        )
        return next((rank for rank in ranks if rank is not None), None)


class Decoder:
    """Callable that decodes token ids to text, using a contiguous byte buffer and an offset table indexed by id."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = dict(zip(vocabulary.ids, _token_bytes(vocabulary)))
        bytes_by_id |= {id_: text.encode() for text, id_ in vocabulary.specials.items()}
        tokens = [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
        self._buffer = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = np.cumsum([0, *map(len, tokens)])

    def __call__(self, ids: np.ndarray | None) -> str:
        if ids is None:
            return ""
        valid_ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)].astype(np.intp)
        ends = self._offsets[valid_ids + 1]
        lengths = ends - self._offsets[valid_ids]
        byte_indices = np.repeat(ends - np.cumsum(lengths), lengths)
        byte_indices += np.arange(len(byte_indices))
        return self._buffer[byte_indices].tobytes().decode(errors="replace")


def _compile_pretokenizer(num_code_points: int) -> re.Pattern:
    """Compile the pre-tokenizer for code points below ``num_code_points``. Uses ``re``, twice as fast as ``regex``."""
    supported_chars = re.sub(
        _RECENT_UNICODE_CHARS, "\0", "".join(map(chr, range(num_code_points)))
    )
    runs = {
        name: regex.findall(rf"\p{{{name}}}+", supported_chars)
        for name in ("L", "N", "Space")
    }
    return re.compile(
        _PRETOKENIZER_TEMPLATE.format(
            **{
                name: "".join(f"{run[0]}-{run[-1]}" for run in runs[name])
                for name in runs
            }
        )
    )


def _token_bytes(vocabulary: Vocabulary) -> list[bytes]:
    tokens = [bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)]
    for left, right in vocabulary.halves:
        tokens.append(tokens[left] + tokens[right])
    return tokens


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in tokenizer files: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(_NUM_BYTE_TOKENS, 2 * _NUM_BYTE_TOKENS))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(_NUM_BYTE_TOKENS)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config.get("added_tokens") or []:
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    return (
        model.get("type", "BPE") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
