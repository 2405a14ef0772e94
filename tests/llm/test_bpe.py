"""Tests for the backtracking BPE encoder, compared with the tokenizers library and a naive merge implementation."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from graphkiln.llm import bpe, queries
from graphkiln.llm.bpe import (
    Decoder,
    Encoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    round_trip,
)
from tests.llm.support import index_by_first_column, generate_text, read_sample_rows
from tests.support import collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def reference_bpe_encode(data: bytes, merges) -> list[int]:
    tokens = list(data)
    ranks = {pair: rank for rank, pair in enumerate(merges, 256)}
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranks
    ]:
        rank, i = min(candidates)
        tokens[i : i + 2] = [rank]
    return tokens


def test_encoder_matches_reference_on_random_vocabularies():
    rng = random.Random(4)
    for _ in range(60):
        token_texts, merges = {97: "a", 98: "b"}, []
        for _ in range(25):
            left, right = rng.choices(list(token_texts), k=2)
            if (
                merged := token_texts[left] + token_texts[right]
            ) not in token_texts.values() and len(merged) < 9:
                token_texts[256 + len(merges)] = merged
                merges.append((left, right))
        encode = Encoder(Vocabulary(merges, list(range(256 + len(merges))), {}))
        for _ in range(40):
            text = "".join(rng.choices("aab", k=rng.randrange(40)))
            assert encode(text).tolist() == reference_bpe_encode(text.encode(), merges)


def test_edge_case_texts_match_tokenizers_library_and_round_trip(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_TOKENS", 1000)
    monkeypatch.setattr(bpe, "_TOKENS_BEFORE_FORGETTING", 5000)
    rng = random.Random(5)
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\x00",
        "'s",
        "'S",
        "'ll",
        "'",
    ]
    fragments += ["a", "The", "7", "½", "<|endoftext|>", "<|endoftext", "!!"]
    fragments += ["é", "e\u0301", "日本語", "\U0001f33f", "\ufeff", "\ufffd", "\u088f"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    texts += [char * 100_000 for char in "a 0=\n"] + [
        "".join(rng.choices("abcde", k=100_000))
    ]
    texts.append(
        "".join(
            f"{chr(code)}'s "
            for code in range(0, 0x40000, 7)
            if not 0xD800 <= code < 0xE000
        )
    )
    encode = Encoder(vocabulary)
    decode = Decoder(vocabulary)
    for text in texts:
        ids = encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert decode(ids) == text


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, vocabulary, library):
    rng = random.Random(6)
    id_arrays = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(20)]
        for _ in range(200)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_arrays]
    inputs = [*id_arrays, None, [], [None, -1, 64, 2**31 - 1, 50256]]
    decoded_df = decode_ids(
        spark.createDataFrame([(ids,) for ids in inputs], "token_ids array<int>"),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        *expected,
        "",
        "",
        "a<|endoftext|>",
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, vocabulary):
    input_rows = [
        (None, None, "old", 1),
        (1, "", None, None),
        *[(2, generate_text(1, 100_000), "old", 3)] * 2,
    ]
    docs_df = spark.createDataFrame(
        input_rows, "doc_id long, text string, Token_Ids string, decoded int"
    )
    result_df = decode_ids(encode_texts(docs_df, vocabulary), vocabulary)
    assert result_df.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert collect_rows(result_df.select("doc_id", "decoded")) == [
        (row[0], row[1] or "") for row in input_rows
    ]
    assert collect_rows(round_trip(docs_df, vocabulary)) == collect_rows(result_df)
    assert collect_rows(encode_texts(docs_df.limit(0), vocabulary)) == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_data_matches_tokenizers_library(spark, sample_dir, library):
    rows_by_id = index_by_first_column(queries.bpe_round_trip(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        assert rows_by_id[doc["doc_id"]][1:] == (len(ids), *digests)
