"""Tests for BPE parity with the ``tokenizers`` library and lossless round trips."""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodline.llm import bpe, queries
from moodline.llm.tables import tokenizer_file
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, data_folder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, table

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "He'll say: it's 2024, isn't it?!  'TIS\n\n\nso \u2003 far  ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "a" * 1001 + " " + "!" * 777 + " " + "ha" * 500,
    generate_text(1, 1500).replace(" ", ""),
    generate_text(2, 60_000),
]


@cache
def both(name: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    path = tokenizer_file(name)
    return bpe.BpeTokenizer.from_file(path), Tokenizer.from_file(path)


def expected(name: str, text: str | None) -> tuple[list[int], str]:
    reference = both(name)[1]
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    encoded_df = bpe.encode(
        documents(spark, rows), both(name)[0], keep=["doc_id", "token_ids"]
    )
    decoded_df = bpe.decode(encoded_df, both(name)[0], keep=encoded_df.columns)
    assert_rows(decoded_df, [(doc_id, *expected(name, text)) for doc_id, text in rows])


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300)
@given(
    st.lists(st.text(st.sampled_from("ab ertinΣ's\n\u0301é1.\u00a0\u2003")), max_size=5)
)
def test_chunking_preserves_tokenization(name, texts):
    chunks, offsets = bpe._split_into_chunks(pa.array(texts, pa.string()))
    ids = bpe._concatenate_lists(both(name)[0].encode(chunks), offsets)
    assert ids.to_pylist() == [expected(name, text)[0] for text in texts]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_matches_reference_across_basic_multilingual_plane(name):
    characters = (
        c for c in map(chr, range(0x10000)) if unicodedata.category(c) not in "Cs Cn"
    )
    texts = [f"A{character}b.{character}1" for character in characters]
    tokenizer, reference = both(name)
    expected_ids = [
        enc.ids for enc in reference.encode_batch(texts, add_special_tokens=False)
    ]
    actual_ids = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, a, b in zip(texts, actual_ids, expected_ids, strict=True)
        if a != b
    ] == []


@settings(max_examples=100)
@given(st.lists(st.text(), max_size=5))
def test_byte_level_round_trip_is_lossless(texts):
    tokenizer = both(BYTES)[0]
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_decode_skips_invalid_token_ids(spark):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**6, 321]), (4, [127])]
    df = create_local_df(spark, rows, "doc_id bigint, token_ids array<int>")
    assert_rows(
        bpe.decode(df, both(WORDS)[0]), [(1, ""), (2, ""), (3, "a</w> b</w>"), (4, "Ã")]
    )
    assert both(BYTES)[0].decode(pa.array([[127]])).to_pylist() == ["\ufffd"]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(
        bpe.encode(documents(spark, []), both(WORDS)[0]), both(WORDS)[0]
    ).isEmpty()


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(tokenizer_file(BYTES)).read_text())
    with pytest.raises(ValueError, match="supported"):
        bpe.BpeTokenizer(config | {"normalizer": {"type": "NFKC"}})


def test_round_trip_query_matches_reference_digests(spark):
    folder, expected_rows = data_folder("sf0.01"), []
    for doc in table(folder, "documents"):
        ids, decoded = expected(WORDS, doc["text"])
        texts = " ".join(map(str, ids)), decoded
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected_rows.append((doc["doc_id"], len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, folder), expected_rows)
