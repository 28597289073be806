"""Tests for TransformerEncoder using a synthetic ONNX model with predictable outputs.

The model uses an identity embedding matrix, so a mean-pooled vector holds the relative frequency
of each token in the text. Dropping a token or including padding changes the result.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from moodline import TransformerEncoder
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "good", "bad", "day"]
TEXTS = ["GOOD day", "good day", "good day", "", None, "odd bad", "good " * 700 + "bad"]


def encode_protobuf_field(field_number, value):
    """Encode a protobuf field. Integer values and byte lengths must be below 2 ** 14."""
    varint_value = value if isinstance(value, int) else len(value)
    varint = bytes(
        [varint_value]
        if varint_value < 128
        else [varint_value % 128 + 128, varint_value // 128]
    )
    if isinstance(value, int):
        return bytes([field_number * 8]) + varint
    return bytes([field_number * 8 + 2]) + varint + value


def build_onnx_gather_model(vocab_size):
    """Build an ONNX model with one Gather node. Type codes: 1 is float, 6 int32 and 7 int64."""

    def encode_value_info(name, element_type):
        return encode_protobuf_field(1, name) + encode_protobuf_field(
            2, encode_protobuf_field(1, encode_protobuf_field(1, element_type))
        )

    node = (
        encode_protobuf_field(1, b"table")
        + encode_protobuf_field(1, b"input_ids")
        + encode_protobuf_field(2, b"states")
        + encode_protobuf_field(4, b"Gather")
    )
    embedding_table = (
        encode_protobuf_field(1, vocab_size) * 2
        + encode_protobuf_field(2, 1)
        + encode_protobuf_field(8, b"table")
    )
    embedding_table += encode_protobuf_field(
        9, np.eye(vocab_size, dtype="<f4").tobytes()
    )
    graph = (
        encode_protobuf_field(1, node)
        + encode_protobuf_field(2, b"lookup")
        + encode_protobuf_field(5, embedding_table)
    )
    for name, element_type in {
        b"input_ids": 7,
        b"attention_mask": 7,
        b"token_type_ids": 6,
    }.items():
        graph += encode_protobuf_field(11, encode_value_info(name, element_type))
    return (
        encode_protobuf_field(1, 8)
        + encode_protobuf_field(
            7, graph + encode_protobuf_field(12, encode_value_info(b"states", 1))
        )
        + encode_protobuf_field(8, encode_protobuf_field(2, 13))
    )


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("transformer")
    (model_dir / "model.onnx").write_bytes(build_onnx_gather_model(len(VOCABULARY)))
    token_to_id = {token: token_id for token_id, token in enumerate(VOCABULARY)}
    tokenizers.BertWordPieceTokenizer(token_to_id, lowercase=False).save(
        str(model_dir / "tokenizer.json")
    )
    return str(model_dir)


@pytest.fixture(scope="module")
def texts(spark):
    return create_local_df(
        spark, [(text,) for text in TEXTS], "spoken_words string"
    ).coalesce(2)


def compute_token_frequencies(text, max_tokens):
    words = [
        word if word in VOCABULARY else "[UNK]" for word in (text or "").lower().split()
    ]
    num_windows = max(1, math.ceil(len(words) / (max_tokens - 2)))
    tokens = words + ["[CLS]", "[SEP]"] * num_windows
    return [tokens.count(token) / len(tokens) for token in VOCABULARY]


@pytest.mark.parametrize(("max_tokens", "batch_tokens"), [(512, 8192), (8, 20), (8, 1)])
def test_encodes_without_truncation_across_batch_sizes(
    texts, model_folder, max_tokens, batch_tokens
):
    encoded_df = TransformerEncoder(model_folder, max_tokens, batch_tokens).transform(
        texts
    )
    assert_rows(
        encoded_df,
        [(text, compute_token_frequencies(text, max_tokens)) for text in TEXTS],
    )


def test_save_and_load_preserves_params_and_model(texts, model_folder, folder):
    PipelineModel([TransformerEncoder(model_folder, pooling="first")]).save(folder)
    loaded_pipeline = PipelineModel.load(folder)
    assert loaded_pipeline.stages[0].files_folder.startswith(folder)
    cls_embedding = [float(token == "[CLS]") for token in VOCABULARY]
    assert_rows(
        loaded_pipeline.transform(texts), [(text, cls_embedding) for text in TEXTS]
    )


def test_encodes_single_text(spark, model_folder):
    single_row_df = create_local_df(spark, [("Bad day",)], "spoken_words string")
    encoded_df = TransformerEncoder(model_folder).transform(single_row_df)
    assert_rows(encoded_df, [("Bad day", compute_token_frequencies("bad day", 512))])


def test_rejects_invalid_pooling_and_missing_model(texts, tmp_path):
    with pytest.raises(ValueError, match="pooling"):
        TransformerEncoder(str(tmp_path), pooling="max")
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        TransformerEncoder(str(tmp_path)).transform(texts)
