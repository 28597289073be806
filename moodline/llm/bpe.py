"""Byte-pair encoding and decoding (Sennrich et al. 2016) with an existing ``tokenizer.json``.

The symbols of many words lie in one flat array. In each merge round, every word's lowest-ranked
pair is merged; ranks come from a binary search over the sorted pair keys. Nothing is shuffled.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from moodline.llm.arrays import (
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    run_start_mask,
)
from moodline.llm.batches import Columns, map_texts, passthrough_columns
from moodline.llm.words import (
    SPACE,
    WordCache,
    distinct,
    from_bytes,
    is_whitespace,
    raw_bytes,
)

# The split pattern that the file format implies for a plain ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The normalizer and split pattern of tokenizers that lowercase text and drop whitespace.
_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's text and return the ``keep`` columns plus ``token_ids``.

    No tokens are added, and there is no padding or truncation. Special tokens in the text map to
    their ids. Null and empty texts produce an empty list. Rows are processed independently, so
    duplicate rows and null ids pass through and empty input returns no rows. ``token_ids`` replaces
    any ``keep`` column of the same name.
    """
    cache = WordCache(tokenizer.encode)

    def encode_batch(texts: pa.Array) -> Columns:
        chunks, offsets = _split_into_chunks(texts)
        id_lists, indices = cache(chunks)
        return [_concatenate_lists(id_lists.take(indices), offsets)]

    return map_texts(docs, encode_batch, "token_ids array<int>", text_col, keep)


def decode(
    df: DataFrame,
    tokenizer: BpeTokenizer,
    ids_col: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids and return the ``keep`` columns plus ``decoded_text``.

    Special tokens are included in the output, null and unknown ids are skipped, and a null list
    decodes to an empty string.
    """
    keep = passthrough_columns(keep, ["decoded_text"])
    schema = StructType(
        [*df.select(*keep).schema, StructField("decoded_text", StringType())]
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(keep).append_column(
                "decoded_text", tokenizer.decode(batch[ids_col])
            )

    input_cols = dict.fromkeys([*keep, ids_col])
    return df.select(*(col(name).alias(name) for name in input_cols)).mapInArrow(
        decode_batches, schema
    )


class BpeTokenizer:
    """A byte-level BPE tokenizer, loaded from the JSON format of the ``tokenizers`` library.

    Two layouts are supported: lossless byte-level BPE, and BPE on lowercased words with whitespace
    dropped. Any other layout is rejected rather than approximated.
    """

    def __init__(self, description: dict) -> None:
        model = description["model"]
        added_tokens = description["added_tokens"]
        self._folds = _is_word_level_layout(description)
        self._pattern = regex.compile(
            _WORD_PATTERN if self._folds else _BYTE_LEVEL_PATTERN
        )
        self._merges = _MergeTable(model)

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special_ids).items()
        }
        id_to_bytes = {
            token_id: token.encode() for token_id, token in id_to_token.items()
        }
        if description["decoder"] is not None:
            char_to_byte = {
                character: byte for byte, character in enumerate(_byte_characters())
            }
            for token_id in id_to_token.keys() - self._special_ids.values():
                id_to_bytes[token_id] = bytes(
                    map(char_to_byte.get, id_to_token[token_id])
                )
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._separator = b" " if description["decoder"] is None else b""

    @classmethod
    def from_file(cls, path: str | Path) -> BpeTokenizer:
        """Read a local ``tokenizer.json``. Executors get the tokenizer from Spark."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        word_lists = [
            self._words(text) for text in texts.to_numpy(zero_copy_only=False)
        ]
        special_ids = pa.array(self._special_ids.values(), pa.int32())
        special_lists = to_list_array(special_ids, np.arange(len(special_ids) + 1))
        words, indices = distinct(
            pa.array(list(chain(self._special_ids, *word_lists)), pa.string())
        )
        id_lists = pa.concat_arrays(
            [special_lists, self._merges.encode(words[len(special_lists) :])]
        )
        return _concatenate_lists(
            id_lists.take(indices[len(special_lists) :]),
            lengths_to_offsets(list(map(len, word_lists))),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids. Tokens are joined with spaces if the file has no decoder."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        parts = self._special.split(text)
        words = self._plain_words(parts[0])
        for i in range(1, len(parts), 2):
            words += [parts[i], *self._plain_words(parts[i + 1])]
        return words

    def _plain_words(self, text: str) -> list[str]:
        if not self._folds:
            return self._pattern.findall(text)
        # The format lowercases one character at a time, so the final-sigma rule must not apply.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().lstrip(" ")
        return [text] if text.isalpha() else self._pattern.findall(text)


class _MergeTable:
    """The ranked merges of a BPE model, stored as sorted arrays."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.array(
            [vocab[symbol] for symbol in _byte_characters()], np.int32
        )
        self._final = np.array(
            [vocab[symbol + suffix] for symbol in _byte_characters()], np.int32
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

        # Merging all occurrences of a pair at once is valid only if it enables no earlier merge.
        creation_rank = np.full(max(vocab.values()) + 1, -1)
        creation_rank[self._merged] = np.arange(len(merges))
        if np.any(
            np.maximum(creation_rank[left], creation_rank[right])
            > np.arange(len(merges))
        ):
            raise ValueError("a merge uses a token that only a later merge makes")

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids, removing finished words from the array every round."""
        data, offsets = raw_bytes(words)
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[last_indices] = _NO_MERGE
        active = np.arange(len(words))
        lengths = np.diff(offsets)

        finished = [(active[:0], lengths[:0], symbols[:0])]
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            done = min_ranks == _NO_MERGE
            min_ranks = np.repeat(min_ranks, lengths)
            keep_mask = min_ranks != _NO_MERGE
            finished.append((active[done], lengths[done], symbols[~keep_mask]))

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & keep_mask)
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            keep_mask[merge_indices + 1], ranks[merge_indices] = False, -1
            active = active[~done]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            changed = np.flatnonzero((ranks[:-1] < 0) | (ranks[1:] < 0))
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
            ranks[np.cumsum(lengths) - 1] = _NO_MERGE

        order, lengths, symbols = map(np.concatenate, zip(*finished, strict=True))
        return to_list_array(symbols, lengths_to_offsets(lengths)).take(
            np.argsort(order)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return lookup_sorted(
            self._keys, self._ranks, left.astype(np.int64) << 32 | right, _NO_MERGE
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of consecutive positions (e.g. "aaaa")."""
    is_run_start = run_start_mask(positions - np.arange(len(positions)))
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) & 1 == 0
    ]


def _byte_characters() -> list[str]:
    """Return the vocabulary character for each byte. Visible Latin-1 bytes map to themselves."""
    fallback_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


def _is_word_level_layout(description: dict) -> bool:
    """Return True for the word-level layout and False for the lossless one; reject any other."""
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split = {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}}
    word_split |= {"behavior": "Removed", "invert": True}
    layout = (description["normalizer"], splits, byte_level.get("use_regex", True))
    word_layout = (
        {"type": "Sequence", "normalizers": _NORMALIZER_STEPS},
        [word_split],
        False,
    )
    added_tokens = description["added_tokens"]
    if (
        model["type"] != "BPE"
        or layout not in (word_layout, (None, [], True))
        or (byte_level.get("type"), byte_level.get("add_prefix_space"))
        != ("ByteLevel", False)
        or (description["decoder"] or byte_level)["type"] != "ByteLevel"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "only byte-level BPE, lossless or on lower-cased words, is supported"
        )
    return layout == word_layout


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each whitespace byte that is followed by a visible character.

    No token spans such a boundary. Chunks are mostly single words, so they repeat and cache well.
    """
    data, offsets = raw_bytes(texts)
    space_indices = np.flatnonzero(is_whitespace(data[:-1]))
    next_bytes = data[space_indices + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = (next_bytes > SPACE) & ~np.isin(
        next_bytes, _MULTIBYTE_SPACE_LEAD_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _concatenate_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
