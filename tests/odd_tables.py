"""Edge-case test tables. All names and lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.sources.schemas import TABLE_SCHEMAS

TEXTS = [
    "",
    " ",
    "'",
    "' '",
    "?!",
    "Good, GOOD; good!",
    "Good, GOOD; good!",
    "Good. GOOD: good?",
    "  good-bad  ",
    "He'll be ill, I'll say: don't like it",
    "bad\tbad\nbad\x0bbad\fbad\rbad\r\n",
    "good day don’t like it",
    "🙂🙂 🙂🙂🙂 (🙂good🙂) *great*...",
    "ЗЛО Éclair éclair ペポニ 42 x2y",
    'She said "can\'t stand it", not good not good not',
    "ha ha ha ha",
    "back\\slash ${price} meh",
    "the and",
    "--'-- like... sad",
    "love " * 3000 + "awful",
]
SPEAKERS = ["Ada", "ada", " Ada", "", "Bo", "Zoë", "Ada"]

LEXICON = {
    "good": 3,
    "great": 3,
    "love": 3,
    "like": 2,
    "meh": 0,
    "sad": -2,
    "bad": -3,
    "awful": -5,
    "hell": -4,
    "ill": -2,
    "зло": -3,
    "éclair": 1,
    "🙂🙂🙂": 2,
    "🙂🙂": 1,
    "back\\slash": 1,
    "${price}": -1,
    "the": 5,
    "Day": 2,
    "day ": 2,
    "not good": -2,
    "can't stand": -3,
    "ha-ha": 2,
    "never said at all": 1,
}
STOP_WORDS = ["the", "and", "it", "not", "be", "she", "don't", "he'll", "i"]

RECORDS = [
    "raw_character_text,spoken_words",
    "",
    "Ada,good day",
    "Ada,good day",
    '"Bo, Jr.","He said ""great"", love"',
    " Ada , bad \\",
    '"",bad',
    "Ada,",
    ",",
    "one field",
    "three,fields,good",
    'Ada,"unclosed good',
    'Ada,stray " good',
    'Ada,"closed" good',
    'Ada,""""',
    '"raw_character_text","spoken_words"',
    'Ada,"' + 'sad ""so"" ' * 3000 + '"',
]
LEXICON_LINES = [
    "good,1",
    "good\t5",
    "bad\t-3",
    "day,0",
    "said,-0",
    "like,4",
    "sad,-4",
    "Love,2",
    " great,3",
    "",
    ",2",
    "love",
    "love,",
    "love,6",
    "love,2.5",
    "love,+2",
    "love,2,x",
    "love,2\n",
    "love; 2",
]

_START_TIMESTAMP = datetime(2024, 1, 31, 23, 30, tzinfo=timezone.utc)
_FIXED_TABLES = (
    "lexicon",
    "lexicon_lines",
    "stop_words",
    "model_vectors",
    "model_classes",
)


def _build_dialogue_rows() -> list[tuple]:
    lines = [(SPEAKERS[i % len(SPEAKERS)], text) for i, text in enumerate(TEXTS * 2)]
    lines += [(None, "good"), ("Bo", None), (None, None)]
    lines += [("Mute", "?!"), ("Plain", "wooden table")]
    return [
        (i, *line, _START_TIMESTAMP + timedelta(days=i % 4 * 29))
        for i, line in enumerate(lines)
    ]


def _build_labelled_line_rows() -> list[tuple]:
    labels = [("positive", "positive"), ("negative", "negative")]
    return [(i, text, *labels[i % 2]) for i, text in enumerate(TEXTS * 2)]


def _build_encoded_line_rows() -> list[tuple]:
    def build_annotation(vector: list | None) -> dict:
        return {
            "annotator_type": "sentence",
            "begin_at": 0,
            "end_at": 1,
            "embeddings": vector,
        }

    vectors = np.random.default_rng(1).normal(size=(30, 48)).round(2).tolist()
    outputs = [[build_annotation(vector)] for vector in vectors]
    outputs += [
        None,
        [],
        [None],
        [build_annotation(None)],
        [build_annotation([]), build_annotation(vectors[0])],
    ]
    outputs += [
        [build_annotation([invalid_value] * 48)]
        for invalid_value in (None, float("inf"))
    ]
    outputs += [[build_annotation(vector) for vector in vectors[:4]]]
    labels = [
        ("positive", "positive"),
        ("negative", "negative"),
        ("negative", "neutral"),
    ]
    return [
        (i, TEXTS[i % len(TEXTS)], *labels[i % 3], output)
        for i, output in enumerate(outputs)
    ]


def _build_scoring_request_rows() -> list[tuple]:
    requests = [(text, model) for text in [*TEXTS, None] for model in ("w2v", "bert")]
    requests += [("good", model) for model in (None, "", "W2V", "w2v ", "other")]
    delays = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(3),
    ]
    rows = []
    for i, request in enumerate(requests):
        sent_at = _START_TIMESTAMP + timedelta(minutes=7 * i)
        rows.append(
            (i, *request, None if i == 11 else sent_at, sent_at + delays[i % 4])
        )
    return rows + rows[::5] + rows[::10]


def _build_model_rows() -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(2)
    words = [
        "good",
        "great",
        "love",
        "like",
        "sad",
        "bad",
        "awful",
        "the",
        "dont",
        "ll",
        "зло",
    ]
    vectors, classes = [], []
    for model, dim, labels in (
        ("w2v", 4, ["positive", "negative"]),
        ("bert", 6, ["neutral", "positive", "negative"]),
    ):
        embeddings = {word: rng.integers(-64, 64, dim) / 64 for word in words}
        embeddings |= {
            "meh": np.zeros(dim),
            "twin": embeddings["good"],
            "scaled": embeddings["good"] * 3,
        }
        vectors += [
            (model, word, vector.tolist()) for word, vector in embeddings.items()
        ]
        # With equal intercepts, all classes tie on texts with no in-vocabulary words.
        classes += [
            (model, index, label, 0.5, rng.normal(size=dim).tolist())
            for index, label in enumerate(labels)
        ]
    return vectors, classes[::-1]


def _build_holdout_prediction_rows() -> list[tuple]:
    predictions = [
        ("two", "positive", "positive", [0.0, 1.0]),
        ("two", "positive", "positive", [0.4, 0.6]),
        ("two", "negative", "positive", [0.4, 0.6]),
        ("two", "negative", "negative", [0.999995, 0.000005]),
        ("two", "positive", None, [0.7, 0.3]),
        ("two", None, "negative", [0.876545, 0.123455]),
        ("two", "negative", "negative", None),
        ("one class", "positive", "positive", [1e-9, 1 - 1e-9]),
        ("three", "neutral", "negative", [0.5, 0.0, 0.5]),
        ("three", "Positive", "positive", [0.2, 0.5, 0.3]),
        ("three", "positive", "negative", [0.6, 0.1, 0.3]),
        ("failed", None, None, None),
    ]
    return [(i, *row) for i, row in enumerate(predictions)]


def write(folder: Path, empty: bool = False) -> str:
    """Write all tables as Parquet. If ``empty`` is set, only word lists and models have rows."""
    vectors, classes = _build_model_rows()
    tables = {
        "dialogue": _build_dialogue_rows(),
        "dialogue_csv": [
            (i, f"episode_{i // 9}.csv", line) for i, line in enumerate(RECORDS)
        ],
        "lexicon": list(LEXICON.items()),
        "lexicon_lines": list(enumerate(LEXICON_LINES, start=1))[::-1],
        "stop_words": [(word,) for word in STOP_WORDS],
        "labelled_lines": _build_labelled_line_rows(),
        "encoded_lines": _build_encoded_line_rows(),
        "scoring_requests": _build_scoring_request_rows(),
        "model_vectors": vectors,
        "model_classes": classes,
        "holdout_predictions": _build_holdout_prediction_rows(),
        "transformer_files": [],
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        rows_to_write = [] if empty and name not in _FIXED_TABLES else rows
        records = [dict(zip(schema.names, row, strict=True)) for row in rows_to_write]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
