"""Test every query on empty tables and on tables of mostly null or blank values."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.llm import queries
from moodline.llm.tables import CORPUS_SCHEMAS
from tests.helpers import collect_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES

SCORED_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    queries.bpe_round_trip: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.page_main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.benchmark_contamination: (
        "doc_id bigint, contaminated boolean, n_items bigint, n_matched bigint"
    ),
    queries.quality_scores: SCORED_SCHEMA,
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.repeated_passage_removal: (
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    ),
    queries.document_likelihoods: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    ),
    queries.toxicity_scores: SCORED_SCHEMA,
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.document_languages: (
        "doc_id bigint, held_out boolean, lang_pred string, score double, rejected boolean"
    ),
}
BLANK_TEXTS = [(0, None), (1, ""), (2, " "), (3, None), (3, None), (4, "")]
DEGENERATE_ROWS = {
    "documents": [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in BLANK_TEXTS
    ],
    "labels": [(0, 1, 1), (1, 0, 0), (2, 1, 1), (3, 0, 0), (3, 0, 0), (4, None, None)],
    "benchmark": [(None, None), (1, "")],
    "pages": [(page_id, "", text) for page_id, text in BLANK_TEXTS],
    "embeddings": [
        *((i, []) for i in range(len(BLANK_TEXTS) + 1)),
        (100, None),
        (200, [None]),
    ],
}


@pytest.fixture(scope="module", params=[0, len(BLANK_TEXTS)], ids=["empty", "hollow"])
def data(request, tmp_path_factory):
    """Write the test tables and return their folder and the row count expected from each query."""
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in DEGENERATE_ROWS.items():
        schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[name]))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows if request.param
        ]
        table = pa.Table.from_pylist(records, schema)
        for extra_column in [*CONFLICTING_COLUMN_NAMES, "held_out"]:
            table = table.append_column(extra_column, pa.repeat("clash", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder), request.param


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_no_nulls(spark, data, query):
    folder, n_rows = data
    result_df = query(spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    rows = collect_rows(result_df)
    assert len(rows) == n_rows and not any(None in row for row in rows)
