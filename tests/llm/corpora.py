"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodline.llm.queries import duckdb_statement
from moodline.llm.tables import CORPUS_SCHEMAS
from moodline.sources.local_rows import create_local_df
from tests.helpers import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  two\twords\n",
    "no\u00a0break and\u2003wide\u0085spaces stay\x1cinside",
    "İstanbul ΟΔΟΣ Straße e\u0301 漢字 🙂 nul\x00byte",
    "12345 !!! ...",
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id key salt root score spans words word label count fingerprint component_id n_words "
    "kept_text token_ids language rank vector training unwanted_key input_0 carried_0"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate deterministic text from pseudowords mixed with a few English stop words."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(["the", "of", "and", "a"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame in a few partitions, adding columns to expose name collisions."""
    df = create_local_df(spark, list(rows), "doc_id bigint, text string").coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_reference_sql(folder: str, name: str, **views: pa.Table) -> list[tuple]:
    """Run the named DuckDB query from ``moodline.llm`` against a data folder."""
    with duckdb.connect() as connection:
        for table_name in CORPUS_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        for view_name, arrow_table in views.items():
            connection.register(view_name, arrow_table)
        return collect_rows(pa.table(connection.sql(duckdb_statement(name))))
