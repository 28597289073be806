"""Shared fixtures for the Spark session and small test datasets."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from moodline.operators.scoring import LexiconScorer
from moodline.queries.inputs import Inputs
from moodline.sources.local_rows import create_local_df
from tests import odd_tables
from tests.helpers import data_folder

# Each Hypothesis example runs a Spark job, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        # A large, fractional UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Input tables with handwritten edge-case rows."""
    return Inputs(spark, odd_tables.write(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """The word lists and models from ``odd``, with all other tables empty."""
    return Inputs(spark, odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True))


@pytest.fixture(scope="session")
def tiny(spark):
    return Inputs(spark, data_folder("sf0.001"))


@pytest.fixture(scope="session")
def sample(spark):
    return Inputs(spark, data_folder("sf0.01"))


@pytest.fixture(scope="session")
def sketch(spark):
    """A synthetic dialogue small enough to score by hand."""
    rows = [
        (1, "Ada", "I love this, it's great!"),
        (2, "Ada", "Bad day."),
        (3, "Bo", "Bad day!"),
        (4, "Bo", "No, I don't like it"),
        (5, "Cy", "good-bad"),
        (6, "Cy", "The table is wooden"),
        (7, None, "great"),
        (8, "Di", None),
        (9, "Di", "ok ok"),
        (10, "Di", "I can't stand it; sad"),
        (11, "Ada", "bad day."),
        (12, "Bo", "?!"),
    ]
    schema = "line_id bigint, raw_character_text string, spoken_words string"
    return create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def sketch_scorer(spark):
    valences = {"love": 3, "great": 3, "good": 3, "like": 2, "ok": 1}
    valences |= {"no": -1, "sad": -2, "bad": -3, "can't stand": -3}
    return LexiconScorer(
        create_local_df(spark, list(valences.items()), "word string, valence int")
    )
