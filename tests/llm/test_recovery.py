"""Test recovery from lost shuffle output, and that executors don't need this package installed."""

from __future__ import annotations

import subprocess
import sys
import threading
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import cloudpickle

from moodline.llm import (
    bpe,
    html_text,
    language_id,
    quality,
    substrings,
    top_k,
    toxicity,
)
from moodline.llm.character_models import build_models
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, collect_rows
from tests.llm import plain
from tests.llm.corpora import documents, generate_text, split_words


@contextmanager
def losing_shuffle_output(spark):
    """Unregister each new shuffle's map output once, as soon as it is fully written."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def unregister_completed_shuffles() -> None:
        while not stop_event.wait(0.02):
            for shuffle_id in (
                set(range(first_shuffle_id, first_shuffle_id + 25)) - lost_shuffle_ids
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_shuffle_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=unregister_completed_shuffles)
    fault_injector.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        fault_injector.join()


def test_passage_removal_recovers_from_lost_shuffle_output(spark):
    texts = [
        f"{generate_text(i, 300)} {generate_text(f'shared {i % 150}', 40)}"
        for i in range(200)
    ]
    docs = documents(spark, enumerate(texts)).repartition(4, "doc_id")
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        deduped_rows = collect_rows(
            substrings.remove_repeated_passages(docs).select("doc_id", "kept_text")
        )
    assert len(lost_shuffle_ids) > 2
    actual = [(doc_id, split_words(text)) for doc_id, text in deduped_rows]
    assert_rows(actual, enumerate(plain.remove_repeated_windows(texts)))


def load_without_this_package(obj, folder):
    script = "import pickle, sys; sys.modules['moodline'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(obj)
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=folder, check=True
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    models = bpe.BpeTokenizer, language_id.LanguageModels, quality.QualityModel
    steps = toxicity.ToxicityModel, html_text.main_text, top_k.search_shard
    load_without_this_package((models, steps), tmp_path)


@pytest.mark.parametrize("max_broadcast_grams", [1, 0], ids=["resident", "stored"])
def test_character_scorer_unpickles_without_package_installed(
    spark, tmp_path, max_broadcast_grams
):
    counts_df = create_local_df(spark, [(0, 98, 1)], "model int, gram bigint, n bigint")
    models = build_models(counts_df, 1, max_broadcast_grams)
    patcher = patch(
        "moodline.llm.character_models.map_texts", side_effect=InterruptedError
    )
    with patcher as mock_map_texts, pytest.raises(InterruptedError):
        models.text_bits(documents(spark, [(1, "a")]), [])
    load_without_this_package(mock_map_texts.call_args.args[1], tmp_path)
