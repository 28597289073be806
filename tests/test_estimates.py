"""Tests that approximations and random samples stay within their error bounds of exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from moodline.functions.kernels import frequent_item_summary
from moodline.queries import estimates, training
from tests import plain
from tests.helpers import assert_rows, collect_rows


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def valences(tables):
    return dict(collect_rows(tables.read("lexicon")))


@pytest.fixture(scope="module")
def lines(tables, valences):
    """Return (speaker, tokens, score) for each dialogue line with no null fields."""
    scored_lines = []
    for _, speaker, text, _ in collect_rows(tables.read("dialogue").dropna()):
        tokens = plain.tokens(text, tables.stop_words)
        matched_valences = [valences[token] for token in tokens if token in valences]
        scored_lines.append(
            (speaker, tokens, sum(matched_valences) if matched_valences else None)
        )
    return scored_lines


def test_quantile_rank_error_is_within_one_percent(spark, tables, lines):
    scores = defaultdict(list)
    for speaker, _, score in lines:
        if score is not None:
            scores[speaker].append(score)
    rows = collect_rows(estimates.approx_score_quantiles(spark, tables.folder))
    assert sorted(row[:2] for row in rows) == [
        (speaker, pct) for speaker in sorted(scores) for pct in (5, 25, 50, 75, 95)
    ]
    for speaker, pct, n_lines, score in rows:
        speaker_scores = np.array(scores[speaker])
        assert n_lines == len(speaker_scores) and score in speaker_scores
        assert (
            100 * np.mean(speaker_scores < score) <= pct + 1
            and 100 * np.mean(speaker_scores <= score) >= pct - 1
        )


def test_vocabulary_size_error_is_within_five_percent(spark, tables, lines, valences):
    word_counts = defaultdict(Counter)
    for speaker, tokens, _ in lines:
        word_counts[speaker].update(tokens)
    rows = collect_rows(estimates.approx_speaker_vocabulary(spark, tables.folder))
    assert sorted(row[0] for row in rows) == sorted(
        name for name in word_counts if word_counts[name]
    )
    for speaker, n_tokens, n_words, n_sentiment_words in rows:
        speaker_word_counts = word_counts[speaker]
        assert n_tokens == speaker_word_counts.total()
        assert n_words == pytest.approx(len(speaker_word_counts), rel=0.05)
        assert n_sentiment_words == pytest.approx(
            len(speaker_word_counts.keys() & valences), rel=0.05
        )


def test_includes_all_frequent_words_and_excludes_rare_words(
    spark, tables, lines, valences
):
    counts = Counter(token for _, tokens, _ in lines for token in tokens)
    threshold = counts.total() / 1000
    rows = collect_rows(estimates.approx_frequent_words(spark, tables.folder))
    assert {row[0] for row in rows} >= {
        word for word in counts if counts[word] >= threshold
    }
    for word, estimate, valence in rows:
        assert counts[word] >= 0.75 * threshold
        assert counts[word] - threshold / 4 <= estimate <= counts[word]
        assert valence == valences.get(word)


def test_frequent_item_summary_has_bounded_size_and_error():
    words = np.random.default_rng(4).zipf(1.3, (20, 500)).astype(str).tolist()
    batches = (pa.record_batch([[line, []]], ["tokens"]) for line in words)
    summary = dict(
        collect_rows(pa.Table.from_batches(frequent_item_summary(batches, capacity=49)))
    )
    assert summary.pop(None) == 10_000 and len(summary) <= 49
    for word, count in Counter(word for line in words for word in line).items():
        assert count - 10_000 / 50 <= summary.get(word, 0) <= count


def test_sample_is_deterministic_and_reflects_class_balance(spark, tables, lines):
    scores = np.array([score for *_, score in lines], dtype=float)
    label_masks = {
        "positive": scores > 2,
        "neutral": abs(scores) <= 2,
        "negative": scores < -2,
        "unscored": np.isnan(scores),
    }
    rows = collect_rows(estimates.sampled_label_shares(spark, tables.folder))
    assert_rows(estimates.sampled_label_shares(spark, tables.folder), rows)
    assert [label for label, *_ in rows] == list(label_masks)
    sample_size = sum(n_sampled for _, n_sampled, _ in rows)
    assert abs(sample_size - len(lines) / 10) <= 1.5 * math.sqrt(len(lines))
    for label, _, share in rows:
        if sample_size:
            assert share == pytest.approx(
                label_masks[label].mean(), abs=2.5 / math.sqrt(sample_size)
            )
        else:
            assert share is None


def test_split_covers_all_rows_and_is_balanced_across_labels_and_ids(spark, sample):
    split = training.train_test_split(spark, sample.folder).toPandas()
    assert (
        split.sentence_id.is_unique
        and len(split) == sample.read("labelled_lines").count()
    )
    assert set(split.split_name) == {"train", "test"}
    for group_key in (split.sent_multi, split.sentence_id > split.sentence_id.median()):
        for _, group in split.groupby(group_key):
            train_fraction = (group.split_name == "train").mean()
            assert train_fraction == pytest.approx(0.7, abs=2 / math.sqrt(len(group)))
