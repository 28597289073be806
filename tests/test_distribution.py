"""Tests comparing summary statistics, histograms and densities with NumPy on the raw scores."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from moodline.operators import distribution
from moodline.sources.local_rows import create_local_df
from tests.helpers import assert_rows, collect_rows

score_lists = st.lists(st.integers(-40, 40), min_size=2, max_size=60)


def frequencies(spark, scores):
    df = create_local_df(spark, [(score,) for score in scores], "weighted_sum bigint")
    return distribution.compute_score_frequencies(df)


@given(score_lists)
@example([-2, -2, 2, 2, 2, 3_000_000_000_000])
def test_summary_matches_numpy(spark, scores):
    moments = float(np.mean(scores)), float(np.std(scores, ddof=1))
    quartiles = np.quantile(scores, [0.25, 0.5, 0.75]).tolist()
    expected = (len(scores), *moments, min(scores), max(scores), *quartiles)
    assert_rows(distribution.summarise(frequencies(spark, scores)), [expected])


def test_stddev_is_null_for_single_score(spark):
    summary = distribution.summarise(frequencies(spark, [4]))
    assert collect_rows(summary) == [(1, 4.0, None, 4, 4, 4.0, 4.0, 4.0)]


def test_score_on_bin_edge_falls_into_lower_bin(spark):
    bins = distribution.compute_histogram(
        frequencies(spark, [-4, -2, -1, 0, 4]), bins=4
    )
    expected = [
        (1, -4.0, -2.0, 2, 0.2),
        (2, -2.0, 0.0, 2, 0.2),
        (3, 0.0, 2.0, 0, 0.0),
        (4, 2.0, 4.0, 1, 0.1),
    ]
    assert_rows(bins, expected)


def test_identical_scores_produce_single_centred_bin(spark):
    assert collect_rows(distribution.compute_histogram(frequencies(spark, [3, 3]))) == [
        (1, 2.5, 3.5, 2, 1.0)
    ]


@given(score_lists)
def test_histogram_density_integrates_to_one(spark, scores):
    bins = collect_rows(distribution.compute_histogram(frequencies(spark, scores)))
    assert sum(n_texts for *_, n_texts, _ in bins) == len(scores)
    assert sum(
        (high - low) * density for _, low, high, _, density in bins
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("scores", "spread"),
    [
        ([-2, -2, -1, 2, 2, 3, 9000], 4 / 1.34),
        ([0, 0, 0, 0, 5], 5**0.5),
        ([7, 7], 1),
        ([7], 1),
    ],
    ids=["quartiles", "deviation", "equal", "single"],
)
def test_density_matches_gaussian_kde(spark, scores, spread):
    bandwidth = 0.9 * spread * len(scores) ** -0.2
    grid_bounds = {
        "full": (min(scores) - 3 * bandwidth, max(scores) + 3 * bandwidth),
        "plot": (-10, 10),
    }
    expected = []
    for name, bounds in grid_bounds.items():
        for point_no, x in enumerate(np.linspace(*bounds, 512), start=1):
            kernels = np.exp(-0.5 * ((x - np.array(scores)) / bandwidth) ** 2)
            density = kernels.mean() / (bandwidth * np.sqrt(2 * np.pi))
            expected.append((name, point_no, x, density, bandwidth))
    assert_rows(distribution.density(frequencies(spark, scores)), expected)
