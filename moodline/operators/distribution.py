"""Text score distribution: summary statistics, histogram and kernel density estimate.

Scores are integers, so everything is computed exactly from their frequency table. That table is
small: d distinct scores require a total absolute valence of at least about d * d / 4.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

HISTOGRAM_BINS = 500
DENSITY_POINTS = 512
PLOT_WINDOW = (-10.0, 10.0)

# Beyond this many bandwidths the Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39
_DENSITY_EPSILON = 1e-12


def compute_score_frequencies(scores: DataFrame) -> DataFrame:
    """Count texts (``n_texts``) per distinct ``score``, taken from the ``weighted_sum`` column."""
    return scores.groupBy(col("weighted_sum").alias("score")).agg(
        count("*").alias("n_texts")
    )


def summarise(frequencies: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min, max and interpolated quartiles."""
    weight = col("n_texts")
    score = col("score").cast("double")
    stats = frequencies.agg(
        F.sum(weight).alias("n"),
        F.sum(weight * score).alias("linear"),
        F.sum(weight * score * score).alias("squared"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        percentile("score", [0.25, 0.5, 0.75], weight).alias("quartiles"),
    )
    n = col("n").cast("double")
    score_sum = col("linear")
    variance_numerator = greatest(n * col("squared") - score_sum * score_sum, lit(0.0))
    return stats.select(
        coalesce("n", lit(0)).alias("n_texts"),
        (score_sum / n).alias("mean_score"),
        sqrt(try_divide(variance_numerator, n * (n - 1))).alias("stddev_score"),
        "min_score",
        "max_score",
        get("quartiles", 0).alias("q1"),
        get("quartiles", 1).alias("median_score"),
        get("quartiles", 2).alias("q3"),
    )


def compute_histogram(frequencies: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over the score range, normalised to an area of 1.

    Empty bins are included. Bins are right-closed and assigned by integer arithmetic, so a score on
    an edge always falls into the lower bin. If all scores are equal, the result is a single bin of
    width 1 centred on that score.
    """
    extent = frequencies.agg(
        F.min("score").alias("low"),
        (F.max("score") - F.min("score")).alias("span"),
        F.sum("n_texts").alias("n"),
    )
    with_extent = frequencies.withColumn(
        "extent", extent.select(struct("low", "span")).scalar()
    )
    bin_no = when(col("score") == col("extent.low"), 1).otherwise(
        expr(f"((score - extent.low) * {bins:d} - 1) div extent.span + 1")
    )
    counts = with_extent.groupBy(bin_no.cast("int").alias("bin_no")).agg(
        F.sum("n_texts").alias("n_texts")
    )

    is_constant = col("span") == 0
    all_bins = extent.filter(col("n") > 0).select(
        "n",
        when(is_constant, col("low") - 0.5).otherwise(col("low")).alias("start"),
        when(is_constant, 1.0).otherwise(col("span") / bins).alias("width"),
        explode(sequence(lit(1), when(is_constant, 1).otherwise(bins))).alias("bin_no"),
    )
    start = col("start")
    width = col("width")
    n_texts = coalesce("n_texts", lit(0))
    return all_bins.join(counts, "bin_no", "left").select(
        "bin_no",
        (start + (col("bin_no") - 1) * width).alias("lower_edge"),
        (start + col("bin_no") * width).alias("upper_edge"),
        n_texts.alias("n_texts"),
        (n_texts / (col("n") * width)).alias("density"),
    )


def _bandwidth() -> Column:
    """Apply Silverman's rule of thumb to a summary row, with fallbacks for zero IQR or stddev."""
    stddev = col("stddev_score")
    robust_scale = least(stddev, (col("q3") - col("q1")) / 1.34)
    scale = when(robust_scale > 0, robust_scale).when(stddev > 0, stddev).otherwise(1.0)
    return 0.9 * scale * F.pow("n_texts", -0.2)


def _build_density_grids(
    frequencies: DataFrame, n_points: int, plot_window: tuple[float, float]
) -> DataFrame:
    """Return one row with an array of both grid definitions, or no rows if there are no scores."""
    bandwidth = col("bandwidth")

    def build_grid(name: str, start: Column, end: Column) -> Column:
        return struct(
            lit(name).alias("grid_name"),
            start.cast("double").alias("first"),
            ((end - start) / (n_points - 1)).alias("step"),
            bandwidth,
            col("n_texts").alias("n"),
        )

    full = build_grid(
        "full", col("min_score") - 3 * bandwidth, col("max_score") + 3 * bandwidth
    )
    plot = build_grid("plot", lit(plot_window[0]), lit(plot_window[1]))
    summary = summarise(frequencies).filter(col("n_texts") > 0)
    return summary.withColumn("bandwidth", _bandwidth()).select(
        array(full, plot).alias("grids")
    )


def density(
    frequencies: DataFrame,
    n_points: int = DENSITY_POINTS,
    plot_window: tuple[float, float] = PLOT_WINDOW,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate on two grids.

    The 'full' grid spans all scores and the 'plot' grid spans ``plot_window``. Each distinct score
    is exploded only to the grid points within the kernel cutoff.
    """
    grids = _build_density_grids(frequencies, n_points, plot_window)
    score = col("score")
    bandwidth = col("bandwidth")
    start, step = col("first"), col("step")
    x = start + col("at") * step

    radius = _KERNEL_CUTOFF * bandwidth
    min_index = greatest(ceil((score - radius - start) / step), lit(0))
    max_index = least(floor((score + radius - start) / step), lit(n_points - 1))
    kernel = exp(-0.5 * F.pow((x - score) / bandwidth, 2))
    kernel_sums = (
        frequencies.withColumn("grids", grids.scalar())
        .select("score", "n_texts", inline_outer("grids"))
        .withColumn(
            "at", explode(when(min_index <= max_index, sequence(min_index, max_index)))
        )
        .groupBy("grid_name", "at")
        .agg(F.sum(col("n_texts") * kernel).alias("mass"))
    )

    estimate = col("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        grids.select(inline("grids"))
        .withColumn("at", explode(sequence(lit(0), lit(n_points - 1))))
        .join(kernel_sums, ["grid_name", "at"], "left")
        .select(
            "grid_name",
            (col("at") + 1).alias("point_no"),
            x.alias("x"),
            when(estimate >= _DENSITY_EPSILON, estimate)
            .otherwise(0.0)
            .alias("density"),
            "bandwidth",
        )
    )
