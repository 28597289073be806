"""Identify languages by selecting the character model with the lowest per-symbol cross-entropy.

Spark counts the n-grams of all labelled texts. Models trained on 90% of the texts are evaluated on
the 10% holdout to calibrate the confidence score and the threshold for rejecting a text as an
unknown language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    median,
    percentile,
    pmod,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from moodline.llm.batches import (
    Columns,
    map_text_batches,
    sanitize_text,
    passthrough_columns,
)
from moodline.llm.character_models import CharacterModels, build_models
from moodline.llm.frames import stored
from moodline.llm.kneser_ney import character_grams
from moodline.llm.words import distinct, split_words
from moodline.sources.local_rows import collect_bounded

UNDETERMINED = "und"
MAX_BROADCAST_GRAMS = 1_000_000
MAX_LANGUAGES = 1000
FALSE_REJECTION_RATE = 0.005

_N_FOLDS = 10
_TEMPERATURES = np.geomspace(0.125, 32, 17).tolist()
# Below this many symbols, sampling noise affects a text's cross-entropy more than its topic does.
_VARIANCE_FLOOR_SYMBOLS = 100
_COUNTING_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Calibration:
    """Score ``temperature`` and rejection threshold parameters.

    A text is rejected when its cross-entropy exceeds the closest language's baseline (``usual``)
    by more than ``tolerance`` times a spread that decreases with text length.
    """

    usual: list[float]
    tolerance: float = math.inf
    temperature: float = 1.0


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models, in alphabetical order, and their calibration."""

    languages: list[str]
    characters: CharacterModels
    calibration: Calibration


def fit_language_models(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_broadcast_grams: int = MAX_BROADCAST_GRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModels:
    """Fit models on all n-grams from rows that have a language label and text containing letters.

    ``max_broadcast_grams`` caps the n-grams broadcast across all models. It affects the query plan
    but not the results. About ``false_rejection_rate`` of texts in a known language are rejected.
    """
    is_holdout = pmod(xxhash64(sanitize_text(text_col)), lit(_N_FOLDS)) == 0
    labelled_df = docs.select(text_col, col(lang_col).cast("string"), is_holdout)
    labelled_df = labelled_df.toDF("text", "lang", "in_trial").dropna()

    schema = "lang string, in_trial boolean, gram bigint, n bigint"
    partial_counts = map_text_batches(
        labelled_df,
        _count_grams,
        schema,
        "text",
        "lang",
        "in_trial",
        batch_bytes=_COUNTING_BATCH_BYTES,
    )
    train_count = F.sum(when(col("in_trial"), 0).otherwise(col("n"))).alias("n_outside")
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), train_count
    )
    counts = stored(counts, "character-grams")

    lang_rows = collect_bounded(
        counts.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in lang_rows)
    lang_array = lit(languages).cast("array<string>")
    lang_idx = (array_position(lang_array, col("lang")) - 1).cast("int")

    def fit_from_counts(count_col: str) -> CharacterModels:
        model_counts = counts.select(lang_idx, "gram", count_col).toDF(
            "model", "gram", "n"
        )
        return build_models(
            model_counts.filter("n > 0"), len(languages), max_broadcast_grams
        )

    holdout = labelled_df.filter("in_trial").select("text", lang_idx.alias("own"))
    holdout = stored(
        fit_from_counts("n_outside").text_bits(holdout, ["own"]), "language-trial"
    )
    calibration = _calibrate(
        holdout.filter("n_symbols > 0"), len(languages), false_rejection_rate
    )
    return LanguageModels(languages, fit_from_counts("n"), calibration)


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the language predicted from its full text.

    ``closest`` is the best-matching known language, with ties broken alphabetically. ``score`` is
    its probability among the known languages, and ``cross_entropy`` is its bits per symbol.
    ``language`` equals ``closest``, or "und" if the text is rejected. If the text is null or has no
    letters, or no languages were fitted, both are "und", with score 0 and null cross-entropy.

    Duplicate rows and null ids are preserved, empty input returns no rows, and output columns
    replace ``keep`` columns with the same name. Only the rare n-grams of models that exceed the
    broadcast limit are shuffled.
    """
    calibration = models.calibration
    undetermined = lit(UNDETERMINED)
    best_idx = (array_position("bits", col("fewest")) - 1).cast("int")
    closest = get(lit(models.languages).cast("array<string>"), best_idx)
    entropy = try_divide("fewest", "n_symbols")
    baseline = get(lit(calibration.usual).cast("array<double>"), best_idx)
    accepted = when(
        entropy <= baseline + calibration.tolerance * _cross_entropy_spread(), closest
    )
    score = exp(-_negative_log_probability(col("fewest"), calibration.temperature))
    output_cols = {
        "language": coalesce(accepted, undetermined),
        "closest": coalesce(closest, undetermined),
        "score": coalesce(score, lit(0.0)),
        "cross_entropy": entropy,
    }

    keep = passthrough_columns(keep, list(output_cols))
    passthrough_aliases = [f"carried_{i}" for i in range(len(keep))]
    input_df = docs.select(text_col, sanitize_text(text_col).rlike(r"\p{L}"), *keep)
    input_df = input_df.toDF("text", "has_letter", *passthrough_aliases)
    return (
        models.characters.text_bits(input_df, input_df.columns[1:])
        .withColumn("fewest", when(col("has_letter"), array_min("bits")))
        .select(*passthrough_aliases, *output_cols.values())
        .toDF(*keep, *output_cols)
    )


def _count_grams(batches: Iterator[Columns]) -> Iterator[Columns]:
    for columns in batches:
        table = pa.table(columns, names=["text", "lang", "in_trial"])
        grouped = table.group_by(["lang", "in_trial"], use_threads=False)
        groups = grouped.aggregate([("text", "list")]).select(
            ["lang", "in_trial", "text_list"]
        )
        for lang, is_holdout, texts in zip(*groups.columns, strict=True):
            words, word_counts = split_words(texts.values)[0].value_counts().flatten()
            ngrams, offsets = character_grams(words)
            vocab, ngram_ids = distinct(pa.array(ngrams.view(np.int64)))
            counts = np.bincount(
                ngram_ids, np.repeat(word_counts.to_numpy(), np.diff(offsets))
            )
            yield [
                pa.repeat(lang, len(vocab)),
                pa.repeat(is_holdout, len(vocab)),
                vocab,
                counts,
            ]


def _calibrate(
    holdout: DataFrame, n_languages: int, false_rejection_rate: float
) -> Calibration:
    """Calibrate on scored holdout texts, where ``own`` is the index of the true language.

    A language with no holdout texts never rejects a text.
    """
    true_bits = col("bits")[col("own")]
    entropy = true_bits / col("n_symbols")
    # Round to keep exact percentiles cheap: memory use grows with the number of distinct values.
    medians = dict(holdout.groupBy("own").agg(median(F.round(entropy, 2))).collect())
    baselines = [medians.get(lang_idx, math.inf) for lang_idx in range(n_languages)]
    if not medians:
        return Calibration(baselines)

    excess = F.round(
        (entropy - lit(baselines)[col("own")]) / _cross_entropy_spread(), 1
    )
    losses = (
        F.sum(_negative_log_probability(true_bits, temperature))
        for temperature in _TEMPERATURES
    )
    holdout = holdout.withColumn("fewest", array_min("bits"))
    tolerance, *totals = holdout.agg(
        percentile(excess, 1 - false_rejection_rate), *losses
    ).first()
    # Weak regularisation towards 1 breaks ties when the holdout has no ambiguous texts.
    temperature = _TEMPERATURES[
        np.argmin(np.array(totals) + np.log(_TEMPERATURES) ** 2)
    ]
    return Calibration(baselines, max(tolerance, 1.0), temperature)


def _cross_entropy_spread() -> Column:
    return sqrt(1 / greatest("n_symbols", lit(1)) + 1 / _VARIANCE_FLOOR_SYMBOLS)


def _negative_log_probability(lang_bits: Column, temperature: float) -> Column:
    """Compute a language's negative log probability from ``bits`` and its minimum, ``fewest``.

    Symbols are correlated, so evidence is assumed to grow with the square root of the symbol count.
    """
    scale = temperature * sqrt(greatest("n_symbols", lit(1)))
    min_bits = col("fewest")
    odds = transform("bits", lambda bits: exp((min_bits - bits) / scale))
    total = aggregate(odds, lit(0.0), lambda acc, x: acc + x)
    return (lang_bits - min_bits) / scale + log(total)
