"""Shared query inputs, loaded from a data directory."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from moodline.models.sentiment import (
    ENCODER,
    MODEL_NAMES,
    SentimentModel,
    load_word_vectors,
)
from moodline.models.stages import build_word_table_encoder
from moodline.models.transformer import unpack_model
from moodline.models.word_vectors import WordVectors
from moodline.operators.scoring import LexiconScorer
from moodline.plans.concurrency import run_in_parallel
from moodline.sources.folders import make_temp_path
from moodline.sources.tables import Tables


class Inputs(Tables):
    """The tables in a data directory, plus the scorer and saved models loaded from them."""

    @cached_property
    def dialogue(self) -> DataFrame:
        """The raw dialogue, repartitioned for text processing if needed."""
        return self.spread("dialogue")

    @cached_property
    def scorer(self) -> LexiconScorer:
        """The scorer built from the accepted lexicon and the stop words."""
        return LexiconScorer(self.read("lexicon"), self.stop_words)

    def vectors(self, model_name: str) -> WordVectors:
        """Load the word vectors of a saved model."""
        return load_word_vectors(self.read("model_vectors"), model_name)

    def encoder(self) -> PipelineModel:
        """Build the word-vector encoder used in place of a pretrained sentence encoder."""
        return build_word_table_encoder(self.vectors(ENCODER))

    @cached_property
    def transformer_folder(self) -> str:
        """The path of a model directory unpacked from the supplied transformer files."""
        return unpack_model(
            self.read("transformer_files"), make_temp_path(self.spark, "transformer")
        )

    def model(self, name: str) -> SentimentModel:
        """Load a saved model by name."""
        tables = self.read("model_vectors"), self.read("model_classes")
        return SentimentModel.from_tables(name, *tables, self.stop_words)

    def models(self) -> dict[str, SentimentModel]:
        """Load both saved models in parallel, keyed by name."""
        return run_in_parallel(
            self.spark, {name: partial(self.model, name) for name in MODEL_NAMES}
        )
