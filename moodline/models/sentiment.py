"""An end-to-end sentiment model that applies a feature pipeline and a classifier to raw text."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodline.models.linear import LinearClassifier
from moodline.models.stages import (
    MeanWordVector,
    StageWithFiles,
    averages_word_vectors,
    build_word2vec_pipeline,
    build_word_table_encoder,
)
from moodline.models.word_vectors import WordVectors
from moodline.sources import folders
from moodline.sources.local_rows import create_local_df

# Names used to store and look up the two model families.
WORD2VEC = "w2v"
ENCODER = "bert"
MODEL_NAMES = (WORD2VEC, ENCODER)


def load_word_vectors(model_vectors: DataFrame, name: str) -> WordVectors:
    """Load one model's vectors from a table of ``model_name``, ``token`` and ``embedding``."""
    return WordVectors.measure(model_vectors.filter(col("model_name") == name))


def load_feature_pipeline(
    model_vectors: DataFrame, name: str, stop_words: Iterable[str]
) -> PipelineModel:
    """Build a model family's feature pipeline from its stored vectors."""
    vectors = load_word_vectors(model_vectors, name)
    if name == WORD2VEC:
        return build_word2vec_pipeline(vectors, stop_words)
    return build_word_table_encoder(vectors)


def _pairing_marker_path(path: str, features: PipelineModel) -> str:
    """Return the path of the marker file that links a classifier to its feature pipeline.

    It is written last, so an interrupted save cannot pair new features with a stale classifier.
    """
    return f"{path}/classifier/_for-{features.uid}"


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A pipeline that derives ``features`` from ``spoken_words``, paired with its classifier."""

    features: PipelineModel
    classifier: LinearClassifier

    @classmethod
    def from_tables(
        cls,
        name: str,
        model_vectors: DataFrame,
        model_classes: DataFrame,
        stop_words: Iterable[str],
    ) -> SentimentModel:
        """Load the model called ``name`` from tables that hold several models."""
        classifier = LinearClassifier.from_table(
            model_classes.filter(col("model_name") == name)
        )
        features = load_feature_pipeline(model_vectors, name, stop_words)
        return cls(features, classifier)._prepared(model_vectors.sparkSession)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a model written by ``save``."""
        features = PipelineModel.load(f"{path}/features")
        if not folders.exists(spark, _pairing_marker_path(path, features)):
            raise ValueError(
                f"the classifier in {path} was not saved with the features there"
            )
        return cls(
            features, LinearClassifier.load(spark, f"{path}/classifier")
        )._prepared(spark)

    def _prepared(self, spark: SparkSession) -> SentimentModel:
        """Build a prediction plan so that the stages eagerly load and cache their files."""
        self.predict(create_local_df(spark, [], "spoken_words string"))
        return self

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the pipeline and classifier under ``path``, overwriting any existing model."""
        for stage in self.features.stages:
            source = stage.files_folder if isinstance(stage, StageWithFiles) else None
            if source and folders.is_within(spark, source, f"{path}/features"):
                raise ValueError(
                    f"saving to {path} would delete the model's files in {source}"
                )
        self.features.write().overwrite().save(f"{path}/features")
        self.classifier.save(spark, f"{path}/classifier")
        folders.write_file(spark, _pairing_marker_path(path, self.features))

    @cached_property
    def _folded_stages(self) -> PipelineModel | None:
        """A pipeline whose ``features`` are premultiplied by the weights, or None if unsupported.

        Averaging and weighting are both linear, so the weights can be applied once per vocabulary
        word. A text then costs two or three additions per word instead of one per dimension.
        """
        if not averages_word_vectors(self.features):
            return None
        *text_stages, mean_stage = self.features.stages
        class_scores = mean_stage.vectors.projected(self.classifier.weights)
        return PipelineModel(
            [*text_stages, MeanWordVector(class_scores, mean_stage.getInputCol())]
        )

    def weigh(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add per-class dot products of weights and features, for ``LinearClassifier.decide``."""
        if self._folded_stages is None:
            features_df = self.features.transform(df)
            products = self.classifier.weigh("features")
        else:
            features_df = self._folded_stages.transform(df)
            products = col("features")
        return features_df.select(*df.columns, products.alias(output_col))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` and ``probability``, an array in the classifier's label order."""
        return self.classifier.decide(self.weigh(df, "_products"), "_products")
