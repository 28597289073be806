"""MLlib pipeline stages that convert raw text to feature vectors.

Cleaning is also a stage, so a saved pipeline only needs raw text. Nulls are treated as empty
strings. Every stage takes input and output column names, which are saved with it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    Tokenizer,
)
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from moodline.functions import text
from moodline.functions.sql_text import literal
from moodline.models.word_vectors import WordVectors


class ColumnStage(
    Transformer,
    HasInputCol,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
    ABC,
):
    """A stage that derives one column from another."""

    def __init__(
        self, input_col: str = "spoken_words", output_col: str = "pieces"
    ) -> None:
        super().__init__()
        self._set(inputCol=input_col, outputCol=output_col)

    def _text_or_empty(self) -> Column:
        return coalesce(self.getInputCol(), lit(""))


class StopWordStage(ColumnStage, ABC):
    """A stage that is saved with a list of stop words."""

    stopWords = Param(
        Params._dummy(), "stopWords", "words to drop", TypeConverters.toListString
    )

    def __init__(
        self,
        stop_words: Iterable[str] = (),
        input_col: str = "spoken_words",
        output_col: str = "pieces",
    ) -> None:
        super().__init__(input_col, output_col)
        self._set(stopWords=list(stop_words))


class StageWithFiles(ColumnStage, ABC):
    """A stage that saves files alongside its parameters, so its directory is self-contained.

    ``files_folder`` is the directory the stage reads its files from, or None if not yet set.
    """

    files_folder: str | None = None

    @abstractmethod
    def save_files(self, spark: SparkSession, path: str) -> None:
        """Write the stage's files to a new directory."""

    def load_files(self, spark: SparkSession, path: str) -> None:
        """Point the stage at the files written by ``save_files``."""
        self.files_folder = path

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_files(self.sparkSession, f"{path}/data")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> StageWithFiles:
        stage = super().load(path)
        stage.load_files(self.sparkSession, f"{path}/data")
        return stage


class WordTokenizer(StopWordStage):
    """Produces the same tokens as ``text_stages`` in a single stage of native expressions."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = text.word_list(self._text_or_empty())
        filtered_tokens = text.remove_stop_words(
            tokens, self.getOrDefault(self.stopWords)
        )
        return dataset.withColumn(self.getOutputCol(), filtered_tokens)


class LetterTokenizer(ColumnStage):
    """Splits text into lowercase alphabetic tokens, keeping stop words."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), text.extract_letter_tokens(self._text_or_empty())
        )


class MeanWordVector(StageWithFiles):
    """Applies ``WordVectors.average`` to a column of token arrays.

    Equivalent to ``Word2VecModel``, but works with any vector table regardless of size.
    """

    def __init__(
        self,
        vectors: WordVectors | None = None,
        input_col: str = "pieces",
        output_col: str = "features",
    ) -> None:
        super().__init__(input_col, output_col)
        self.vectors = vectors

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vectors.average(dataset, self.getInputCol(), self.getOutputCol())

    def save_files(self, spark: SparkSession, path: str) -> None:
        self.vectors.table.write.parquet(path)

    def load_files(self, spark: SparkSession, path: str) -> None:
        super().load_files(spark, path)
        self.vectors = WordVectors.measure(spark.read.parquet(path))


def build_sql_stage(expression: str, output_col: str) -> SQLTransformer:
    """Build a persistable stage that adds a SQL expression as ``output_col``."""
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_col} FROM __THIS__"
    )


def text_stages(
    stop_words: Iterable[str],
    input_col: str = "spoken_words",
    output_col: str = "wo_stop_words",
) -> list[Transformer]:
    """Return stages that clean text, tokenise it and remove stop words.

    All stages are built in, so the saved pipeline can be loaded from any Spark language API.
    """
    apostrophe = literal("'")
    punctuation = literal(f"[{text.PUNCTUATION}]")
    without_apostrophes = f"replace(coalesce(`{input_col}`, ''), {apostrophe})"
    return [
        build_sql_stage(
            f"regexp_replace({without_apostrophes}, {punctuation}, ' ')", "cleaned_text"
        ),
        Tokenizer(inputCol="cleaned_text", outputCol="word_list"),
        StopWordsRemover(
            inputCol="word_list",
            outputCol=output_col,
            stopWords=list(stop_words),
            caseSensitive=True,
        ),
    ]


def build_word2vec_pipeline(
    vectors: WordVectors,
    stop_words: Iterable[str],
    input_col: str = "spoken_words",
    output_col: str = "features",
) -> PipelineModel:
    """Build a pipeline that averages the vectors of cleaned tokens, excluding stop words."""
    mean_stage = MeanWordVector(vectors, output_col=output_col)
    return PipelineModel([WordTokenizer(stop_words, input_col), mean_stage])


def build_word_table_encoder(
    vectors: WordVectors, input_col: str = "spoken_words", output_col: str = "features"
) -> PipelineModel:
    """Build a static sentence encoder that averages the vectors of lowercase alphabetic tokens.

    Used as a fallback when no pretrained transformer is available.
    """
    return PipelineModel(
        [LetterTokenizer(input_col), MeanWordVector(vectors, output_col=output_col)]
    )


def averages_word_vectors(features: PipelineModel) -> bool:
    """Return whether a pipeline's features are means of word vectors, and thus linear in them."""
    return isinstance(features.stages[-1], MeanWordVector)


def is_cheap_to_recompute(features: PipelineModel) -> bool:
    """Return whether recomputing a pipeline's features is cheaper than materialising them."""
    return averages_word_vectors(features) and features.stages[-1].vectors.is_small


def build_preprocessing_pipeline(stop_words: Iterable[str], label_col: str) -> Pipeline:
    """Build a pipeline of the text stages followed by a label indexer.

    Labels are indexed from 0 by descending frequency, with ties broken by name.
    """
    indexer = StringIndexer(
        inputCol=label_col, outputCol="class_index", handleInvalid="keep"
    )
    return Pipeline(stages=[*text_stages(stop_words), indexer])


def apply_preprocessing_pipeline(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted ``build_preprocessing_pipeline``; unseen labels get a null ``class_index``."""
    index = col("class_index")
    n_labels = len(pipeline.stages[-1].labels)
    known_index = when(index < n_labels, index.cast("int"))
    return pipeline.transform(df).withColumn("class_index", known_index)
