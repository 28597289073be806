"""MLlib text annotation stages that can be saved as a single pipeline.

Each stage adds an array of *annotations*: structs of ``annotator_type``, ``begin_at`` and ``end_at``
(0-based, inclusive code point offsets into the raw text), ``result`` and ``embeddings``. Null texts
produce null arrays. All stages operate row by row, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
    zip_with,
)

from moodline.functions.arrays import start_offsets
from moodline.functions.sql_text import filter_array, is_in_sql
from moodline.models.stages import ColumnStage, StopWordStage
from moodline.models.transformer import TransformerEncoder
from moodline.operators.annotations import EDGE_PUNCTUATION

_WHITESPACE = r" \t\n\x0B\f\r"
_ESCAPED_EDGE_MARKS = "".join(f"\\{mark}" for mark in EDGE_PUNCTUATION)
# Matches whitespace, a run of punctuation, or a word without its trailing punctuation.
_SEGMENT_PATTERN = f"[{_WHITESPACE}]+|[{_ESCAPED_EDGE_MARKS}]+|[^{_WHITESPACE}]*[^{_WHITESPACE}{_ESCAPED_EDGE_MARKS}]"


def annotation_chain(
    text_col: str,
    stop_words: Iterable[str],
    model_dir: str,
    as_vector: bool = False,
    keep_annotations: bool = True,
) -> PipelineModel:
    """Build a pipeline that adds ``document``, ``token``, ``normalized``, ``clean_tokens``,
    ``sentence_embeddings`` and ``features``.

    The transformer reads the whole document, so the token stages have no effect on ``features``.
    """
    return PipelineModel(
        [
            DocumentAssembler(text_col, "document"),
            TokenAnnotator("document", "token"),
            TokenNormalizer("token", "normalized"),
            StopWordCleaner(stop_words, "normalized", "clean_tokens"),
            SentenceEmbedder(
                model_dir, input_col="document", output_col="sentence_embeddings"
            ),
            EmbeddingFinisher(
                "sentence_embeddings", "features", as_vector, keep_annotations
            ),
        ]
    )


def _annotation(
    annotator_type: str,
    begin_at: Column,
    end_at: Column,
    result: Column,
    embeddings: Column | None = None,
) -> Column:
    return struct(
        lit(annotator_type).alias("annotator_type"),
        begin_at.alias("begin_at"),
        end_at.alias("end_at"),
        result.alias("result"),
        (array() if embeddings is None else embeddings)
        .cast("array<float>")
        .alias("embeddings"),
    )


class DocumentAssembler(ColumnStage):
    """Wrap each text in a single 'document' annotation."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = col(self.getInputCol())
        document = _annotation("document", lit(0), length(text) - 1, text)
        return dataset.withColumn(
            self.getOutputCol(), when(text.isNotNull(), array(document))
        )


class TokenAnnotator(ColumnStage):
    """Split documents into 'token' annotations for raw words and their surrounding punctuation."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = flatten(transform(self.getInputCol(), _tokenize))
        return dataset.withColumn(self.getOutputCol(), tokens)


def _tokenize(document: Column) -> Column:
    segments = regexp_extract_all(document.result, lit(_SEGMENT_PATTERN), 0)
    # Segments are contiguous, so subtract the separators that start_offsets assumes.
    starts = transform(
        start_offsets(segments), lambda start, i: document.begin_at + start - i
    )
    tokens = zip_with(
        segments,
        starts,
        lambda text, offset: _annotation(
            "token", offset, offset + length(text) - 1, text
        ),
    )
    return F.filter(tokens, lambda token: ~token.result.rlike(f"^[{_WHITESPACE}]"))


class TokenNormalizer(ColumnStage):
    """Strip non-letters from tokens, trim their offsets to match and drop tokens with no letters."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        word_tokens = F.filter(
            self.getInputCol(), lambda token: token.result.rlike(r"\p{L}")
        )
        return dataset.withColumn(
            self.getOutputCol(), transform(word_tokens, _normalize_token)
        )


def _normalize_token(token: Column) -> Column:
    n_leading, n_trailing = (
        length(regexp_extract(text, r"^\P{L}*", 0))
        for text in (token.result, reverse(token.result))
    )
    letters = regexp_replace(token.result, r"\P{L}+", "")
    return _annotation(
        "token", token.begin_at + n_leading, token.end_at - n_trailing, letters
    )


class StopWordCleaner(StopWordStage):
    """Remove tokens whose lowercase form is a stop word."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_stop_word = is_in_sql(
            "lower(item['result'])", self.getOrDefault(self.stopWords)
        )
        clean_tokens = filter_array(self.getInputCol(), f"item -> NOT {is_stop_word}")
        return dataset.withColumn(self.getOutputCol(), clean_tokens)


class SentenceEmbedder(TransformerEncoder):
    """Encode each row's document as a single 'sentence_embeddings' annotation."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        document = get(self.getInputCol(), 0)
        vector = self.encode(dataset.sparkSession, document.result)
        document_fields = document.begin_at, document.end_at, document.result
        embeddings = array(_annotation("sentence_embeddings", *document_fields, vector))
        return dataset.withColumn(
            self.getOutputCol(), when(document.isNotNull(), embeddings)
        )


class EmbeddingFinisher(ColumnStage):
    """Extract the first annotation's embedding as an array of doubles or an MLlib vector.

    Rows without annotations get null. If ``keepAnnotations`` is false, all annotation columns are
    dropped.
    """

    asVector = Param(
        Params._dummy(), "asVector", "give MLlib vectors", TypeConverters.toBoolean
    )
    keepAnnotations = Param(
        Params._dummy(),
        "keepAnnotations",
        "keep annotation columns",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        input_col: str = "sentence_embeddings",
        output_col: str = "features",
        as_vector: bool = False,
        keep_annotations: bool = True,
    ) -> None:
        super().__init__(input_col, output_col)
        self._set(asVector=as_vector, keepAnnotations=keep_annotations)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        embedding = get(self.getInputCol(), 0).embeddings.cast("array<double>")
        if self.getOrDefault(self.asVector):
            embedding = when(embedding.isNotNull(), array_to_vector(embedding))
        result_df = dataset.withColumn(self.getOutputCol(), embedding)
        if self.getOrDefault(self.keepAnnotations):
            return result_df
        prefix = "array<struct<annotator_type:"
        return result_df.drop(
            *(name for name, dtype in result_df.dtypes if dtype.startswith(prefix))
        )
