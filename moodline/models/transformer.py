"""Sentence embeddings from a pretrained transformer such as BERT (Devlin et al. 2019).

The user supplies a directory with ``model.onnx``, whose first output is the hidden state of every
token, and its ``tokenizer.json``. An optional ``config.json`` may set the maximum sequence length.
Executors need ``onnxruntime`` and ``tokenizers``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.ml.functions import predict_batch_udf
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, DoubleType

from moodline.functions.onnx_encoding import POOLINGS, load_encoder
from moodline.models.stages import StageWithFiles
from moodline.sources import folders
from moodline.sources.local_rows import collect_bounded

MODEL_FILES = ("model.onnx", "tokenizer.json")
CONFIG_FILE = "config.json"
DEFAULT_MAX_TOKENS = 512

# Texts per call to the encoder, which sorts them by length to minimise padding.
_TEXTS_PER_BATCH = 2048


class TransformerEncoder(StageWithFiles):
    """A stage that adds one case-insensitive embedding per text.

    Texts over the maximum sequence length are split into windows rather than truncated, and the
    window embeddings are averaged, weighted by length. ``max_tokens`` defaults to the model config.
    """

    maxTokens = Param(
        Params._dummy(),
        "maxTokens",
        "longest input; 0 takes the model's own",
        TypeConverters.toInt,
    )
    batchTokens = Param(
        Params._dummy(),
        "batchTokens",
        "most padded tokens per network run",
        TypeConverters.toInt,
    )
    pooling = Param(
        Params._dummy(),
        "pooling",
        "'mean' of all tokens, or the 'first'",
        TypeConverters.toString,
    )

    def __init__(
        self,
        model_dir: str | None = None,
        max_tokens: int | None = None,
        batch_tokens: int = 8192,
        pooling: str = "mean",
        input_col: str = "spoken_words",
        output_col: str = "features",
    ) -> None:
        super().__init__(input_col, output_col)
        if pooling not in POOLINGS:
            raise ValueError(f"pooling must be one of {POOLINGS}, not {pooling!r}")
        self._set(maxTokens=max_tokens or 0, batchTokens=batch_tokens, pooling=pooling)
        self.files_folder = model_dir
        self._encoders: dict[tuple, Callable[[Column], Column]] = {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        embeddings = self.encode(dataset.sparkSession, col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), embeddings)

    def encode(self, spark: SparkSession, texts: Column) -> Column:
        """Return the embedding of each text, treating nulls as empty strings."""
        # Cache the UDF: a Python worker keeps the model loaded as long as the same UDF is used.
        settings = tuple(
            map(self.getOrDefault, (self.maxTokens, self.batchTokens, self.pooling))
        )
        if settings not in self._encoders:
            files = _distribute_model_files(spark, self.files_folder)
            max_tokens = settings[0] or _read_max_sequence_length(
                spark, self.files_folder
            )
            self._encoders[settings] = predict_batch_udf(
                partial(load_encoder, *files, max_tokens, *settings[1:]),
                return_type=ArrayType(DoubleType()),
                batch_size=_TEXTS_PER_BATCH,
            )
        return self._encoders[settings](coalesce(texts, lit("")))

    def save_files(self, spark: SparkSession, path: str) -> None:
        for name in (*MODEL_FILES, CONFIG_FILE):
            if name in MODEL_FILES or folders.exists(
                spark, f"{self.files_folder}/{name}"
            ):
                folders.copy_file(
                    spark, f"{self.files_folder}/{name}", f"{path}/{name}"
                )


def unpack_model(files_df: DataFrame, model_dir: str) -> str:
    """Write out model files stored as rows of ``file_name`` and ``content``; return ``model_dir``."""
    names = [*MODEL_FILES, CONFIG_FILE]
    model_files_df = files_df.filter(col("file_name").isin(names))
    for row in collect_bounded(model_files_df, len(names), "model files"):
        folders.write_file(
            files_df.sparkSession, f"{model_dir}/{row.file_name}", row.content
        )
    return model_dir


def _read_max_sequence_length(spark: SparkSession, model_dir: str) -> int:
    path = f"{model_dir}/{CONFIG_FILE}"
    config = (
        json.loads(folders.read_file(spark, path))
        if folders.exists(spark, path)
        else {}
    )
    return config.get("max_position_embeddings", DEFAULT_MAX_TOKENS)


def _distribute_model_files(spark: SparkSession, model_dir: str) -> list[str]:
    """Distribute a model's files once per executor and return their executor-side names.

    Spark stores added files in one flat directory, so a unique prefix prevents name collisions.
    """
    staging_dir = folders.make_temp_path(spark, "encoder")
    prefix = uuid.uuid4().hex
    for name in MODEL_FILES:
        if not folders.exists(spark, f"{model_dir}/{name}"):
            raise FileNotFoundError(f"the model folder {model_dir} has no {name}")
        folders.copy_file(
            spark, f"{model_dir}/{name}", f"{staging_dir}/{prefix}-{name}"
        )
        spark.sparkContext.addFile(f"{staging_dir}/{prefix}-{name}")
    return [f"{prefix}-{name}" for name in MODEL_FILES]
