"""Saving a fitted model, so that it can be applied to later corpora without fitting it again.

The file is a NumPy archive of the model's arrays, with a JSON outline of how they belong together.
It holds no pickled code, so loading it runs none. Character models too large for one process keep
their levels in a Parquet folder beside the file, and the two may be moved together.
"""

from __future__ import annotations

import io
import json
import posixpath
import uuid
from dataclasses import is_dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from moodline.llm.character_models import ResidentModels, StoredModels
from moodline.llm.kneser_ney import KneserNey, Level
from moodline.llm.language_id import Calibration, LanguageModels
from moodline.llm.quality import QualityModel
from moodline.llm.random_indexing import WordVectors
from moodline.llm.toxicity import ToxicityModel
from moodline.sources.folders import read_file, write_file

Model = LanguageModels | QualityModel | ToxicityModel

_SERIALIZABLE_CLASSES = (
    dict,
    Calibration,
    KneserNey,
    LanguageModels,
    Level,
    QualityModel,
    ResidentModels,
    StoredModels,
    ToxicityModel,
    WordVectors,
)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a file on any file system that Spark reaches, replacing an earlier one."""
    arrays: list[np.ndarray] = []

    def outline(part: object) -> object:
        if isinstance(part, np.ndarray):
            arrays.append(part)
            return {"array": f"arr_{len(arrays) - 1}"}
        if isinstance(part, pa.Array):
            return {"strings": part.to_pylist()}
        if isinstance(part, StoredModels):
            beside = f"{path}.levels-{uuid.uuid4().hex}"
            part.copy_levels(spark, beside)
            part = replace(part, folder=posixpath.basename(beside))
        if is_dataclass(part) or isinstance(part, dict):
            fields = part if isinstance(part, dict) else vars(part)
            return {
                type(part).__name__: {
                    name: outline(value) for name, value in fields.items()
                }
            }
        return list(map(outline, part)) if isinstance(part, list) else part

    description = json.dumps(outline(model))
    archive = io.BytesIO()
    np.savez_compressed(archive, *arrays, outline=description)
    write_file(spark, path, archive.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Read what ``save_model`` wrote."""
    archive = np.load(io.BytesIO(read_file(spark, path)))
    classes = {known.__name__: known for known in _SERIALIZABLE_CLASSES}

    def build(outline: object) -> object:
        if not isinstance(outline, dict):
            return list(map(build, outline)) if isinstance(outline, list) else outline
        ((kind, content),) = outline.items()
        if kind == "array":
            return archive[content]
        if kind == "strings":
            return pa.array(content, pa.string())
        part = classes[kind](**{name: build(value) for name, value in content.items()})
        if isinstance(part, StoredModels):
            return replace(
                part, folder=posixpath.join(posixpath.dirname(path), part.folder)
            )
        return part

    return build(json.loads(archive["outline"].item()))
