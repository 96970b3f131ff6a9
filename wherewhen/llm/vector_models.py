"""Persist whitening models and codebooks as JSON so later jobs can transform new vectors and decode stored codes."""

import numpy as np
from pyspark.sql import SparkSession

from wherewhen.llm.vector_codes import Codebooks
from wherewhen.llm.whitening import Whitening
from wherewhen.sources.files import path_exists, read_json, write_json


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save a model at full precision. Raises if the file exists, since stored coordinates may depend on it."""
    _save_arrays(spark, path, "whitening", model._asdict())


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a model written by `save_whitening`."""
    model = Whitening(**_load(spark, path, "whitening", np.float64))
    return model._replace(total_variance=float(model.total_variance))


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Save the centroids. Raises if the file exists, since stored codes need their original codebooks to decode."""
    _save_arrays(spark, path, "codebooks", {"entries": codebooks.entries})


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by `save_codebooks` and rebuild their search trees."""
    return Codebooks.of(**_load(spark, path, "codebooks", np.int64))


def _save_arrays(
    spark: SparkSession, path: str, model_type: str, arrays: dict[str, np.ndarray]
) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"Will not write over {path}")
    payload = {
        name: {"shape": np.shape(array), "values": np.ravel(array).tolist()}
        for name, array in arrays.items()
    }
    write_json(spark, path, {model_type: payload})


def _load(
    spark: SparkSession, path: str, model_type: str, dtype: type
) -> dict[str, np.ndarray]:
    document = read_json(spark, path) or {}
    if model_type not in document:
        raise FileNotFoundError(f"Found no {model_type} in {path}")
    return {
        name: np.array(flat["values"], dtype).reshape(flat["shape"])
        for name, flat in document[model_type].items()
    }
