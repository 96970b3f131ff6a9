"""Save and load a classifier as JSON and Parquet in a models directory, without using pickle."""

import pyarrow as pa
from pyspark.sql import SparkSession

from wherewhen.models.calibration import CalibratedModel
from wherewhen.models.classifier import Classifier, Model
from wherewhen.models.linear import ConstantModel, LinearModel
from wherewhen.models.trees import (
    COUNTING_SCHEMA,
    NODE_SCHEMA,
    Binning,
    CountingTree,
    Tree,
    TreeEnsemble,
)
from wherewhen.operators.scaling import Scaler
from wherewhen.sources.files import (
    path_exists,
    read_json,
    create_overwrite_writer,
    write_json,
)

MODEL_FILE = "model.json"
CLASSES_FILE = "classes.json"
SCALER_FILE = "scaler.json"
TREES_FOLDER = "trees"

TREE_TYPES = {
    "trees": (Tree, NODE_SCHEMA),
    "counting_trees": (CountingTree, COUNTING_SCHEMA),
}
NON_TREE_MODELS = {"linear": LinearModel, "constant": ConstantModel}


def save_classifier(spark: SparkSession, classifier: Classifier, folder: str) -> None:
    """Save a classifier, overwriting any existing one.

    The model file is invalidated first and written last, so an interrupted save cannot pair one model
    with another model's classes.
    """
    invalidate_classifier(spark, folder)
    write_json(spark, f"{folder}/{CLASSES_FILE}", list(classifier.classes))
    write_json(spark, f"{folder}/{SCALER_FILE}", classifier.scaler._asdict())
    write_json(
        spark, f"{folder}/{MODEL_FILE}", _save_model(spark, classifier.model, folder)
    )


def invalidate_classifier(spark: SparkSession, folder: str) -> None:
    """Overwrite the model file with null so that a previously saved classifier cannot be loaded."""
    write_json(spark, f"{folder}/{MODEL_FILE}", None)


def has_classifier(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a fully saved classifier that has not been invalidated."""
    return read_json(spark, f"{folder}/{MODEL_FILE}") is not None


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load a classifier written by `save_classifier`. Raise FileNotFoundError if an artifact is missing."""

    def read_artifact(file_name: str, label: str):
        if (content := read_json(spark, f"{folder}/{file_name}")) is None:
            raise FileNotFoundError(
                f"No saved {label} in {folder}: train and save a model first"
            )
        return content

    model_spec = read_artifact(MODEL_FILE, "model")
    classes = read_artifact(CLASSES_FILE, "class list")
    scaler_params = read_artifact(SCALER_FILE, "scaler")
    return Classifier(
        classes, Scaler(**scaler_params), _load_model(spark, model_spec, folder)
    )


def _save_model(spark: SparkSession, model: Model, folder: str) -> dict:
    if isinstance(model, CalibratedModel):
        return {
            "kind": "calibrated",
            **model._asdict(),
            "base": _save_model(spark, model.base, folder),
        }
    if not isinstance(model, TreeEnsemble):
        kind_by_type = {
            model_type: kind for kind, model_type in NON_TREE_MODELS.items()
        }
        return {"kind": kind_by_type[type(model)], "parameters": model._asdict()}
    tree_type = type(model.trees[0])
    kind = next(
        kind
        for kind, (registered_type, _) in TREE_TYPES.items()
        if registered_type is tree_type
    )
    trees_df = spark.createDataFrame(
        pa.table({"tree": range(len(model.trees)), **tree_type.as_columns(model.trees)})
    )
    create_overwrite_writer(trees_df.coalesce(1), f"{folder}/{TREES_FOLDER}").parquet(
        f"{folder}/{TREES_FOLDER}"
    )
    return {
        "kind": kind,
        "trees": len(model.trees),
        "boosted": model.boosted,
        "bins": model.binning._asdict(),
    }


def _load_model(spark: SparkSession, model_spec: dict, folder: str) -> Model:
    if model_spec["kind"] == "calibrated":
        base_model = _load_model(spark, model_spec["base"], folder)
        return CalibratedModel(base_model, model_spec["factor"], model_spec["offsets"])
    if model_spec["kind"] in NON_TREE_MODELS:
        return NON_TREE_MODELS[model_spec["kind"]](**model_spec["parameters"])
    path, trees = f"{folder}/{TREES_FOLDER}", []
    if path_exists(spark, path):
        tree_type, schema = TREE_TYPES[model_spec["kind"]]
        trees_df = spark.read.schema(f"tree bigint, {schema}").parquet(path)
        trees += tree_type.from_rows(trees_df.toArrow().sort_by("tree"))
    if len(trees) != model_spec["trees"]:
        raise FileNotFoundError(
            f"The saved model in {folder} has lost trees: train and save it again"
        )
    return TreeEnsemble(Binning(**model_spec["bins"]), trees, model_spec["boosted"])
