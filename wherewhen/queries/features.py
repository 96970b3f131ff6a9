"""Feature scaling, encoding and train/test split queries for clustering and classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.operators import classes, sampling, scaling
from wherewhen.operators.requests import accepted_requests
from wherewhen.operators.views import materialize_supervised_view
from wherewhen.queries.incidents import exploratory_view
from wherewhen.queries.inputs import load_validated_requests, clean_rows
from wherewhen.settings import FEATURES


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering features (coordinates and cyclic hour), standardized to mean 0 and variance 1."""
    scaled_df, _ = scaling.standard_scale(exploratory_view(spark, data_dir))
    return scaled_df.select("row_id", *scaling.STANDARD_FEATURES)


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinate and hour features, min-max scaled to [0, 1]."""
    scaled_df, _ = scaling.minmax_scale(exploratory_view(spark, data_dir))
    return scaled_df.select(
        "row_id", "lat_norm", "lon_norm", "sin_norm", "cos_norm", "hour_norm"
    )


def scale_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw, standardized and min-max features per valid request, using scalers fitted on past incidents."""
    scalers = scaling.fit_scalers(exploratory_view(spark, data_dir))
    return (
        accepted_requests(load_validated_requests(spark, data_dir))
        .filter(F.lit(scalers.size > 0))
        .selectExpr(
            "request_id",
            f"array({', '.join(FEATURES)}) AS raw",
            f"array({', '.join(scalers.standard.expressions())}) AS standard",
            f"array({', '.join(scalers.minmax.expressions())}) AS minmax",
        )
    )


def one_hot_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each incident's class, grouping all but the eight most frequent classes into one category."""
    encoded_df, _ = classes.one_hot(clean_rows(spark, data_dir), top=8)
    return encoded_df.select("row_id", "lumped", "column_name", "position", "flags")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier features and labels, with classes indexed in alphabetical order."""
    indexed_df, _ = classes.index_labels(
        materialize_supervised_view(clean_rows(spark, data_dir), *FEATURES)
    )
    return indexed_df.select("row_id", "label", "category", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 75/25 train/test split of the supervised rows, with exact stratification by class."""
    return _load_train_test_split(spark, data_dir).rows


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample weight per class that gives every class the same total training weight."""
    return sampling.class_weights(_load_train_test_split(spark, data_dir)).rows


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> sampling.TrainTestSplit:
    return sampling.stratified_split(
        materialize_supervised_view(clean_rows(spark, data_dir))
    )
