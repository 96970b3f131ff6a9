"""Comparison of k-means feature sets and scaling methods by how well they separate incident classes."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.clustering.kmeans import PointCloud, assign
from wherewhen.clustering.validity import silhouettes
from wherewhen.operators.classes import OTHER_CLASS, is_one_of, one_hot
from wherewhen.operators.scaling import Scaler, fit_scalers
from wherewhen.operators.views import exploratory_view
from wherewhen.plans.clustering import FINAL_STARTS
from wherewhen.plans.inputs import resolve_clean_table
from wherewhen.runtime import (
    create_local_dataframe,
    pin,
    require_columns,
    run_concurrently,
)
from wherewhen.settings import FEATURES, PLACE_FEATURES, SEED
from wherewhen.sources.files import read_json, write_json

STUDY_RESULTS_FILE = "cluster_feature_study.json"

# k-means convergence tolerance for each scaling method, as centre movement in scaled units.
SCALINGS = {"standard": 0.025, "minmax": 0.005}

STUDY_SCHEMA = """setup string, n bigint, centres array<array<double>>, inertia double, silhouette double,
    class_information double"""


class Setup(NamedTuple):
    """Numeric features, their scaling method, and an optional categorical column to one-hot encode.

    The one-hot columns are not scaled. Values outside the `top` most frequent are grouped together.
    """

    features: Sequence[str] = FEATURES
    scaling: str = "standard"
    indicators: str | None = None
    top: int | None = None

    @property
    def columns(self) -> list[str]:
        return (
            [*self.features, self.indicators]
            if self.indicators
            else list(self.features)
        )


FEATURE_CONFIGS = {
    "place": Setup(PLACE_FEATURES),
    "place_time": Setup(),
    "minmax": Setup(scaling="minmax"),
    "context": Setup(indicators="descr_tipolocal", top=8),
}


class FeatureClusterModel(NamedTuple):
    """A feature config with its fitted scaler, one-hot vocabulary and centres, used to assign new rows to clusters."""

    setup: Setup
    scaler: Scaler
    vocabulary: Sequence[str]
    centres: Sequence[Sequence[float]]

    @property
    def feature_names(self) -> list[str]:
        """The feature name for each dimension of the centres."""
        return [
            *self.setup.features,
            *(f"{self.setup.indicators}={value}" for value in self.vocabulary),
        ]

    def encode(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add one column per encoded feature and return the DataFrame and the new column names."""
        feature_exprs = list(map(F.expr, self.scaler.expressions()))
        if column := self.setup.indicators:
            known_value = F.when(
                is_one_of(self.vocabulary, column) | F.lit(self.setup.top is None),
                F.col(column),
            )
            feature_exprs += [
                known_value.otherwise(OTHER_CLASS).eqNullSafe(value).cast("double")
                for value in self.vocabulary
            ]
        feature_cols = {
            f"_axis{index}": expr for index, expr in enumerate(feature_exprs)
        }
        return df.withColumns(feature_cols), list(feature_cols)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `cluster` and `distance` to a DataFrame that has the config's input columns."""
        encoded_df, feature_cols = self.encode(df)
        return assign(encoded_df, feature_cols, [self.centres]).drop(*feature_cols)


def run_feature_study(
    spark: SparkSession,
    source: str | DataFrame,
    reports_dir: str,
    configs: Mapping[str, Setup] = FEATURE_CONFIGS,
    k: int = 9,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the exploratory view with each config, write the models and scores, and return one row per config.

    If any config has fewer than `k` distinct points, no comparison is possible and the result is empty.
    """
    columns = list(
        dict.fromkeys(
            [
                "row_id",
                "category",
                *(name for config in configs.values() for name in config.columns),
            ]
        )
    )
    exploratory_df = exploratory_view(
        resolve_clean_table(spark, source, read_once=True), also=columns
    )
    require_columns(exploratory_df, columns)
    if unknown_scalings := {config.scaling for config in configs.values()} - set(
        SCALINGS
    ):
        raise ValueError(
            f"Unknown scaling {unknown_scalings.pop()}: choose from {', '.join(SCALINGS)}"
        )
    points_df = pin(exploratory_df.select(columns))
    fit_tasks = [
        partial(_fit_feature_config, points_df, config, k, seed)
        for config in configs.values()
    ]
    n_rows, *fit_results = run_concurrently(spark, [points_df.count, *fit_tasks])
    results = dict(zip(configs, fit_results)) if all(fit_results) else {}
    write_json(
        spark,
        f"{reports_dir}/{STUDY_RESULTS_FILE}",
        {"n_rows": n_rows, "k": k, "setups": results},
    )
    records = [
        (name, n_rows, result["centres"], *result["scores"].values())
        for name, result in results.items()
    ]
    return create_local_dataframe(spark, records, STUDY_SCHEMA)


def load_feature_cluster_models(
    spark: SparkSession, reports_dir: str
) -> dict[str, FeatureClusterModel]:
    """Load the models written by `run_feature_study`, keyed by config name."""
    if (report := read_json(spark, f"{reports_dir}/{STUDY_RESULTS_FILE}")) is None:
        raise FileNotFoundError(f"No feature study in {reports_dir}")
    return {
        name: FeatureClusterModel(
            Setup(**entry["setup"]),
            Scaler(**entry["scaler"]),
            entry["vocabulary"],
            entry["centres"],
        )
        for name, entry in report["setups"].items()
    }


def class_information(clustered_df: DataFrame) -> float:
    """Return the mutual information of `cluster` and `category` divided by category entropy, or 0 for fewer than two categories."""
    cubed = (
        clustered_df.filter("category IS NOT NULL")
        .groupBy("cluster", "category")
        .count()
        .cube("cluster", "category")
    )
    counts_df = cubed.agg(F.grouping_id().alias("level"), F.sum("count").alias("n"))
    level_sums = sorted(
        counts_df.groupBy("level").agg(F.count("*"), F.expr("sum(n * ln(n))")).collect()
    )
    if not level_sums or level_sums[2][1] < 2:
        return 0.0
    joint_term, cluster_term, category_term, total_term = (row[2] for row in level_sums)
    return max(0.0, 1 - (cluster_term - joint_term) / (total_term - category_term))


def _fit_feature_config(
    points: DataFrame, setup: Setup, k: int, seed: int
) -> dict | None:
    """Fit and score one config. Return its report entry, or None if there are too few distinct points."""
    vocabulary = (
        one_hot(points, setup.top, column=setup.indicators)[1]
        if setup.indicators
        else []
    )
    model = FeatureClusterModel(
        setup,
        getattr(fit_scalers(points, setup.features), setup.scaling),
        vocabulary,
        [],
    )
    with PointCloud.of(*model.encode(points), seed=seed) as cloud:
        if not cloud.has_distinct(k):
            return None
        best_fit = cloud.fit([k], FINAL_STARTS, SCALINGS[setup.scaling])[0, k]
        scores = {
            "inertia": best_fit.inertia,
            "silhouette": silhouettes(cloud, {k: best_fit.centres})[k].score,
        }
    model = model._replace(centres=best_fit.centres.tolist())
    scores["class_information"] = class_information(model.assign(points))
    nested_fields = {"setup": setup._asdict(), "scaler": model.scaler._asdict()}
    return {
        "features": model.feature_names,
        "scores": scores,
        **model._asdict(),
        **nested_fields,
    }
