"""Read and write clustering and model metrics as nested JSON documents in a reports directory."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wherewhen.models.evaluation import METRICS
from wherewhen.settings import FEATURES
from wherewhen.sources.files import write_json

CLUSTERING_DOCUMENT = "clustering_metrics.json"
MODEL_DOCUMENT = "model_metrics.json"
CLUSTERING_METRICS = ("inertia", "davies_bouldin", "calinski_harabasz")


def write_clustering_metrics(
    spark: SparkSession,
    reports_dir: str,
    metrics_per_k: Sequence[Mapping],
    **extra_fields: Any,
) -> None:
    """Write one metrics record per k, with any `extra_fields` as top-level keys."""
    write_json(
        spark,
        f"{reports_dir}/{CLUSTERING_DOCUMENT}",
        {"features": FEATURES, "kmeans": metrics_per_k, **extra_fields},
    )


def write_model_metrics(
    spark: SparkSession,
    reports_dir: str,
    classes: Sequence[str],
    models: Mapping[str, Mapping],
    **extra_fields: Any,
) -> None:
    """Write metrics keyed by model name, with any `extra_fields` as top-level keys."""
    document = {
        "features": FEATURES,
        "classes": classes,
        "models": models,
        **extra_fields,
    }
    write_json(spark, f"{reports_dir}/{MODEL_DOCUMENT}", document)


def read_metrics(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read both documents as (document, subject, metric, value) rows. The subject is a k value or a model name."""

    def read_document(
        file_name: str, schema_template: str, metrics: Sequence[str]
    ) -> DataFrame:
        fields = ", ".join(f"{name} double" for name in metrics)
        return spark.read.json(
            f"{reports_dir}/{file_name}",
            schema_template.format(fields),
            multiLine=True,
            mode="FAILFAST",
        )

    per_k_df = read_document(
        CLUSTERING_DOCUMENT, "kmeans array<struct<k string, {}>>", CLUSTERING_METRICS
    )
    per_model_df = read_document(
        MODEL_DOCUMENT, "models map<string, struct<{}>>", METRICS
    )
    per_k_df = per_k_df.selectExpr(
        "'clustering' AS document", "inline(kmeans)"
    ).withColumnRenamed("k", "subject")
    per_model_df = per_model_df.selectExpr("explode(models)").selectExpr(
        "'models' AS document", "key AS subject", "value.*"
    )
    clustering_df, models_df = (
        df.unpivot(["document", "subject"], None, "metric", "value")
        for df in (per_k_df, per_model_df)
    )
    return clustering_df.unionByName(models_df)
