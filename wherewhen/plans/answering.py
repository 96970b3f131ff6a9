"""Batch scoring of requests and scenarios with a saved classifier."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.models.classifier import Classifier
from wherewhen.models.menus import (
    MENU_CLASSES,
    DEFAULT_TOP_K,
    rank_classes,
    build_menus,
)
from wherewhen.operators.requests import accepted_requests, validate_requests, rejected
from wherewhen.runtime import create_local_dataframe, pin
from wherewhen.settings import MENU_OPENING
from wherewhen.sources.model_store import load_classifier
from wherewhen.sources.tables import write_table

log = logging.getLogger(__name__)

RANKING_SCHEMA = (
    "request_id bigint, rank int, hour int, category string, probability double"
)
MENU_SCHEMA = (
    "request_id bigint, hour int, first_class string, second_class string, menu string"
)
SCENARIO_SCHEMA = "scenario_id bigint, rank int, title string, hour int, category string, percent double, menu string"


class ScoringResult(NamedTuple):
    """The scored rows, and the rejected requests with their validation `status`."""

    rows: DataFrame
    rejected: DataFrame


def rank_requests(
    requests_df: DataFrame, models_dir: str, ranks: int = DEFAULT_TOP_K
) -> ScoringResult:
    """Return the top `ranks` classes for each request, with probabilities rounded to four decimals."""
    classifier, (scored_df, rejected_df) = _score_requests(requests_df, models_dir)
    ranked_df = rank_classes(scored_df, classifier.classes, ranks).withColumn(
        "probability", F.bround("probability", 4)
    )
    return ScoringResult(
        ranked_df.select("request_id", "rank", "hour", "category", "probability"),
        rejected_df,
    )


def build_request_menus(
    requests_df: DataFrame,
    models_dir: str,
    top_k: int = MENU_CLASSES,
    opening: Sequence[str] = MENU_OPENING,
) -> ScoringResult:
    """Build each request's menu: the `opening` sentences, the `top_k` most likely classes and the attendant option."""
    classifier, (scored_df, rejected_df) = _score_requests(requests_df, models_dir)
    menus_df = build_menus(scored_df, classifier.classes, top_k, opening)
    return ScoringResult(
        menus_df.select("request_id", "hour", "first_class", "second_class", "menu"),
        rejected_df,
    )


def run_scenario_report(
    scenarios_df: DataFrame, models_dir: str, reports_dir: str
) -> DataFrame:
    """Write and return the top three classes and the menu for each scenario (a named location and hour)."""
    classifier = load_classifier(scenarios_df.sparkSession, models_dir)
    menus_df = build_menus(
        classifier.score(accepted_requests(validate_requests(scenarios_df, key=None))),
        classifier.classes,
    )
    report_df = rank_classes(menus_df, classifier.classes).selectExpr(
        "scenario_id",
        "rank",
        "title",
        "hour",
        "category",
        "bround(100 * probability, 1) AS percent",
        "menu",
    )
    return write_table(report_df, f"{reports_dir}/scenarios")


def clear_scenario_report(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Write and return an empty scenario report, for use when no model is available."""
    return write_table(
        create_local_dataframe(spark, [], SCENARIO_SCHEMA), f"{reports_dir}/scenarios"
    )


def _score_requests(
    requests_df: DataFrame, models_dir: str
) -> tuple[Classifier, ScoringResult]:
    classifier = load_classifier(requests_df.sparkSession, models_dir)
    validated_df = pin(validate_requests(requests_df))
    for status, count in sorted(
        rejected(validated_df).groupBy("status").count().collect()
    ):
        log.warning("Rejected %s requests: %s", f"{count:,}", status)
    return classifier, ScoringResult(
        classifier.score(accepted_requests(validated_df)), rejected(validated_df)
    )
