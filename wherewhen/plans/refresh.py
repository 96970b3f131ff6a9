"""Append newly published reports to the archive, retrain, and promote the new model if it outperforms the current one.

The `current` model is trained on the archive only, and the `candidate` on the full history. Both are trained on
the years before the first test year and evaluated on the same later incidents, across all classes.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.models.classifier import Learner
from wherewhen.models.forest import RandomForest
from wherewhen.operators.classes import drop_rare_classes
from wherewhen.operators.cleaning import clean
from wherewhen.operators.views import MIN_CLASS_ROWS, exact_view
from wherewhen.plans.modelling import BacktestResult, run_backtest
from wherewhen.plans.preparation import build_filled_reports
from wherewhen.runtime import create_local_dataframe, run_concurrently
from wherewhen.settings import CITY_CODE, PREPARED_COLUMNS, RECENT_YEAR
from wherewhen.sources.files import require_destination, write_json
from wherewhen.sources.model_store import save_classifier, invalidate_classifier
from wherewhen.sources.tables import write_table

ARCHIVE_TABLE = "incidents"
OUTPUTS = {
    "history": "history",
    "models": "models",
    "metrics": "reports/refresh_metrics.json",
}

REPORTED_METRICS = (
    "baseline_accuracy",
    "accuracy",
    "balanced_accuracy",
    "top_2_accuracy",
)
REFRESH_SCHEMA = f"""model string, n_train bigint, n_classes int, n_test bigint,
    {", ".join(f"{name} double" for name in REPORTED_METRICS)}, in_use boolean"""


def run_refresh(
    archive_df: DataFrame,
    layouts: Mapping[str, DataFrame],
    out_dir: str,
    first_test_year: int = RECENT_YEAR,
    learner: Learner = RandomForest(),
    code: int = CITY_CODE,
) -> DataFrame:
    """Write the `OUTPUTS` from the prepared archive and the landed reports, and return one row per model.

    The candidate is promoted only if it is more accurate. If the test set is empty, the comparison is skipped and
    the current model is kept. If the current model has fewer than two classes, the result is empty and no model is kept.
    """
    spark = archive_df.sparkSession
    paths = {name: f"{out_dir}/{path}" for name, path in OUTPUTS.items()}
    require_destination(spark, paths["history"])
    history_df = write_table(
        build_clean_history(archive_df, layouts, code),
        paths["history"],
        partition_by="source",
    )
    test_df = exact_view(
        history_df.filter(F.col("year") >= first_test_year).dropna(subset="category")
    )

    def train_and_evaluate(df: DataFrame) -> BacktestResult:
        train_df = exact_view(df.filter(F.col("year") < first_test_year))
        return run_backtest(
            drop_rare_classes(train_df, MIN_CLASS_ROWS), test_df, learner
        )

    datasets = {
        "current": history_df.filter(F.col("source") == ARCHIVE_TABLE),
        "candidate": history_df,
    }
    results = dict(
        zip(
            datasets,
            run_concurrently(
                spark, [partial(train_and_evaluate, df) for df in datasets.values()]
            ),
        )
    )
    selected_name = _select_model(**results)
    if selected_name:
        save_classifier(spark, results[selected_name].classifier, paths["models"])
    else:
        invalidate_classifier(spark, paths["models"])

    model_metrics = {
        name: {"n_train": result.n_train, "classes": result.classes} | result.scores
        for name, result in results.items()
    }
    n_test = results["current"].n_test
    summary = {
        "first_test_year": first_test_year,
        "n_test": n_test,
        "models": model_metrics,
        "in_use": selected_name,
    }
    write_json(spark, paths["metrics"], summary)
    rows = [
        (
            name,
            result.n_train,
            len(result.classes),
            n_test,
            *map(result.scores.get, REPORTED_METRICS),
            name == selected_name,
        )
        for name, result in results.items()
    ]
    return create_local_dataframe(
        spark, rows if selected_name and n_test else [], REFRESH_SCHEMA
    )


def build_clean_history(
    archive_df: DataFrame, layouts: Mapping[str, DataFrame], code: int = CITY_CODE
) -> DataFrame:
    """Union the archive and the prepared reports into one clean table, keyed by `source` table and `row_id`."""
    string_casts = [f"string({name}) AS {name}" for name in PREPARED_COLUMNS]
    reports_df = build_filled_reports(layouts, code=code).selectExpr(
        "'reports_' || layout AS source", "row_id", *string_casts
    )
    return clean(
        reports_df.unionByName(
            archive_df.withColumn("source", F.lit(ARCHIVE_TABLE)),
            allowMissingColumns=True,
        )
    )


def _select_model(current: BacktestResult, candidate: BacktestResult) -> str | None:
    if not current.classifier:
        return None
    return (
        "candidate"
        if current.scores and candidate.scores["accuracy"] > current.scores["accuracy"]
        else "current"
    )
