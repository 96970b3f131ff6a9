"""Train classifiers that predict incident class from location and hour, and compare them on a holdout set.

The classes are highly imbalanced, so accuracy alone overstates model quality. Every comparison therefore
includes a baseline.
"""

import time
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wherewhen.models import evaluation
from wherewhen.models.boosting import BoostedTrees
from wherewhen.models.classifier import Classifier, Learner, TrainingSet
from wherewhen.models.evaluation import METRICS
from wherewhen.models.forest import RandomForest
from wherewhen.models.linear import LogisticRegression, MajorityBaseline, PriorBaseline
from wherewhen.operators.classes import class_sizes
from wherewhen.operators.sampling import (
    TrainTestSplit,
    apportion,
    compute_test_size,
    stratified_split,
)
from wherewhen.operators.views import materialize_supervised_view
from wherewhen.plans.inputs import resolve_clean_table
from wherewhen.runtime import (
    create_local_dataframe,
    pin,
    require_columns,
    run_concurrently,
)
from wherewhen.settings import FEATURES, PLACE_FEATURES, TIME_FEATURES
from wherewhen.sources.metric_documents import write_model_metrics
from wherewhen.sources.model_store import (
    CLASSES_FILE,
    MODEL_FILE,
    SCALER_FILE,
    save_classifier,
    invalidate_classifier,
)
from wherewhen.sources.tables import write_table

BASELINES = {"majority": MajorityBaseline(), "prior": PriorBaseline()}
LEARNERS = {
    "logistic_regression": LogisticRegression(),
    "random_forest": RandomForest(),
    "boosted_trees": BoostedTrees(),
    "boosted_trees_balanced": BoostedTrees(balanced=True),
}
FEATURE_SETS = {"place": PLACE_FEATURES, "time": TIME_FEATURES, "place_time": FEATURES}

OUTPUTS = {
    "class_report": "classification/class_report",
    "confusion_matrix": "classification/confusion_matrix",
}
MODEL_FILES = {"model": MODEL_FILE, "classes": CLASSES_FILE, "scaler": SCALER_FILE}

OUTCOME_SCHEMA = (
    "category string, prediction string, n bigint, top_2 bigint, top_3 bigint"
)
LEADERBOARD_SCHEMA = f"""model string, ordinal int, n_train bigint, n_test bigint, n_classes int,
    {", ".join(f"{name} double" for name in METRICS)}, fit_seconds double, is_best boolean"""
BASELINE_SCHEMA = f"""model string, prediction string, probability array<double>,
    {", ".join(f"{name} double" for name in METRICS)}"""
ABLATION_SCHEMA = """feature_set string, n_test bigint, baseline_accuracy double, accuracy double,
    balanced_accuracy double, top_2_accuracy double, gain double"""
MONTHLY_SCHEMA = "year int, month int, n bigint, baseline_accuracy double, accuracy double, top_2_accuracy double"


class TrialResult(NamedTuple):
    """A fitted classifier with its materialized test outcomes, test metrics and total elapsed time."""

    classifier: Classifier
    outcomes: DataFrame
    scores: dict[str, float]
    seconds: float


class BacktestResult(NamedTuple):
    """A model trained on earlier rows, with its metrics and `baseline_accuracy` on later rows, where available."""

    classes: list[str]
    n_train: int
    n_test: int
    classifier: Classifier | None
    scores: dict[str, float]


def run_trial(learner: Learner, training: TrainingSet, test: DataFrame) -> TrialResult:
    """Fit a classifier on the training set and evaluate it on the test set."""
    start_time = time.perf_counter()
    classifier = training.fit(learner)
    outcomes = pin(
        evaluation.count_cell_outcomes(classifier.score_cells(test), classifier.classes)
    )
    scores = evaluation.metrics(outcomes).select(*METRICS).collect()[0].asDict()
    return TrialResult(classifier, outcomes, scores, time.perf_counter() - start_time)


def run_backtest(train: DataFrame, test: DataFrame, learner: Learner) -> BacktestResult:
    """Fit a classifier if there are at least two classes, and evaluate it if the test set is not empty.

    Classes unseen in training are always misclassified. The baseline predicts the majority training class,
    with ties broken by code-point order.
    """
    class_counts = class_sizes(train)
    majority_class = _get_majority_class(class_counts) if class_counts else None
    n_test, n_majority = test.agg(
        F.count("*"), F.count_if(F.col("category") == majority_class)
    ).first()
    split_summary = list(class_counts), sum(class_counts.values()), n_test
    if len(class_counts) < 2:
        return BacktestResult(*split_summary, None, {})
    training = TrainingSet.of(train, class_counts)
    if not n_test:
        return BacktestResult(*split_summary, training.fit(learner), {})
    trial = run_trial(learner, training, test)
    return BacktestResult(
        *split_summary,
        trial.classifier,
        {"baseline_accuracy": n_majority / n_test, **trial.scores},
    )


def run_model_comparison(
    spark: SparkSession,
    source: str | DataFrame,
    reports_dir: str,
    models_dir: str,
    test_fraction: float = 0.25,
    select_by: str = "accuracy",
) -> DataFrame:
    """Compare the baselines and all `LEARNERS` on the supervised view of a clean or prepared table."""
    clean_df = resolve_clean_table(spark, source, read_once=True)
    require_columns(clean_df, ["lat", "lon", "hour", "category"])
    return compare_models(
        materialize_supervised_view(clean_df, *FEATURES),
        reports_dir,
        models_dir,
        test_fraction,
        select_by,
    )


def compare_models(
    df: DataFrame,
    reports_dir: str,
    models_dir: str,
    test_fraction: float = 0.25,
    select_by: str = "accuracy",
    learners: Mapping[str, Learner] = LEARNERS,
    never_select: Collection[str] = (),
) -> DataFrame:
    """Fit all models on the same split, save the best model and its reports, and return the leaderboard.

    Baselines are never selected, and ties go to the first learner listed. Selection and reporting use the same
    test set, so the best model's score is slightly optimistic. Fits run concurrently, so their timings overlap.
    With fewer than two classes, no model is selected: any saved model is invalidated and its reports are cleared.
    """
    require_columns(df, ["row_id", *FEATURES, "category"])
    if select_by not in METRICS:
        raise ValueError(
            f"Cannot select by {select_by}: choose from {', '.join(METRICS)}"
        )
    spark = df.sparkSession
    split = stratified_split(df, test_fraction)
    split_sizes = {
        "n_train": split.n_train,
        "n_test": split.n_test,
        "n_classes": len(split.classes),
    }
    if len(split.classes) < 2:
        invalidate_classifier(spark, models_dir)
        _write_reports(
            create_local_dataframe(spark, [], OUTCOME_SCHEMA), [], reports_dir
        )
        write_model_metrics(
            spark, reports_dir, split.classes, {}, **split_sizes, winner=None
        )
        return create_local_dataframe(spark, [], LEADERBOARD_SCHEMA)

    training = TrainingSet.of(split.train, split.train_sizes)
    all_learners = {**BASELINES, **learners}
    trial_tasks = [
        partial(run_trial, learner, training, split.test)
        for learner in all_learners.values()
    ]
    trials = dict(zip(all_learners, run_concurrently(spark, trial_tasks)))
    candidates = [name for name in learners if name not in never_select]
    best_name = max(candidates, key=lambda name: trials[name].scores[select_by])

    report_task = partial(
        _write_reports, trials[best_name].outcomes, split.classes, reports_dir
    )
    report, _ = run_concurrently(
        spark,
        [
            report_task,
            partial(save_classifier, spark, trials[best_name].classifier, models_dir),
        ],
    )
    scores = {
        name: {**trial.scores, "fit_seconds": trial.seconds}
        for name, trial in trials.items()
    }
    selection = {"winner": best_name, "selected_by": select_by, "class_report": report}
    files = {"reports": OUTPUTS, "models": MODEL_FILES}
    write_model_metrics(
        spark,
        reports_dir,
        split.classes,
        scores,
        **split_sizes,
        **selection,
        files=files,
    )
    rows = [
        (name, i, *split_sizes.values(), *scores[name].values(), name == best_name)
        for i, name in enumerate(scores, 1)
    ]
    return create_local_dataframe(spark, rows, LEADERBOARD_SCHEMA)


def score_baselines(
    spark: SparkSession, class_counts: Mapping[str, int], test_fraction: float = 0.25
) -> DataFrame:
    """Return baseline predictions and metrics. Class counts determine the split sizes, so no sampling is needed."""
    if len(class_counts) < 2:
        return create_local_dataframe(spark, [], BASELINE_SCHEMA)
    classes = list(class_counts)
    test_counts = apportion(
        class_counts, compute_test_size(sum(class_counts.values()), test_fraction)
    )
    train_counts = [class_counts[name] - test_counts[name] for name in classes]
    predictions = [
        (
            name,
            classes[train_counts.index(max(train_counts))],
            baseline.shares(train_counts),
        )
        for name, baseline in BASELINES.items()
    ]
    rows = [
        (*prediction, prediction[1], *label_count)
        for prediction in predictions
        for label_count in test_counts.items()
        if label_count[1]
    ]
    schema = "model string, guess string, probability array<double>, prediction string, category string, n bigint"
    group_columns = ("model", "guess", "probability")
    outcomes = evaluation.count_outcomes(
        create_local_dataframe(spark, rows, schema).coalesce(1),
        classes,
        group_columns,
        weight="n",
    )
    return evaluation.metrics(outcomes, group_columns).selectExpr(
        "model", "guess AS prediction", "probability", *METRICS
    )


def run_feature_ablation(
    split: TrainTestSplit,
    learner: Learner = RandomForest(),
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Measure each feature set's accuracy gain over the majority-class baseline."""

    def evaluate_feature_set(name: str) -> tuple:
        training = TrainingSet.of(split.train, split.train_sizes, feature_sets[name])
        scores = run_trial(learner, training, split.test).scores
        baseline_accuracy = (
            split.test_sizes[_get_majority_class(split.train_sizes)] / split.n_test
        )
        reported_scores = [
            scores[metric]
            for metric in ("accuracy", "balanced_accuracy", "top_2_accuracy")
        ]
        return (
            name,
            split.n_test,
            baseline_accuracy,
            *reported_scores,
            scores["accuracy"] - baseline_accuracy,
        )

    spark = split.rows.sparkSession
    names = feature_sets if len(split.classes) >= 2 else ()
    return create_local_dataframe(
        spark,
        run_concurrently(
            spark, [partial(evaluate_feature_set, name) for name in names]
        ),
        ABLATION_SCHEMA,
    )


def run_temporal_validation(
    df: DataFrame, first_test_year: int, learner: Learner = RandomForest()
) -> DataFrame:
    """Train on the years before `first_test_year` and evaluate on each later month. Undated rows are excluded."""
    train_df = df.filter(f"year < {first_test_year}")
    class_counts = class_sizes(train_df)
    if len(class_counts) < 2:
        return create_local_dataframe(df.sparkSession, [], MONTHLY_SCHEMA)
    classifier = TrainingSet.of(train_df, class_counts).fit(learner)
    test_df = df.filter(f"year >= {first_test_year}").withColumn(
        "month", F.month("occurred_at")
    )
    outcomes = evaluation.count_outcomes(
        classifier.score(test_df), classifier.classes, by=("year", "month")
    )
    return (
        outcomes.withColumn(
            "is_commonest", F.col("category") == _get_majority_class(class_counts)
        )
        .groupBy("year", "month")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(IF(is_commonest, n, 0)) / sum(n) AS baseline_accuracy"),
            F.expr("sum(IF(category = prediction, n, 0)) / sum(n) AS accuracy"),
            F.expr("sum(top_2) / sum(n) AS top_2_accuracy"),
        )
    )


def _get_majority_class(class_counts: Mapping[str, int]) -> str:
    return max(class_counts, key=class_counts.get)


def _write_reports(
    outcomes: DataFrame, classes: Sequence[str], reports_dir: str
) -> list[dict]:
    """Write the confusion matrix and the classification report, and return the report rows."""
    paths = {name: f"{reports_dir}/{path}" for name, path in OUTPUTS.items()}
    report, _ = run_concurrently(
        outcomes.sparkSession,
        [
            lambda: write_table(
                evaluation.class_report(outcomes), paths["class_report"]
            ).collect(),
            lambda: write_table(
                evaluation.confusion_matrix(outcomes, classes).coalesce(1),
                paths["confusion_matrix"],
            ),
        ],
    )
    return [row.asDict() for row in sorted(report)]
