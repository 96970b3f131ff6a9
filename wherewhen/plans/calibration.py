"""Probability calibration of the class-balanced model, evaluated on a held-out test set."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.models import evaluation
from wherewhen.models.boosting import BoostedTrees
from wherewhen.models.calibration import calibrate
from wherewhen.models.classifier import Classifier, Learner, TrainingSet
from wherewhen.models.linear import ConstantModel, PriorBaseline
from wherewhen.operators.sampling import stratified_split
from wherewhen.runtime import (
    create_local_dataframe,
    pin,
    require_columns,
    run_concurrently,
    repartition_to_cores,
)
from wherewhen.settings import FEATURES
from wherewhen.sources.files import write_json
from wherewhen.sources.model_store import save_classifier, invalidate_classifier

CALIBRATION_METRICS_FILE = "calibration_metrics.json"
REPORTED_METRICS = ("accuracy", "balanced_accuracy", "f1_macro", "top_2_accuracy")

CALIBRATED_SCHEMA = """row_id bigint, category string, role string, raw_probability array<double>,
    probability array<double>, prediction string"""


def run_calibration(
    df: DataFrame,
    reports_dir: str,
    models_dir: str,
    learner: Learner = BoostedTrees(balanced=True),
) -> DataFrame:
    """Fit, calibrate, evaluate and save a model. Return each row with its `role` and raw and calibrated probabilities.

    25% of the rows are held out as `test`. Of the remainder, 25% are used for `calibration` and the rest
    to `fit` the model. With fewer than two classes, the result is empty and there are no metrics or model.
    """
    require_columns(df, ["row_id", *FEATURES, "category"])
    spark = df.sparkSession
    outer_split = stratified_split(df)
    report_path = f"{reports_dir}/{CALIBRATION_METRICS_FILE}"
    if len(outer_split.classes) < 2:
        invalidate_classifier(spark, models_dir)
        write_json(
            spark,
            report_path,
            {
                "classes": outer_split.classes,
                "n_test": outer_split.n_test,
                "models": {},
            },
        )
        return create_local_dataframe(spark, [], CALIBRATED_SCHEMA)

    inner_split = stratified_split(outer_split.train.drop("is_test"))
    uncalibrated = TrainingSet.of(
        inner_split.train,
        dict.fromkeys(outer_split.classes, 0) | inner_split.train_sizes,
    ).fit(learner)
    calibrated = calibrate(uncalibrated, inner_split.test)
    baseline = Classifier(
        uncalibrated.classes,
        uncalibrated.scaler,
        ConstantModel(PriorBaseline().shares(list(outer_split.train_sizes.values()))),
    )
    classifiers = {
        "prior": baseline,
        "before_calibration": uncalibrated,
        "after_calibration": calibrated,
    }
    eval_tasks = [
        partial(_evaluate_classifier, classifier, outer_split.test)
        for classifier in classifiers.values()
    ]
    *scores, _ = run_concurrently(
        spark, [*eval_tasks, partial(save_classifier, spark, calibrated, models_dir)]
    )
    write_json(
        spark,
        report_path,
        {
            "classes": outer_split.classes,
            "n_test": outer_split.n_test,
            "models": dict(zip(classifiers, scores)),
        },
    )

    train_df = inner_split.rows.withColumn(
        "role", F.expr("IF(is_test, 'calibration', 'fit')")
    )
    scored_df = uncalibrated.score(
        repartition_to_cores(
            train_df.unionByName(outer_split.test.withColumn("role", F.lit("test")))
        )
    )
    scored_df = scored_df.withColumn("raw_probability", F.col("probability"))
    calibrated_df = calibrated.apply(scored_df, calibrated.model.correction())
    return calibrated_df.select(
        "row_id", "category", "role", "raw_probability", "probability", "prediction"
    )


def _evaluate_classifier(classifier: Classifier, test: DataFrame) -> dict[str, float]:
    cells_df = pin(classifier.score_cells(test))
    outcomes = evaluation.count_cell_outcomes(cells_df, classifier.classes)
    scores = evaluation.metrics(outcomes).select(*REPORTED_METRICS).first().asDict()
    class_counts_df = cells_df.selectExpr("probability", "inline(tallies)")
    return scores | {
        "log_loss": evaluation.log_loss(class_counts_df, classifier.classes, weight="n")
    }
