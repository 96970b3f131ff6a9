"""Multinomial logistic regression, and two baselines that ignore location and hour."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal, sql_double
from wherewhen.models.classifier import TrainingSet
from wherewhen.runtime import pin, compute_task_count

FEWEST_TASK_ROWS = 20_000
MOST_TASK_ROWS = 2_000_000

# Features are clipped to this many standard deviations, so that extreme coordinates cannot overflow a logit.
MAX_FEATURE_MAGNITUDE = 1e9

# Intercept for classes with no training rows.
ABSENT_CLASS_LOGIT = -1e30


class LinearModel(NamedTuple):
    """A fitted linear model with a coefficient vector and an intercept per class."""

    coefficients: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def scoring(self, features: Sequence[str]) -> list[dict[str, Column]]:
        """Return the projection steps that compute the softmax of the class logits."""
        clipped = {
            f"_x{i}": f"least(greatest({x}, -{MAX_FEATURE_MAGNITUDE}D), {MAX_FEATURE_MAGNITUDE}D)"
            for i, x in enumerate(features)
        }
        logits = [
            " + ".join(
                [
                    sql_double(intercept),
                    *map("{} * {}".format, map(sql_double, weights), clipped),
                ]
            )
            for weights, intercept in zip(*self)
        ]
        return [
            {name: F.expr(sql) for name, sql in clipped.items()},
            *softmax_steps(logits),
        ]

    def cell(self, features: Sequence[str]) -> list[Column]:
        return [F.expr(feature) for feature in features]


def softmax_steps(logit_exprs: Sequence[str]) -> list[dict[str, Column]]:
    """Return the projection steps that turn per-class logits (SQL expressions) into the `probability` array."""
    logits = {f"_score{label}": logit for label, logit in enumerate(logit_exprs)}
    exps = {
        f"_odds{label}": f"exp({logit} - _top)" for label, logit in enumerate(logits)
    }
    # The lambda breaks whole-stage codegen here. Otherwise the generated method grows too large for the JVM to compile.
    probability_sql = f"zip_with(array({', '.join(exps)}), array_repeat(_total, {len(exps)}), (own, total) -> own / total)"
    max_logit = {"_top": f"greatest({', '.join(logits)})"}
    exp_sum = {"_total": " + ".join(exps)}
    steps = [logits, max_logit, exps, exp_sum, {"probability": probability_sql}]
    return [{name: F.expr(sql) for name, sql in step.items()} for step in steps]


class LogisticRegression(NamedTuple):
    """L2-regularized MLlib estimator that minimizes total log loss plus half the sum of squared coefficients."""

    max_iterations: int = 300
    tolerance: float = 1e-4

    def fit(self, training: TrainingSet) -> LinearModel:
        """Aggregate duplicate rows into weighted samples, then fit the model."""
        train_df = training.rows
        features = training.features
        class_counts = training.label_sizes
        num_rows = sum(class_counts)
        weighted_df = train_df.groupBy(
            "label", F.expr(f"array({', '.join(features)}) AS point")
        ).count()
        num_tasks = compute_task_count(
            train_df.sparkSession, num_rows, FEWEST_TASK_ROWS, MOST_TASK_ROWS
        )
        points_df = pin(
            weighted_df.repartition(num_tasks, "label", "point").sortWithinPartitions(
                "label", "point"
            )
        )
        estimator = classification.LogisticRegression(
            family="multinomial",
            maxIter=self.max_iterations,
            tol=self.tolerance,
            regParam=1 / num_rows,
            standardization=False,
            weightCol="count",
        )
        model = estimator.fit(
            points_df.withColumn("features", array_to_vector(F.col("point")))
        )
        num_unseen_classes = len(class_counts) - model.numClasses
        return LinearModel(
            model.coefficientMatrix.toArray().tolist()
            + [[0.0] * len(features)] * num_unseen_classes,
            model.interceptVector.toArray().tolist()
            + [ABSENT_CLASS_LOGIT] * num_unseen_classes,
        )


class ConstantModel(NamedTuple):
    """Predicts the same probabilities for every location and hour."""

    shares: Sequence[float]

    def scoring(self, features: Sequence[str]) -> list[dict[str, Column]]:
        return [{"probability": collection_literal(self.shares, "array<double>")}]

    def cell(self, features: Sequence[str]) -> list[Column]:
        return []


class PriorBaseline:
    """Predicts each class's relative frequency in the training set."""

    def shares(self, class_counts: Sequence[int]) -> list[float]:
        return [count / sum(class_counts) for count in class_counts]

    def fit(self, training: TrainingSet) -> ConstantModel:
        return ConstantModel(self.shares(training.label_sizes))


class MajorityBaseline(PriorBaseline):
    """Predicts the most frequent training class with probability 1. Ties go to the lowest label."""

    def shares(self, class_counts: Sequence[int]) -> list[float]:
        majority_label = list(class_counts).index(max(class_counts))
        return [float(label == majority_label) for label in range(len(class_counts))]
