"""Training and scoring interfaces that bundle a fitted model with its class list and scaler."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from threading import Lock
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.ranking import category_to_label, likeliest_class
from wherewhen.models.trees import Lattice
from wherewhen.operators.scaling import FittedScalers, Scaler, fit_scalers
from wherewhen.runtime import require_columns
from wherewhen.settings import FEATURES


class Model(Protocol):
    """A fitted model, as returned by `Learner.fit`."""

    def scoring(self, features: Sequence[str]) -> list[dict[str, Column]]:
        """Return the `withColumns` steps that compute the `probability` array from standardised features (as SQL)."""

    def cell(self, features: Sequence[str]) -> list[Column]:
        """Return the grouping key columns of a cell. Rows with equal keys get the same probabilities."""


class Learner(Protocol):
    """An estimator and its hyperparameters. Any object that implements `fit` can be used in a model comparison."""

    def fit(self, training: "TrainingSet") -> Model:
        """Fit on the training set's rows, which have a `row_id` and a `label`."""


@dataclass(frozen=True)
class Classifier:
    """The class list, scaler and fitted model needed to score raw location and hour features."""

    classes: Sequence[str]
    scaler: Scaler
    model: Model

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` (one entry per class) and `prediction`. Requires no shuffle and supports streaming."""
        require_columns(df, self.scaler.columns)
        return self.apply(df, self._steps)

    def score_cells(self, df: DataFrame) -> DataFrame:
        """Group rows by the model's cell key and score each cell once, with its `tallies` of (`category`, `n`)."""
        require_columns(df, [*self.scaler.columns, "category"])
        cell_keys = {
            f"_cell{i}": key
            for i, key in enumerate(self.model.cell(self.scaler.expressions()))
        }
        feature_mins = [F.min(f"`{name}`").alias(name) for name in self.scaler.columns]
        counts = (
            df.withColumns(cell_keys)
            .groupBy(*cell_keys, "category")
            .agg(F.expr("count(*) AS n"), *feature_mins)
        )
        cells = counts.groupBy(*cell_keys).agg(
            F.expr("collect_list(struct(category, n)) AS tallies"), *feature_mins
        )
        return self.score(cells).select("tallies", "probability", "prediction")

    def apply(self, df: DataFrame, steps: Sequence[dict[str, Column]]) -> DataFrame:
        """Apply the given scoring steps, drop intermediate columns and derive `prediction` from `probability`."""
        temp_columns = [
            name for step in steps for name in step if name != "probability"
        ]
        scored_df = reduce(DataFrame.withColumns, steps, df).drop(*temp_columns)
        return scored_df.withColumn(
            "prediction", likeliest_class(F.col("probability"), self.classes)
        )

    @cached_property
    def _steps(self) -> list[dict[str, Column]]:
        return self.model.scoring(self.scaler.expressions())


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training rows, their class sizes in label order, and scalers fitted on these rows only."""

    rows: DataFrame
    class_sizes: Mapping[str, int]
    scalers: FittedScalers
    _counting: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def of(
        cls,
        train: DataFrame,
        class_sizes: Mapping[str, int],
        features: Sequence[str] = FEATURES,
    ) -> "TrainingSet":
        """Encode labels in the order of `class_sizes` and fit the scalers on the training rows."""
        require_columns(train, ["row_id", *features, "category"])
        if len(class_sizes) < 2:
            raise ValueError("Training needs at least two classes")
        labelled_df = train.withColumn(
            "label", category_to_label(F.col("category"), list(class_sizes))
        )
        return cls(labelled_df, class_sizes, fit_scalers(train, features))

    @property
    def features(self) -> list[str]:
        """The standardised features as SQL expressions."""
        return self.scalers.standard.expressions()

    @property
    def label_sizes(self) -> list[int]:
        """The row count for each label."""
        return list(self.class_sizes.values())

    def lattice(self) -> Lattice:
        """Return the counts from which tree models derive bin edges. Computed once under a lock, then cached."""
        with self._counting:
            return self._lattice

    def fit(self, learner: Learner) -> Classifier:
        """Fit one model. Multiple models can be fitted concurrently on the same training set."""
        return Classifier(
            list(self.class_sizes), self.scalers.standard, learner.fit(self)
        )

    @cached_property
    def _lattice(self) -> Lattice:
        _, minimums, ranges = self.scalers.minmax
        bounds = self.scalers.standard.scale([minimums, np.add(minimums, ranges)]).T
        return Lattice.of(self.rows, self.features, bounds.tolist())
