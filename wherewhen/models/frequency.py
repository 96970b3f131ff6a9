"""Count-based models that predict historical class frequencies: overall, or by period, location, or both."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.functions.ranking import category_to_label, likeliest_class
from wherewhen.operators.density import with_cells
from wherewhen.runtime import Counted, checkpoint_and_count

CELL_STEP = 0.02
GROUP_COLUMNS = ("cell_y", "cell_x", "period")

# Grouping columns for each model.
MODEL_GROUPS = {
    "prior": (),
    "time": ("period",),
    "place": ("cell_y", "cell_x"),
    "place_time": GROUP_COLUMNS,
}


def with_groups(df: DataFrame) -> DataFrame:
    """Add the grid cell columns to a DataFrame with `lat`, `lon` and `period`."""
    return with_cells(df, CELL_STEP)


class FrequencyModels(NamedTuple):
    """Class frequencies per model and group, with the overall prior as a fallback for unseen groups."""

    classes: Sequence[str]
    shares: Counted
    n_rows: int
    prior: Sequence[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, classes: Sequence[str], weight: str = "1"
    ) -> "FrequencyModels":
        """Fit all four models in a single scan of a DataFrame with the `GROUP_COLUMNS` and `category`."""
        label = category_to_label(F.col("category"), classes).alias("label")
        counts_df = train_df.groupBy(*GROUP_COLUMNS, label).agg(
            F.expr(f"sum({weight}) AS n")
        )
        frequency_sql = ", ".join(
            f"sum(IF(label = {label}, n, 0)) / sum(n)" for label in range(len(classes))
        )
        frequencies = checkpoint_and_count(
            counts_df.withColumn("_group", _model_group_keys(MODEL_GROUPS))
            .groupBy("_group")
            .agg(
                F.expr("sum(n) AS n_basis"),
                F.expr(f"CAST(array({frequency_sql}) AS array<double>) AS probability"),
            )
        )
        prior_rows = (
            frequencies.rows.filter("_group.model = 'prior'").drop("_group").collect()
        )
        return cls(classes, frequencies, *(prior_rows[0] if prior_rows else (0, [])))

    def score(
        self, df: DataFrame, models: Sequence[str] = tuple(MODEL_GROUPS)
    ) -> DataFrame:
        """Return one row per input row and `model`, with `n_basis`, `probability` and `prediction`.

        If the training set was empty, `n_basis` is 0 and the prediction is null. Supports streaming DataFrames.
        """
        joined_df = df.withColumn("_group", _model_group_keys(models)).join(
            self.shares.lookup(), "_group", "left"
        )
        scored_df = joined_df.select(
            *df.columns,
            "_group.model",
            F.expr(f"coalesce(n_basis, {self.n_rows}L) AS n_basis"),
            F.coalesce(
                "probability", collection_literal(self.prior, "array<double>")
            ).alias("probability"),
        )
        return scored_df.withColumn(
            "prediction", likeliest_class(F.col("probability"), self.classes)
        )


def _model_group_keys(models: Sequence[str]) -> Column:
    """Explode each row into one grouping key per model, with null in the columns that the model ignores."""

    def group_key_sql(model: str) -> str:
        fields = [
            f"IF({name in MODEL_GROUPS[model]}, {name}, NULL) AS {name}"
            for name in GROUP_COLUMNS
        ]
        return f"struct('{model}' AS model, {', '.join(fields)})"

    return F.explode(F.expr(f"array({', '.join(map(group_key_sql, models))})"))
