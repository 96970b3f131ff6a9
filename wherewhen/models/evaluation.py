"""Evaluation metrics for any classifier's predictions.

Only the outcome counts and `log_loss` scan the predictions. Everything else is derived from the aggregated
outcomes, which have one row per model, true class and predicted class. 0/0 is treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wherewhen.functions.basics import collection_literal
from wherewhen.functions.ranking import category_to_label, ranked_classes
from wherewhen.runtime import create_local_dataframe, require_columns

TOP_KS = (2, 3)
LABEL_METRICS = ("accuracy", "balanced_accuracy", "f1_macro", "f1_weighted")
RANK_METRICS = tuple(f"top_{k}_accuracy" for k in TOP_KS)
METRICS = LABEL_METRICS + RANK_METRICS

# Probabilities are clipped to this lower bound before taking their logarithm.
MIN_PROBABILITY = 1e-15


def with_true_rank(
    scored_df: DataFrame, classes: Sequence[str], top: int = max(TOP_KS)
) -> DataFrame:
    """Add `true_rank`: the 1-based rank of the true class among the `top` most probable classes, or 0 if absent."""
    top_classes = ranked_classes(F.col("probability"), classes, top).getField(
        "category"
    )
    return scored_df.withColumn(
        "true_rank", F.array_position(top_classes, F.col("category"))
    )


def count_outcomes(
    df: DataFrame, classes: Sequence[str], by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count rows and top-2 and top-3 hits per true `category` and `prediction`.

    The hit counts are null for predictions without a `probability`. For pre-aggregated predictions,
    `weight` names the row count column.
    """
    require_columns(df, [*by, "category", "prediction"])
    if "probability" not in df.columns:
        df = df.withColumn("probability", F.lit(None).cast("array<double>"))
    return _count_ranks(with_true_rank(df, classes), by, weight)


def count_cell_outcomes(cells_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute `count_outcomes` from the output of `Classifier.score_cells`, ranking the classes once per cell."""
    top_classes = ranked_classes(F.col("probability"), classes, max(TOP_KS)).getField(
        "category"
    )
    counts_df = cells_df.withColumn("choices", top_classes).selectExpr(
        "prediction", "choices", "inline(tallies)"
    )
    return _count_ranks(
        counts_df.withColumn("true_rank", F.expr("array_position(choices, category)")),
        (),
        "n",
    )


def metrics(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count `n` and all `METRICS` for each group of outcomes."""
    return (
        _aggregate_per_class(outcomes_df, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(support) AS n"),
            F.expr("sum(correct) / sum(support) AS accuracy"),
            F.expr("avg(IF(support > 0, recall, NULL)) AS balanced_accuracy"),
            F.expr("avg(f1) AS f1_macro"),
            F.expr("sum(f1 * support) / sum(support) AS f1_weighted"),
            *[
                F.expr(f"sum(top_{k}) / sum(support) AS top_{k}_accuracy")
                for k in TOP_KS
            ],
        )
    )


def log_loss(scored_df: DataFrame, classes: Sequence[str], weight: str = "1") -> float:
    """Return the mean negative natural logarithm of the true class's probability."""
    true_class_prob = F.get(
        "probability", category_to_label(F.col("category"), classes)
    )
    loss = -F.ln(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))
    row_weight = F.expr(weight)
    return scored_df.agg(F.sum(row_weight * loss) / F.sum(row_weight)).first()[0]


def class_report(outcomes_df: DataFrame) -> DataFrame:
    """Return one model's precision, recall, F1 and support for each true or predicted class, plus their averages."""
    metric_names = ("precision", "recall", "f1")
    averages = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({})",
        "weighted avg": "sum({} * support) / sum(support)",
    }

    def summary_sql(name: str) -> str:
        values = ", ".join(
            f"{averages[name].format(metric)} AS {metric}" for metric in metric_names
        )
        return f"struct('summary' AS kind, '{name}' AS name, {values}, sum(support) AS support)"

    class_sql = f"collect_list(struct('class' AS kind, name, {', '.join(metric_names)}, support))"
    report_df = _aggregate_per_class(outcomes_df).selectExpr(
        f"{class_sql} || array({', '.join(map(summary_sql, averages))}) AS lines"
    )
    return report_df.selectExpr("inline(lines)").filter("support IS NOT NULL")


def confusion_matrix(outcomes_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return one model's full confusion matrix, as row counts and as fractions of each true class."""
    counts_df = outcomes_df.groupBy("category").agg(
        F.expr("map_from_entries(collect_list(struct(prediction, n))) AS counts"),
        F.expr("sum(n) AS support"),
    )
    matrix_df = create_local_dataframe(
        outcomes_df.sparkSession, zip(classes), "category string"
    ).join(counts_df, "category", "left")
    return matrix_df.withColumn(
        "predicted_class", F.explode(collection_literal(classes, "array<string>"))
    ).selectExpr(
        "category AS true_class",
        "predicted_class",
        "coalesce(try_element_at(counts, predicted_class), 0) AS n",
        "coalesce(try_element_at(counts, predicted_class) / support, 0) AS share",
    )


def select_model(
    scores_df: DataFrame, candidates: Sequence[str], baseline: str
) -> DataFrame:
    """Select the best of `candidates` for each metric and flag whether it beats the baseline.

    `scores_df` has one row of metrics per `model`. Nulls are skipped, and ties go to the earliest candidate.
    """
    position = F.array_position(
        collection_literal(candidates, "array<string>"), F.col("model")
    )
    unpivoted_df = (
        scores_df.unpivot("model", list(METRICS), "metric", "score")
        .dropna()
        .withColumn("place", position)
    )
    best_df = unpivoted_df.groupBy("metric").agg(
        F.expr(
            "max(struct(round(score, 14), -place, model, score)) FILTER (WHERE place > 0) AS best"
        ),
        F.max(F.when(F.col("model") == baseline, F.col("score"))).alias(
            "baseline_score"
        ),
    )
    return best_df.filter("best IS NOT NULL").selectExpr(
        "metric",
        "best.model",
        "best.score",
        "baseline_score",
        "best.score - baseline_score > 1e-12 AS beats_baseline",
    )


def menu_hit_rates(
    scored_df: DataFrame,
    classes: Sequence[str],
    by: Sequence[str],
    model: str,
    baseline: str,
    weight: str = "1",
) -> DataFrame:
    """Compare the top-2 hit rates of a model and a baseline for each group."""
    model_flags = {
        "is_model": F.col("model") == model,
        "is_baseline": F.col("model") == baseline,
    }
    totals_df = (
        with_true_rank(scored_df, classes, top=2)
        .withColumns(model_flags)
        .groupBy(*by)
        .agg(
            F.expr(f"sum({weight} * int(is_model)) AS n"),
            F.expr(f"sum({weight} * int(is_model AND true_rank > 0)) AS hits"),
            F.expr(
                f"sum({weight} * int(is_baseline AND true_rank > 0)) AS baseline_hits"
            ),
        )
    )
    return totals_df.selectExpr(
        *by,
        "n",
        "hits / n AS hit_rate",
        "baseline_hits / n AS baseline_hit_rate",
        "hits - baseline_hits AS extra_hits",
    )


def _count_ranks(ranked_df: DataFrame, by: Sequence[str], weight: str) -> DataFrame:
    top_k_hits = [
        F.expr(f"sum({weight} * int(true_rank BETWEEN 1 AND {k})) AS top_{k}")
        for k in TOP_KS
    ]
    return ranked_df.groupBy(*by, "category", "prediction").agg(
        F.expr(f"sum({weight}) AS n"), *top_k_hits
    )


def _aggregate_per_class(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class metrics, counting each outcome once for its true class and once for its predicted class."""
    hit_cols = [f"top_{k}" for k in TOP_KS]
    count_cols = ["support", "predicted", "correct", *hit_cols]
    true_exprs = ["category", "n", "0L", "IF(category = prediction, n, 0L)", *hit_cols]
    pred_exprs = ["prediction", "0L", "n", "0L", *["NULL"] * len(hit_cols)]
    stacked_df = outcomes_df.selectExpr(
        *by,
        f"stack(2, {', '.join(true_exprs + pred_exprs)}) AS (name, {', '.join(count_cols)})",
    )
    return (
        stacked_df.groupBy(*by, "name")
        .agg(*[F.expr(f"sum({col}) AS {col}") for col in count_cols])
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, predicted), 0) AS precision",
            "coalesce(try_divide(correct, support), 0) AS recall",
            "2 * correct / (support + predicted) AS f1",
        )
    )
