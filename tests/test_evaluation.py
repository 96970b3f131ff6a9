import pytest

from wherewhen.models import evaluation
from wherewhen.runtime import create_local_dataframe

CLASSES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def always_a(spark):
    rows = [(label, "a", [1.0, 0.0, 0.0, 0.0]) for label in "aabc"]
    return create_local_dataframe(
        spark, rows, "category string, prediction string, probability array<double>"
    )


def compute_metrics(scored_df):
    return evaluation.metrics(evaluation.count_outcomes(scored_df, CLASSES)).collect()[
        0
    ]


def test_metrics_match_expected_values_with_ties_favouring_later_classes(always_a):
    assert compute_metrics(always_a) == pytest.approx(
        (4, 1 / 2, 1 / 3, 2 / 9, 1 / 3, 1 / 2, 3 / 4)
    )


def test_top_k_accuracy_is_null_without_probabilities(always_a):
    assert compute_metrics(always_a.drop("probability"))[1:] == pytest.approx(
        (1 / 2, 1 / 3, 2 / 9, 1 / 3, None, None)
    )


def test_metrics_handle_predicted_only_and_unseen_classes(spark):
    rows = [("a", "a", [0.6, 0.4, 0, 0]), ("unknown", "b", [0.4, 0.6, 0, 0])]
    metrics = compute_metrics(
        create_local_dataframe(
            spark, rows, "category string, prediction string, probability array<double>"
        )
    )
    assert metrics == pytest.approx((2, 1 / 2, 1 / 2, 1 / 3, 1 / 2, 1 / 2, 1 / 2))


def test_confusion_matrix_includes_all_class_pairs(always_a):
    matrix = evaluation.confusion_matrix(
        evaluation.count_outcomes(always_a, CLASSES), CLASSES
    ).collect()
    assert len(matrix) == 16
    assert sorted(row for row in matrix if row.share) == [
        ("a", "a", 2, 1),
        ("b", "a", 1, 1),
        ("c", "a", 1, 1),
    ]


def test_select_model_skips_nulls_and_baseline_and_breaks_ties_by_order(spark):
    rows = [
        ("base", *[0.9] * 6),
        ("z", 0.5, None, 0.95, 0.5, None, 0.5),
        ("y", 0.5, 0.1, 0.5, 0.6, None, 0.5),
    ]
    metrics_df = create_local_dataframe(
        spark,
        rows,
        "model string, " + ", ".join(f"{name} double" for name in evaluation.METRICS),
    )
    selected = evaluation.select_model(metrics_df, ["z", "y"], "base").collect()
    assert {row.metric: (row.model, row.beats_baseline) for row in selected} == {
        "accuracy": ("z", False),
        "balanced_accuracy": ("y", False),
        "f1_macro": ("z", True),
        "f1_weighted": ("y", False),
        "top_3_accuracy": ("z", False),
    }
