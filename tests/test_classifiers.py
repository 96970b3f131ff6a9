import json
import pickle
import re
import tracemalloc
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.making import column
from wherewhen.models import calibration, evaluation
from wherewhen.models.boosting import BoostedTrees
from wherewhen.models.calibration import calibrate
from wherewhen.models.classifier import Classifier, TrainingSet
from wherewhen.models.forest import RandomForest, _ForestBuilder
from wherewhen.models.linear import LinearModel, LogisticRegression, PriorBaseline
from wherewhen.models.trees import Binning, Tree, TreeEnsemble
from wherewhen.operators.sampling import stratified_split
from wherewhen.operators.scaling import Scaler
from wherewhen.plans.modelling import run_trial
from wherewhen.queries import classifiers, incidents
from wherewhen.runtime import create_local_dataframe, pin
from wherewhen.settings import FEATURES
from wherewhen.sources.model_store import load_classifier, save_classifier

SMALL_LEARNERS = {
    "linear": LogisticRegression(),
    "forest": RandomForest(trees=12, min_leaf_rows=20),
    "boosted": BoostedTrees(depth=3, max_iterations=15),
    "prior": PriorBaseline(),
}


@pytest.fixture(scope="module")
def split(spark):
    """Train/test split of synthetic incidents whose class is determined by location and hour in 90% of rows."""
    rng, n_rows = np.random.default_rng(1), 6_000
    lat = rng.normal(-23.6, 0.1, n_rows)
    lon = rng.normal(-46.6, 0.1, n_rows)
    angle = rng.integers(24, size=n_rows) * np.pi / 12
    rule_labels = np.where(lat > -23.55, 0, np.where(np.cos(angle) > 0.1, 1, 2))
    labels = np.where(
        rng.random(n_rows) < 0.15, rng.integers(3, size=n_rows), rule_labels
    )
    features = dict(zip(FEATURES, [lat, lon, np.sin(angle), np.cos(angle)]))
    table = pa.table(
        {
            "row_id": np.arange(n_rows),
            **features,
            "category": np.array(["b", "É", "a"])[labels],
        }
    )
    return stratified_split(pin(spark.createDataFrame(table).coalesce(2)))


@pytest.fixture(scope="module")
def training(split):
    return TrainingSet.of(split.train, split.train_sizes)


@pytest.fixture(scope="module")
def fitted(training):
    return {name: training.fit(learner) for name, learner in SMALL_LEARNERS.items()}


@pytest.fixture(scope="module")
def many_classes(spark):
    """Synthetic training set with 150 classes, two per location."""
    df = spark.range(30_000).selectExpr(
        "id AS row_id",
        "double(id % 100) AS lat",
        "string(100 + id % 100 + 50 * int(id % 3 = 0)) AS category",
    )
    return TrainingSet.of(
        df, dict(sorted(df.groupBy("category").count().collect())), ["lat"]
    )


def predict_probabilities(classifier, df):
    return np.stack(column(classifier.score(df), "probability"))


def accuracy(classifier, df):
    return (
        classifier.score(df)
        .selectExpr("avg(int(prediction = category))")
        .collect()[0][0]
    )


def depth_of(tree, node=0):
    left = tree.left[node]
    return (
        0 if left == node else 1 + max(depth_of(tree, left), depth_of(tree, left + 1))
    )


@pytest.mark.parametrize(
    ("name", "least"), [("linear", 0.8), ("forest", 0.87), ("boosted", 0.87)]
)
def test_classifier_learns_synthetic_rule(split, fitted, name, least):
    probs = predict_probabilities(fitted[name], split.test)
    assert fitted[name].classes == ["a", "b", "É"]
    assert accuracy(fitted[name], split.test) > least
    assert probs.min() >= 0 and probs.sum(axis=1) == pytest.approx(1)


def test_linear_model_converges_to_optimum(split, fitted):
    train_pdf = split.train.toPandas().sort_values("row_id")
    features = train_pdf[list(FEATURES)].to_numpy()
    one_hot = train_pdf.category.to_numpy()[:, None] == np.array(split.classes)
    x = np.column_stack(
        [
            (features - features.mean(axis=0)) / features.std(axis=0),
            np.ones(len(features)),
        ]
    )
    weights = np.zeros((5, 3))
    penalty_mask = np.array([[1], [1], [1], [1], [0]])
    for _ in range(2_000):
        exp_logits = np.exp(x @ weights)
        expected = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        weights -= (x.T @ (expected - one_hot) + penalty_mask * weights) / len(x)
    assert predict_probabilities(fitted["linear"], split.train) == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_fit_is_independent_of_test_rows_and_partitioning(split, fitted, name):
    shifted_df = split.rows.selectExpr(
        "row_id", "IF(is_test, lat + 9, lat) AS lat", *FEATURES[1:], "category"
    )
    shifted_split = stratified_split(shifted_df.repartition(5))
    refitted = TrainingSet.of(shifted_split.train, shifted_split.train_sizes).fit(
        SMALL_LEARNERS[name]
    )
    assert predict_probabilities(refitted, split.test) == pytest.approx(
        predict_probabilities(fitted[name], split.test), abs=1e-12
    )


@pytest.mark.parametrize("task_cells", [150, 1_000_000])
def test_forest_respects_depth_and_leaf_limits_for_any_task_size(
    split, training, task_cells
):
    depth_limited = training.fit(
        RandomForest(trees=8, max_depth=4, min_leaf_rows=5, task_cells=task_cells)
    )
    leaf_limited = training.fit(
        RandomForest(trees=3, max_leaves=10, min_leaf_rows=5, task_cells=task_cells)
    )
    assert max(map(depth_of, depth_limited.model.trees)) == 4
    assert accuracy(depth_limited, split.test) > 0.87
    assert all(
        2 < (tree.left == np.arange(len(tree.left))).sum() <= 10
        for tree in leaf_limited.model.trees
    )


@pytest.mark.parametrize("max_leaves", [9, 2_500])
def test_forest_predictions_are_independent_of_task_size(
    split, training, monkeypatch, max_leaves
):
    forest = RandomForest(trees=5, min_leaf_rows=10, max_leaves=max_leaves)
    reference = training.fit(forest)
    monkeypatch.setattr("wherewhen.models.forest.FEWEST_TASK_CELLS", 900)
    monkeypatch.setattr("wherewhen.models.forest.ENTRIES_PER_PASS", 20_000)
    distributed = training.fit(forest._replace(task_cells=400))
    assert (
        predict_probabilities(distributed, split.test)
        == predict_probabilities(reference, split.test)
    ).all()


def test_forest_isolates_small_outlying_hotspot_under_tight_leaf_limit(spark):
    # Skewed synthetic data: nearly all rows share one address. The rest are far outliers, 120 of which form a hotspot.
    df = spark.range(1_000_000).selectExpr(
        "id AS row_id",
        "double(IF(id < 2000, 1000 + id, 0)) AS lat",
        "CASE WHEN id BETWEEN 1500 AND 1619 THEN 'spot' WHEN hash(id) > 0 THEN 'a' ELSE 'b' END AS category",
    )
    training = TrainingSet.of(
        df, dict(sorted(df.groupBy("category").count().collect())), ["lat"]
    )
    classifier = training.fit(RandomForest(trees=6, max_leaves=4, min_leaf_rows=40))
    assert set(
        column(classifier.score(df.where("row_id BETWEEN 1530 AND 1590")), "prediction")
    ) == {"spot"}
    bins = (
        df.where("row_id < 3000")
        .select(classifier.model.binning.columns(training.features))
        .toPandas()
        .to_numpy()
    )
    for tree in classifier.model.trees:
        rows_per_leaf = np.unique(tree.leaves(bins), return_counts=True)[1]
        assert len(rows_per_leaf) == 4 and rows_per_leaf.min() >= 1.25 * 40


def test_forest_stores_only_classes_present_in_each_leaf(spark, many_classes, tmp_path):
    classifier = many_classes.fit(RandomForest(trees=4, max_depth=60, min_leaf_rows=20))
    save_classifier(spark, classifier, str(tmp_path))
    for model in (classifier.model, load_classifier(spark, str(tmp_path)).model):
        n_nodes = sum(len(tree.left) for tree in model.trees)
        assert n_nodes > 400 and len(pickle.dumps(model)) < 40 * n_nodes


def test_forest_fit_collects_few_bytes_per_node(many_classes, monkeypatch):
    dataframe_cls = type(many_classes.rows)
    collected = []
    to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls,
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    trees = many_classes.fit(
        RandomForest(trees=4, max_depth=60, min_leaf_rows=20)
    ).model.trees
    assert (
        0
        < sum(table.nbytes for table in collected)
        < 40 * sum(len(tree.left) for tree in trees)
    )


def test_leaf_limit_reduces_candidate_splits(training, monkeypatch):
    original_grow = _ForestBuilder.grow_branches
    recorded_splits = []

    def spy_grow_branches(*args):
        splits_df = original_grow(*args)
        recorded_splits.append(splits_df.collect())
        return splits_df

    monkeypatch.setattr(_ForestBuilder, "grow_branches", spy_grow_branches)
    for max_leaves in (6, 2_500):
        training.fit(RandomForest(trees=1, min_leaf_rows=3, max_leaves=max_leaves))
    limited, full = (
        sorted(splits, key=lambda row: (-row.priority, row.path))
        for splits in recorded_splits
    )
    assert limited[:5] == full[:5] and len(limited) < len(full) / 4


def test_forest_without_splits_predicts_class_priors(split, training):
    classifier = training.fit(RandomForest(trees=2, min_leaf_rows=10_000))
    assert predict_probabilities(classifier, split.test)[0] == pytest.approx(
        np.divide(training.label_sizes, split.n_train)
    )


def test_prediction_cache_memory_is_bounded(monkeypatch):
    monkeypatch.setattr("wherewhen.models.trees.REMEMBERED_ENTRIES", 200_000)
    rng = np.random.default_rng(2)
    tree = replace(
        Tree.complete([(0, [99]), (1, [49, 149])]), value=rng.random((7, 200))
    )
    model = TreeEnsemble(Binning([(0, 1)] * 2, [range(199)] * 2), [tree], boosted=False)
    batches = [*rng.integers(200, size=(200, 300, 2)), np.empty((0, 2), int)]
    tracemalloc.start()
    matches = [
        (probs == model.predict(bins)).all()
        for bins, probs in zip(batches, model.predict_batches(batches))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [True] * len(batches) and peak_bytes < 8_000_000


def test_boosting_continues_on_small_improvements(training):
    early_stopped = training.fit(BoostedTrees(depth=2, patience=5, tolerance=2e-3))
    assert (
        len(early_stopped.model.trees) + 5
        < len(training.fit(BoostedTrees(depth=2)).model.trees)
        < 300
    )


def test_per_region_boosting_matches_global_newton_steps(training):
    learner = BoostedTrees(
        balanced=True, region_cells=300, max_iterations=12, rounds_per_job=5
    )
    model = training.fit(learner).model
    train_df = training.rows.where(
        f"pmod(hash({learner.seed}, row_id), {learner.held_out_one_in}) > 0"
    )
    matrix = (
        train_df.select(*model.binning.columns(training.features), "label")
        .toPandas()
        .to_numpy()
    )
    bins = matrix[:, :-1].copy()
    one_hot = np.eye(3)[matrix[:, -1]]
    class_weights = sum(training.label_sizes) / 3 / np.array(training.label_sizes)
    sample_weights = one_hot @ class_weights[:, None]
    logits = model.trees[0].value.repeat(len(bins), axis=0)
    for tree in model.trees[1:]:
        probs, leaves = np.exp(logits) / np.exp(logits).sum(
            axis=1, keepdims=True
        ), tree.leaves(bins)
        assert len(set(leaves)) > 16
        for leaf in set(leaves):
            neg_gradient, hessian = (
                (sample_weights * term)[leaves == leaf].sum(0)
                for term in (one_hot - probs, probs - probs**2)
            )
            assert tree.value[leaf] == pytest.approx(
                0.1 * neg_gradient / (hessian + 1 + 10 * class_weights), abs=1e-12
            )
        logits += tree.value[leaves]


def test_rounds_per_job_does_not_affect_predictions_or_early_stopping(split, training):
    batched, single_job = (
        training.fit(BoostedTrees(region_cells=1_000, rounds_per_job=rounds))
        for rounds in (13, 300)
    )
    assert 20 < len(batched.model.trees) == len(single_job.model.trees) < 300
    assert (
        predict_probabilities(batched, split.test)
        == predict_probabilities(single_job, split.test)
    ).all()


def test_boosting_runs_300_rounds_in_few_spark_jobs(spark, training, fitted):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "boosting")
    model = training.fit(BoostedTrees(depth=1, patience=300)).model
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(model.trees) == 301
        and 0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
        < 20
    )


def test_damping_keeps_balanced_model_accurate_with_noisy_rare_classes(spark):
    # Two common classes each dominate half of a synthetic area; four rare classes are uniformly distributed.
    rng, n_rows = np.random.default_rng(5), 24_000
    lat, lon = rng.random((2, n_rows))
    labels = np.where(
        np.arange(n_rows) < 200,
        2 + np.arange(n_rows) % 4,
        (lat > 0.5) ^ (rng.random(n_rows) < 0.2),
    )
    table = pa.table(
        {
            "row_id": np.arange(n_rows),
            "lat": lat,
            "lon": lon,
            "category": np.array([*"abcdef"])[labels],
        }
    )
    split = stratified_split(pin(spark.createDataFrame(table).coalesce(2)))
    training, n_rows = (
        TrainingSet.of(split.train, split.train_sizes, ["lat", "lon"]),
        split.test.count(),
    )
    damped_accuracy, undamped_accuracy = (
        training.fit(learner).score(split.test).where("prediction = category").count()
        / n_rows
        for learner in (
            BoostedTrees(balanced=True),
            BoostedTrees(balanced=True, damping_rows=0),
        )
    )
    assert damped_accuracy > undamped_accuracy + 0.05 > 0.6


def test_boosting_on_single_cell_predicts_class_priors(spark):
    df = spark.range(4_000).selectExpr(
        "id AS row_id", "1D AS lat", "IF(id % 4 = 0, 'a', 'b') AS category"
    )
    classifier = TrainingSet.of(df, {"a": 1_000, "b": 3_000}, ["lat"]).fit(
        BoostedTrees()
    )
    assert predict_probabilities(classifier, df.limit(1))[0] == pytest.approx(
        [0.25, 0.75], abs=0.01
    )


def test_calibration_corrects_known_logit_scale_and_bias(split, fitted):
    linear = fitted["linear"]
    coefficients, intercepts = (3 * np.array(params) for params in linear.model)
    distorted = replace(
        linear,
        model=LinearModel(coefficients.tolist(), (intercepts + [2, 0, -1]).tolist()),
    )
    calibrated = calibrate(distorted, split.train)
    assert calibrated.model.factor == pytest.approx(1 / 3, abs=0.01)
    assert predict_probabilities(calibrated, split.test) == pytest.approx(
        predict_probabilities(linear, split.test), abs=0.01
    )


def test_calibration_iterates_over_aggregated_cells(spark, monkeypatch):
    df = spark.range(6_000).selectExpr(
        "id AS row_id", "double(id % 5) AS lat", "string(id % 7 % 3) AS category"
    )
    training = TrainingSet.of(
        df, dict(sorted(df.groupBy("category").count().collect())), ["lat"]
    )
    uncalibrated = training.fit(BoostedTrees(balanced=True, max_iterations=2))
    pinned_dfs = []
    monkeypatch.setattr(
        calibration,
        "pin",
        lambda cells_df: pinned_dfs.append(pin(cells_df)) or pinned_dfs[-1],
    )
    mean_probs = predict_probabilities(calibrate(uncalibrated, df), df).mean(axis=0)
    assert [cells_df.count() for cells_df in pinned_dfs] == [5]
    assert mean_probs == pytest.approx(np.divide(training.label_sizes, 6_000), abs=1e-4)


@pytest.mark.parametrize("name", SMALL_LEARNERS)
def test_cell_level_outcomes_match_row_level_outcomes(split, fitted, name):
    category_expr = "CASE row_id % 50 WHEN 0 THEN NULL WHEN 1 THEN 'unseen' ELSE category END AS category"
    classifier = fitted[name]
    df = split.test.union(split.rows).selectExpr(*FEATURES, category_expr)
    by_cell = evaluation.count_cell_outcomes(
        classifier.score_cells(df), classifier.classes
    )
    by_row = evaluation.count_outcomes(classifier.score(df), classifier.classes)
    assert Counter(by_cell.collect()) == Counter(by_row.collect())


def test_trial_scores_each_cell_once_and_counts_every_row(many_classes, monkeypatch):
    original_score = Classifier.score
    scored_counts = []
    monkeypatch.setattr(
        Classifier,
        "score",
        lambda self, df: scored_counts.append(df.count()) or original_score(self, df),
    )
    trial = run_trial(RandomForest(trees=2), many_classes, many_classes.rows)
    assert (
        scored_counts == [100]
        and sum(row.n for row in trial.outcomes.collect()) == 30_000
    )


def test_calibrated_model_matches_class_frequencies_and_beats_prior(
    spark, medium_dir, tmp_path
):
    scored = (
        classifiers.calibrate_class_probabilities(spark, medium_dir, str(tmp_path))
        .orderBy("row_id")
        .toPandas()
    )
    role_counts = scored.role.value_counts()
    test_pdf = scored[scored.role == "test"]
    assert role_counts["test"] == -(-len(scored) // 4) and role_counts[
        "calibration"
    ] == -(-(len(scored) - role_counts["test"]) // 4)
    one_hot = test_pdf.category.to_numpy()[:, None] == np.unique(scored.category)
    probs = np.stack(test_pdf.probability)
    assert probs.mean(axis=0) == pytest.approx(one_hot.mean(axis=0), abs=0.02)

    prior, uncalibrated, calibrated = json.loads(
        Path(tmp_path, "reports/calibration_metrics.json").read_text()
    )["models"].values()
    assert calibrated["log_loss"] == pytest.approx(-np.log(probs[one_hot]).mean())
    assert uncalibrated["log_loss"] == pytest.approx(
        -np.log(np.stack(test_pdf.raw_probability)[one_hot]).mean()
    )
    assert (
        calibrated["accuracy"] >= prior["accuracy"] + 0.05
        and calibrated["log_loss"] <= prior["log_loss"] - 0.04
    )
    reloaded_probs = predict_probabilities(
        load_classifier(spark, f"{tmp_path}/models"),
        incidents.supervised_view(spark, medium_dir),
    )
    assert (reloaded_probs == np.stack(scored.probability)).all()


def test_boosting_stops_at_max_iterations_or_without_improvement(training, fitted):
    assert len(fitted["boosted"].model.trees) == 1 + 15
    assert (
        len(training.fit(BoostedTrees(depth=1, patience=2, tolerance=1.0)).model.trees)
        == 1 + 4
    )


@pytest.mark.parametrize("name", SMALL_LEARNERS)
def test_probabilities_sum_to_one_for_extreme_coordinates(spark, fitted, name):
    schema = "row_id int, " + ", ".join(f"{feature} double" for feature in FEATURES)
    df = create_local_dataframe(
        spark, [(1, 0.0, 0.0, 0.0, 1.0), (2, 1e308, -1e308, 0.0, 1.0)], schema
    )
    assert predict_probabilities(fitted[name], df).sum(axis=1) == pytest.approx(1)


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, split, fitted, tmp_path
):
    for classifier in fitted.values():
        save_classifier(spark, classifier, str(tmp_path))
        loaded = load_classifier(spark, str(tmp_path))
        assert loaded.classes == classifier.classes
        assert (
            predict_probabilities(loaded, split.test)
            == predict_probabilities(classifier, split.test)
        ).all()


@pytest.mark.parametrize(
    ("lost", "complaint"),
    [
        ("model.json", "No saved model"),
        ("classes.json", "class list"),
        ("trees/part-*", "lost"),
    ],
)
def test_load_raises_descriptive_error_for_missing_model_file(
    spark, fitted, tmp_path, lost, complaint
):
    save_classifier(spark, fitted["forest"], str(tmp_path))
    next(tmp_path.glob(lost)).unlink()
    with pytest.raises(FileNotFoundError, match=complaint):
        load_classifier(spark, str(tmp_path))


@pytest.mark.parametrize(
    "query",
    [
        classifiers.train_logistic_regression,
        classifiers.train_random_forest,
        classifiers.train_boosted_trees,
    ],
)
def test_models_beat_majority_class_baseline_on_sample_data(spark, medium_dir, query):
    scored = query(spark, medium_dir).toPandas()
    test_pdf = scored[scored.is_test]
    assert (
        np.unique(scored.category)[np.stack(scored.probability).argmax(axis=1)]
        == scored.prediction
    ).all()
    assert (
        test_pdf.prediction == test_pdf.category
    ).mean() > test_pdf.category.value_counts(normalize=True).max() + 0.05


def test_balanced_model_predicts_rare_classes(spark, medium_dir):
    scored = classifiers.train_boosted_trees_balanced(spark, medium_dir).toPandas()
    recalls = (
        (scored.prediction == scored.category)[scored.is_test]
        .groupby(scored.category)
        .mean()
    )
    assert set(scored.prediction) == set(scored.category)
    assert recalls.mean() > 1.5 / len(recalls)
    assert (scored.prediction == scored.category)[scored.is_test].mean() > 2 / len(
        recalls
    )


def test_hour_features_improve_accuracy_over_location_only(spark, medium_dir):
    results = {
        row.feature_set: row
        for row in classifiers.hour_feature_ablation(spark, medium_dir).collect()
    }
    assert all(row.gain > 0 for row in results.values())
    assert results["place_time"].accuracy > results["place"].accuracy + 0.015


def test_model_beats_baseline_in_temporal_validation(spark, medium_dir):
    monthly = classifiers.temporal_validation(spark, medium_dir).toPandas()
    assert (
        monthly.year.min() == 2021
        and (monthly.accuracy <= monthly.top_2_accuracy).all()
    )
    assert (
        np.average(monthly.accuracy - monthly.baseline_accuracy, weights=monthly.n)
        > 0.04
    )


def test_save_and_reload_preserves_scores(spark, small_dir):
    rows = sorted(classifiers.model_save_and_reload(spark, small_dir).collect())
    scored = classifiers.train_random_forest(spark, small_dir).collect()
    true_counts = Counter(row.category for row in scored)
    predicted_counts = Counter(row.prediction for row in scored)
    assert rows == [
        (label, name, true_counts[name], predicted_counts[name], 0)
        for label, name in enumerate(sorted(true_counts))
    ]


def test_linear_model_evaluation_codegen_stays_within_jit_limit(split, capsys):
    rng = np.random.default_rng(3)
    classes = [f"class {i}" for i in range(24)]
    model = LinearModel(rng.normal(size=(24, 4)).tolist(), rng.normal(size=24).tolist())
    classifier = Classifier(classes, Scaler(FEATURES, [0] * 4, [1] * 4), model)
    outcomes = evaluation.count_cell_outcomes(
        classifier.score_cells(split.test), classes
    )
    assert sum(row.n for row in outcomes.collect()) == split.n_test
    outcomes.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8,000 bytes, so they run interpreted.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8_000
    )
