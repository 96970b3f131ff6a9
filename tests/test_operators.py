from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wherewhen.operators import (
    classes,
    density,
    distributions,
    sampling,
    scaling,
    views,
)
from wherewhen.operators.requests import validate_requests
from wherewhen.queries import clusters, incidents, maps
from wherewhen.queries.inputs import clean_rows
from wherewhen.runtime import collect_bounded, create_local_dataframe
from wherewhen.settings import BoundingBox


def create_category_df(spark, class_sizes):
    categories = [name for name, size in class_sizes.items() for _ in range(size)]
    return create_local_dataframe(
        spark, enumerate(categories), "row_id bigint, category string"
    )


def shares(values):
    return {value: count / len(values) for value, count in Counter(values).items()}


def test_drops_classes_below_min_row_count(spark):
    filtered_df = classes.drop_rare_classes(
        create_category_df(spark, {"a": 49, "b": 50, None: 60}), 50
    )
    assert classes.class_sizes(filtered_df) == {"b": 50} and filtered_df.count() == 50


def test_class_operators_with_more_than_max_classes(spark):
    df = spark.range(3 * classes.MAX_CLASSES + 5).selectExpr(
        "id AS row_id", "string(id div 3) AS category"
    )
    assert classes.drop_rare_classes(df, 3).count() == 3 * classes.MAX_CLASSES + 3
    assert distributions.class_counts(df).orderBy("rank").tail(1)[0][:2] == (
        str(classes.MAX_CLASSES + 1),
        2,
    )
    with pytest.raises(ValueError, match="at most 2,000 classes"):
        classes.class_sizes(df)


def test_views_respect_min_class_rows_and_impute_options(spark, small_dir):
    clean_df = clean_rows(spark, small_dir)
    exact_df = views.exact_view(clean_df)
    assert (
        views.supervised_view(clean_df, min_class_rows=0).count()
        == exact_df.where("category IS NOT NULL").count()
    )
    assert (
        views.exploratory_view(clean_df, impute=False).count()
        == exact_df.count()
        < views.exploratory_view(clean_df).count()
    )


def test_bounding_box_is_inclusive(spark):
    points_df = create_local_dataframe(
        spark, [(0.0, 1.0), (0.5, 0.5), (1.1, 0.5)], "lat double, lon double"
    )
    assert [
        df.count() for df in views.split_by_box(points_df, BoundingBox(0, 1, 0, 1))
    ] == [2, 1]


def test_one_hot_columns(spark):
    df = create_category_df(spark, {"b.x": 2, "a": 2, "c": 1, None: 1})
    wide_df = classes.one_hot_wide(df)
    assert wide_df.columns[2:] == ["nat_a", "nat_b.x", "nat_c"]
    assert [row[2:] for row in sorted(wide_df.collect())[::5]] == [
        (False, True, False),
        (False, False, False),
    ]
    assert classes.one_hot_wide(df, top=1).columns[2:] == [
        "nat_OUTROS_AGRUPADOS",
        "nat_a",
    ]
    assert classes.one_hot(df.dropna(), top=3)[1] == ["a", "b.x", "c"]
    assert (
        classes.one_hot_wide(
            df.withColumnRenamed("category", "kind"), column="kind"
        ).collect()
        == wide_df.collect()
    )


def test_error_lists_missing_feature_columns(spark):
    df = create_local_dataframe(spark, [(1.0, 2.0)], "lat double, hour_cos double")
    with pytest.raises(ValueError, match="lon, hour_sin, category"):
        classes.index_labels(df)
    with pytest.raises(ValueError, match="lon, hour_sin"):
        scaling.standard_scale(df)


def test_scalers_use_population_stddev_and_map_constant_column_to_zero(spark):
    df = create_local_dataframe(
        spark, [(x, 0.1) for x in (1.0, 2.0, 3.0)], "x double, c double"
    )
    _, standard, minmax = scaling.fit_scalers(df, ["x", "c"])
    scaled = np.array(
        minmax.apply(standard.apply(df, "ab"), "de").drop("x", "c").collect()
    )
    assert scaled.T == pytest.approx(
        np.array([[-1.224745, 0, 1.224745], [0, 0, 0], [0, 0.5, 1], [0, 0, 0]])
    )
    assert minmax.apply(
        create_local_dataframe(spark, [(5.0, 2.1)], "x double, c double"), "ab"
    ).collect()[0][2:] == (2, 2)


def test_grid_density_respects_min_count_and_top_options(spark):
    lats = [0.5, 1.5, 2.5, 2.0, 5.0, 5.0, 4.0, 4.0]
    points_df = create_local_dataframe(
        spark, [(lat, 0.0) for lat in lats], "lat double, lon double"
    )

    def collect_weights(config):
        return {
            row.cell_y: row.weight
            for row in density.grid_density(points_df, config).collect()
        }

    assert collect_weights(density.GridConfig(1.0)) == {
        0: 1 / 3,
        2: 1,
        4: 2 / 3,
        5: 2 / 3,
    }
    assert collect_weights(density.GridConfig(1.0, min_count=2, top=2)) == {
        2: 1,
        4: 2 / 3,
    }
    assert collect_weights(density.GridConfig(1.0, min_count=9)) == {}


def test_top_cell_limit_is_applied_per_layer(spark):
    counts = [
        (layer, frame, y, 0, 2) for layer in "ab" for frame in "xy" for y in (3, 1, 2)
    ]
    cells_df = create_local_dataframe(
        spark,
        counts,
        "layer string, frame string, cell_y bigint, cell_x bigint, n bigint",
    )
    result = density.compute_layer_cell_weights(
        cells_df, {"a": density.GridConfig(1.0, top=1), "b": density.GridConfig(1.0)}
    ).collect()
    assert sorted(row[:3] for row in result) == sorted(
        cell[:3] for cell in counts if cell[0] == "b" or cell[2] == 1
    )


def test_exact_sample_depends_only_on_row_ids_and_seed(spark):
    df = spark.range(50_000).toDF("row_id")

    def sample_ids(df, size=500, seed=42):
        return {row.row_id for row in sampling.exact_sample(df, size, seed).collect()}

    sample = sample_ids(df)
    assert len(sample) == 500 and sample == sample_ids(df.repartition(7))
    assert len(sample & sample_ids(df, seed=1)) < 25
    assert sample_ids(df.limit(3)) == {0, 1, 2} and sample_ids(df, size=0) == set()


@given(
    st.dictionaries(st.text(max_size=2), st.integers(1, 10**13), min_size=1),
    st.floats(0, 1),
)
def test_quotas_sum_to_sample_size_and_are_proportional_within_one_row(sizes, share):
    total = sum(sizes.values())
    sample_size = int(share * total)
    quotas = sampling.apportion(sizes, sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[name] * total - sample_size * size) < total
        for name, size in sizes.items()
    )


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    df = create_category_df(spark, {"hot": 3_002, "b": 102, "a": 102, "": 1, None: 5})
    split = sampling.stratified_split(df)
    test_rows = set(split.test.collect())
    assert split.test_sizes == {"": 0, "a": 26, "b": 25, "hot": 751}
    assert Counter(row.category for row in test_rows) == +Counter(split.test_sizes)
    assert split.train.count() == split.n_train == 3_207 - 802
    assert (
        0.45
        < np.mean([row.row_id < 1_501 for row in test_rows if row.category == "hot"])
        < 0.55
    )
    assert (
        set(sampling.stratified_split(df.repartition(5), ranked_rows=20).test.collect())
        == test_rows
    )
    assert set(sampling.stratified_split(df, seed=1).test.collect()) != test_rows
    assert (
        sampling.stratified_split(
            create_category_df(spark, {"a": 100}), test_share=0.07
        ).n_test
        == 7
    )


def test_split_and_class_weights_support_more_than_max_classes(spark, monkeypatch):
    df = spark.range(14_000).selectExpr(
        "id AS row_id", "string(IF(id < 4000, -1, id % 2347)) AS category"
    )
    split = sampling.stratified_split(df, ranked_rows=500)
    class_sizes = dict(df.groupBy("category").count().collect())
    assert Counter(row.category for row in split.test.collect()) == +Counter(
        sampling.apportion(class_sizes, 3_500)
    )
    weight_totals = (
        sampling.weighted_training_rows(split)
        .groupBy("category")
        .sum("weight")
        .collect()
    )
    assert [total for _, total in weight_totals] == pytest.approx(
        [10_500 / 2_348] * 2_348
    )
    monkeypatch.setattr(sampling, "MAX_CLASSES", 3_000)
    assert set(sampling.stratified_split(df).rows.collect()) == set(
        split.rows.collect()
    )


def test_map_and_point_cloud_samples_are_representative(spark, medium_dir):
    view = incidents.exploratory_view(spark, medium_dir).toPandas().set_index("row_id")
    cloud = (
        incidents.class_point_cloud(spark, medium_dir).toPandas().set_index("row_id")
    )
    sampled = view.loc[cloud.index]
    top_classes = (
        view.category.value_counts().sort_index().nlargest(8, keep="first").index
    )
    plot_classes = view.category.where(view.category.isin(top_classes), "OUTROS")
    assert len(cloud) == 12_000 and cloud.index.is_unique
    assert cloud.plot_class.equals(plot_classes.loc[cloud.index].rename("plot_class"))
    assert shares(cloud.plot_class) == pytest.approx(shares(plot_classes), abs=0.025)
    assert np.allclose(
        cloud.lon_norm,
        (sampled.lon - sampled.lon.min()) / (sampled.lon.max() - sampled.lon.min()),
    )
    assert np.allclose(cloud.hour_norm, sampled.hour / 23)

    geo_df = incidents.geo_view(spark, medium_dir).drop("district")
    points_df = maps.map_point_sample(spark, medium_dir)
    assert points_df.intersect(geo_df).count() == 6_000
    assert points_df.where(
        f"row_id < {np.median(view.index)}"
    ).count() == pytest.approx(3_000, abs=180)


def test_cluster_samples_preserve_cluster_labels(spark, medium_dir):
    labels = dict(
        clusters.assign_nearest_centre(spark, medium_dir).drop("distance").collect()
    )
    cloud = clusters.cluster_point_cloud(spark, medium_dir).collect()
    layer = clusters.cluster_map_layer(spark, medium_dir).collect()
    point_labels = {
        row.id: row.cluster for row in layer if row.kind == "point" and row.n is None
    }
    assert len(cloud) == 12_000 and all(
        labels[row.row_id] == row.cluster for row in cloud
    )
    assert len(point_labels) == 6_000 and point_labels.items() <= labels.items()
    assert {row.id: row.n for row in layer if row.kind == "centre"} == Counter(
        labels.values()
    )
    assert shares(point_labels.values()) == pytest.approx(
        shares(labels.values()), abs=0.03
    )


def test_strict_mode_raises_on_invalid_hour(spark):
    schema = "request_id bigint, latitude double, longitude double, horario string"
    requests_df = create_local_dataframe(
        spark, [(1, None, 0.0, "7"), (2, 0.0, 0.0, "24")], schema
    )
    assert (
        validate_requests(requests_df.limit(1), strict=True).collect()[0].status
        == "bad_position"
    )
    with pytest.raises(Exception, match="Bad hour: 24"):
        validate_requests(requests_df, strict=True).collect()


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
