"""Scalability and fault tolerance tests: query plans, scan counts, skew, broadcasts and checkpoints."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_same_table,
    with_scan_counter,
    with_simulated_executor_loss,
    get_executed_plan,
)
from wherewhen import runtime
from wherewhen.clustering import kmeans
from wherewhen.operators import views
from wherewhen.operators.cleaning import clean
from wherewhen.operators.fill import fill_coordinates, forward_fill
from wherewhen.operators.joins import join_salted
from wherewhen.plans.exploration import run_exploration
from wherewhen.queries import classifiers, clusters, incidents, maps, menus, preparation


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)]", get_executed_plan(df))
    ]


@pytest.mark.parametrize(
    "query",
    [
        incidents.exploratory_view,
        preparation.standardize_addresses,
        preparation.standardize_times,
    ],
)
def test_cleaning_uses_no_shuffle_or_python_udf(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (incidents.class_imbalance, {"natureza_apurada"}),
        (
            incidents.hourly_signature,
            {"latitude", "longitude", "hora_ocorrencia_bo", "natureza_apurada"},
        ),
        (maps.density_by_hour, {"latitude", "longitude", "hora_ocorrencia_bo"}),
        (maps.focus_region_split, {"latitude", "longitude"}),
        (menus.validate_requests, {"request_id", "latitude", "longitude", "horario"}),
    ],
)
def test_query_scans_once_with_column_pruning(spark, small_dir, query, columns):
    assert get_scanned_columns(query(spark, small_dir)) == [columns]


def test_filter_does_not_reparse_coordinates(spark, small_dir):
    (condition,) = re.findall(
        r"Filter .*", get_executed_plan(incidents.geo_view(spark, small_dir))
    )
    assert "latitude" not in condition


@pytest.mark.parametrize(
    "view", [lambda df: df, views.geo_view, views.exact_view, views.exploratory_view]
)
def test_cleaning_preserves_predicate_pushdown(spark, small_dir, view):
    df = view(clean(spark.read.parquet(f"{small_dir}/incidents.parquet"))).filter(
        "row_id > 5 AND district = 'SE'"
    )
    pushed_filters = (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .apply("PushedFilters")
    )
    assert (
        "GreaterThan(row_id,5)" in pushed_filters
        and "EqualTo(bairro,SE)" in pushed_filters
    )


def test_cleaning_preserves_partition_pruning(spark, small_dir, tmp_path):
    prepared_df = spark.read.parquet(f"{small_dir}/incidents.parquet").withColumn(
        "part", F.expr("int(row_id % 3)")
    )
    prepared_df.write.partitionBy("part").parquet(f"{tmp_path}/parts")
    df = clean(spark.read.parquet(f"{tmp_path}/parts")).filter("part = 1")
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ = 1", get_executed_plan(df))
    assert df.count() == prepared_df.filter("part = 1").count()


def test_exploration_scans_source_four_times(spark, small_dir, tmp_path):
    df, scan_counter = with_scan_counter(
        clean(spark.read.parquet(f"{small_dir}/incidents.parquet"))
    )
    run_exploration(spark, df, str(tmp_path)).collect()
    assert scan_counter.value == pytest.approx(4)


def test_baselines_scan_once_without_checkpointing(spark, small_dir, monkeypatch):
    df, scan_counter = with_scan_counter(
        clean(spark.read.parquet(f"{small_dir}/incidents.parquet"))
    )
    monkeypatch.setattr(classifiers, "clean_rows", lambda *_: df)
    monkeypatch.delattr(type(df), "checkpoint")
    assert len(
        classifiers.baseline_models(spark, small_dir).collect()
    ) == 2 and scan_counter.value == pytest.approx(1)


def test_blockwise_fill_avoids_join_and_repeated_street_window(spark):
    column_exprs = (
        "'a' AS logradouro",
        "'b' AS bairro",
        "'1' AS latitude",
        "string(NULL) AS longitude",
    )
    df = spark.range(100).selectExpr("id AS position", *column_exprs)
    plan = get_executed_plan(
        fill_coordinates(runtime.checkpoint_and_count(df), block_rows=10)
    )
    assert "Join" not in plan and "windowspecdefinition(logradouro" not in plan


def test_skewed_join_is_salted_and_matches_plain_join(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id < 20000, 0, id % 100) AS key")
    lookup_df = runtime.pin(df.filter("key != 7").groupBy("key").count())
    joined_df = join_salted(
        df, lookup_df, ["key"], "count", 30_000, F.col("id"), "left"
    )
    assert sorted(joined_df.collect()) == sorted(
        df.join(lookup_df, "key", "left").collect()
    )
    assert re.search(r"Join \[key#\d+L, salt#", get_executed_plan(joined_df))


@pytest.mark.parametrize("query", [maps.city_density, maps.density_by_class])
def test_density_queries_reuse_cell_count_exchange(spark, small_dir, query):
    density_df = query(spark, small_dir)
    density_df.collect()
    assert "ReusedExchange" in get_executed_plan(density_df) and not re.search(
        "NestedLoop|Cartesian", get_executed_plan(density_df)
    )


def test_forward_fill_spreads_hot_key_across_partitions(spark):
    row_count = 1_000_000
    df = spark.range(row_count).selectExpr(
        "id AS position", "'hot' AS key", "IF(id % 300000 = 7, id, NULL) AS value"
    )
    filled_df = forward_fill(runtime.Counted(df, row_count), "key", ["value"])
    is_correct_expr = "value <=> IF(position < 7, NULL, position - (position - 7) % 300000) AS correct"
    tasks = (
        filled_df.selectExpr("spark_partition_id() AS task", is_correct_expr)
        .groupBy("task", "correct")
        .count()
        .collect()
    )
    assert all(task.correct for task in tasks) and len(tasks) >= 3


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    counted = runtime.checkpoint_and_count(spark.range(0, 1_000, numPartitions=3))
    assert counted.size == 1_000
    assert counted.lookup() is not counted.rows
    assert (
        counted._replace(size=runtime.BROADCAST_BYTES // 8 + 1).lookup() is counted.rows
    )


@pytest.mark.parametrize(
    "value", ["repeat('x', 1000)", "sequence(1, 125)", "array(repeat('x', 1000))"]
)
def test_size_estimate_counts_bytes_of_variable_length_values(
    spark, monkeypatch, value
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 10_000)
    assert [
        runtime.checkpoint_and_count(
            spark.range(row_count).selectExpr(value)
        ).is_small()
        for row_count in (9, 11)
    ] == [True, False]


@pytest.mark.parametrize(
    ("condition", "size"), [("true", 7), ("id < 0", 0), ("false", 0)]
)
def test_checkpoint_and_count_runs_no_extra_action(spark, monkeypatch, condition, size):
    df = (
        spark.range(100)
        .filter(condition)
        .selectExpr("string(id % 7) AS key")
        .distinct()
    )
    for action in ("count", "collect"):
        monkeypatch.delattr(type(df), action)
    counted = runtime.checkpoint_and_count(df)
    assert (counted.size, counted.column_bytes, counted.is_small()) == (
        size,
        {"key": size},
        True,
    )


def test_checkpoints_are_written_to_shared_folder(spark):
    runtime.pin(spark.range(5))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert checkpoint_dir.startswith(
        runtime.get_shared_folder(spark).removeprefix("file:")
    )
    assert list(Path(checkpoint_dir).glob("rdd-*/part-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [preparation.fill_coordinates, clusters.kmeans_clusters, clusters.hdbscan_clusters],
)
def test_results_are_unchanged_by_executor_loss_after_each_step(
    spark, small_dir, monkeypatch, query
):
    expected_df = query(spark, small_dir)
    monkeypatch.setattr(
        type(expected_df),
        "checkpoint",
        with_simulated_executor_loss(spark, type(expected_df).checkpoint),
    )
    monkeypatch.setattr(
        kmeans, "summed", with_simulated_executor_loss(spark, kmeans.summed)
    )
    assert_same_table(query(spark, small_dir).toArrow(), expected_df.toArrow())
