import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_table, run_sql
from tests.making import create_clean_reports
from wherewhen.models.linear import PriorBaseline
from wherewhen.plans.fill_impact import compare_maps, run_fill_impact
from wherewhen.queries.preparation import filled_coordinate_impact
from wherewhen.queries.preparation_sql import MAPS_AND_BASELINES_BY_FILL
from wherewhen.runtime import create_local_dataframe


def test_fill_impact_matches_reference_sql_on_sample_data(spark, medium_dir, tmp_path):
    result = filled_coordinate_impact(spark, medium_dir, str(tmp_path))
    assert_same_table(
        result.select(result.columns[:7]).toArrow(),
        run_sql(MAPS_AND_BASELINES_BY_FILL, medium_dir),
    )
    assert all(
        row.top_2_accuracy > row.accuracy > row.baseline_accuracy
        for row in result.collect()
    )
    cells_df = spark.read.parquet(f"{tmp_path}/reports/fill_impact/cells")
    assert sorted(cells_df.groupBy("fill").sum("n").collect()) == sorted(
        result.select("fill", "n_located").collect()
    )


def test_fill_level_uses_coarser_coordinate_source_and_rerun_overwrites_outputs(
    spark, tmp_path
):
    # The first report supplies only a latitude for imputation. Street Q has no coordinates, so it falls back to the district.
    column_overrides = {
        "logradouro": F.expr(
            "CASE WHEN row_id IN (0, 2) THEN 'P' WHEN row_id = 3 THEN 'Q' ELSE 'R' END"
        ),
        "latitude": F.expr(
            "CASE WHEN row_id = 0 THEN '-23.7' WHEN row_id NOT BETWEEN 2 AND 5 THEN latitude END"
        ),
        "longitude": F.expr("IF(row_id = 1 OR row_id > 5, longitude, NULL)"),
    }
    reports_by_layout = {
        "new": create_clean_reports(
            spark, [(2023, "A", 52), (2023, "B", 47), (2025, "B", 3)]
        ).withColumns(column_overrides)
    }
    train_only_results = run_fill_impact(
        reports_by_layout, str(tmp_path), first_test_year=2030, learner=PriorBaseline()
    ).collect()
    assert [row[4:] for row in train_only_results] == [
        (n_train, 0, None, None, None) for n_train in (97, 99, 101)
    ]

    run_fill_impact(reports_by_layout, str(tmp_path), learner=PriorBaseline())
    assert spark.read.parquet(f"{tmp_path}/fill_impact/comparison").collect() == [
        ("own", 97, 0, 1, 94, 3, 0, 0, 1),
        ("street", 99, 0, 1, 96, 3, 0, 0, 1),
        ("district", 101, pytest.approx(2 / 101), 1, 98, 3, 0, 0, 1),
    ]


def test_compare_maps_matches_hand_computed_values(spark):
    def make_heatmap(*counts):
        return create_local_dataframe(
            spark,
            [(0, x, n) for x, n in enumerate(counts) if n],
            "cell_y int, cell_x int, n bigint",
        )

    assert compare_maps(make_heatmap(2, 2, 2, 2), make_heatmap(0, 1, 3), hot=2) == (
        8,
        0.5,
        1,
    )
    assert compare_maps(make_heatmap(5), make_heatmap()) == (5, None, 0)
