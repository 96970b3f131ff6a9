import json

import pytest

from wherewhen import cli


@pytest.mark.parametrize(
    ("command", "written", "shown"),
    [
        ("explore", "charts/hour_histogram", "hourly_signature"),
        ("maps", "density", "density_by_hour"),
        ("excess", ".", "lift"),
        ("cloud", "point_clouds/classes", "OUTROS"),
    ],
)
def test_stage_command_writes_output_and_prints_summary(
    spark, small_dir, tmp_path, capsys, command, written, shown
):
    cli.main([command, f"{small_dir}/incidents.parquet", str(tmp_path)])
    assert (tmp_path / written / "_SUCCESS").exists()
    assert shown in capsys.readouterr().out


def test_train_command_applies_options(spark, small_dir, tmp_path):
    paths = [
        f"{small_dir}/incidents.parquet",
        f"{tmp_path}/reports",
        f"{tmp_path}/models",
    ]
    cli.main(["train", *paths, "--test-share", "0.5", "--select-by", "f1_macro"])
    metrics = json.loads(
        (tmp_path / "reports" / "model_metrics.json").read_text(encoding="utf-8")
    )
    assert metrics["selected_by"] == "f1_macro" and metrics["n_test"] - metrics[
        "n_train"
    ] in (0, 1)
    assert (tmp_path / "models" / "model.json").exists()


def test_refresh_and_fills_commands_apply_first_test_year(spark, small_dir, tmp_path):
    cli.main(
        [
            "refresh",
            f"{small_dir}/incidents.parquet",
            small_dir,
            str(tmp_path),
            "--test-from",
            "2024",
        ]
    )
    assert (
        json.loads((tmp_path / "reports/refresh_metrics.json").read_text())[
            "first_test_year"
        ]
        == 2024
    )
    cli.main(["fills", small_dir, str(tmp_path), "--test-from", "1000"])
    assert [
        row.n_train
        for row in spark.read.parquet(f"{tmp_path}/fill_impact/comparison").collect()
    ] == [0] * 3


@pytest.mark.parametrize("command", [["cluster"], ["study", "--quick"]])
def test_missing_source_exits_with_error_message(
    spark, small_dir, tmp_path, capsys, command
):
    scenario_args = [f"{small_dir}/scenarios.parquet"] if "study" in command else []
    with pytest.raises(SystemExit, match="1"):
        cli.main([*command, f"{tmp_path}/none.csv", *scenario_args, f"{tmp_path}/out"])
    assert (
        "No file matches" in capsys.readouterr().err and not (tmp_path / "out").exists()
    )
