import pytest

from wherewhen import cli
from wherewhen.models.classifier import Classifier
from wherewhen.models.linear import ConstantModel
from wherewhen.operators.scaling import Scaler
from wherewhen.plans import answering
from wherewhen.queries import menus, streams
from wherewhen.runtime import create_local_dataframe
from wherewhen.settings import FEATURES
from wherewhen.sources.model_store import save_classifier

# Synthetic test data.
REQUESTS = [
    (1, -23.5, -46.6, "19:05"),
    (1, -23.5, -46.6, "19:05"),
    (2, None, 0.0, "3"),
    (3, 0.0, 0.0, "agora"),
]


@pytest.fixture(scope="module")
def models_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    classes = ["DANO", "FURTO - OUTROS", "ROUBO - OUTROS"]
    scaler = Scaler(FEATURES, [0] * 4, [1] * 4)
    save_classifier(
        spark,
        Classifier(classes, scaler, ConstantModel([0.42856, 0.14288, 0.42856])),
        path,
    )
    return path


@pytest.fixture(scope="module")
def requests(spark):
    return create_local_dataframe(
        spark,
        REQUESTS,
        "request_id bigint, latitude double, longitude double, horario string",
    )


def test_rank_requests_returns_top_k_and_reports_rejected_requests(
    requests, models_dir, caplog
):
    ranked_df, rejected_df = answering.rank_requests(requests, models_dir, ranks=2)
    assert sorted(ranked_df.collect()) == [
        (1, 1, 19, "ROUBO - OUTROS", 0.4286),
        (1, 2, 19, "DANO", 0.4286),
    ]
    assert {row.request_id: row.status for row in rejected_df.collect()} == {
        2: "bad_position",
        3: "bad_hour",
    }
    assert "bad_position" in caplog.text
    assert answering.rank_requests(requests, models_dir, ranks=9).rows.count() == 3


@pytest.mark.parametrize(
    ("offered", "options"),
    [
        (0, "1. Falar com atendente."),
        (3, "1. Roubo. 2. Dano. 3. Furto. 4. Falar com atendente."),
    ],
)
def test_attendant_option_is_always_last(requests, models_dir, offered, options):
    (row,) = answering.build_request_menus(
        requests, models_dir, offered, ["Olá.", "Diga:"]
    ).rows.collect()
    assert row.menu == f"Olá. Diga: {options}"


def test_cli_writes_menus_and_requires_saved_model(
    spark, requests, models_dir, tmp_path, capsys
):
    requests.write.parquet(f"{tmp_path}/requests")
    cli.main(["menus", f"{tmp_path}/requests", models_dir, f"{tmp_path}/menus"])
    assert spark.read.parquet(f"{tmp_path}/menus").count() == 1
    with pytest.raises(SystemExit):
        cli.main(
            [
                "menus",
                f"{tmp_path}/requests",
                f"{tmp_path}/nothing",
                f"{tmp_path}/menus",
            ]
        )
    assert "No saved model" in capsys.readouterr().err


def test_rankings_batch_menus_and_streaming_menus_are_consistent(spark, medium_dir):
    rankings = {
        row[:2]: row for row in menus.rank_request_classes(spark, medium_dir).collect()
    }
    menu_rows = sorted(menus.request_menus(spark, medium_dir).collect())
    assert [row[:2] for row in menu_rows] == sorted(
        row[:2]
        for row in menus.validate_requests(spark, medium_dir)
        .where("status = 'ok'")
        .collect()
    )
    for row in menu_rows:
        first, second, third = (rankings[row.request_id, rank] for rank in (1, 2, 3))
        assert (row.first_class, row.second_class) == (first.category, second.category)
        assert 1 >= first.probability >= second.probability >= third.probability >= 0
    assert len({row.menu for row in menu_rows}) > 1
    assert (
        sorted(
            streams.score_request_stream(spark, medium_dir)
            .drop("received_at")
            .collect()
        )
        == menu_rows
    )


def test_scenario_report_writes_top_three_classes_per_scenario(
    spark, small_dir, tmp_path
):
    report = (
        menus.scenario_report(spark, small_dir, str(tmp_path))
        .toPandas()
        .sort_values(["scenario_id", "rank"])
    )
    assert (
        spark.read.parquet(f"{tmp_path}/reports/scenarios").count() == len(report) > 0
    )
    for _, group in report.groupby("scenario_id"):
        assert (
            group["rank"].tolist() == [1, 2, 3]
            and group.category.is_unique
            and group.menu.nunique() == 1
        )
        assert group.percent.is_monotonic_decreasing and group.percent.sum() <= 100.2
