import bz2
import csv
import io
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.comparing import record_shuffles
from tests.making import NEW_COLUMNS, OLD_COLUMNS, make_edge_case_reports
from wherewhen.operators.fill import fill_coordinates, forward_fill
from wherewhen.operators.ordering import assign_range_offsets, number_rows
from wherewhen.operators.preparation import select_city, union_layouts, standardize
from wherewhen.operators.quality import audit_times
from wherewhen.plans.preparation import prepare_reports
from wherewhen.runtime import create_local_dataframe, pin
from wherewhen.settings import PREPARED_COLUMNS

ADDRESS_SCHEMA = (
    "row_id bigint, logradouro string, bairro string, latitude string, longitude string"
)


def reference_fill_coordinates(rows):
    last_seen, result = {}, []
    for row_id, street, district, *values in sorted(rows):
        sources = ["none" if value is None else "own" for value in values]
        for level, key in (("street", street), ("district", district)):
            for axis in (0, 1) if key is not None else ():
                if values[axis] is not None:
                    last_seen[level, key, axis] = values[axis]
                elif (level, key, axis) in last_seen:
                    values[axis], sources[axis] = last_seen[level, key, axis], level
        result.append((row_id, street, district, *values, *sources))
    return result


def test_rows_are_numbered_across_partitions(spark):
    ids_df = spark.range(0, 400_000, numPartitions=5)
    df = ids_df.selectExpr(
        "(id * 7919) % 400000 AS place", "sha2(string(id), 256) AS ballast"
    )
    numbered = number_rows(df, "place")
    assert numbered.size == 400_000
    assert numbered.rows.rdd.getNumPartitions() > 1
    assert numbered.rows.filter("position != place").isEmpty()


@pytest.mark.parametrize("size", [0, 1, 64, 100])
def test_rows_are_assigned_their_range_start_offset(spark, size):
    keys = [
        (None, None),
        (None, -(2**63)),
        *((f'é"{n // 10}', 2**62 + n) for n in range(98)),
    ][:size]
    df = pin(
        create_local_dataframe(spark, keys, "name string, id bigint").repartition(3)
    )
    offsets = {
        (row.name, row.id): row.position
        for row in assign_range_offsets(df, ["name", "id"], [4, 7]).collect()
    }
    assert offsets == {
        key: max(index - index % 4, index - index % 7) for index, key in enumerate(keys)
    }


@pytest.mark.parametrize("block_rows", [None, 2])
def test_forward_fill_propagates_zeros_and_skips_null_keys(spark, block_rows):
    values = [
        ("a", None),
        ("a", 1),
        (None, 5),
        ("a", None),
        (None, None),
        ("a", 0),
        ("b", None),
        ("a", None),
    ]
    df = create_local_dataframe(
        spark,
        [(i, *pair) for i, pair in enumerate(values)],
        "id int, key string, value int",
    )
    filled_df = forward_fill(number_rows(df, "id"), "key", ["value"], block_rows)
    assert [row.value for row in filled_df.orderBy("id").collect()] == [
        None,
        1,
        5,
        1,
        None,
        0,
        None,
        0,
    ]


@pytest.mark.parametrize("block_rows", [None, 1, 37])
def test_fill_coordinates_matches_sequential_reference(spark, block_rows):
    rng = Random(1)
    streets = ["hot"] * 20 + [None] * 5 + list(map(str, range(40)))
    districts = [None, *"abcdefg"]
    rows = [
        (
            row_id,
            rng.choice(streets),
            rng.choice(districts),
            *rng.choices([str(row_id), None, None], k=2),
        )
        for row_id in rng.sample(range(-(2**61), 2**61), 600)
    ]
    filled_df = fill_coordinates(
        number_rows(create_local_dataframe(spark, rows, ADDRESS_SCHEMA), "row_id"),
        block_rows=block_rows,
    )
    assert sorted(filled_df.drop("position").collect()) == reference_fill_coordinates(
        rows
    )


@pytest.mark.parametrize("size", [0, 7])
def test_district_fill_receives_full_payload_only_for_fillable_rows(
    spark, monkeypatch, size
):
    inputs_by_key = {}

    def spy_forward_fill(numbered, key, *args):
        inputs_by_key[key] = numbered.rows
        return forward_fill(numbered, key, *args)

    monkeypatch.setattr("wherewhen.operators.fill.forward_fill", spy_forward_fill)
    rows = [
        (0, "a", None, "1", "2"),
        (1, "a", "x", None, None),
        (2, None, "x", None, "3"),
        (3, "b", None, "4", None),
        (4, "b", "x", None, None),
        (5, "a", None, None, "5"),
        (6, None, None, None, None),
    ][:size]
    filled_df = fill_coordinates(
        number_rows(create_local_dataframe(spark, rows, ADDRESS_SCHEMA), "row_id")
    )
    assert sorted(filled_df.drop("position").collect()) == reference_fill_coordinates(
        rows
    )
    has_payload = {
        row.position: row["_borrower"] is not None
        for row in inputs_by_key["bairro"].collect()
    }
    assert has_payload == ({1: False, 2: True, 4: True} if size else {})
    assert "logradouro" not in inputs_by_key["bairro"].columns


def test_union_layouts_preserves_input_order(spark):
    layouts = {
        name: create_local_dataframe(
            spark, [(1, name)], f"row_id bigint, only_{name} string"
        )
        for name in "zab"
    }
    assert sorted(union_layouts(layouts).drop("layout").collect()) == [
        (0, 1, "z", None, None),
        (1, 1, None, "a", None),
        (2, 1, None, None, "b"),
    ]


@pytest.mark.parametrize(
    ("dropped", "periods"),
    [
        ([], ["new", "old"]),
        (["desc_periodo"], ["new", None]),
        (["descr_periodo"], ["old", "old"]),
        (["desc_periodo", "descr_periodo"], [None, None]),
    ],
)
def test_select_city_filters_by_custom_code_and_coalesces_period_columns(
    spark, dropped, periods
):
    rows = [
        (1, "7", "new", "old"),
        (2, "7.0", None, "old"),
        (3, "3550308", "new", "old"),
    ]
    reports_df = create_local_dataframe(
        spark,
        rows,
        "row_id bigint, cod_ibge string, descr_periodo string, desc_periodo string",
    )
    city_df = select_city(reports_df.drop(*dropped), ["row_id"], code=7)
    assert city_df.columns == ["row_id", *PREPARED_COLUMNS]
    assert [row.descr_periodo for row in city_df.collect()] == periods


def test_strict_mode_fails_only_on_a_malformed_time(spark):
    def get_audit_statuses(*times):
        schema = "hora_ocorrencia_bo string, descr_periodo string"
        reports_df = create_local_dataframe(
            spark, [(time, None) for time in times], schema
        )
        return [row.status for row in audit_times(reports_df, strict=True).collect()]

    assert get_audit_statuses("10:00:00", None, "NUL,L") == [
        "valid",
        "missing",
        "missing",
    ]
    with pytest.raises(PySparkException, match="Malformed time: 19h30"):
        get_audit_statuses("10:00:00", "19h30")


def test_csv_is_indexed_in_input_order_and_overwritten_on_rerun(spark, tmp_path):
    destination = tmp_path / "prepared.csv.bz2"
    old_df, new_df = (
        spark.createDataFrame(make_edge_case_reports(columns, 150, 1, 0.4))
        for columns in (OLD_COLUMNS, NEW_COLUMNS)
    )
    prepare_reports({"new": new_df}, str(destination))
    (destination / "_temporary").mkdir()
    rows = prepare_reports({"old": old_df, "new": new_df}, str(destination)).collect()

    (part_file,) = destination.glob("part-*")
    header, *lines = csv.reader(
        io.StringIO(bz2.decompress(part_file.read_bytes()).decode(), newline="")
    )
    index = [int(line[0]) for line in lines]
    sorted_rows = sorted(rows, key=lambda row: (row.layout == "new", row.row_id))
    assert header == ["", *PREPARED_COLUMNS]
    assert index == sorted(set(index))
    assert [line[1:] for line in lines] == [
        ["" if cell is None else str(cell) for cell in row[2:]] for row in sorted_rows
    ]


def test_full_report_rows_are_shuffled_once(spark, tmp_path, monkeypatch):
    shuffles = record_shuffles(spark, monkeypatch)
    prepare_reports(
        {
            "new": spark.createDataFrame(
                make_edge_case_reports(NEW_COLUMNS, 150, 1, 0.4)
            )
        },
        f"{tmp_path}/prepared.csv",
    )
    assert sum("descr_conduta" in columns for columns in shuffles) == 1


@pytest.mark.parametrize("size", [0, 3, 500])
def test_null_and_duplicate_ids_keep_stable_order_across_files_and_blocks(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr("wherewhen.plans.preparation.MOST_FILE_ROWS", 120)
    for module in ("plans.preparation", "operators.fill"):
        monkeypatch.setattr(f"wherewhen.{module}.SMALLEST_BLOCK", 90)
    rng = Random(2)
    ids = [None, *range(-20, 20)]
    streets = ["HOT"] * 9 + [None, *"ABCDEFGHIJK"]
    districts = [None, *"UVWXYZ"]
    rows = [
        (
            rng.choice(ids),
            rng.choice(streets),
            rng.choice(districts),
            *rng.choices([str(n), None], k=2),
        )
        for n in range(size)
    ]
    reports_df = create_local_dataframe(spark, rows, ADDRESS_SCHEMA).selectExpr(
        "*", "'3550308' AS cod_ibge"
    )
    prepared_df = prepare_reports({"new": reports_df}, f"{tmp_path}/prepared.csv")

    sorted_rows = sorted(rows, key=lambda row: -99 if row[0] is None else row[0])
    filled_rows = reference_fill_coordinates(
        [(position, *row[1:]) for position, row in enumerate(sorted_rows)]
    )
    expected = [
        (position, lat, lon)
        for position, _, _, lat, lon, *_ in filled_rows
        if lat and lon
    ]
    part_files = sorted(tmp_path.glob("prepared.csv/part-*"))
    lines = [
        line
        for part_file in part_files
        for line in csv.DictReader(io.StringIO(part_file.read_text()))
    ]
    assert [
        (int(line[""]), line["latitude"], line["longitude"]) for line in lines
    ] == expected
    assert [row.row_id for row in prepared_df.collect()] == [
        sorted_rows[position][0] for position, _, _ in expected
    ]


def test_standardize_optionally_fills_null_names_with_placeholder(spark):
    reports_df = create_local_dataframe(
        spark, [(None, None, None)], "bairro string, logradouro string, latitude string"
    )
    assert standardize(reports_df).collect() == [(None, None, None)]
    assert standardize(reports_df, unknown_name="NAN").collect() == [
        ("NAN", "NAN", None)
    ]
