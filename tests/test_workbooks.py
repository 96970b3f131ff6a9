import csv
import re
from datetime import datetime

import pytest

from tests.comparing import with_scan_counter, get_executed_plan
from tests.making import (
    RawCell,
    make_edge_case_reports,
    build_workbook,
    make_workbook_table,
)
from wherewhen import cli
from wherewhen.plans.preparation import (
    prepare_reports,
    prepare_workbook_folder,
    prepare_workbooks,
)
from wherewhen.queries import preparation
from wherewhen.runtime import pin
from wherewhen.settings import NULL_TOKENS, PREPARED_COLUMNS, REPORT_COLUMNS
from wherewhen.sources import workbooks
from wherewhen.sources.tables import WORKBOOK_SCHEMA
from wherewhen.sources.xlsx import Workbook

LEGEND = [["CAMPO"], ["BAIRRO"]]

# Synthetic test workbooks, including corrupt files.
FILES = {
    "a.xlsx": build_workbook(
        LEGEND,
        [
            ["BAIRRO", "COD IBGE", "Bairro", "OUTRA", "NOME_DELEGACIA_CIRCUNSCRIÇÃO"],
            [" Sé ", 3550308, "twin", None, "1º DP"],
            None,
            ["NULL", "", None, "N/A"],
            [None, None, None, "only an unknown column"],
            ["NUL,L", "3509502"],
        ],
        [["COD IBGE"]],
    ),
    "b.xlsx": build_workbook(
        LEGEND,
        [[None] * 27 + ["COD IBGE", "BAIRRO"], [None] * 27 + ["3550308.0", "Luz"]],
        shared=False,
    ),
    "legend only.xlsx": build_workbook(LEGEND),
    "cut off.xlsx": build_workbook(LEGEND, [["BAIRRO"], ["Sé"]])[:-40],
    "bad second sheet.xlsx": build_workbook(
        LEGEND, [["BAIRRO"], ["Sé"]], [["BAIRRO"], [RawCell("><v>")]]
    ),
    "empty.xlsx": b"",
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(make_workbook_table(FILES), WORKBOOK_SCHEMA)


@pytest.fixture(scope="module")
def scan(files):
    return pin(
        workbooks.scan_workbooks(
            files, ["bairro", "cod_ibge", "nome_delegacia_circunscricao"]
        )
    )


@pytest.mark.parametrize(
    ("number_format", "stored", "text"),
    [
        (0, "-2.3550E1", "-2.3550E1"),
        (14, "44585", "2022-01-24 00:00:00"),
        (22, "44585.9999999", "2022-01-25 00:00:00"),
        ("dd/mm/yyyy", "1", "1899-12-31 00:00:00"),
        ("[$-416]mmm", "44585.5", "2022-01-24 12:00:00"),
        (21, "0.687893518518519", "16:30:34"),
        ("[h]:mm", "0.5", "12:00:00"),
        ('[Red]0.0" days"', "3", "3"),
        ("General", "3", "3"),
        (14, "1e30", "1e30"),
    ],
)
def test_parses_numeric_cells_by_number_format(number_format, stored, text):
    workbook = Workbook(
        build_workbook([[RawCell(f's="1"><v>{stored}</v>')]], formats=[number_format])
    )
    assert list(workbook.rows(workbook.sheets[0])) == [(1, [(0, text, True)])]


def test_parses_non_numeric_cell_types():
    rich_text_runs = "<r><t>Vila </t></r><r><t>Nova</t></r><rPh><t>hint</t></rPh>"
    formula, error, boolean, blank = (
        't="str"><f>A1</f><v>x</v>',
        't="e"><v>#DIV/0!</v>',
        't="b"><v>1</v>',
        ">",
    )
    cells = [f't="inlineStr"><is>{rich_text_runs}</is>', formula, error, boolean, blank]
    workbook = Workbook(build_workbook([[*map(RawCell, cells), "a_x000D_\nb"]]))
    ((_, row),) = workbook.rows(workbook.sheets[0])
    assert [(cell.column, cell.text) for cell in row] == [
        (0, "Vila Nova"),
        (1, "x"),
        (3, "True"),
        (5, "a\r\nb"),
    ]


def test_columns_are_mapped_by_header(scan):
    assert sorted(workbooks.extract_sheet_rows(scan).collect()) == [
        ("a.xlsx", 2, 2, " Sé ", "3550308", "1º DP"),
        ("a.xlsx", 2, 5, None, None, None),
        ("a.xlsx", 2, 6, "NUL,L", "3509502", None),
        ("b.xlsx", 2, 2, "Luz", "3550308.0", None),
    ]


def test_ledger_records_load_status_of_every_file(scan, caplog):
    ledger = workbooks.build_file_ledger(scan).collect()
    assert {row.modified_at for row in ledger} == {datetime(2017, 10, 15, 0, 30)}
    assert {row.file_name: row[2:] for row in ledger} == {
        "a.xlsx": ("loaded", 2, 3, 1),
        "b.xlsx": ("loaded", 1, 1, 1),
        "legend only.xlsx": ("loaded", 0, 0, 0),
        **dict.fromkeys(
            ["cut off.xlsx", "bad second sheet.xlsx", "empty.xlsx"],
            ("unreadable", 0, 0, 0),
        ),
    }
    assert workbooks.log_unreadable_files(scan).count() == 3
    assert "bad second sheet.xlsx, cut off.xlsx, empty.xlsx" in caplog.text
    assert "cut off.xlsx: BadZipFile" in caplog.text


@pytest.mark.parametrize("partitions", [1, 20])
def test_files_are_read_once_and_repartitioned_only_below_default_parallelism(
    spark, partitions
):
    source_df = spark.createDataFrame(make_workbook_table(FILES), WORKBOOK_SCHEMA)
    files, scan_counter = with_scan_counter(pin(source_df.repartition(partitions)))
    scan = workbooks.scan_workbooks(files)
    assert ("Exchange" in get_executed_plan(scan)) == (
        partitions < spark.sparkContext.defaultParallelism
    )
    assert scan.collect() and scan_counter.value == pytest.approx(1)


@pytest.mark.parametrize("pattern", ["", "/*.xlsx"])
def test_folder_and_file_table_produce_same_ledger(spark, scan, tmp_path, pattern):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    folder_scan = workbooks.scan_workbooks(
        workbooks.read_workbook_files(spark, f"{tmp_path}{pattern}")
    )
    actual, expected = (
        workbooks.build_file_ledger(df).drop("modified_at").collect()
        for df in (folder_scan, scan)
    )
    assert sorted(actual) == sorted(expected)


def test_skip_sheets_zero_reads_first_sheet(files):
    df = workbooks.extract_sheet_rows(
        workbooks.scan_workbooks(files, ["campo"], skip_sheets=0)
    )
    assert df.where("file_name = 'legend only.xlsx'").collect() == [
        ("legend only.xlsx", 1, 2, "BAIRRO")
    ]


def test_header_profile_preserves_raw_headers(files):
    assert sorted(workbooks.profile_headers(files).collect()) == [
        ("BAIRRO", 2, 2, "a.xlsx", 3, 0),
        ("Bairro", 1, 1, "a.xlsx", 1, 0),
        ("COD IBGE", 2, 3, "a.xlsx", 3, 1),
        ("NOME_DELEGACIA_CIRCUNSCRIÇÃO", 1, 1, "a.xlsx", 1, 0),
        ("OUTRA", 1, 1, "a.xlsx", 1, 0),
    ]


@pytest.mark.parametrize("dialect", ["plain", "prefixed", "unnumbered"])
def test_shards_of_large_sheet_cover_each_data_row_once(dialect):
    def apply_dialect(xml):
        if dialect == "prefixed":
            return re.sub("<(/?)", r"<\1x:", xml).replace("xmlns=", "xmlns:x=")
        return re.sub(r' r="\w+"', "", xml) if dialect == "unnumbered" else xml

    content = build_workbook(
        [[n, "x" * 600_000 if n == 50 else "y"] for n in range(1, 20_001)],
        shared=False,
        edit=apply_dialect,
    )
    readers = [Workbook(content, shard_index, 3) for shard_index in range(3)]
    shards = [
        [
            (row_number, int(cells[0].text))
            for row_number, cells in reader.rows(reader.sheets[0])
        ]
        for reader in readers
    ]
    assert all(shard[0] == (1, 1) and len(shard) > 3_000 for shard in shards)
    assert sorted(row for shard in shards for row in shard[1:]) == [
        (n, n) for n in range(2, 20_001)
    ]


def test_large_file_is_sharded_and_loaded_atomically(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "SMALLEST_SHARE_BYTES", 40_000)
    rows = [["NUM_BO"], *[[n] for n in range(20_000)]]
    file_contents = {
        "good.xlsx": build_workbook(LEGEND, rows),
        "bad at the end.xlsx": build_workbook(LEGEND, [*rows, [RawCell("><v>")]]),
    }
    files = spark.createDataFrame(make_workbook_table(file_contents), WORKBOOK_SCHEMA)
    scan = pin(workbooks.scan_workbooks(files))
    loaded_pdf = (
        workbooks.extract_sheet_rows(scan)
        .selectExpr("int(num_bo) AS n", "spark_partition_id() AS task")
        .toPandas()
    )
    assert sorted(loaded_pdf.n) == list(range(20_000))
    assert loaded_pdf.task.nunique() >= min(
        3, spark.sparkContext.defaultParallelism // 2
    )
    assert sorted(workbooks.build_file_ledger(scan).drop("modified_at").collect()) == [
        ("bad at the end.xlsx", "unreadable", 0, 0, 0),
        ("good.xlsx", "loaded", 1, 20_000, 0),
    ]
    assert workbooks.profile_headers(files).collect() == [
        ("NUM_BO", 1, 1, "good.xlsx", 20_000, 20_000)
    ]


@pytest.mark.parametrize(
    ("lengths", "copies"),
    [
        ([2_000] * 3, [3] * 3),
        ([20_000] * 3, [3] * 3),
        ([20_000, 500, 500], [8, 2, 2]),
        ([], []),
    ],
)
def test_shard_count_scales_with_relative_file_size(
    spark, tmp_path, monkeypatch, lengths, copies
):
    monkeypatch.setattr(workbooks, "SMALLEST_SHARE_BYTES", 1_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    for file_index, row_count in enumerate(lengths):
        (tmp_path / f"{file_index}.xlsx").write_bytes(
            build_workbook(LEGEND, [["NUM_BO"], *[[n] for n in range(row_count)]])
        )
    files = workbooks.to_file_table(spark.read.format("binaryFile").load(str(tmp_path)))
    assert [
        count
        for _, count in sorted(
            workbooks._shard_files(files).groupBy("file_name").count().collect()
        )
    ] == copies
    expected_profile = (
        [("NUM_BO", 3, 3, "0.xlsx", sum(lengths), sum(lengths))] if lengths else []
    )
    assert workbooks.profile_headers(files).collect() == expected_profile


def test_profiles_sharded_files_with_duplicate_names_and_null_content(
    spark, monkeypatch
):
    monkeypatch.setattr(workbooks, "SMALLEST_SHARE_BYTES", 500)
    content = build_workbook(LEGEND, [["NUM_BO"], [1], ["two"]])
    rows = [
        ("a.xlsx", None, content),
        ("a.xlsx", None, content),
        ("b.xlsx", None, None),
        (None, None, content),
    ]
    files = spark.createDataFrame(rows, WORKBOOK_SCHEMA).coalesce(2)
    assert workbooks.profile_headers(files).collect() == [
        ("NUM_BO", 3, 3, "a.xlsx", 6, 3)
    ]


def test_header_profile_matches_non_null_counts_of_sample_files(spark, medium_dir):
    table = preparation.read_workbooks(spark, medium_dir).toArrow()
    non_null_counts = dict.fromkeys(REPORT_COLUMNS, 0)
    for row in preparation.workbook_column_census(spark, medium_dir).collect():
        non_null_counts[workbooks.column_name(row.header)] += row.n_values
    assert non_null_counts == {
        name: len(table) - table[name].null_count for name in REPORT_COLUMNS
    }
    assert min(non_null_counts.values()) > 0


def test_workbook_and_table_inputs_produce_same_prepared_rows(spark, tmp_path):
    columns = ["cod_ibge", *PREPARED_COLUMNS]
    records = (
        make_edge_case_reports(columns, 120, seed=7, missing_coordinates=0.5)
        .drop_columns("row_id")
        .to_pylist()
    )
    rows = [
        [None if cell in NULL_TOKENS else cell for cell in record.values()]
        for record in records
    ]
    reversed_columns_sheet = [row[::-1] for row in [columns, *rows[80:]]]
    file_contents = {
        "a.xlsx": build_workbook(LEGEND, reversed_columns_sheet),
        "B.xlsx": build_workbook(
            LEGEND, [columns, *rows[:40]], [columns, *rows[40:80]]
        ),
    }
    schema = "row_id bigint, " + ", ".join(f"{name} string" for name in columns)
    reports_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], schema
    )

    files = spark.createDataFrame(make_workbook_table(file_contents), WORKBOOK_SCHEMA)
    from_workbooks = prepare_workbooks(files, f"{tmp_path}/books.csv").collect()
    from_table = prepare_reports({"all": reports_df}, f"{tmp_path}/table.csv").collect()
    assert [row[3:] for row in sorted(from_workbooks)] == [
        row[2:] for row in sorted(from_table)
    ]


def test_cli_prepares_workbook_folder(spark, tmp_path, capsys):
    for year, latitude in (("2023", None), ("2022", -23.5)):
        (tmp_path / year).mkdir()
        sheet = [
            ["COD IBGE", "LOGRADOURO", "LATITUDE", "LONGITUDE"],
            [3550308, "Rua A, 1", latitude, year],
        ]
        (tmp_path / year / "reports.xlsx").write_bytes(build_workbook(LEGEND, sheet))
    cli.main(["prepare", f"{tmp_path}/20*/*.xlsx", f"{tmp_path}/out.csv"])
    (part_file,) = (tmp_path / "out.csv").glob("part-*.csv")
    reader = csv.DictReader(part_file.read_text().splitlines())
    output_rows = [(row[""], row["latitude"], row["longitude"]) for row in reader]
    assert output_rows == [("0", "-23.5", "2022"), ("1", "-23.5", "2023")]
    assert "2023/reports.xlsx" in capsys.readouterr().out


def test_invalid_paths_fail_fast(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(FILES["a.xlsx"])
    with pytest.raises(FileNotFoundError):
        prepare_workbook_folder(spark, f"{tmp_path}/none*.xlsx", f"{tmp_path}/out.csv")
    with pytest.raises(PermissionError):
        prepare_workbook_folder(
            spark, f"{tmp_path}/*.xlsx", f"{tmp_path}/a.xlsx/out.csv"
        )
    for existing_path in (tmp_path, tmp_path / "a.xlsx"):
        with pytest.raises(FileExistsError):
            prepare_workbook_folder(spark, f"{tmp_path}/*.xlsx", str(existing_path))
    assert [path.name for path in tmp_path.iterdir()] == ["a.xlsx"]
