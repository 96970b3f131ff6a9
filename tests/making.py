"""Builders for small synthetic test tables and files."""

import io
import zipfile
from datetime import datetime, timedelta
from random import Random
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from wherewhen.settings import LAYOUTS, PREPARED_COLUMNS, REPORT_COLUMNS

# Synthetic values covering the data quality issues seen in the published data, plus other plausible ones.
EDGE_CASE_CELLS = {
    "cod_ibge": ["3550308"] * 8
    + ["3550308.0", " +3.550308e6 ", "3509502", "3550308d", "NUL,L", "", None],
    "data_ocorrencia_bo": [
        "2019-05-04",
        "2020-02-29 10:11:12",
        "2021-03-01",
        "2021-07-09 00:00:00",
    ]
    * 4
    + [
        "2017-10-15",
        "2021-02-30",
        "1677-12-31",
        "2262-01-01",
        "04/05/2019",
        "2019-05-04\n",
        "",
        None,
    ],
    "hora_ocorrencia_bo": [f"{hour:02d}:30:00" for hour in range(24)]
    + [
        "7:5:0",
        "19:00",
        "24:00:00",
        "19.05.07",
        "19:05:07.999",
        "19:60:00",
        " 19:05:07",
        "NUL,L",
        "",
        None,
        None,
    ],
    "descr_periodo": [
        "À tarde",
        "Pela manh\ufffd",
        " A_noite.",
        "DE MADRUGADA",
        "Em hora incerta",
        "noite",
        "",
        None,
    ],
    "bairro": ["Sé", "SE", "Sé", "Vila  Nova", " Vila Nova", "NUL,L", "NAN", "", None],
    "logradouro": ["Avenida Maior"] * 4
    + ["Rua 1º de Maio, 12", "RUA 1O DE MAIO", "Rua C Jr., 9", ",7", "NUL,L", None],
    "numero_logradouro": [
        "12",
        "12.0",
        "23.7",
        "-1.5",
        "1e3",
        "1e30",
        "S/N",
        "12A",
        "99999999999",
        "",
    ],
    "latitude": [
        "-23.56",
        "-23,561",
        "-23.57",
        "-23.6",
        "-23.65",
        " -23.5 ",
        "-2.355E1",
        "-24.10",
        "-23.30",
    ]
    * 2
    + ["0", "23.5", "NaN", "1d", "1e999", "NUL,L", ""],
    "longitude": [
        "-46.65",
        "-46,655",
        "-46.66",
        "-46.6",
        "-46.7",
        "-46.5",
        "-46.90",
        "-46.30",
    ]
    * 2
    + ["0", "NUL,L"],
    "natureza_apurada": [
        "ROUBO - OUTROS",
        "ROUBO – OUTROS",
        "FURTO - OUTROS",
        "FURTO\t- OUTROS ",
    ]
    * 3
    + ['D\'ÁGUA "A", B\\'] * 4
    + ["", "", "", "Lesão", "\U0001f6b2", "NUL,L", None],
    "descr_conduta": ['Disse "pare", e\nfugiu \\', "NULL", "N/A", " espaço ", "", None],
    "ano_estatistica": ["2022", "2023", "2022.0", None],
}
EDGE_CASE_CELLS["desc_periodo"] = EDGE_CASE_CELLS["descr_periodo"]
EDGE_CASE_HOURS = [
    "19",
    "07",
    "19.9",
    "19:99",
    " 7 :05",
    "-0.5",
    "+3",
    "1e1",
    "24",
    "-1",
    "7,5",
    "19h30",
    "7.5:00",
    "",
    None,
]
EDGE_CASE_COORDINATES = [0.0, 1e300, float("nan"), float("inf"), None]

OLD_COLUMNS = [name for name in REPORT_COLUMNS if name not in LAYOUTS["old"]]
NEW_COLUMNS = [name for name in reversed(REPORT_COLUMNS) if name not in LAYOUTS["new"]]


def make_edge_case_reports(columns, num_rows, seed, missing_coordinates=0.0):
    rng = Random(seed)

    def sample_value(name):
        is_missing = (
            name in ("latitude", "longitude") and rng.random() < missing_coordinates
        )
        return (
            None if is_missing else rng.choice(EDGE_CASE_CELLS.get(name, ["x", None]))
        )

    ids = pa.array(rng.sample(range(-(2**40), 2**40, 2**28), num_rows), pa.int64())
    return pa.table(
        {
            "row_id": ids,
            **{
                name: pa.array([sample_value(name) for _ in ids], pa.string())
                for name in columns
            },
        }
    )


def create_clean_reports(spark, counts):
    """Create clean reports from (year, category, count) tuples, with a fixed address and hour and `row_id` from 0."""
    date_category_pairs = [
        (year and f"{year}-05-04", category)
        for year, category, count in counts
        for _ in range(count)
    ]
    defaults = dict.fromkeys(PREPARED_COLUMNS, "X") | {
        "cod_ibge": "3550308",
        "hora_ocorrencia_bo": "10:00:00",
    }
    defaults |= {"latitude": "-23.56", "longitude": "-46.65"}
    rows = [
        {
            "row_id": row_id,
            **defaults,
            "data_ocorrencia_bo": date,
            "natureza_apurada": category,
        }
        for row_id, (date, category) in enumerate(date_category_pairs)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_edge_case_requests(num_requests, seed):
    rng = Random(seed)
    table = pa.table(
        {
            "request_id": range(num_requests),
            "received_at": [
                datetime(2017, 10, 14, 23) + timedelta(minutes=rng.randrange(240))
                for _ in range(num_requests)
            ],
            "latitude": rng.choices(
                [-23.56, -23.6, -23.5, -23.65] * 4 + EDGE_CASE_COORDINATES,
                k=num_requests,
            ),
            "longitude": rng.choices(
                [-46.65, -46.6, -46.7] * 6 + EDGE_CASE_COORDINATES, k=num_requests
            ),
            "horario": rng.choices(EDGE_CASE_HOURS, k=num_requests),
        }
    )
    return pa.concat_tables([table, table.slice(0, num_requests // 10)])


def make_edge_case_tables():
    """Return the edge-case tables for a complete data directory, keyed by table name."""
    rng = Random(5)
    k_values = [k for k in range(2, 11) for _ in range(k)]
    return {
        "incidents": make_edge_case_reports(PREPARED_COLUMNS, 1_500, seed=1),
        "reports_old": make_edge_case_reports(
            OLD_COLUMNS, 300, seed=2, missing_coordinates=0.5
        ),
        "reports_new": make_edge_case_reports(
            NEW_COLUMNS, 400, seed=3, missing_coordinates=0.5
        ),
        "menu_requests": make_edge_case_requests(400, seed=4),
        "trial_centres": pa.table(
            {
                "centre_id": rng.sample(range(1000), len(k_values)),
                "k": pa.array(k_values, pa.int32()),
                "latitude": [rng.uniform(-24.0, -23.4) for _ in k_values],
                "longitude": [rng.uniform(-46.8, -46.4) for _ in k_values],
                "hora": pa.array([rng.randrange(24) for _ in k_values], pa.int32()),
            }
        ),
        "scenarios": pa.table(
            {
                "scenario_id": [1, 2, 3],
                "title": ["Centre at night", "Far away", "No such hour"],
                "latitude": [-23.56, 48.1, -23.56],
                "longitude": [-46.65, 11.6, -46.65],
                "horario": ["21:00", "3", "25"],
            }
        ),
        "workbooks": make_workbook_table(
            {"a.xlsx": build_workbook([["legend"]], [["COD IBGE"], [3550308]])}
        ),
    }


def write_tables(data_dir, tables):
    for name, table in tables.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


class RawCell(str):
    """Raw XML for a cell's attributes and content, inserted verbatim after its cell reference."""


def build_workbook(*sheets, shared=True, formats=(), edit=str):
    """Return the bytes of an XLSX file with the given sheets, each a list of rows, stored in reverse tab order.

    Cell style 0 is the default; later styles use the given `formats`, each a built-in id or a format code.
    `edit` post-processes each sheet's XML before it is written.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    shared_strings = {}

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        return (
            f't="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v>'
            if shared
            else f't="inlineStr"><is>{text}</is>'
        )

    def render_sheet(rows):
        column_letters = [
            prefix + chr(65 + offset) for prefix in ("", "A") for offset in range(26)
        ]
        cells_by_row = {
            row_number: "".join(
                f'<c r="{col}{row_number}" {render_cell(v)}</c>'
                for col, v in zip(column_letters, row)
                if v is not None
            )
            for row_number, row in enumerate(rows, 1)
            if row is not None
        }
        body = "".join(
            f'<row r="{row_number}">{cells_xml}</row>'
            for row_number, cells_xml in cells_by_row.items()
        )
        return edit(
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )

    parts = {
        f"worksheets/sheet{len(sheets) - i}.xml": ("worksheet", render_sheet(rows))
        for i, rows in enumerate(sheets)
    }
    format_ids = [
        fmt if isinstance(fmt, int) else 164 + i for i, fmt in enumerate(formats)
    ]
    formats_xml = "".join(
        f"<numFmt numFmtId='{i}' formatCode='{code}'/>"
        for i, code in zip(format_ids, formats)
        if i != code
    )
    styles_xml = "".join(f'<xf numFmtId="{i}"/>' for i in [0, *format_ids])
    style_sheet = f"<styleSheet {main_xmlns}><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>"
    parts["styles.xml"] = "styles", style_sheet
    parts["sharedStrings.xml"] = (
        "sharedStrings",
        f"<sst {main_xmlns}>{''.join(f'<si>{text}</si>' for text in shared_strings)}</sst>",
    )
    relationships = [
        f'<Relationship Id="r{i}" Type="{rels_namespace}/{part_type}" Target="{name}"/>'
        for i, (name, (part_type, _)) in enumerate(parts.items())
    ]
    sheets_xml = "".join(
        f'<sheet name="s{i}" sheetId="{9 - i}" r:id="r{i}"/>'
        for i in range(len(sheets))
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        for name, (_, xml) in sorted(parts.items()):
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_workbook_table(files):
    modified_times = [datetime(2017, 10, 15, 0, 30)] * len(files)
    return pa.table(
        {
            "file_name": list(files),
            "modified_at": modified_times,
            "content": list(files.values()),
        }
    )


def create_points_df(spark, points):
    """Return a DataFrame of points with increasing, non-contiguous `row_id`s, and its coordinate column names."""
    points = np.asarray(points, dtype=float).reshape(len(points), -1)
    coordinate_columns = {f"x{axis}": values for axis, values in enumerate(points.T)}
    table = pa.table(
        {"row_id": np.arange(len(points)) * 2**33 - 7, **coordinate_columns}
    )
    return spark.createDataFrame(table).repartition(3), list(coordinate_columns)


def make_varying_density_points(size, seed, dimensions=4):
    """Generate Gaussian blobs of widely varying density over sparse noise, with one heavily duplicated point and some other duplicates."""
    rng = np.random.default_rng(seed)
    blobs = [
        rng.normal(rng.uniform(-2, 2, dimensions), std, (size // 6, dimensions))
        for std in (0.02, 0.08, 0.15, 0.3)
    ]
    points = np.vstack([*blobs, rng.uniform(-3, 3, (size // 6, dimensions))])
    duplicates = [
        np.repeat(points[-1:], size // 12, axis=0),
        points[rng.integers(len(points), size=size // 12)],
    ]
    return rng.permutation(np.vstack([points, *duplicates]))


def column(df, name):
    """Collect a DataFrame column as a NumPy array, ordered by `row_id`."""
    return df.select("row_id", name).toArrow().sort_by("row_id")[name].to_numpy()
