import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wherewhen.functions import clock, geo, numbers, ranking, text
from wherewhen.runtime import create_local_dataframe
from wherewhen.settings import CITY_BOX

MENU_GREETING = "Central de emergência. Escolha o motivo da chamada:"

# The malformed and unusual strings below are synthetic test data.
CASES = {
    "fold_upper": (
        text.fold_upper,
        "string",
        {
            "Consolação": "CONSOLACAO",
            "1º de Abrão": "1O DE ABRAO",
            " ﬁm\xa0 ": " FIM  ",
            "Łß": "ŁSS",
        }
        | {"": "", None: None},
    ),
    "strip_house_number": (
        text.strip_house_number,
        "string",
        {
            "RUA A, 12, AP 3": "RUA A",
            "RUA C JR., 9, AP 1": "RUA C JR., 9",
            ",7": ",7",
            "NUL,L": "NUL",
            "A-,\n1": "A-",
        },
    ),
    "unify_dashes": (
        text.unify_dashes,
        "string",
        {
            "A – B": "A - B",
            "\tA\xa0 \u2012\u2014\u2212\ufffd B\n": "A ---- B",
            "ação": "ação",
            " ": "",
            None: None,
        },
    ),
    "parse_decimal": (
        numbers.parse_decimal,
        "string",
        {"-23,55": -23.55, " +.5 ": 0.5, "5.": 5.0, "-2,3E1": -23.0}
        | dict.fromkeys(
            [
                "1d",
                "0x1p3",
                "NaN",
                "Infinity",
                "1e999",
                "9" * 400,
                "1.2.3",
                "1\n",
                "-",
                "",
                "١",
                None,
            ]
        ),
    ),
    "whole_or_zero": (
        numbers.whole_or_zero,
        "string",
        {
            "23.7": 23,
            "-1.5": -1,
            " 1e3 ": 1000,
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808.9": -(2**63),
        }
        | dict.fromkeys(
            [
                "9223372036854775808",
                "1e30",
                "1e-999999999",
                "S/N",
                "12A",
                "1,5",
                "",
                None,
            ],
            0,
        ),
    ),
    "normalize_clock": (
        clock.normalize_clock,
        "string",
        dict.fromkeys(
            ["19:05:07", "19:05:07.999", "19.05.07", "19\n05h07 tarde"], "19:05:07"
        )
        | dict.fromkeys(
            ["7:05:00", "19:00", "24:00:00", "19:60:00", " 19:05:07", None]
        ),
    ),
    "hour_and_minute": (
        lambda value: F.array(*clock.hour_and_minute(value)),
        "string",
        {"00:00:00": [0, 0], "7:5:9": [7, 5], "23:59:59": [23, 59]}
        | dict.fromkeys(
            ["19:00", "24:00:00", "1:2:60", "19:05:07.5", "19:05:07\n", None],
            [None, None],
        ),
    ),
    "parse_timestamp": (
        clock.parse_timestamp,
        "string",
        {
            "2017-10-15": datetime(2017, 10, 15),
            "1678-01-01 01:02:03": datetime(1678, 1, 1, 1, 2, 3),
        }
        | dict.fromkeys(
            [
                "2021-02-30",
                "1677-12-31",
                "2262-01-01",
                "2021-1-1",
                "2021-01-01T00:00:00",
                "01/02/2021",
            ]
        )
        | {None: None},
    ),
    "reported_period": (
        clock.reported_period,
        "string",
        {
            "Pela manh\ufffd": "manha",
            "Pela manhÃ£": "manha",
            " À\xa0tarde.": "tarde",
            "ª_noite (aprox.)": "noite",
        }
        | {"de madrugada": "madrugada", "Em hora incerta": "indeterminado"}
        | {"A №ITE": "noite", "㎀ | pela manh": None, "pela ㎃nh|": "manha"}
        | dict.fromkeys(["noite", "\ufffd noite", "A TARǱE", None]),
    ),
    "period_of": (
        clock.period_of,
        "int",
        {
            0: "madrugada",
            5: "madrugada",
            6: "manha",
            11: "manha",
            12: "tarde",
            18: "noite",
            23: "noite",
            None: None,
        },
    ),
    "period_midpoint": (
        clock.period_midpoint,
        "string",
        {"tarde": 15, "indeterminado": None, None: None},
    ),
    "requested_hour": (
        clock.requested_hour,
        "string",
        dict.fromkeys(["19", "19:99", "19.9", " +19 :x", "1.9e1"], 19)
        | {"-0.5": 0, "-0:10": 0, "23.99": 23}
        | dict.fromkeys(
            [
                "24",
                "-1",
                "7,5",
                "19h30",
                "7.5:00",
                ":30",
                "1e400",
                "9" * 30 + ":00",
                "",
                None,
            ]
        ),
    ),
    "grid_index": (
        lambda value: geo.grid_index(value, 1.0),
        "double",
        {0.5: 0, 1.5: 2, 2.5: 2, -0.6: -1, 1e300: None},
    ),
    "in_box": (
        lambda value: geo.in_box(value, F.lit(-46.30), CITY_BOX),
        "double",
        {
            -24.10: True,
            -23.30: True,
            -24.1000001: False,
            0.0: False,
            float("nan"): False,
            None: False,
        },
    ),
    "spoken_label": (
        ranking.spoken_label,
        "string",
        {
            "ROUBO - OUTROS": "Roubo",
            "PORTE DE ARMA": "Porte de arma",
            "área VERDE": "Área verde",
            "": "",
        },
    ),
    "likeliest_class": (
        lambda value: ranking.likeliest_class(value, ["a", "b", "c"]),
        "array<double>",
        {(0.2, 0.4, 0.4): "b", (1.0, 0.0, 0.0): "a"},
    ),
    "ranked_classes": (
        lambda value: ranking.ranked_classes(value, ["a", "b", "c"], 5).getField(
            "category"
        ),
        "array<double>",
        {(0.2, 0.4, 0.4): ["c", "b", "a"], (1.0, 0.0, 0.0): ["a", "c", "b"]},
    ),
    "menu_text": (
        ranking.menu_text,
        "array<string>",
        {
            (
                "ROUBO - OUTROS",
                "DANO",
            ): f"{MENU_GREETING} 1. Roubo. 2. Dano. 3. Falar com atendente.",
            (): f"{MENU_GREETING} 1. Falar com atendente.",
        },
    ),
}


def apply_column_function(spark, function, data_type, values):
    df = create_local_dataframe(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, data_type, expected = CASES[name]
    assert (
        dict(zip(expected, apply_column_function(spark, function, data_type, expected)))
        == expected
    )


def test_fold_upper_matches_python_across_unicode_scripts(spark):
    ranges = [
        (0xA0, 0x190),
        (0x386, 0x3CF),
        (0x400, 0x460),
        (0x1E00, 0x1F00),
        (0x2100, 0x2180),
        (0xAC00, 0xAC20),
    ]
    texts = [f"a{chr(code)}z" for start, stop in ranges for code in range(start, stop)]
    decomposed = [unicodedata.normalize("NFKD", value) for value in texts]
    expected = [
        "".join(c for c in value if unicodedata.category(c)[0] != "M").upper()
        for value in decomposed
    ]
    assert apply_column_function(spark, text.fold_upper, "string", texts) == expected


def test_ascii_capitals_matches_python_for_assigned_code_points(spark):
    def is_supported(code):
        # The JVM may use an older Unicode version than Python and lack the newest combining marks.
        category = unicodedata.category(chr(code))
        return (
            is_defined_in_jvm(code)
            if category[0] == "M"
            else category not in ("Cs", "Cn")
        )

    is_defined_in_jvm = spark._jvm.java.lang.Character.isDefined
    chars = [*map(chr, filter(is_supported, range(0x20000)))]
    texts = [
        "x".join(chars[start : start + 50] * 2) for start in range(0, len(chars), 50)
    ]
    decomposed = [unicodedata.normalize("NFKD", value) for value in texts]
    folded = [
        "".join(c for c in value if unicodedata.category(c)[0] != "M").upper()
        for value in decomposed
    ]
    assert apply_column_function(spark, text.ascii_capitals, "string", texts) == [
        re.sub("[^A-Z]+", " ", value) for value in folded
    ]


def test_hex_lattice_parameters_for_city_bounding_box():
    assert geo.HexLattice.over(CITY_BOX, 80) == (80, -46.6, 0.007500000015, -24.1, 57.5)
