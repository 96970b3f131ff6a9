import math

import pytest

from wherewhen.operators.excess import class_excess
from wherewhen.runtime import create_local_dataframe

POINTS = [
    *[("day", "a", 0.0, 0.0)] * 3,
    ("day", "b", 1.0, 1.0),
    *[("day", "b", 2.5, 2.0)] * 4,
    ("day", None, 0.0, 0.0),
    ("night", "a", 0.0, 0.0),
]


def collect_class_excess(spark, points, **options):
    df = create_local_dataframe(
        spark, points, "period string, category string, lat double, lon double"
    )
    return sorted(class_excess(df, step=1.0, **options).collect())


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_class_excess_matches_hand_computed_values(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("wherewhen.runtime.BROADCAST_BYTES", broadcast_bytes)
    assert collect_class_excess(spark, POINTS) == [
        ("day", "a", 0, 0, 3, 3, 4, 1.5, 2, 1.5 / math.sqrt(1.5 * 5 / 8)),
        ("day", "b", 1, 1, 1, 5, 8, 5, 1, 0),
        ("day", "b", 2, 2, 4, 5, 5, 3.125, 1.6, 1.875 / math.sqrt(3.125 * 3 / 8)),
        ("night", "a", 0, 0, 1, 1, 1, 1, 1, None),
    ]


def test_lift_is_scale_invariant_and_one_when_neighbourhood_covers_all_points(spark):
    assert [row.lift for row in collect_class_excess(spark, POINTS * 2)] == [
        2,
        1,
        1.6,
        1,
    ]
    assert [row.lift for row in collect_class_excess(spark, POINTS, reach=2)] == [1] * 4
