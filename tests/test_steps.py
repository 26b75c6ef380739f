"""Steps of the profile on a few made-up events, with values written out by hand."""

import pytest

from viewstat.operators.aggregates import pivot_dynamic
from viewstat.operators.events import classify_events
from viewstat.plans.profiles import contract_profile, preview
from viewstat.plans.steps import project_columns

EVENTS = [
    ("C2", "m1", "VOD", "30"),
    ("C2", "m1", "VOD", "12.5"),
    ("C2", None, "GAME", "7"),
    ("C1", "m2", "SPORT", None),
    ("C1", "m2", "CHILD", "abc"),
    (None, "m3", "SPORT", "-4"),
]


@pytest.fixture(scope="module")
def events(spark):
    return classify_events(spark.createDataFrame(EVENTS, "Contract string, Mac string, AppName string, TotalDuration string"))


def test_projection_keeps_every_event(events):
    narrow = project_columns(events)
    assert narrow.columns == ["Contract", "Type", "TotalDuration"]
    assert sorted((tuple(r) for r in narrow.collect()), key=repr) == sorted(
        [
            ("C2", "Phim Truyện", 30.0),
            ("C2", "Phim Truyện", 12.5),
            ("C2", "Error", 7.0),
            ("C1", "Thể Thao", None),
            ("C1", "Thiếu Nhi", None),
            (None, "Thể Thao", -4.0),
        ],
        key=repr,
    )


def test_dynamic_pivot_has_a_column_for_each_type_found(events):
    wide = pivot_dynamic(project_columns(events))
    assert wide.columns == ["Contract", "Error", "Phim Truyện", "Thiếu Nhi", "Thể Thao"]
    assert {tuple(r) for r in wide.collect()} == {("C2", 7.0, 42.5, 0.0, 0.0), ("C1", 0.0, 0.0, 0.0, 0.0), (None, 0.0, 0.0, 0.0, -4.0)}


def test_preview_takes_the_first_contracts(events):
    profile = contract_profile(events)
    assert [tuple(r) for r in preview(profile, 1).collect()] == [("C1", 0.0, 0.0, 0.0, 0.0, 0.0, 2, "Truyền Hình", "Error")]
    assert [r.Contract for r in preview(profile).collect()] == ["C1", "C2"]
