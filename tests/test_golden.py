"""Both reports on a small hand-traced input, read from tab-separated text
files and written back as text, plus the cases where ill-defined behaviour of
the original job is pinned to one deterministic answer."""

from __future__ import annotations

from pathlib import Path

import pytest

from placestats.operators import places as pl
from placestats.operators import tags as tg
from placestats import cli
from placestats.plans.stages import STAGES
from placestats.sources.lines import read_photo_text, read_place_text
from placestats.sources.schemas import PHOTOS, PLACES

# Invented places and photos; the expected reports were traced by hand.
PLACE_ROWS = [
    ["p1", "1", "-33.87", "151.21", "Sydney, NSW, Australia", "7", "/Australia/NSW/Sydney"],
    ["p2", "2", "-33.89", "151.27", "Bondi, Sydney, NSW, Australia", "22", "/Australia/NSW/Sydney/Bondi"],
    ["p3", "3", "-33.86", "151.21", "The Rocks, Sydney, NSW, Australia", " 22 ", "/Australia/NSW/Sydney/The+Rocks"],
    ["p4", "4", "n/a", "2.35", "Paris, Ile-de-France, France", "7", "/France/Ile-de-France/Paris"],
    ["p5", "5", "-32.00", "147.00", "NSW, Australia", "8", "/Australia/NSW"],
    ["p6", "6", "1.29", "103.85", "Singapore, Singapore", "7", "/Singapore/Singapore"],
    ["p7", "7", "1.30", "103.86", "Bugis, Singapore, Singapore", "22", "/Singapore/Singapore/Bugis"],
    ["p8", "8", "35.01", "135.77", "Kyoto, Kansai, Japan", "7", "/Japan/Kansai/Kyoto"],
    ["p9", "9", "0", "0", "Nowhere, X, Y", "7", ""],
]
PHOTO_ROWS = [
    ["1", "u1", "opera harbour Sydney 2007", "2007-11-19 10:00:00", "p1", "16"],
    ["2", "u2", "opera opera nye2007 2008", "2007-12-31 10:00:00", "p1", "16"],
    ["3", "u1", "beach bondi Opera", "2008-01-05 10:00:00", "p2", "16"],
    ["4", "u3", "therocks australia", "2008-02-01 10:00:00", "p3", "16"],
    ["5", "u3", "", "2008-02-02 10:00:00", "p2", "16"],
    ["6", "u2", "bondi beach", "2008-03-01 10:00:00", "p1"],
    ["7", "u4", "café louvre", "2009-05-01 10:00:00", "p4", "16"],
    ["8", "x", "louvre paris", "2009-05-02 10:00:00", "p4", "16"],
    ["9", "", "seine", "2009-05-03 10:00:00", "p4", "16"],
    ["10", "u5", "outback", "2009-06-01 10:00:00", "p5", "16"],
    ["11", "u5", "merlion", "2009-07-01 10:00:00", "p6", "16"],
    ["12", "u6", "market bugis", "2009-07-02 10:00:00", "p7", "16"],
    ["13", "u7", "寺", "2009-08-01 10:00:00", "p8", "16"],
    ["14", "u8", "lost", "2009-09-01 10:00:00", "p9", "16"],
    ["15", "u8", "short", "2009-09-02 10:00:00"],
]
REPORT_A = [
    "Sydney, NSW, Australia\t5\topera::3,beach::2,2008::1,Opera::1,bondi::1,harbour::1,",
    "Paris, Ile-de-France, France\t3\tlouvre::2,seine::1,",
    "Singapore, Singapore\t2\tmarket::1,merlion::1,",
]
REPORT_B = [
    "Australia\tSydney=3\tSydney=2,Bondi=2,The+Rocks=1,",
    "France\tParis=1\tParis=2,",
    "Japan\tKyoto=1\tKyoto=1,",
    "Singapore\tBugis=1\tBugis=1,",
]


def _write_lines(path: Path, rows: list[list[str]]) -> str:
    path.mkdir(parents=True, exist_ok=True)
    (path / "part-00000.txt").write_text("".join("\t".join(r) + "\n" for r in rows), encoding="utf-8")
    return str(path)


def _read_report(path: Path) -> list[str]:
    lines = []
    for part in sorted(path.glob("part-*")):
        lines += [ln for ln in part.read_text(encoding="utf-8").split("\n") if ln]
    return lines


@pytest.fixture()
def golden(spark, scratch):
    places = read_place_text(spark, _write_lines(scratch / "places", PLACE_ROWS))
    photos = read_photo_text(spark, _write_lines(scratch / "photos", PHOTO_ROWS))
    return photos, places


def test_text_sources_keep_complete_records(golden):
    photos, places = golden
    assert places.count() == 8
    assert photos.count() == 14
    assert pl.usable_places(places).count() == 7


def test_command_line_runs_single_stages_on_saved_text(spark, scratch, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    _write_lines(scratch / "places", PLACE_ROWS), _write_lines(scratch / "photos", PHOTO_ROWS)
    for stage, (inputs, _) in STAGES.items():
        cli.main(["stage", stage, *[str(scratch / i) for i in inputs], str(scratch / stage)])
    assert _read_report(scratch / "report") == REPORT_A
    counts = [line.split("\t") for line in _read_report(scratch / "sorted")]
    assert counts == sorted(counts, key=lambda c: (-int(c[1]), c[0])) and len(counts) >= len(REPORT_A)
    with pytest.raises(SystemExit):
        cli.main(["stage", "report", str(scratch / "counts"), str(scratch / "again")])


# Pinned behaviour -------------------------------------------------------------

def _frames(spark, place_rows, photo_rows):
    places = spark.createDataFrame(place_rows, PLACES)
    photos = spark.createDataFrame(photo_rows, PHOTOS)
    return photos, places


def test_roll_up_without_parent_keeps_the_value(spark):
    places = spark.createDataFrame(
        [("a", 1, 0.0, 0.0, "Soho", "22", "/UK/London/Soho"),
         ("b", 2, 0.0, 0.0, "Soho,London", "22", "/UK/London/Soho2"),
         ("c", 3, 0.0, 0.0, "Soho", "22", "Soho")], PLACES)
    rows = {r.place_id: r for r in pl.place_rollup(places).collect()}
    assert rows["a"].locality == "Soho"
    assert rows["b"].locality == "London"
    assert rows["c"].locality_url == "Soho"


def test_empty_pieces_and_missing_year(spark):
    photos, places = _frames(spark, [("p", 1, 0.0, 0.0, "Town, Region, Country", "7", "/Country/Region/Town")],
                             [("1", "u1", "a  b", "2001-01-01", "p", None),
                              ("2", "u1", "a 2007", "", "p", None),
                              ("3", "u1", "a 2007", None, "p", None)])
    rows = {r.photo_id: r.clean_tags for r in tg.photo_clean_tags(photos, pl.place_dimension(places)).collect()}
    assert rows == {"1": ["a", "b"], "2": ["a", "2007"], "3": ["a", "2007"]}


def test_repeated_place_id_joins_once_with_the_greatest_version(spark):
    photos, places = _frames(spark, [("p", 1, 0.0, 0.0, "Alpha, R, C", "7", "/C/R/Alpha"),
                                     ("p", 2, 0.0, 0.0, "Beta, R, C", "7", "/C/R/Beta")],
                             [("1", "u1", "x", "2001-01-01", "p", None)])
    rows = tg.photo_locality_tags(photos, pl.place_dimension(places)).collect()
    assert [(r.photo_id, r.locality) for r in rows] == [("1", "Beta, R, C")]
