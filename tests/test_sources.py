"""Delivered lines, saved stage output and the text sink."""

from __future__ import annotations

import pytest

from placestats.sources.lines import feed_rejects, parse_photo_lines, parse_place_lines, read_photo_text
from placestats.sources.schemas import FEED
from placestats.sources.sinks import write_tsv

T0 = "2013-01-01 00:00:00"


def _feed(spark, lines):
    import datetime as dt
    t = dt.datetime(2013, 1, 1)
    return spark.createDataFrame([("f.txt", i + 1, t, ln) for i, ln in enumerate(lines)], FEED)


def test_photo_lines(spark):
    # Made-up delivered lines, including a header, a short line and dirt.
    feed = _feed(spark, [
        "photo_id\towner\ttags\tdate_taken\tplace_id\taccuracy",
        "1\tu\ta b\t2009-01-01 00:00:00\tp\t16\r",
        "2\tu\t\t2009-01-01\tp\t\t",
        "3\tu\ttags",
        "",
        "\t\t",
        "4\tu\tx\td\tp\t+7\textra",
        "5\tu\tx\td\tp\t99999999999",
    ])
    rows = {r.line_no: r for r in parse_photo_lines(feed).collect()}
    assert sorted(rows) == [1, 2, 3, 7, 8]
    assert rows[1].accuracy is None and rows[1].photo_id == "photo_id"
    assert rows[2].accuracy is None and rows[2].tags == "a b"
    assert rows[3].tags == "" and rows[3].date_taken == "2009-01-01" and rows[3].accuracy is None
    assert rows[7].accuracy == 7 and rows[8].accuracy is None
    rejects = {r.line_no: (r.field_count, r.reason) for r in feed_rejects(feed, feed.limit(0)).collect()}
    assert rejects == {4: (3, "short"), 5: (1, "empty"), 6: (1, "empty")}


def test_place_lines(spark):
    # Made-up place lines with a bad latitude, a short line and padding.
    feed = _feed(spark, [
        "p1\t12\tn/a\t2.5\tName, C\t 22 \t/C/Name",
        "p2\tx1\t1.5\t-2\tName2, C\t7\t/C/Name2\t",
        "p3\t1\t1\t1\tShort\t7\t",
    ])
    rows = {r.place_id: r for r in parse_place_lines(feed).collect()}
    assert sorted(rows) == ["p1", "p2"]
    assert rows["p1"].latitude is None and rows["p1"].woeid == 12 and rows["p1"].place_type_id == " 22 "
    assert rows["p2"].woeid is None and rows["p2"].longitude == -2.0


def test_write_tsv_is_atomic_and_refuses_existing_folders(spark, scratch):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, "x")], "k string, n int, v string").orderBy("k")
    out = scratch / "out"
    write_tsv(df, str(out))
    text = "".join(p.read_text() for p in sorted(out.glob("part-*")))
    assert text == "a\t1\t\nb\t2\tx\n"
    with pytest.raises(FileExistsError):
        write_tsv(df, str(out))
    assert not [p for p in scratch.iterdir() if ".staging-" in p.name]


def test_photo_text_files(spark, scratch):
    (scratch / "p.txt").write_text("1\tu\ta\td\tp\n2\tu\ta\n")
    assert read_photo_text(spark, str(scratch / "p.txt")).count() == 1
