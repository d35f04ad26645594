"""Physical plans: the photo table is scanned once per report and only the
columns a job needs are read."""

from __future__ import annotations

import re

from placestats.plans import analysis_jobs, jobs


def _plan(df) -> str:
    """The executed plan; with adaptive execution, its final form only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("Initial Plan")[0]


def _photo_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "photos.parquet" in line]


def test_popular_localities_scans_photos_once(spark, data_dir):
    df = jobs.popular_localities_report(spark, str(data_dir / "sf0.001"))
    df.collect()
    scans = _photo_scans(_plan(df))
    assert len(scans) == 1, scans
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["date_taken", "place_id", "tags"]


def test_locality_visitors_reads_only_owner_and_place(spark, data_dir):
    df = jobs.locality_visitors_report(spark, str(data_dir / "sf0.001"))
    df.collect()
    scans = _photo_scans(_plan(df))
    assert scans
    for scan in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert {f.split(":")[0] for f in schema.split(",")} <= {"owner", "place_id"}


def test_all_locality_visitors_scan_photos_once(spark, data_dir):
    for job, scans in ((jobs.all_locality_visitors, 1), (jobs.locality_visitors_report, 2)):
        df = job(spark, str(data_dir / "sf0.001"))
        df.collect()
        assert len(_photo_scans(_plan(df))) == scans, job.__name__


def test_analyses_scan_photos_once(spark, data_dir):
    for job in (analysis_jobs.locality_monthly_photo_counts, analysis_jobs.owner_travel_spread):
        df = job(spark, str(data_dir / "sf0.001"))
        df.collect()
        assert len(_photo_scans(_plan(df))) == 1, job.__name__


def test_photo_table_has_few_files_a_year(spark, data_dir, scratch):
    analysis_jobs.photo_analysis_table(spark, str(data_dir / "sf0.01"), str(scratch))
    files = list(scratch.glob("version-*/year=*/*.parquet"))
    years = {file.parent for file in files}
    # A task more than there are years at most starts another file.
    assert len(years) > 5 and len(files) <= len(years) + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rising_tags_compare_saved_counts(spark, data_dir):
    # The photos are only read when the counts are saved.
    df = analysis_jobs.rising_tags(spark, str(data_dir / "sf0.001"))
    df.collect()
    assert not _photo_scans(_plan(df))
