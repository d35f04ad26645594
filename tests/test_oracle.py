"""Every job with check SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, spark_rows
from placestats.plans.catalog import JOBS
from placestats.plans.check_sql import all_check_sql

CHECKED = sorted(all_check_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_equals_its_sql(spark, data_dir, name, folder):
    path = data_dir / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    ours = spark_rows(JOBS[name](spark, str(path)))
    theirs = duckdb_rows(str(path), all_check_sql()[name])
    only_spark, only_duck = diff(ours, theirs)
    assert not only_spark and not only_duck, (only_spark[:3], only_duck[:3])


def test_every_check_has_a_job():
    assert set(CHECKED) <= set(JOBS)
