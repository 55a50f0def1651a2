"""Every job runs on empty tables and returns no rows (or its fixed-size answer)."""

import pytest

from smogscope.__main__ import available_jobs
from smogscope.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = available_jobs()[name](spark, empty_dir).collect()
    if name == "approx_distinct_words":
        assert [r.distinct_words for r in rows] == [0]
    else:
        assert rows == []
