"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from slotwatch.plans import jobs
from slotwatch.plans.reference import reference_sql, reference_sql_names
from tests.rowcompare import assert_same_rows, duckdb_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, request, dataset, name):
    base_dir = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, base_dir)
    cols, expected = duckdb_rows(base_dir, reference_sql(name))
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols)
