"""Each job with reference SQL returns the same rows as DuckDB on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from registry import PAIRS


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, tables), tables, sql)
