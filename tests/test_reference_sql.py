"""Every job with reference SQL returns the same rows as the SQL run by DuckDB."""

from __future__ import annotations

import math

import pytest

from cohortmatch.plans.sql import reference_names, reference_sql
from cohortmatch.plans import jobs
from conftest import duck


def normalise(rows):
    def value(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    return sorted((tuple(value(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_equals_reference_sql(spark, data_root, folder, name):
    path = data_root / folder
    expected = normalise(duck(path).sql(reference_sql(name)).fetchall())
    got = normalise(getattr(jobs, name)(spark, str(path)).collect())
    assert got == expected
