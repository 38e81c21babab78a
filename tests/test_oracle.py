"""Every job that has reference SQL returns the same rows and columns as it.

The SQL restates each job's rules independently in DuckDB over the raw
feeds; the comparison ignores row order (sort order has its own tests).
Runs on the clean sf0.01 folder and on the small folder with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from revcycle.plans import jobs
from revcycle.plans.oracle import oracle_queries

QUERIES = oracle_queries()

# The messy folder's batch sends one claim twice with different values; a
# merge must reject such a batch rather than pick one.
REJECTED = {("claims_upsert", "odd")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, folder, name):
    if (name, os.path.basename(folder)) in REJECTED:
        with pytest.raises(Exception, match="repeats key"):
            getattr(jobs, name)(spark, folder).collect()
        return
    got = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in got.collect()]
    cur = duck(folder).execute(QUERIES[name])
    expected = cur.fetchall()
    assert got.columns == [d[0] for d in cur.description]
    if folder.endswith("sf0.01"):
        assert rows, f"{name} returned no rows"
    problem = diff(rows, expected)
    assert not problem, f"{name}\n{problem}"
