"""Every job with DuckDB SQL beside it gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from qsoline.plans import contacts, logs, records, tallies
from tests.conftest import duck, rows_of

MODULES = [contacts, logs, records, tallies]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_job_matches_duckdb(spark, data_root, folder, module, job):
    root = f"{data_root}/{folder}"
    got = getattr(module, job)(spark, root).collect()
    expected = duck(root).execute(getattr(module, f"{job.upper()}_SQL")).fetchall()
    assert rows_of(got) == rows_of(expected)
