"""Each job that has a SQL statement of its result returns the same rows as DuckDB running that statement.

The jobs run over the smallest stored tables and over the odd-rows copy, which holds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from helpers import assert_same
from kernelhouse.plans import jobs
from kernelhouse.plans.statements import sql_statements

STATEMENTS = sql_statements()


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name, folder):
    base = _folder(folder)
    assert_same(getattr(jobs, name)(spark, base), STATEMENTS[name], base)
