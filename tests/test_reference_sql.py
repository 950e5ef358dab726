"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest table set and on the odd set (nulls, repeated rows and
keys, junk prices and text).
"""

import pytest

from troika import jobs
from troika.oracles import ORACLE_SQL
from tests.frames import diff

SETS = ("sf0.001", "odd")


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, table_set, name):
    tables_dir = f"{data_root}/{table_set}"
    job = getattr(jobs, name)
    problem = diff(job(spark, tables_dir), tables_dir, ORACLE_SQL[name])
    assert problem is None, problem
