"""Every job that has a SQL file beside its code must return the same rows as that SQL.

The SQL files are independent DuckDB formulations of each job's definition;
both sides read the same table folder, at sf0.01 and on the small table set
with nulls, repeated rows and repeated keys.
"""

import os
import pathlib

import pytest

import eventlens
from eventlens import jobs
from tests.conftest import data_root
from tests.helpers import assert_same_rows

PKG = pathlib.Path(eventlens.__file__).parent
SQL = {p.stem: p for p in sorted(PKG.rglob("*.sql"))}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql_formulation(spark, name, folder):
    root = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, SQL[name].read_text(), root)
