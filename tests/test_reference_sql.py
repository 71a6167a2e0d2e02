"""Every job that states its result in SQL returns exactly the rows of that SQL."""

import os

import pytest

import oracle

CASES = [(name, job, sql) for name, job, sql in oracle.jobs_with_reference_sql()]
SETS = ("sf0.01", "odd")
_CONS = {}


def _con(folder):
    if folder not in _CONS:
        _CONS[folder] = oracle.duck(folder)
    return _CONS[folder]


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, data_set, name, job, sql):
    folder = os.path.join(data_root, data_set)
    msg = oracle.compare(job(spark, folder), _con(folder), sql)
    assert msg is None, f"{name} on {data_set}: {msg}"


def test_every_reference_query_has_a_job():
    assert len(CASES) >= 80
