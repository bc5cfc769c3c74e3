"""Every report with reference SQL returns exactly the rows that SQL states, on
the sample tables and on the deliberately dirty copy (nulls, repeats, repeated
keys)."""

from __future__ import annotations

import pytest

from ledgermatch import queries
from ledgermatch.reference_sql import statements

from conftest import assert_same_rows, data_dir, duck_for

STATEMENTS = statements()
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, folder, duck, name):
    report = getattr(queries, name)
    assert_same_rows(report(spark, folder), duck, STATEMENTS[name])
