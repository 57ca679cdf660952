"""Every query that has an independent SQL statement returns the same rows as it."""

import pytest

from adpulse import jobs
from adpulse.sqlcheck import statements
from tests.compare import assert_same_rows

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, source_dir)
    assert_same_rows(df, source_dir, STATEMENTS[name])
