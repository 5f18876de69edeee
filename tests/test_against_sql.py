"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from offerlog import checksql, jobs
from tests.compare import assert_same, duck

STATEMENTS = checksql.statements()
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, name, scale):
    root = data_dir / scale
    if not root.exists():
        pytest.skip(f"no {scale} tables")
    job = getattr(jobs, name)
    result = job(spark, str(root))
    expected = duck(root, STATEMENTS[name])
    assert list(result.columns) == list(expected.columns)
    assert_same(result, expected)
