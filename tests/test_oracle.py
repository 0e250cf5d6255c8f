"""Every job with a SQL statement of its result agrees with DuckDB, on the
regular tables and on the small tables full of nulls and repeats."""

import pytest

from tests.oracle import compare, duck, sql_pairs

PAIRS = sql_pairs()


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    problems = compare(job(spark, root), sql, duck(root))
    assert not problems, problems
