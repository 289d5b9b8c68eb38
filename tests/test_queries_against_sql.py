import pytest

from tests.statements import REFERENCE_SQL
from tests.support import assert_matches_sql


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), REFERENCE_SQL[query], any_dir)
