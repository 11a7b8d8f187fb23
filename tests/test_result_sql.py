"""Each table-folder job against the DuckDB SQL that states its result, on the smallest tables."""

import pytest

from starling.plans import  search

from tests.helpers import assert_matches_sql, duck


@pytest.fixture(scope="module")
def con(small_tables):
    return duck(small_tables)


def test_search_at_larger_scale(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert_matches_sql(search.review_search_top20(spark, tables), duck(tables), search.REVIEW_SEARCH_TOP20_SQL)
