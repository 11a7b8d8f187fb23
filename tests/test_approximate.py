"""Error bounds of the approximate jobs and the 2-core filter, checked on the sf0.01 tables."""

from collections import Counter

import pytest

from starling.plans import ratings
from starling.plans.ratings import RAW_RATINGS_VALIDATE_SQL

from tests.helpers import duck


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_approx_profile_within_two_percent(spark, tables):
    n_users, n_items, n_rows = duck(tables).execute(
        "SELECT count(DISTINCT user_id), count(DISTINCT item_id), count(*) FROM ratings_raw").fetchone()
    row = ratings.approx_ratings_profile(spark, tables).first()
    assert row.n_rows == n_rows
    assert row.n_users == pytest.approx(n_users, rel=0.02) and row.n_items == pytest.approx(n_items, rel=0.02)


def test_activity_quantile_rank_error(spark, tables):
    counts = sorted(r.n_ratings for r in ratings.user_activity(spark, tables).collect())
    u = len(counts)
    for r in ratings.approx_activity_quantiles(spark, tables).collect():
        ranks = [i + 1 for i, v in enumerate(counts) if v == r.n_ratings]
        assert ranks and min(abs(k - r.p * u) for k in ranks) <= 0.001 * u + 1


def test_core_filter_matches_repeated_pruning(spark, tables):
    rows = duck(tables).execute(RAW_RATINGS_VALIDATE_SQL).fetchall()
    kept = [r[:4] for r in rows]
    while True:
        users, items = Counter(r[0] for r in kept), Counter(r[1] for r in kept)
        nxt = [r for r in kept if users[r[0]] >= 2 and items[r[1]] >= 2]
        if len(nxt) == len(kept):
            break
        kept = nxt
    got = Counter(tuple(r) for r in ratings.iterative_core_filter(spark, tables).collect())
    assert got == Counter(kept)
