"""Products rated together and the core filter's chains of removals, on ratings made up for the tests."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starling.operators import products, ratings


@pytest.mark.parametrize("apart, in_task", [(0, 1_000_000), (3, 1_000_000), (8, 1_000_000), (0, 100), (3, 100)])
def test_products_rated_together_with_very_active_reviewers(spark, monkeypatch, apart, in_task):
    monkeypatch.setattr(products, "PAIRS_IN_TASK", in_task)
    rng = random.Random(apart)
    rows = [(f"u{rng.randint(0, 40)}", f"i{rng.randint(0, 45):02}") for _ in range(150)]
    # reviewers with a large share of all products, some of which nobody else has rated
    rows += [(f"a{a}", f"i{i:02}") for a in range(5) for i in rng.sample(range(70), 45)]
    of_user = {}
    for user, item in rows:
        of_user.setdefault(user, set()).add(item)
    shared = Counter(pair for items in of_user.values() for pair in permutations(items, 2))
    expected = set()
    for item in {i for i, _ in shared}:
        best = sorted((-n, other) for (i, other), n in shared.items() if i == item and n >= 2)[:4]
        expected |= {(item, rank, other, -n) for rank, (n, other) in enumerate(best, 1)}
    frame = spark.createDataFrame([(*r, 3.0, 1) for r in rows], "user_id string, item_id string, rating double, ts bigint")
    found = products.products_rated_together(frame, n=4, apart=apart).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_pairs_of_an_active_reviewer_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(products, "PAIRS_IN_TASK", 100)
    rated = spark.range(60).select(F.lit("u").alias("user_id"), F.format_string("i%02d", "id").alias("item_id"), F.lit(0).alias("mark"))
    pairs = products._pairs_of_users(rated, rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    sizes = [r["count"] for r in pairs.groupBy("chunk").count().collect()]
    assert sum(sizes) == 60 * 59 // 2 and len(sizes) > 9 and max(sizes) < 500


def test_core_filter_follows_a_chain_of_removals(spark):
    # u0-i0-u1-i1-...: each removal leaves the next key with one row; the square stays
    chain = [(f"u{i + d}", f"i{i}") for i in range(12) for d in (0, 1)]
    square = [(u, i) for u in ("a", "b") for i in ("x", "y")]
    rows = [(u, i, 3.0, 1) for u, i in chain + square + square[:1]]
    frame = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts bigint")
    kept = ratings.iterative_core_filter(frame)
    assert sorted((r.user_id, r.item_id) for r in kept.collect()) == sorted(square + square[:1])
    assert ratings.iterative_core_filter(frame.limit(0)).count() == 0
