"""Profiles, activity distributions, histograms and approximate summaries."""

import math
import random

import pytest

from starling.operators import profile


def _activity(spark, counts):
    return spark.createDataFrame([(f"u{i}", n) for i, n in enumerate(counts)], "user_id string, n_ratings long")


def test_density_histogram_small_case(spark):
    values = spark.createDataFrame([(1,), (1,), (2,), (5,)], "v long")
    rows = profile.density_histogram(values, "v", bins=4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 1, 0, 1]
    assert [r.density for r in rows] == pytest.approx([0.5, 0.25, 0.0, 0.25])
    assert (rows[0].bin_lo, rows[-1].bin_hi) == (1.0, 5.0)


def test_histogram_equal_values_go_to_middle_bin(spark):
    values = spark.createDataFrame([(7,), (7,)], "v long")
    rows = profile.density_histogram(values, "v", bins=100).collect()
    filled = [r for r in rows if r["count"]]
    assert len(rows) == 100 and [r.bin for r in filled] == [50]
    assert filled[0].bin_lo == pytest.approx(7.0) and sum(r.density * 0.01 for r in rows) == pytest.approx(1.0)


def test_activity_histogram_bands_and_area(spark):
    counts = [1] * 30 + [2, 3, 3, 5, 8, 13, 150, 199, 200, 450]
    rows = profile.activity_histogram(_activity(spark, counts)).collect()
    for variant, lo, hi, total in [("lt200", 1, 199, 38), ("gt1_lt200", 2, 199, 8)]:
        band = sorted((r for r in rows if r.variant == variant), key=lambda r: r.bin)
        width = (hi - lo) / 100
        assert len(band) == 100 and sum(r["count"] for r in band) == total
        assert sum(r.density * width for r in band) == pytest.approx(1.0)
        assert band[-1]["count"] >= 1
        for x in set(c for c in counts if (variant == "lt200" and c < 200) or (1 < c < 200)):
            b = min(math.floor((x - lo) * 100 / (hi - lo)), 99)
            assert band[b]["count"] >= 1


def test_profile_counts_raw_keys(spark):
    raw = spark.createDataFrame(
        [("a", "x"), ("a", "y"), ("a", "x"), ("b", "x"), (None, "z"), ("c", None), ("c", "x"), ("c", "x")],
        "user_id string, item_id string")
    row = profile.ratings_profile(spark, raw).first()
    assert tuple(row) == (8, 3, 3, 1, 6)


def test_distribution_laws(spark):
    counts = [1, 1, 1, 2, 2, 5]
    dist = profile.activity_distribution(_activity(spark, counts)).collect()
    assert [(r.n_ratings, r.n_users) for r in dist] == [(1, 3), (2, 2), (5, 1)]
    between = profile.users_activity_between(_activity(spark, counts), above=1, below=5)
    assert sorted(r.n_ratings for r in between.collect()) == [2, 2]


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(2)
    counts = [max(1, int(rnd.paretovariate(1.2))) for _ in range(20000)]
    rows = profile.approx_activity_quantiles(_activity(spark, counts)).collect()
    ordered = sorted(counts)
    u = len(ordered)
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(ordered) if v == r.n_ratings]
        assert ranks and min(abs(k - r.p * u) for k in ranks) <= 0.001 * u + 1


def test_approx_profile_within_two_percent(spark):
    rnd = random.Random(4)
    rows = [(f"u{rnd.randint(0, 50000)}", f"i{rnd.randint(0, 9000)}") for _ in range(120000)]
    raw = spark.createDataFrame(rows, "user_id string, item_id string")
    got = profile.approx_ratings_profile(raw).first()
    assert got.n_rows == len(rows)
    assert got.n_users == pytest.approx(len({u for u, _ in rows}), rel=0.02)
    assert got.n_items == pytest.approx(len({i for _, i in rows}), rel=0.02)


def test_user_sets_and_history(spark):
    clean = spark.createDataFrame(
        [("u", "b", 1.0, 5), ("u", "a", 2.0, 5), ("u", "a", 2.0, 5), ("u", "c", 3.0, 9), ("u", "a", 1.0, 5)],
        "user_id string, item_id string, rating double, ts long")
    assert profile.user_item_sets(clean).first()["items"] == ["a", "b", "c"]
    h = profile.user_history(clean).first()
    assert h["items"] == ["c", "a", "a", "a", "b"] and h["ratings"] == [3.0, 1.0, 2.0, 2.0, 1.0]


def test_item_activity(spark):
    clean = spark.createDataFrame([("u", "x"), ("u", "x"), ("v", "x"), ("v", "y")], "user_id string, item_id string")
    got = sorted(tuple(r) for r in profile.item_activity(clean).collect())
    assert got == [("x", 3, 2), ("y", 1, 1)]
