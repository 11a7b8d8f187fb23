"""Penalised least-squares fits against dense solutions, on ratings and rows made up for the tests."""

import random

import numpy as np
import pytest

from starling.operators import least_squares
from starling.operators.least_squares import fair_item_scores, ridge_weights
from starling.plans import stars


def _dense_scores(rows):
    users, items = sorted({u for u, _, _ in rows}), sorted({i for _, i, _ in rows})
    x = np.zeros((len(rows), len(users) + len(items)))
    for n, (u, i, _) in enumerate(rows):
        x[n, users.index(u)] = x[n, len(users) + items.index(i)] = 1
    y = np.array([r for _, _, r in rows])
    offsets = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ (y - y.mean()))
    return {i: y.mean() + c for i, c in zip(items, offsets[len(users):])}


def test_fair_scores_equal_the_dense_solution(spark):
    rng = random.Random(5)
    pairs = {(f"u{min(rng.randint(0, 60), rng.randint(0, 60))}", f"i{min(rng.randint(0, 30), rng.randint(0, 30))}") for _ in range(300)}
    pairs |= {(f"once{n}", f"i{n % 3}") for n in range(80)} | {("alone", "apart")}
    rows = [(u, i, float(rng.randint(1, 5))) for u, i in sorted(pairs)]
    found = fair_item_scores(spark.createDataFrame(rows, "user_id string, item_id string, rating double")).collect()
    expected = _dense_scores(rows)
    assert {r.item_id: r.score for r in found} == pytest.approx(expected, abs=1e-8)
    assert len(found) == len(expected)
    for r in found:
        own = [x for _, i, x in rows if i == r.item_id]
        assert (r.n_ratings, r.mean_rating) == (len(own), pytest.approx(np.mean(own)))


def test_fair_scores_of_equal_and_of_no_ratings(spark):
    schema = "user_id string, item_id string, rating double"
    equal = spark.createDataFrame([(f"u{n % 4}", f"i{n % 3}", 4.0) for n in range(12)], schema)
    assert {r.score for r in fair_item_scores(equal).collect()} == {4.0}
    none = fair_item_scores(spark.createDataFrame([], schema))
    assert none.columns == ["item_id", "n_ratings", "mean_rating", "score"] and none.count() == 0


def test_ridge_weights_equal_the_dense_solution(spark):
    rng = np.random.default_rng(3)
    x = np.where(rng.random((40, 60)) < 0.2, rng.random((40, 60)), 0)
    x[:, 0] = 1  # the intercept
    y = rng.random(40) * 4 + 1
    penalty = np.array([0] + [1] * 59)
    entries = [(f"r{r}", f"k{k}", float(x[r, k]), int(penalty[k])) for r, k in zip(*np.nonzero(x))]
    found = ridge_weights(spark.createDataFrame(entries, "row string, key string, value double, penalty int"),
                          spark.createDataFrame([(f"r{r}", float(v)) for r, v in enumerate(y)], "row string, target double"))
    expected = np.linalg.solve(x.T @ x + np.diag(penalty), x.T @ y)
    assert {r.key: r.x for r in found.collect()} == pytest.approx({f"k{k}": v for k, v in enumerate(expected)}, abs=1e-8)


@pytest.mark.parametrize("broadcast", [True, False])
def test_multiplications_read_the_data_where_it_is(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(least_squares, "BROADCAST_MAX_ROWS", 0)
    rng = np.random.default_rng(4)
    m, v = np.where(rng.random((50, 20)) < 0.2, rng.random((50, 20)), 0), rng.random(20)
    entries = spark.createDataFrame([(int(r), int(k), float(m[r, k])) for r, k in zip(*np.nonzero(m))], "row long, key long, entry double")
    values = spark.createDataFrame([(k, float(x)) for k, x in enumerate(v)], "key long, value double")
    with least_squares.squared(entries, 20) as multiply:
        product = multiply(values)
        assert {r.key: r.value for r in product.collect()} == pytest.approx(dict(enumerate(m.T @ (m @ v))))
        plan = product._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # sums by key; for many keys also the values and one product for each entry
    assert plan.count("Exchange hashpartitioning") == (1 if broadcast else 3)


def test_stars_follow_the_words(spark, scratch):
    rng = random.Random(8)
    rows = []
    for n in range(400):
        star = rng.randint(1, 5)
        words = ["awful", "poor", "plain", "good", "superb"][star - 1], rng.choice(["box", "lamp", "chair"])
        rows.append((f"A{n}", "B1", f"{words[0]} {words[1]}", None, float(star)))
    rows += [("odd", "B1", "superb", None, float("nan")), ("odd", "B2", "superb", None, 7.0), ("odd", "B3", None, None, 3.0)]
    reviews = spark.createDataFrame(rows, "reviewer_id string, asin string, review_text string, summary string, overall double")
    stop = spark.createDataFrame([("the",)], "term string")
    found = stars.learn_stars_job(reviews, stop, scratch).collect()
    assert len(found) == 400 and {r.doc_id for r in found} == {f"A{n}-B1" for n in range(400)}
    train = [r for r in found if not r.is_test]
    assert np.mean([r.prediction for r in train]) == pytest.approx(np.mean([r.stars for r in train]))
    errors = {r.is_test: r for r in spark.read.parquet(f"{scratch}/errors").collect()}
    assert errors[True].n_documents + errors[False].n_documents == 400 and errors[True].mse < 0.1
    assert spark.read.parquet(f"{scratch}/weights").count() == 9
    # nothing to learn from: every document is held out
    assert {r.prediction for r in stars.learn_stars_job(reviews, stop, f"{scratch}/none", threshold=0.0).collect()} == {None}
