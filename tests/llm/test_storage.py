"""Intermediate tables go once the result that they lead to is stored."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from starling.llm.storage import settled, stored
from starling.session import ensure_checkpoint_dir


def _folders(spark):
    root = ensure_checkpoint_dir(spark).removeprefix("file:") + "/starling"
    return set(os.listdir(root)) if os.path.exists(root) else set()


def test_settled_keeps_only_the_result(spark):
    before = _folders(spark)
    outer = stored(spark.range(10), "outer")

    def make():
        inner = settled(spark, lambda: stored(outer.where("id > 3"), "low").where("id < 8"), "inner")
        return stored(inner, "copy").where("id <> 5")

    result = settled(spark, make, "result")
    assert sorted(r.id for r in result.collect()) == [4, 6, 7]
    assert outer.count() == 10
    assert sorted(n.split("-")[0] for n in _folders(spark) - before) == ["outer", "result"]


def test_settled_cleans_up_after_a_failure(spark):
    before = _folders(spark)

    def make():
        stored(spark.range(3), "half")
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        settled(spark, make, "never")
    assert _folders(spark) == before


def test_jobs_in_several_threads_keep_their_tables(spark):
    def job(n):
        def make():
            first = stored(spark.range(n), "first")
            return stored(first.where("id % 2 = 0"), "second").where("id > 2")
        return settled(spark, make, "result").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(job, range(20, 32))) == [(n + 1) // 2 - 2 for n in range(20, 32)]
