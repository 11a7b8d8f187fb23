"""Validation, activity filters, id maps, splits and holdouts on built rows."""

import random
from collections import Counter

from starling.operators import ids
from starling.operators import ratings as ops

RAW = "user_id string, item_id string, rating string, ts string, src_file string"


def _raw(spark, rows):
    return spark.createDataFrame([r + ("f.csv",) for r in rows], RAW)


def test_validation_rules_and_reasons(spark):
    rows = [
        ("u", "i", "4.0", "100"), ("u", "i", " 4.0", " 100 "), ("u", "i", "5", "0"), ("u", "i", "+3.50", "7"),
        ("u", "i", "4.5", "1"),
        ("u", "i", "five", "1"), ("u", "i", "4.O", "1"), ("u", "i", "NaN", "1"), ("u", "i", "N/A", "1"),
        ("u", "i", "-1.0", "1"), ("u", "i", "0.0", "1"), ("u", "i", "6.0", "1"), ("u", "i", None, "1"),
        ("u", "i", "5.", "1"), ("u", "i", "1e0", "1"),
        ("u", "i", "3.0", "NULL"), ("u", "i", "3.0", "1.3896576E9"), ("u", "i", "3.0", "-1"),
        ("u", "i", "3.0", None), ("u", "i", "3.0", "99999999999999999999"),
        (None, "i", "3.0", "1"), ("", "i", "3.0", "1"), ("u", None, "bad", "bad"), (" u", "i", "3.0", "1"),
    ]
    raw = _raw(spark, rows)
    clean = ops.clean_ratings(raw).collect()
    assert sorted((r.user_id, r.rating, r.ts) for r in clean) == sorted(
        [("u", 4.0, 100), ("u", 4.0, 100), ("u", 5.0, 0), ("u", 3.5, 7), ("u", 4.5, 1), (" u", 3.0, 1)])
    reasons = Counter(r.reason for r in ops.quarantined_ratings(raw).collect())
    assert reasons == {"bad_rating": 10, "bad_ts": 5, "missing_key": 3}
    assert len(clean) + sum(reasons.values()) == len(rows)


def _activity_rows(counts):
    rows, t = [], 0
    for u, n in enumerate(counts):
        for j in range(n):
            t += 1
            rows.append((f"u{u}", f"i{j % 7}", str(float(1 + j % 5)), str(1000 + (j // 2))))
    return rows


def test_active_user_filter(spark):
    raw = _raw(spark, _activity_rows([1, 2, 3, 9, 10, 25]))
    active = ops.active_user_ratings(ops.clean_ratings(raw))
    assert active.count() == 47
    assert active.select("user_id").distinct().count() == 4


def _holdout_brute(rows, one_in=10):
    by_user = {}
    for u, i, r, ts in rows:
        by_user.setdefault(u, []).append((-ts, i, r))
    out = []
    for u, items in by_user.items():
        items.sort()
        out += [(u, i, r) for _, i, r in items[:len(items) // one_in]]
    return sorted(out)


def test_latest_holdout_against_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for u, n in enumerate([1, 2, 3, 9, 10, 25, 40, 11]):
        for _ in range(n):
            # few distinct times, items and ratings: many ties and repeated rows at the cut
            rows.append((f"u{u}", f"i{rnd.randint(0, 3)}", float(rnd.randint(1, 2)), rnd.randint(1, 3)))
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    got = sorted(tuple(r) for r in ops.latest_holdout(df).collect())
    assert got == _holdout_brute(rows)
    per_user = Counter(u for u, _, _ in got)
    assert per_user == {"u4": 1, "u5": 2, "u6": 4, "u7": 1}


def test_training_remainder_is_except_distinct(spark):
    rows = [("u", "a", 1.0, 5), ("u", "a", 1.0, 5), ("u", "b", 2.0, 4), ("u", "b", 2.0, 3), ("u", "c", 3.0, 1)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    hold = spark.createDataFrame([("u", "a", 1.0)], "user_id string, item_id string, rating double")
    assert sorted(tuple(r) for r in ops.training_remainder(df, hold).collect()) == [("u", "b", 2.0), ("u", "c", 3.0)]


def test_dense_id_map_is_sorted_bijection(spark):
    keys = [f"k{rnd}" for rnd in random.Random(5).sample(range(100000), 3000)] + ["B", "a", "Z", " z", "é", "e"]
    df = spark.createDataFrame([(k,) for k in keys + keys[:50]] + [(None,)], "user_id string")
    got = sorted((r.id, r.key) for r in ids.dense_id_map(df, "user_id", num_partitions=7).collect())
    expected = sorted(set(keys), key=lambda s: s.encode("utf-8"))
    assert [k for _, k in got] == expected
    assert [i for i, _ in got] == list(range(len(expected)))


def test_encode_and_decode_ids(spark):
    df = spark.createDataFrame([("b", "y", 1.0), ("a", "x", 2.0), ("b", "x", 3.0)], "user_id string, item_id string, rating double")
    um, im = ids.dense_id_map(df, "user_id"), ids.dense_id_map(df, "item_id")
    enc = ids.encode_ids(df, um, im)
    assert sorted(tuple(r) for r in enc.collect()) == [(0, 0, 2.0), (1, 0, 3.0), (1, 1, 1.0)]
    assert sorted(tuple(r) for r in ids.decode_ids(enc, um, im).collect()) == sorted(tuple(r) for r in df.collect())


def test_hash_split_is_partition_independent(spark):
    rows = [(f"u{i % 97}", f"i{i % 131}", 1.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double")
    a = {(r.user_id, r.item_id, r.is_test) for r in ops.hash_split(df).collect()}
    b = {(r.user_id, r.item_id, r.is_test) for r in ops.hash_split(df.repartition(13)).collect()}
    assert a == b
    assert len({(u, i) for u, i, _ in a}) == len(a)
    share = sum(t for _, _, t in a) / len(a)
    assert 0.05 < share < 0.15


def test_hash_split_known_value(spark):
    import hashlib
    df = spark.createDataFrame([("A1", "B2", 1.0)], "user_id string, item_id string, rating double")
    h = int(hashlib.md5(b"42:A1:B2").hexdigest()[:8], 16) / 2 ** 32
    assert ops.hash_split(df).first().is_test == (h >= 0.9)


def test_latest_rating_per_pair(spark):
    rows = [("u", "i", 3.0, 5, "a"), ("u", "i", 4.0, 5, "b"), ("u", "i", 5.0, 4, "c"), ("u", "j", 1.0, 1, "d"),
            ("u", "j", 1.0, 1, "d")]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long, src_file string")
    assert sorted(tuple(r) for r in ops.latest_rating_per_pair(df).collect()) == [("u", "i", 4.0, 5), ("u", "j", 1.0, 1)]


def _core_brute(rows, mu=2, mi=2):
    rows = list(rows)
    while True:
        cu = Counter(r[0] for r in rows)
        ci = Counter(r[1] for r in rows)
        kept = [r for r in rows if cu[r[0]] >= mu and ci[r[1]] >= mi]
        if len(kept) == len(rows):
            return kept
        rows = kept


def test_iterative_core_filter_against_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"u{rnd.randint(0, 60)}", f"i{rnd.randint(0, 80)}", 1.0, 1, "f") for _ in range(220)]
    rows += rows[:15]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long, src_file string")
    got = sorted(tuple(r) for r in ops.iterative_core_filter(df).collect())
    assert got == sorted(r[:4] for r in _core_brute(rows))
    one_pass = sorted(tuple(r) for r in ops.active_users_and_items(df).collect())
    assert not (Counter(got) - Counter(one_pass))


def test_test_users_and_their_train_rows(spark):
    split = spark.createDataFrame([("a", "x", 1.0, True), ("a", "y", 2.0, False), ("b", "y", 3.0, False)],
                                  "user_id string, item_id string, rating double, is_test boolean")
    assert [r.user_id for r in ops.distinct_test_users(split).collect()] == ["a"]
    assert [tuple(r) for r in ops.test_user_train_rows(split).collect()] == [("a", "y", 2.0)]


def test_no_python_udf_in_preparation_plans(spark):
    raw = _raw(spark, _activity_rows([3, 12]))
    active = ops.active_user_ratings(ops.clean_ratings(raw))
    for df in (active, ops.latest_holdout(active), ops.hash_split(active)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_random_split_methods(spark):
    rows = [(f"u{i % 50}", f"i{i % 77}", 1.0) for i in range(4000)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double")
    train, test = ops.random_split(df, 0.1)
    assert train.count() + test.count() == 4000
    flagged = ops.hash_split(df)
    assert test.count() == flagged.where("is_test").count()
    s_train, s_test = ops.random_split(df, 0.25, method="sample")
    assert s_train.count() + s_test.count() == 4000 and 0.15 < s_test.count() / 4000 < 0.35


def test_cast_ratings_drops_time_on_request(spark):
    raw = _raw(spark, [("u", "i", "4.0", "1"), ("u", "i", "bad", "1")])
    assert ops.cast_ratings(raw, keep_ts=False).columns == ["user_id", "item_id", "rating"]
    assert ops.cast_ratings(raw).count() == 1


def test_dense_id_maps_share_one_pass(spark):
    rnd = random.Random(8)
    rows = [(f"u{rnd.randint(0, 900)}", f"i{rnd.randint(0, 400)}") for _ in range(5000)]
    df = spark.createDataFrame(rows, "user_id string, item_id string")
    maps = ids.dense_id_maps(df, ["user_id", "item_id"], num_partitions=5)
    for column, index in (("user_id", 0), ("item_id", 1)):
        got = sorted((r.id, r.key) for r in maps[column].collect())
        expected = sorted({r[index] for r in rows})
        assert [k for _, k in got] == expected and [i for i, _ in got] == list(range(len(expected)))
