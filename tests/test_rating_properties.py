"""Validation and the split hash against plain-Python statements of the same rules."""

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starling.operators import ratings as ops

RAW = "user_id string, item_id string, rating string, ts string, src_file string"
# Unicode White_Space: U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "\u2028\u2029\u202f\u205f\u3000")
NUMBERISH = st.text(alphabet=list("0123456789.+-eEO ") + ["\t", "\u00a0", "\u2003", "\u3000", "\u0663"],
                    max_size=8)
VALUES = st.one_of(st.none(), NUMBERISH, st.sampled_from(["NaN", "five", "Infinity", "4.5", " 5.0 ", "1e0", "20000101"]))
KEYS = st.one_of(st.none(), st.just(""), st.text(min_size=1, max_size=6))


def reason_model(user, item, rating, ts):
    if user is None or user == "" or item is None or item == "":
        return "missing_key"
    r = None if rating is None else rating.strip(WHITE)
    if r is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", r) or not 1.0 <= float(r) <= 5.0:
        return "bad_rating"
    t = None if ts is None else ts.strip(WHITE)
    if t is None or not re.fullmatch(r"[0-9]+", t) or int(t) > 2 ** 63 - 1:
        return "bad_ts"
    return None


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KEYS, KEYS, VALUES, VALUES), min_size=1, max_size=30))
def test_rejection_reasons_match_model(spark, rows):
    df = spark.createDataFrame([(i, u, it, r, t, "f") for i, (u, it, r, t) in enumerate(rows)],
                               "i int, " + RAW)
    got = {r.i: r.reason for r in ops.with_rejection_reason(df).collect()}
    assert got == {i: reason_model(*row) for i, row in enumerate(rows)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(min_size=1, max_size=8), st.text(min_size=1, max_size=8)), min_size=1, max_size=40),
       st.integers(min_value=0, max_value=10 ** 6))
def test_split_hash_matches_md5(spark, pairs, seed):
    df = spark.createDataFrame([(u, i, 1.0) for u, i in pairs], "user_id string, item_id string, rating double")
    got = {(r.user_id, r.item_id): r.is_test for r in ops.hash_split(df, seed).collect()}
    for (u, i), flag in got.items():
        h = int(hashlib.md5(f"{seed}:{u}:{i}".encode("utf-8")).hexdigest()[:8], 16) / 2 ** 32
        assert flag == (h >= 0.9)
