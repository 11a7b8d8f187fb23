"""Ranked search, contamination and hard negatives against brute-force versions.

All texts, items and vectors are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import contamination, hard_negatives, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
DOCS = "doc_id long, text string, item_id long, n long, query int"
ITEMS = "item_id long, text string, doc_id long, score int"


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["the", "of", "and", *("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 3))) for _ in range(150))]
    draw = lambda n: " ".join(rng.choice(words[:rng.choice([3, 20, 150])]) for _ in range(n))
    items = [(i, draw(rng.choice([4, 12, 25, 40]))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "?!"), (93, "The"), (94, items[3][1]), (94, "more of it"), (None, draw(11)), (95, "zzzz qqqq")]
    docs = [draw(rng.choice([1, 5, 30, 300])) for _ in range(300)]
    docs += docs[:5] + [None, "", " ?", "x", "x " * 3000, "THE, the　the\x00 日本"]
    for i in range(30):  # passages of items, in other punctuation and letter case
        own = items[i % 25][1].split(" ")
        first = rng.randrange(max(1, len(own) - 10))
        docs.append(f"{draw(6)}... {', '.join(own[first:first + rng.choice([9, 10, 15])]).upper().replace('ß'.upper(), 'ß')}! É {draw(5)}")
    return [(i, t) for i, t in enumerate(docs)], items


def _frames(spark, texts):
    docs, items = texts
    return (spark.createDataFrame([(*d, 7, 8, 9) for d in docs], DOCS).repartition(5),
            spark.createDataFrame([(*i, 3, 4) for i in items], ITEMS))


@pytest.mark.parametrize("k", [3, 50])
def test_ranked_documents(spark, texts, k, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_SCORES", 20_000)  # several blocks
    docs, items = texts
    counts = {i: Counter(_terms(t)) for i, t in docs if _terms(t)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    of_item = defaultdict(set)
    for item, text in items:
        of_item[item].update(_terms(text))
    expected = set()
    for item, own in of_item.items():
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                    for t in own if t in c)
            scores += [(-s, i)] if s > 0 else []
        expected |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    found = ranked_search.rank_documents(*_frames(spark, texts), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_search_of_nothing(spark, texts):
    docs, items = _frames(spark, texts)
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.rank_documents(docs.where("text is null"), items).count() == 0


def test_shared_sums_add_up_and_are_fewer():
    rng = random.Random(1)
    queries = [(q, sorted(rng.sample(range(40), 12))) for q in range(60)]
    sums = ranked_search.share_sums(queries)
    nodes = [{int(t)} for t in sums.terms]
    for a, b in sums.pairs:
        assert nodes[a].isdisjoint(nodes[b])
        nodes.append(nodes[a] | nodes[b])
    for (q, own), (same, parts) in zip(queries, sums.queries, strict=True):
        assert q == same and sum(len(nodes[p]) for p in parts) == len(own) and set().union(*(nodes[p] for p in parts)) == set(own)
    assert len(sums.pairs) + sum(len(p) - 1 for _, p in sums.queries) < 0.75 * sum(len(own) - 1 for _, own in queries)


@pytest.mark.parametrize("most", [100_000, 7])
def test_contamination(spark, texts, most, monkeypatch):
    parts = contamination.item_parts
    monkeypatch.setattr(contamination, "item_parts", lambda items, width: parts(items, width, most))
    docs, items = texts
    windows = defaultdict(set)
    for item, text in items:
        own = _terms(text)
        for a in range(max(1, len(own) - 9)) if own else ():
            windows[tuple(own[a:a + 10])].add(item)
    expected = {}
    for i, text in docs:
        own, hit, shared = _terms(text), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(own) - size + 1):
                if (w := tuple(own[a:a + size])) in windows:
                    hit.update(range(a, a + size))
                    shared |= windows[w]
        expected[i] = len(own), hit, sorted(str(x) for x in shared if x is not None)
    found = contamination.find_contamination(*_frames(spark, texts)).collect()
    assert len(found) == len(docs)
    assert sum(bool(hit) for _, hit, _ in expected.values()) > 20
    for r in found:
        n, hit, shared = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r["items"]) == (n, len(hit), shared)
        # the passages hold the hit words of the original text
        words = [m.group().translate(LOWER) for m in TERM.finditer(docs[r.doc_id][1] or "")]
        assert [w for p in r.passages for w in _terms(docs[r.doc_id][1][p.start:p.end])] == [words[x] for x in sorted(hit)]


def test_contamination_of_nothing(spark, texts):
    docs, items = _frames(spark, texts)
    assert contamination.find_contamination(docs.limit(0), items).count() == 0
    assert contamination.find_contamination(docs, items.limit(0)).where("n_hit > 0 or size(items) > 0").count() == 0
    with pytest.raises(ValueError):
        contamination.find_contamination(docs, items, most_bytes=10)


def test_inner_products_of_any_size():
    rng = np.random.default_rng(4)
    for most in (1, 130, 10**6, 2**40):
        rows, anchors = rng.integers(-most, most + 1, (50, 16)), rng.integers(-most, most + 1, (9, 16))
        found = hard_negatives.inner_products(hard_negatives.bit_planes(rows), hard_negatives.subset_sums(anchors))
        assert (found == rows @ anchors.T).all()  # both wrap around alike


def _mined(rows, every=5, positives=5, negatives=3):
    use = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in sorted(
        (r for r in rows if None not in r and None not in r[1] and all(map(math.isfinite, r[1]))), key=lambda r: (r[2], r[1]), reverse=True)}
    out = set()
    for a, (label, v) in use.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in use.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            band = [(s, i) for s, i, other in scored if other != label and -50 * p <= -100 * s <= -95 * p][:negatives]
            out |= {(a, positive, r, i, -p, -s) for r, (s, i) in enumerate(band, 1)}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "TABLES", 4)
    rng = random.Random(9)
    near = [[rng.gauss(0, 0.3) for _ in range(11)] for _ in range(6)]
    vector = lambda: [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(near)]
    rows = [(i, vector(), rng.choice([0, 0, 0, 1, 2])) for i in range(200)]
    rows += [(200 + i, rows[5][1], i % 3) for i in range(30)]  # ties
    rows += [(300, None, 1), (305, [0.1, None], 1), (310, vector(), None), (None, vector(), 1), (315, [float("nan")] * 11, 0),
             (320, [float("inf")] * 11, 0), (325, [], 0), (330, [0.5, 0.25], 1), (335, [1e6] * 11, 2), rows[0], rows[10]]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, rank string, score int")
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == _mined(rows)
    assert found.count() == len(_mined(rows)) > 100
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0
