"""Main text of pages with surroundings in many places, quality verdicts and texts without letters.

Pages and documents are made up for the tests.
"""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starling.llm import language, main_text, quality

ARTICLE = "This is the text of the page, and it is long enough to be decided by the words that it has in it."


@pytest.mark.parametrize("body", ["article", "div"])
@pytest.mark.parametrize("around", [
    "<ul><li class='comment'><p>{}</p><li class=comment>{}</ul>", "<table><tr><td class='sidebar'><p>{}</p></td></tr></table>",
    "<dl><dt>x<dd class='related'><p>{}</dl>", "<div id='header'><p>{}</p></div>", "<div class='commentlist'><p>{}</p></div>",
    "<button>Share</button>", "<label>Your name</label>", "<form><p>{}</p><input></form>"])
def test_surroundings_are_left_out(body, around):
    page = f"<body>{around.replace('{}', ARTICLE.upper())}<{body}><h1>Title</h1><p>{ARTICLE}</p><p>{ARTICLE}</p><p>{ARTICLE}</p></{body}>"
    assert main_text.main_text(page) == "\n\n".join(["Title", *[ARTICLE] * 3])


def test_text_after_unclosed_items_is_kept():
    page = f"<ul><li class=comment>{ARTICLE}<li><p>{ARTICLE} One.</p></ul><p>{ARTICLE} Two.</p><p>Press <button>this</button> and it is gone, as the words of the page say to all who read it.</p>"
    assert main_text.main_text(page) == (f"{ARTICLE} One.\n\n{ARTICLE} Two.\n\n"
                                         "Press and it is gone, as the words of the page say to all who read it.")


def test_pages_are_kept_one_for_one(spark):
    rows = [(1, "u", f"<p>{ARTICLE}</p>", "x"), (1, "u", f"<p>{ARTICLE}</p>", "x"), (None, None, None, "x"), (2, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract_pages(pages)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", ARTICLE, len(ARTICLE))] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=str)
    assert main_text.extract_pages(pages.limit(0)).count() == 0


def test_numbers_are_no_letters(spark):
    rows = [(i, t, "en") for i, t in enumerate(["½ ²³", "Ⅷ 12", "The cat sat on the mat", "", None, "__"])]
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.collect() if r.lang_pred == "und"} == {0, 1, 3, 4, 5}


def _verdicts(rows, limit=8.0, steps=4, share=0.5):
    """Robust distances by numpy; ``rows`` are (id, group, features)."""
    least = np.array([quality.LEAST_SPREAD[f] for f in quality.FEATURES])

    def lower(values, q):  # the value that percentile_approx gives for few rows
        return np.sort(values, axis=0)[max(0, math.ceil(q * len(values)) - 1)]

    kept = {}
    groups = defaultdict(list)
    for i, group, x in rows:
        groups[group].append((i, x))
    for own in groups.values():
        x = np.array([f for _, f in own])
        mean = lower(x, 0.5)
        cov = np.diag((quality.DEVIATION_OF_MEDIAN * lower(abs(x - mean), 0.5)) ** 2 + least ** 2)
        for step in range(steps + 1):
            d2 = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
            if step < steps:
                near = x[d2 <= lower(d2, share)]
                mean, cov = near.mean(axis=0), np.cov(near.T, bias=True) + np.diag(least ** 2)
        kept |= {i: d <= limit for (i, _), d in zip(own, np.sqrt(d2 / max(1, lower(d2, 0.5) / quality.CHI2_MEDIAN)))}
    return kept


def test_verdicts_equal_those_of_numpy(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    docs = []
    for i in range(300):
        text = [rng.choice(words) for _ in range(rng.randint(50, 400))]
        if i % 9 == 0:  # symbols between the words of a third of one group
            text = [w + "#" * rng.choice([0, 0, 1, 2]) for w in text]
        if i % 31 == 0:
            text += text[:40]
        docs.append((i, " ".join(text), "en" if i % 3 else None, "s"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    found = quality.quality_verdicts(frame).collect()
    rows = [(r.doc_id, docs[r.doc_id][2], [math.log(r.n_words), math.log1p(r.word_chars / r.n_words), math.log1p(r.n_symbols / r.n_words),
                                           math.log1p(r.n_dup_lines), r.n_repeat_words / r.n_words]) for r in found if not r.base_failed]
    expected = _verdicts(rows)
    assert {r.doc_id: r.kept for r in found if not r.base_failed} == expected
    assert sum(not k for k in expected.values()) > 20
