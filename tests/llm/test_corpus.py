"""Corpus operators against brute-force versions, round trips and the tokenizer itself.

All texts are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import (
    archives, components, encoding, exact_dedup, language, language_model, lexicon, main_text, near_dedup, packing, quality,
    substring_dedup)
from starling.llm.queries import tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, id long, h long"
SYLLABLES = {"en": "the of and ing ther wh sh".split(), "de": "der die und ung sch ä ü ein".split()}


def _sentence(rng, lang="en", words=40):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [_sentence(rng, "en" if i % 2 else "de", rng.choice([8, 60, 200])) for i in range(60)]
    texts = base + base[:8] + [t + " more" for t in base[:12]] + [t.replace(" ", "\t \n") for t in base[8:12]]
    texts += [f"{_sentence(rng)} {base[1]} {_sentence(rng)}" for _ in range(6)]
    texts += [None, "", " ", "a", "A b", "12 !!", "<|endoftext|> x", "日本 ΟΔΟΣ Ünï\x1cx", "x " * 4000, "\x00  á"]
    # columns named like those that the operators make themselves
    return [(i, t, "en" if i % 2 else "de", f"s{i % 3}" if i % 7 else None, 0, "p", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(i)
    expected = {(i, min(own), len(own), i == min(own), hashlib.sha256(text.encode()).hexdigest())
                for text, own in groups.items() for i in own}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected


def test_text_statistics(docs, rows):
    def count(text):
        words, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))

    found = {r.doc_id: tuple(r)[1:6] for r in quality.quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {i: count(text) for i, text, *_ in rows}


def test_quality_rejects_the_unusual_only(spark):
    rng = random.Random(3)
    texts = [_sentence(rng, words=rng.randint(80, 300)) for _ in range(200)]
    texts += [" ".join(w + "%%%$$$" for w in t.split()) for t in texts[:4]]
    found = quality.quality_verdicts(spark.createDataFrame(
        [(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string"))
    dropped = {r.doc_id for r in found.where("not kept and not base_failed").collect()}
    assert dropped == {200, 201, 202, 203}


def test_encoding_equals_the_tokenizer(docs, rows):
    content = tokenizer_json("word_bpe_49k.json")
    tokenizer = encoding.load_tokenizer(content)
    found = {r.doc_id: tuple(r)[1:] for r in encoding.encode_documents(docs, content, max_words=50).collect()}
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                            hashlib.sha256(decoded.encode()).hexdigest()), text


def test_encoding_of_every_character():
    content = tokenizer_json("word_bpe_49k.json")
    tokenizer = encoding.load_tokenizer(content)
    encoder = encoding.WordEncoder(content, lexicon.Lexicon(lexicon.compile_lexicon({b"the": tokenizer.encode("the").ids})))
    texts = [f"The{chr(c)}cat's{chr(c)} {chr(c)}7" for c in [*range(0xD800), *range(0xE000, 0x10000)]]
    for text, (ids, decoded) in zip(texts, encoder.encode(texts), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == np.array(expected, "<u4").tobytes(), ascii(text)
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False).encode(), ascii(text)



@pytest.mark.parametrize("limits", [{}, {"segments": 3}, {"tokens": 128, "loss_tokens": 100}])
def test_packing_keeps_all_ids_and_limits(docs, rows, limits):
    content = tokenizer_json("byte_bpe_50k.json")
    tokenizer = encoding.load_tokenizer(content)
    pieces = packing.pack_documents(docs, content, 1, **limits).collect()
    of, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        of[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(of[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    most = limits.get("tokens", 2048)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]]
        assert ends[-1] <= most and len(own) <= limits.get("segments", 64)
        assert sum(p.loss_tokens for p in own) <= limits.get("loss_tokens", 2048)
        assert ends[-1] == most or ends[-1] & (ends[-1] - 1) == 0


def test_languages_of_held_out_documents(spark):
    rng = random.Random(9)
    texts = [(i, _sentence(rng, "en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(240)] + [(900, None, "en"), (901, "12 !", None)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()}
    assert (found[900].lang_pred, found[901].lang_pred) == ("und", "und")
    tested = [found[i].lang_pred == lang for i, _, lang in texts[:240] if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(tested) > 30 and np.mean(tested) > 0.95


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = _words(words)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if root[a] < root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    root[b] = root[a]
        if all(root[i] == root[root[i]] for i in root):
            break
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_regions_in_parts_give_the_same_links(spark, docs, monkeypatch):
    whole = {tuple(r) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "PART_DOCUMENTS", 1)
    assert {tuple(r) for r in near_dedup.near_duplicates(docs).collect()} == whole


def test_crowded_regions_are_not_compared_part_by_part(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join(words[:i] + ["new"] + words[i + 1:])) for i in range(120)]
    far = " ".join("other" if i % 20 == 10 else w for i, w in enumerate(words))  # shares 3 in 5 shingles with the copies
    compared = spark.sparkContext.accumulator(0)
    check = near_dedup.confirmed_links

    def counted(ids, *rest):
        compared.add(len(ids))
        return check(ids, *rest)

    monkeypatch.setattr(near_dedup, "confirmed_links", counted)
    monkeypatch.setattr(near_dedup, "PART_DOCUMENTS", 10)
    found = near_dedup.near_duplicates(spark.createDataFrame([*copies, (900, far)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, 0) for i, _ in copies} | {(900, 900)}
    assert compared.value < 4 * len(found)


def test_pages_of_one_template_are_told_apart_by_depth(spark, monkeypatch):
    template = [f"t{i}" for i in range(150)]
    pages = [template + [f"p{n}w{i}" for i in range(50)] for n in range(240)]  # any two share 146 of 246 shingles
    texts = dict(enumerate(pages))
    for n in range(0, 240, 3):  # a copy with three words changed apart from each other: 181 of 211 shingles, just enough
        texts[1000 + n] = [f"changed{n}" if i in (20, 80, 175) else w for i, w in enumerate(pages[n])]
    for n in range(1, 240, 6):  # four words: 176 of 216, too few
        texts[2000 + n] = [f"other{n}" if i in (20, 60, 100, 175) else w for i, w in enumerate(pages[n])]
    pairs = spark.sparkContext.accumulator(0)
    check = near_dedup.confirmed_links

    def counted(ids, *rest):
        pairs.add(len(ids) * (len(ids) - 1) // 2)
        return check(ids, *rest)

    monkeypatch.setattr(near_dedup, "confirmed_links", counted)
    monkeypatch.setattr(near_dedup, "PART_DOCUMENTS", 40)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: i - 1000 if 1000 <= i < 2000 else i for i in texts}
    assert pairs.value < 20 * len(texts)  # all pairs would be 180 for each


def test_links_with_few_equal_minima_are_confirmed():
    shingles = np.arange(100, dtype=np.uint64)
    signatures = np.zeros((2, 96), np.uint32)
    signatures[1, 62:] = 1  # about 82 of 96 are equal at 85 percent, five standard deviations more
    assert near_dedup.confirmed_links(np.array([1, 2]), np.array([1, 2]), [shingles, shingles[:86]], signatures, 85) == [(1, 2)]


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randint(100, 300), rng.randint(100, 300)) for _ in range(120)] + [(7, 7)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    alone = {x for x in root if all(a == b for a, b in links if x in (a, b))}
    assert {r.id: r.component for r in found.collect()} == {k: v for k, v in root.items() if k not in alone}


@pytest.mark.parametrize("known", [1, 2, 8])
def test_first_owners_of_all_strings(known):
    rng = random.Random(known)
    for length in (2, 3, 9):
        pieces = [bytes(rng.choice(b"ab") for _ in range(rng.randint(length, 60))) for _ in range(12)]
        least = {}
        for owner, piece in enumerate(pieces):
            for i in range(len(piece) - length + 1):
                least.setdefault(piece[i:i + length], owner)
        found = substring_dedup.first_owners(pieces, np.arange(12), length, known)
        assert [f.tolist() for f in found] == [[least[p[i:i + length]] for i in range(len(p) - length + 1)] for p in pieces]


def test_repeated_strings_are_removed(docs, rows, monkeypatch):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + n for k, s in enumerate(strings) if s in seen for n in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    found = substring_dedup.remove_repeats(docs, carried=["lang", "path"]).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in found} == expected
    assert {r.doc_id: (r.lang, r.path) for r in found} == {r[0]: (r[2], r[5]) for r in rows}


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site of the day</header>
        <nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy the best of it for you and all of us, now and here in the shop</div>
        <article><header><h1>The  head&amp;line</h1></header><p>This is the text of the page, and it is long enough to be decided by its words.<br>It
        goes on.<p>Short.<div class="comments"><p>I was the first who has read this and it is not what I would have thought of it.</div></article>
        <footer>&copy; all of it</footer></body></html>"""
    assert main_text.main_text(page) == ("The head&line\n\nThis is the text of the page, and it is long enough to be decided "
                                         "by its words. It goes on.\n\nShort.")
    assert main_text.main_text("") == "" and main_text.main_text("<p") == ""


@pytest.mark.parametrize("around", [
    '<body class="has-sidebar">{}</body>', '<div class="content social">{}</div>', "<form id=page>{}</form>",
    '<main class="widget"><article class="post category-social">{}</article></main>',
    '<div class="no-comments"><article>{}</article></div>'])
def test_main_text_inside_elements_named_like_surroundings(around):
    text = "This is the text of the page, and it is long enough to be decided by the words that are in it."
    page = around.format(f"<p>{text}</p><p>{text}</p>")
    teaser = '<div class="related"><article><p>It is one of the other pages that are on this site, and it is not a part of the text.</article></div>'
    assert main_text.main_text(f"<nav><a href=/>Home</a></nav>{page}{teaser}") == f"{text}\n\n{text}"


@pytest.mark.parametrize("text", [
    "Wczoraj wieczorem mieszkańcy miasta spotkali się przed ratuszem, żeby porozmawiać o nowym moście nad rzeką.",
    "Вчера вечером жители города собрались перед ратушей, чтобы поговорить о новом мосте через реку.",
    "昨天晚上,城里的居民聚集在市政厅前,讨论河上的新桥,大家都希望它能在明年春天以前建成。"])
def test_main_text_in_languages_without_stop_words(text):
    menu, links = "<ul><li><a href=/>Menu</a></ul>", "<p><a href=/a>Foto</a> <a href=/b>Video</a></p>"
    for page in (f"<nav>{menu}</nav><div><p>{text}</p><p>{text}</p></div><footer>2024</footer>",
                 f"{menu}<article><p>{text}</p>{links}<p>{text}</p></article>"):
        assert main_text.main_text(page) == f"{text}\n\n{text}"


def test_archives_round_trip(spark):
    pages = [(i, f"http://www.h{i % 5}.org/p?{i}", f"<p>{'ä' * (i % 4)}") for i in range(40)]
    pages += [(100, None, None), (101, "http://a b/", ""), (102, "http://[x", "z" * 100000)]
    own = defaultdict(list)
    for i, _, html in pages:
        own[html or ""].append(i)
    expected = {(i, len(h.encode()), base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(),
                 "response" if i == max(v) else "revisit", None if i == max(v) else max(v)) for h, v in own.items() for i in v}
    found = archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {tuple(r) for r in found.collect()} == expected
    assert archives.url_key("http://www.Example.org:80/a?b") == "org,example:80)/a?b"


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_scores(docs, rows, order):
    words = {i: (t or "").encode().lower().split() for i, t, *_ in rows}
    own = {i: Counter(tuple(w[k:k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1)) for i, w in words.items()}
    total = sum(own.values(), Counter())
    size = sum(map(len, words.values()))
    for r in language_model.score_documents(docs, order).collect():
        w = words[r.doc_id]

        def score(gram):
            rest = total[gram] - own[r.doc_id][gram]
            if len(gram) == 1:
                return max(rest, 0.4) / (size - len(w))
            return rest / (total[gram[:-1]] - own[r.doc_id][gram[:-1]]) if rest else 0.4 * score(gram[1:])

        expected = sum(np.log10(score(tuple(w[max(0, k - order + 1):k + 1]))) for k in range(len(w)))
        assert r.n_words == len(w) and r.log_score == pytest.approx(expected, rel=1e-6)


OPERATORS = {
    "exact": exact_dedup.exact_duplicates, "near": near_dedup.near_duplicates, "repeats": substring_dedup.remove_repeats,
    "quality": quality.quality_verdicts, "language": language.identify_languages, "scores": language_model.score_documents,
    "encode": lambda d: encoding.encode_documents(d, tokenizer_json("word_bpe_49k.json")),
    "pack": lambda d: packing.pack_documents(d, tokenizer_json("byte_bpe_50k.json"), 1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_null_ids_and_repeated_rows(docs, name):
    assert OPERATORS[name](docs.where("false")).count() == 0
    odd = docs.where("doc_id < 3").unionByName(docs.where("doc_id < 3")).unionByName(
        docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")).withColumn("lang", F.lit(None).cast("string")))
    assert OPERATORS[name](odd).count() >= 7
    if name != "pack":
        assert OPERATORS[name](odd).count() == 7


def test_pipeline_drops_near_copies_from_80_percent_on(spark):
    import corpus_pipeline

    words = [f"w{i}" for i in range(204)]  # 200 shingles
    near, far = list(words), list(words)
    for i in (20, 60, 100, 140):  # 20 shingles differ: 180 of 220 are shared
        near[i] = "other"
    for i in (20, 50, 80, 110, 140):  # 25 differ: 175 of 225
        far[i] = "changed"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}


def test_pipeline_keeps_columns_named_like_results(spark):
    import corpus_pipeline

    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "a", text, 5, "x"), (2, "b", f"new {text}", 6, "y")],
                                 "doc_id long, kept_text string, text string, n_bytes long, n_removed string")
    cut = corpus_pipeline.without_repeats(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [(1, "a", text, 5, "x"), (2, "b", "new ", 6, "y")]


def test_pipeline(spark, small_tables):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    packed = corpus_pipeline.run(spark, small_tables)
    left = packed.select("doc_id").distinct().count()
    assert 0.8 * docs.count() < left < docs.count()
    stages = corpus_pipeline.STAGES
    near = stages[2][1](spark, stages[1][1](spark, docs, small_tables), small_tables)
    assert near.columns == docs.columns and near_dedup.near_duplicates(near).where("not kept").count() == 0
    cut = stages[3][1](spark, near, small_tables)
    assert cut.schema.names == docs.schema.names and cut.count() == near.count()
