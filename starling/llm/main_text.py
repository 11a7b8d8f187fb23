"""Main text of web pages by two passes of rules over their text blocks.

The first pass decides each block from its length, its share of stop words (where the
page's language has a list), its share of linked text and the kind of element it stands in. Short or unusual blocks that this
leaves open take the label of the nearest decided blocks in the second pass.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import slices

RESULT = "page_id long, url string, text string, n_chars long"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it its of on or that the this to was were which will with
aber als am an auch auf aus bei das dem den der des die ein eine einen er es für hat ich im in ist mit nicht oder
sich sie sind und von war wie wird zu zum zur
au aux avec ce dans de des du elle en est et il la le les leur mais ne ou par pas pour que qui se ses son sur un une
al como con del el ella en es esta las lo los más no para pero por que se ser su sus también un una y
""".split())

# Elements whose text is never shown as such.
HIDDEN = "script|style|noscript|template|svg|math|iframe|object|canvas|head|textarea|select"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
BLOCK = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead tr ul
""".split())
# An element whose end tag can be left out ends where one of these begins in the same list or table.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th", "tr"), "th": ("td", "th", "tr"), "tr": ("tr",),
            "option": ("option",)}
KEEP_OPEN = frozenset("ul ol menu dir dl table".split())
# Controls in the middle of a text, which is one block without them.
CONTROLS = frozenset("button label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id and role attributes, that hold what surrounds an article.
AROUND = frozenset("nav footer aside menu dialog".split())
AROUND_NAMES = frozenset("""
ad ads advert advertisement banner breadcrumb breadcrumbs comment commentarea commentform commentlist comments
complementary contentinfo cookie cookies disqus footer form login menu nav navbar navigation newsletter notice pagination popup promo related search share
sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
COMMENTS = frozenset("comment commentarea commentform commentlist comments disqus".split())
# Whole names of a page's header; an article's own header has names like entry-header.
HEADERS = frozenset("header masthead page-header pageheader site-header siteheader".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[^\W\d_]+")
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff]")

LONG_BLOCK = 70
STOP_WORD_SHARE = 0.15
MAX_LINK_SHARE = 0.4
# An element with more than this share of the main article's text is no surroundings, whatever
# its names say. Comments can outgrow what they comment on.
MOST_TEXT = 0.5
MOST_TEXT_OF_COMMENTS = 0.9


@dataclass
class Block:
    """Text between two block boundaries.

    ``article`` numbers the article that it stands in. ``marks`` are the open elements that
    only their names, or being a form, call surroundings: each a number and the share of the
    main article's text that it can hold as such.
    """

    around: bool
    article: int
    marks: tuple[tuple[int, float], ...] = ()
    text: list[str] = field(default_factory=list)
    linked: int = 0

    def joined(self) -> str:
        return " ".join("".join(self.text).split())


def _limit(name: str, attributes: str, article: int) -> float | None:
    """The share of the main article's text up to which an element's names make it surroundings.

    ``article`` is the number of the article that the element stands in, or 0.
    """
    if name in ("html", "body", "main"):
        return None
    values = [(m[1] or m[2] or m[3] or "").lower() for m in NAMED.finditer(attributes)]
    if name == "article":  # its names tell what it is about, unless it is a comment
        named = {w for v in values for w in v.split()} & COMMENTS
    else:
        named = {w for v in values for w in re.split(r"[\s_-]+", v)} & AROUND_NAMES
        if not article:
            named |= {w for v in values for w in v.split()} & HEADERS
    if named & COMMENTS:
        return MOST_TEXT_OF_COMMENTS
    return MOST_TEXT if named or name == "form" else None


def _ended(stack: list[tuple[str, Block]], name: str, closing: bool) -> int:
    """The place, from 1, of the outermost open element that a tag ends, or 0."""
    place = 0
    for i in range(len(stack), 0, -1):
        open_name = stack[i - 1][0]
        if closing and open_name == name:
            return i
        if not closing:
            if open_name in KEEP_OPEN:
                break
            if name in ENDED_BY.get(open_name, ()):
                place = i
    return place


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated."""
    stack: list[tuple[str, Block]] = []  # open containers: name, and a block as their own text has it
    articles = links = controls = at = marked = 0
    outside = Block(False, 0)
    now = Block(False, 0)

    def add(text: str) -> None:
        if text and not controls:
            text = html.unescape(text) if "&" in text else text
            now.text.append(text)
            if links:
                now.linked += len(text.strip())

    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            links = max(0, links + (-1 if token[2] else 1))
        elif name == "br":
            now.text.append(" ")
        elif name in CONTROLS:
            controls = max(0, controls + (-1 if token[2] else 1))
        if name not in BLOCK:
            continue
        yield now
        links = controls = 0
        if depth := _ended(stack, name, bool(token[2])):
            del stack[depth - 1:]
        inside = stack[-1][1] if stack else outside
        around, article, marks = inside.around, inside.article, inside.marks
        if not token[2] and name not in VOID:
            if (limit := _limit(name, token[4] or "", article)) is not None:
                marked += 1
                marks += ((marked, limit),)
            if name != "p":
                if name in ("article", "main"):
                    articles += 1
                    article = articles
                # a page's header is not text of its article, an article's own header is
                around = around or name in AROUND or (name == "header" and not article)
                stack.append((name, Block(around, article, marks)))
        now = Block(around, article, marks)
    add(page[at:])
    yield now


def settle_marks(found: list[tuple[Block, str]]) -> None:
    """Make blocks surroundings where an element's names say so and it doesn't hold the main article."""
    if not any(b.marks for b, _ in found):
        return
    own = [(b, len(text)) for b, text in found if not b.around and b.linked <= MAX_LINK_SHARE * len(text)]
    sizes, held = Counter(), Counter()
    for block, n in own:
        sizes[block.article] += n
    article, size = max(sizes.items(), key=lambda s: s[1], default=(0, 0))
    for block, n in own:
        if block.article == article:
            held.update({mark: n for mark, _ in block.marks})
    for block, _ in found:
        block.around = block.around or any(held[mark] <= limit * size for mark, limit in block.marks)


def has_stop_words(text: str) -> bool | None:
    """Whether enough words of ``text`` are stop words; None for a text without words."""
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * len(words) if words else None


def first_labels(found: list[tuple[Block, str]]) -> list[bool | None]:
    """True for main text, False for what surrounds it, None where the block alone can't tell.

    Long text counts by its stop words only on pages whose language has a list here, and
    only outside articles; elsewhere its length and few links are enough.
    """
    labels, long = [], []
    for i, (block, text) in enumerate(found):
        labels.append(False if block.around or block.linked > MAX_LINK_SHARE * len(text) else None)
        # a Chinese, Japanese or Korean character says about as much as two letters
        if labels[i] is None and len(text) + (0 if text.isascii() else len(WIDE.findall(text))) >= LONG_BLOCK:
            if (usual := has_stop_words(text)) is not None:
                long.append((i, usual))
    listed = 2 * sum(len(found[i][1]) for i, usual in long if usual) >= sum(len(found[i][1]) for i, _ in long)
    for i, usual in long:
        if usual or not listed or found[i][0].article:
            labels[i] = True
    return labels


def main_text(page: str) -> str:
    """The page's main text: its blocks with single spaces inside, joined by blank lines."""
    found = [(b, text) for b in blocks(page) if (text := b.joined())]
    settle_marks(found)
    labels = first_labels(found)
    of = [b for b, _ in found]
    before = _nearest(of, labels)
    after = _nearest(of[::-1], labels[::-1])[::-1]
    kept = []
    for (block, text), label, *near in zip(found, labels, before, after):
        if label is None:
            # between neighbours equally near, main text wins; with none, an article's own text does
            decided = [(distance, not main) for distance, main in filter(None, near)]
            label = not min(decided)[1] if decided else block.article > 0
        if label:
            kept.append(text)
    return "\n\n".join(kept)


def _nearest(of: list[Block], labels: list[bool | None]) -> list[tuple[int, bool] | None]:
    """Distance and label of the last decided block before each block.

    Text inside an article only looks at the same article's own text.
    """
    last: dict[int, tuple[int, bool]] = {}
    out = []
    for i, (block, label) in enumerate(zip(of, labels)):
        seen = last.get(block.article)
        out.append(seen and (i - seen[0], seen[1]))
        if label is not None and not (block.article and block.around):
            last[block.article] = (i, label)
    return out


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page's main text.

    Null and empty pages and pages without main text give an empty ``text``. Rows are
    kept one for one, repeated or null ids included; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in slices(batch.column(2)):
                texts = [main_text(page) for page in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), batch.column(1).slice(first, len(texts)),
                     pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, RESULT)
