"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors,
decaying at each level. An element's score is discounted by its link density. The highest-scoring
element is kept, along with any siblings that appear to be part of the same content.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from panelgrade.llm.texts import map_text_batches

# HTML tags, grouped by their role in extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set("address caption dd dt figcaption li p pre summary".split())
PROSE = PARAGRAPHS | set("blockquote dl figure ol table ul".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINERS = frozenset(
    "article body center details div fieldset main section td th tr".split()
)
BLOCKS = PROSE | BOILERPLATE_TAGS | CONTAINERS | {"hr"}
CONTROLS = frozenset("audio button canvas object select svg template video".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# The open elements that a start tag implicitly closes, innermost first.
IMPLIED_ENDS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that indicate an element's purpose.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion foot footer gdpr header masthead menu menubar
    modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo
    recommended related replies reply respond responses search share sharing side sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Divisors applied to a paragraph's score for its parent, its grandparent and so on.
ANCESTOR_SCORE_DIVISORS = (1, 2, 6, 9, 12)

# Score thresholds for including a sibling: a fraction of the best raw score, and a fixed minimum.
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 5

MAX_LINK_DENSITY = 0.5
MAX_BYLINE_CHARS = 60

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT
}
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Auto-generated names such as c4ad1 contain keywords only by chance.
_GENERATED_NAME = re.compile(r"(?<![^\W_])[^\W\d_]*+(?:\d++[^\W_]|\d{3})[^\W_]*+")
# Names such as has-sidebar and tag-social describe page layout or topic, not an element's purpose.
_MODIFIER_CLASS_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A node in the DOM tree.

    Attributes:
        hints: the words in its class, id and role.
        is_furniture: whether it is boilerplate, such as a menu, advert or comment.
        is_header: whether it is boilerplate only because it is a header.
        is_code: whether it is in code, where a class such as comment is only syntax highlighting.
        is_mute: whether its text is ignored because it is hidden or belongs to a control.
        block, article: the nearest ancestor of that kind, including this element.
        has_title, is_titled: whether it has a main heading as a descendant or child, respectively.
        has_article: whether it has an article descendant with no boilerplate in between.
        all_prose: the number of non-link characters in its subtree.
        n_chars, n_link_chars: total and link character counts in its subtree, without boilerplate.
    """

    tag: str
    parent: "Element | None"
    css_class: str = ""
    hints: frozenset[str] = frozenset()
    is_furniture: bool = False
    is_header: bool = False
    is_code: bool = False
    is_mute: bool = False
    is_link: bool = False
    block: "Element | None" = None
    article: "Element | None" = None
    has_title: bool = False
    is_titled: bool = False
    has_article: bool = False
    first_block: "Block | None" = None
    all_prose: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    points: float = 0.0
    is_kept: bool = False

    @property
    def link_density(self) -> float:
        return self.n_link_chars / max(self.n_chars, 1)

    @property
    def is_content(self) -> bool:
        return self.tag in ("article", "main") or not self.hints.isdisjoint(
            CONTENT_WORDS
        )

    @property
    def score(self) -> float:
        weight = (3 if self.is_content else 1) * (
            3 if self.is_titled else 1 + self.has_title / 2
        )
        return self.points * (1 - self.link_density) * weight

    def child(self, tag: str, raw_attrs: str) -> "Element":
        """Create a child element from a start tag's name and attributes."""
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        hint_text = " ".join(
            attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        hint_text = (
            ""
            if self.is_code
            else _GENERATED_NAME.sub("", _MODIFIER_CLASS_NAME.sub("", hint_text))
        )
        hints = frozenset(map(str.lower, _WORD.findall(hint_text)))
        child = Element(tag, self, attrs.get("class", ""), hints)
        boilerplate_hints = child.hints & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
        if (
            self.article
            or tag in HEADINGS
            or (child.is_content and "main" not in child.hints)
        ):
            boilerplate_hints -= {"header"}
        child.is_furniture = bool(boilerplate_hints) and tag not in (
            "html",
            "body",
            "main",
        )
        child.is_header = boilerplate_hints == {"header"}
        child.is_code = tag in ("code", "pre") or (self.is_code and tag not in BLOCKS)
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        is_hidden = is_hidden or bool(_INVISIBLE.search(attrs.get("style", "")))
        is_inline_boilerplate = child.is_furniture and tag not in BLOCKS
        child.is_mute = (
            self.is_mute or is_hidden or is_inline_boilerplate or tag in CONTROLS
        )
        child.is_link = self.is_link or (tag == "a" and "href" in attrs)
        child.block = child if tag in BLOCKS else self.block
        child.article = child if tag == "article" else self.article
        return child


class Block(NamedTuple):
    """A contiguous run of text between block element boundaries."""

    element: Element
    text: str
    n_link_chars: int


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, name, is end tag, attributes) per tag; comments have an empty name."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        text = html[pos : markup.start()]
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        raw_attrs = markup["attributes"] or ""
        if tag in RAW_TEXT and not markup["end"] and not raw_attrs.endswith("/"):
            tag, pos = "", _RAW_TEXT_ENDS[tag].search(html, pos).end()
        yield text, tag, bool(markup["end"]), raw_attrs
    yield html[pos:], "br", False, ""


class Page:
    """A parsed page, with elements and text blocks in document order. Accepts any string."""

    def __init__(self, html: str):
        self._current = Element("", None)
        self._current.block = self._current
        self.elements = [self._current]
        self.blocks: list[Block] = []
        self._open: Counter[str] = Counter()
        self._run: list[tuple[str, bool]] = []
        for text, tag, is_end, raw_attrs in _tokenize_html(
            _LONG_REFERENCE.sub(r"&#\1", html)
        ):
            if text and not self._current.is_mute:
                self._run.append((unescape(text), self._current.is_link))
            if (tag in BLOCKS or tag == "br") and not self._current.is_mute:
                self._end_block()
            if is_end:
                self._close(tag)
            elif tag:
                self._start(tag, raw_attrs)
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCKS:
            for tag_to_close in ("p", *IMPLIED_ENDS.get(tag, ())):
                if self._current.block.tag == tag_to_close:
                    self._close(tag_to_close)
        elif tag == "a":
            self._close(tag)
        is_self_closing = raw_attrs.endswith("/") and tag not in BLOCKS and tag != "a"
        if tag not in VOID and not is_self_closing:
            self._current = self._current.child(tag, raw_attrs)
            self.elements.append(self._current)
            self._open[tag] += 1

    def _close(self, tag: str) -> None:
        n_open = self._open[tag]
        while n_open and self._open[tag] == n_open:
            if self._current.tag in BLOCKS and not self._current.is_mute:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_block(self) -> None:
        if self._run and (
            text := " ".join("".join(part for part, _ in self._run).split())
        ):
            n_link_chars = sum(
                len(part.strip()) for part, is_link in self._run if is_link
            )
            self.blocks.append(
                Block(self._current.block, text, min(n_link_chars, len(text)))
            )
        self._run.clear()


def _find_comment_threads(page: Page) -> Iterator[Element]:
    """Yield unlabeled comment threads: posts that start with bylines, separate from the title."""
    posts_by_parent = defaultdict(list)
    for element in page.elements[1:]:
        if element.tag in ("article", "div", "li") and (
            first_block := element.first_block
        ):
            is_caption = (
                first_block.element.tag not in HEADINGS
                and first_block.text[-1] not in ".!?"
            )
            if is_caption and len(first_block.text) < min(
                MAX_BYLINE_CHARS, element.all_prose / 2
            ):
                posts_by_parent[element.parent].append(element)
    for parent, posts in posts_by_parent.items():
        sizes = [post.all_prose for post in posts]
        excludes_title = page.elements[0].has_title and not parent.has_title
        are_replies = parent.article and all(post.tag == "article" for post in posts)
        is_article = (parent.article or parent.is_content) and not are_replies
        if (
            excludes_title
            and not is_article
            and len(sizes) > 1
            and sum(sizes) > 0.8 * parent.all_prose
        ):
            yield parent


def _mark_boilerplate(page: Page) -> None:
    """Propagate the boilerplate flag down, exempting the article's wrappers and title header."""
    for block in page.blocks:
        element = block.element
        element.all_prose += len(block.text) - block.n_link_chars
        while element and not element.first_block:
            element.first_block = block
            element = element.parent
    for element in reversed(page.elements[1:]):
        element.parent.all_prose += element.all_prose
        element.parent.has_title |= element.has_title or element.tag in ("h1", "main")
        element.parent.is_titled |= element.tag == "h1"
        if not element.is_furniture:
            element.parent.has_article |= (
                element.has_article or element.tag == "article"
            )
    for thread in _find_comment_threads(page):
        thread.is_furniture = True
    n_titles = sum(element.tag == "h1" for element in page.elements)
    for element in page.elements[1:]:
        is_wrapper = (
            element.has_title and 2 * element.all_prose > page.elements[0].all_prose
        )
        is_wrapper = is_wrapper or (element.tag == "form" and element.has_article)
        is_content_header = (
            element.is_header and element.is_titled and element.parent.is_content
        )
        is_title = is_content_header and n_titles == 1
        if is_title or (is_wrapper and element.tag not in BOILERPLATE_TAGS - {"form"}):
            element.is_furniture = False
        element.is_furniture |= element.parent.is_furniture


def _propagate_scores(page: Page) -> None:
    for element, text, n_link_chars in page.blocks:
        if element.is_furniture:
            continue
        element.n_chars += len(text)
        element.n_link_chars += n_link_chars
        n_commas = sum(map(text.count, ",，、،"))
        block_score = min(len(text) / 25, 1) + n_commas + min(len(text) / 100, 3)
        is_paragraph = element.tag in PROSE or (
            element.tag == "div" and not element.is_content
        )
        ancestor = element.parent if is_paragraph else element
        for divisor in ANCESTOR_SCORE_DIVISORS:
            if ancestor:
                ancestor.block.points += (
                    block_score * (1 - n_link_chars / len(text)) / divisor
                )
                ancestor = ancestor.block.parent
    for element in reversed(page.elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars


def _select_content_elements(page: Page, best: Element) -> list[Element]:
    """Return the top-scoring container and its content siblings, skipping any before its title."""
    siblings = [element for element in page.elements if element.parent is best.parent]
    start = max(
        (i for i in range(siblings.index(best) + 1) if siblings[i].has_title), default=0
    )
    return [
        element
        for element in siblings[start:]
        if element is best or _is_content_sibling(element, best)
    ]


def _is_content_sibling(sibling: Element, best: Element) -> bool:
    min_score = max(SIBLING_SCORE_RATIO * best.points, MIN_SIBLING_SCORE)
    if sibling.link_density > MAX_LINK_DENSITY / 2:
        return False
    if best.tag in ("article", "main"):
        return sibling.tag == "h1" or (
            sibling.is_content and sibling.points >= min_score
        )
    has_same_class = sibling.css_class == best.css_class != ""
    is_title = sibling.is_titled and sibling.is_content and not best.has_title
    return (
        has_same_class
        or is_title
        or sibling.tag in PROSE
        or sibling.points >= min_score
    )


def main_text(html: str) -> str:
    """Extract a page's article text, one block per line."""
    page = Page(html)
    _mark_boilerplate(page)
    _propagate_scores(page)
    best = max(page.elements, key=lambda element: element.score)
    if not best.score:
        return ""
    best = best.article or best
    while not best.article and best.parent and best.parent.n_chars == best.n_chars:
        best = best.parent
    for element in _select_content_elements(page, best):
        element.is_kept = True
    for element in page.elements[1:]:
        if element.parent is not best.parent:
            is_group = element.tag in BLOCKS and element.tag not in PARAGRAPHS | {
                "td",
                "th",
                "tr",
            }
            is_menu = is_group and element.link_density > MAX_LINK_DENSITY
            element.is_kept = element.parent.is_kept and not is_menu
    return "\n".join(
        text
        for element, text, _ in page.blocks
        if element.is_kept and not element.is_furniture
    )


def with_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``: the article without markup, scripts, menus, adverts, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. If containers tie, the first is used.
    Null pages and pages with no article give an empty string. Malformed markup is tolerated, and
    there is no limit on page length or nesting depth. Rows are processed independently, so
    duplicates are preserved and empty input gives an empty result. An existing text column is
    overwritten; no other column is read or changed.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", map_text_batches(html_column, "string", extract_batch)
    )
