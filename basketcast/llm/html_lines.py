"""Parse HTML into one line of text per block, with a boilerplate signal derived from the markup."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import xxhash

# HTML elements grouped by how they render text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)
# The open elements that each start tag implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "li": {"li", "p"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies newsletter notice popup promo related share
    social sponsor sponsored subscribe""".split()
)
# These can mark boilerplate, but also wrappers that contain the article: "content-sidebar-wrap".
LAYOUT_KEYWORDS = frozenset(
    "footer header masthead menu nav navbar navigation sidebar".split()
)
# Words that mark a class name as a modifier rather than the element's type, as in "has-sidebar".
QUALIFIERS = frozenset(
    "category closed disabled enabled has no open tag with without".split()
)

# Boilerplate scores, from weakest to strongest: none, layout container, boilerplate, hidden.
NOT_SUSPECT, IN_BOX, IN_FURNITURE, OUT_OF_SIGHT = range(4)
# An article nested in a form, a layout container or another article is only used as a fallback.
NO_ARTICLE, INNER_ARTICLE, ARTICLE = range(3)
MAX_LINK_DENSITY = 0.8

# Markup-based classification of a line: boilerplate, unknown, or article prose.
FURNITURE, UNDECIDED, PROSE_OF_ARTICLE = -1, 0, 1


class Line(NamedTuple):
    """A block's text, its alignment ``key``, and its markup-based classification, ``evidence``.

    The key is a hash of the text and its tag path. Ads and menus vary between pages, so suspected
    boilerplate is keyed by tag path alone, and has a negative key.
    """

    text: str
    key: int
    evidence: int


class _Element(NamedTuple):
    tag: str
    block: int
    path: int
    in_main: bool
    article: int
    suspect: int
    link: bool
    prose: bool


class _Block(NamedTuple):
    text: str
    element: _Element
    suspect: bool


def extract_visible_lines(html: str | None) -> list[Line]:
    """Return visible lines in document order, with entities decoded and whitespace collapsed.

    A line is flagged as boilerplate if it has a boilerplate tag or keyword, consists mostly of
    links, or lies outside the main element and the article. Consecutive boilerplate lines with the
    same tag path, such as menu items, are merged into one line. Malformed markup is handled roughly
    as a browser would handle it.
    """
    parser = _LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    is_content = _build_content_predicate(
        [block for block in parser.blocks if not block.suspect]
    )

    def get_boilerplate_key(block: _Block) -> int | None:
        return (
            ~block.element.path
            if block.suspect or not is_content(block.element)
            else None
        )

    lines = []
    for boilerplate_key, blocks in groupby(parser.blocks, get_boilerplate_key):
        if boilerplate_key is not None:
            lines.append(
                Line(
                    " ".join(block.text for block in blocks), boilerplate_key, FURNITURE
                )
            )
            continue
        for text, element, _ in blocks:
            evidence = (
                PROSE_OF_ARTICLE if element.article and element.prose else UNDECIDED
            )
            lines.append(Line(text, _hash(text, element.path), evidence))
    return lines


def _build_content_predicate(blocks: list[_Block]) -> Callable[[_Element], bool]:
    """Build a predicate for content elements, based on text length in the main element and articles.

    Articles with no ``h1`` and less text than the surrounding page are treated as teasers.
    """

    def text_length(selected_blocks: Iterable[_Block]) -> int:
        return sum(len(block.text) for block in selected_blocks)

    main_blocks = [block for block in blocks if block.element.in_main]
    articles_outside_main = (
        b for b in blocks if b.element.article == ARTICLE and not b.element.in_main
    )
    only_main = bool(main_blocks) and text_length(main_blocks) >= text_length(
        articles_outside_main
    )
    blocks = main_blocks if only_main else blocks

    article_level = max((block.element.article for block in blocks), default=NO_ARTICLE)
    articles = [block for block in blocks if block.element.article == article_level]
    non_articles = (block for block in blocks if not block.element.article)
    if text_length(articles) < text_length(non_articles) and all(
        block.element.tag != "h1" for block in articles
    ):
        article_level = NO_ARTICLE
    if only_main:
        return lambda element: element.in_main and element.article in (
            article_level,
            NO_ARTICLE,
        )
    return (
        lambda element: element.article == article_level
        or element.tag == "h1"
        and not element.article
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [_Element("", 0, 0, False, NO_ARTICLE, NOT_SUSPECT, False, False)]
        self.open_tags = Counter()
        self.parts, self.link_chars = [], 0
        self.blocks = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            while self.open[self.open[-1].block].tag in IMPLIED_END_TAGS.get(
                tag, {"p"}
            ):
                self.close_from(self.open[-1].block)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self.open.append(self.child(tag, dict(attrs)))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        if self.open_tags[tag]:
            stop_depth = (
                0 if tag in BLOCK_TAGS or tag in HIDDEN_TAGS else self.open[-1].block
            )
            for depth in range(len(self.open) - 1, stop_depth, -1):
                if self.open[depth].tag == tag:
                    self.close_from(depth)
                    break

    def handle_data(self, data: str) -> None:
        if self.open[-1].suspect != OUT_OF_SIGHT:
            self.parts.append(data)
            if self.open[-1].link:
                self.link_chars += sum(map(len, data.split()))

    def child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        _, block_depth, path_hash, in_main, article_level, score, in_link, is_prose = (
            self.open[-1]
        )
        in_link = in_link or tag == "a" and "href" in attributes
        if _is_hidden(tag, attributes):
            score = OUT_OF_SIGHT
        if tag in BLOCK_TAGS:
            block_depth = len(self.open)
            path_hash = _hash(tag, path_hash)
            is_prose = (
                tag in PROSE_TAGS and "class" not in attributes or tag == "article"
            )

        roles = tag, attributes.get("role"), attributes.get("itemprop")
        if "main" in roles and score != OUT_OF_SIGHT:
            in_main, score = True, NOT_SUSPECT
        elif tag in BLOCK_TAGS:
            if "article" in roles or "articleBody" in roles and not article_level:
                article_level = INNER_ARTICLE if article_level or score else ARTICLE
                score = NOT_SUSPECT if score == IN_BOX else score
            score = max(score, _boilerplate_score(tag, attributes, article_level))
        return _Element(
            tag,
            block_depth,
            path_hash,
            in_main,
            article_level,
            score,
            in_link,
            is_prose,
        )

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.open_tags[self.open.pop().tag] -= 1

    def end_line(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        block = self.open[self.open[-1].block]
        is_content_prose = block.prose and (block.in_main or block.article)
        is_link_dense = self.link_chars > MAX_LINK_DENSITY * (
            len(text) - text.count(" ")
        )
        if text:
            is_boilerplate = (
                block.suspect != NOT_SUSPECT or is_link_dense and not is_content_prose
            )
            self.blocks.append(_Block(text, block, is_boilerplate))
        self.parts, self.link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check if an element is hidden. ``html`` and ``body`` are exempt, since scripts unhide them."""
    if not attributes or tag in HIDDEN_TAGS or tag in ("html", "body"):
        return tag in HIDDEN_TAGS
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


def _boilerplate_score(
    tag: str, attributes: dict[str, str | None], article_level: int
) -> int:
    """Score a block as boilerplate from its tag, class, id and role. Article headers are exempt."""
    if tag in BOILERPLATE_TAGS:
        return NOT_SUSPECT if tag == "header" and article_level else IN_FURNITURE
    keywords = set()
    if attributes and tag not in ("html", "body"):
        # Ignore heading and paragraph ids: they are anchors derived from the text, not type names.
        attr_names = ("class", "role") if tag in PROSE_TAGS else ("class", "id", "role")
        for name in (
            " ".join(attributes.get(attr) or "" for attr in attr_names).lower().split()
        ):
            if QUALIFIERS.isdisjoint(tokens := re.findall("[a-z]+", name)):
                keywords.update(
                    token for token in tokens if token != "header" or not article_level
                )
    if keywords & BOILERPLATE_KEYWORDS:
        return IN_FURNITURE
    return (
        IN_BOX
        if tag == "form" or tag != "article" and keywords & LAYOUT_KEYWORDS
        else NOT_SUSPECT
    )


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
