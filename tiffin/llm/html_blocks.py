"""Parse a web page into a flat list of text blocks and compute shallow features for each block."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

# HTML elements grouped by category.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html legend main menu nav ol search section summary table tbody tfoot thead tr "
    "ul".split()
)
# Page-level classes and heading anchors do not indicate which region a block belongs to.
_IGNORE_NAME_HINT_TAGS = _HEADING_TAGS | {"body", "html", "main"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
# Maps each element with an optional end tag to the open elements that its start tag closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class containing one of these describes the element's content or surroundings, not its role.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}
_ARTICLE_NAME = re.compile(
    r"article|main|(article|entry|main|post|story) (body|content|text)"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, tag or declaration. Unterminated markup runs to the end of input, as in a browser.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")

# Bit flags that text inherits from its enclosing elements.
_LINK, _HIDDEN, _IN_FURNITURE, _IN_HEADER, _IN_MAIN, _IN_ARTICLE = (
    1 << bit for bit in range(6)
)

FEATURES = (
    "link_density",
    "words",
    "page_has_links",
    "previous_link_density",
    "next_link_density",
    "previous_words",
    "next_words",
    "region",
    "is_heading",
    "in_text_element",
)


class Region(IntEnum):
    """A block's page region, inferred from markup and ordered from least to most likely main text."""

    FURNITURE = 0
    BESIDE_ARTICLE = 1
    PAGE_WITHOUT_ARTICLE = 2
    ARTICLE = 3


class TextBlock(NamedTuple):
    """The ``text`` between two block boundaries, with its enclosing ``tag`` and inherited ``flags``."""

    text: str
    words: int
    link_density: float
    tag: str
    flags: int


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    collector, position = _BlockCollector(), 0
    while markup := _MARKUP.search(html, position):
        collector.add_text(html[position : markup.start()])
        closing_slash, name, attributes = markup.groups()
        position = markup.end()
        if name is None:
            continue
        tag = name.lower()
        is_self_closing = attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        if closing_slash:
            collector.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not is_self_closing:
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_tag.start() if end_tag else len(html)
        else:
            collector.open(tag, attributes, is_self_closing)
    collector.add_text(html[position:])
    collector.end_block()
    return collector.blocks


def compute_block_features(blocks: list[TextBlock]) -> np.ndarray:
    """Compute one row of ``FEATURES`` for each block of a single page."""

    def is_boilerplate(block: TextBlock) -> bool:
        is_headline = block.tag in _HEADING_TAGS and block.flags & (
            _IN_MAIN | _IN_ARTICLE
        )
        return bool(
            block.flags & _IN_FURNITURE or block.flags & _IN_HEADER and not is_headline
        )

    content_flags = {
        block.flags & (_IN_MAIN | _IN_ARTICLE)
        for block in blocks
        if not is_boilerplate(block)
    }
    strongest_flags = max(content_flags, default=0)
    article_flag = strongest_flags & _IN_ARTICLE or strongest_flags

    def get_region(block: TextBlock) -> Region:
        if is_boilerplate(block):
            return Region.FURNITURE
        if not article_flag:
            return Region.PAGE_WITHOUT_ARTICLE
        return Region.ARTICLE if block.flags & article_flag else Region.BESIDE_ARTICLE

    padding = TextBlock("", 0, 0.0, "", 0)
    has_links = any(block.link_density for block in blocks)
    rows = [
        (block.link_density, block.words, has_links)
        + (
            prev_block.link_density,
            next_block.link_density,
            prev_block.words,
            next_block.words,
            get_region(block),
        )
        + (block.tag in _HEADING_TAGS, block.tag in _TEXT_BLOCK_TAGS)
        for prev_block, block, next_block in zip(
            [padding, *blocks], blocks, [*blocks[1:], padding], strict=False
        )
    ]
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


class _OpenElement(NamedTuple):
    tag: str
    flags: int
    block_tag: str


class _BlockCollector:
    """Collects text blocks while tracking the stack of open elements."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self._open = [_OpenElement("", 0, "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._after_break = False

    def open(self, tag: str, attributes: str, is_self_closing: bool) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(open_tag)
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        elif tag == "a":
            self.close("a")
        if tag not in _VOID_TAGS and not is_self_closing:
            parent = self._open[-1]
            flags = parent.flags | _get_element_flags(tag, attributes)
            if tag == "main":
                # An ancestor of <main>, such as a form wrapping the whole page, is not boilerplate.
                flags &= ~(_IN_FURNITURE | _IN_HEADER)
            self._open.append(
                _OpenElement(
                    tag, flags, tag if tag in _BLOCK_TAGS else parent.block_tag
                )
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].flags & _HIDDEN:
            # Truncate numeric references: eight digits are already out of range, and thousands
            # would fail integer conversion.
            self._pieces.append(
                (unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)), self._open[-1])
            )
            self._after_break &= text.isspace()

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join(text for text, _ in fragments).split()):
            lengths = [(len(text.strip()), element) for text, element in fragments]
            link_length = sum(
                length for length, element in lengths if element.flags & _LINK
            )
            link_density = link_length / sum(length for length, _ in lengths)
            _, element = max(lengths)
            block = TextBlock(
                " ".join(words),
                len(words),
                link_density,
                element.block_tag,
                element.flags,
            )
            self.blocks.append(block)


def _get_element_flags(tag: str, attributes: str) -> int:
    if tag in _INVISIBLE_TAGS:
        return _HIDDEN
    if not attributes:
        return _get_flags_from_names(tag, "")
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        return _HIDDEN
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    link_flag = _LINK if tag == "a" and "href" in attrs else 0
    return link_flag | _get_flags_from_names(
        tag, "" if tag in _IGNORE_NAME_HINT_TAGS else names
    )


@lru_cache(maxsize=4096)
def _get_flags_from_names(tag: str, names: str) -> int:
    tokenized_names = (
        [part.lower() for part in _NAME_PART.findall(name)] for name in names.split()
    )
    name_hints = [
        tokens for tokens in tokenized_names if _MODIFIER_WORDS.isdisjoint(tokens)
    ]
    hint_tokens = {token for tokens in name_hints for token in tokens}
    if tag in _BOILERPLATE_TAGS or hint_tokens & _BOILERPLATE_NAMES:
        return _IN_FURNITURE
    if tag == "header" or "header" in hint_tokens:
        return _IN_HEADER
    if tag == "article":
        return _IN_ARTICLE
    is_main = tag == "main" or any(
        _ARTICLE_NAME.fullmatch(" ".join(tokens)) for tokens in name_hints
    )
    return _IN_MAIN if is_main else 0
