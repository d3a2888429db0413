"""Split an HTML page into text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:(?P<closes>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
_CHAR_REF_DIGITS_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*")
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and the common CJK ideographs.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)
_LETTERS_PER_UNSPACED_WORD = 2

# HTML element categories: raw text (neither parsed nor rendered), void (no content) and block-level (breaks lines).
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noframes",
        "noembed",
    )
}
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Element names and class, id and role keywords that indicate boilerplate or content.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer contentinfo "
    "sidebar aside complementary widget related recommended share sharing social "
    "notice cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login "
    "comment comments reply replies".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# Modifier classes such as `has-sidebar` or `tag-cookies` describe an element without identifying its role.
_MODIFIER_KEYWORDS = frozenset("has with without no layout category tag".split())


class ContentHint(IntEnum):
    """How strongly the enclosing markup indicates main content, from boilerplate (`FURNITURE`) up to an article."""

    FURNITURE = 0
    FORM = 1
    NONE = 2
    CONTENT_NAME = 3
    MAIN = 4
    ARTICLE = 5


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that starts at character `offset` and contains blocks `first` to `stop` (exclusive).

    `inset` flags boilerplate embedded in content. `article` is the first block of the outermost enclosing article.
    """

    name: str
    parent: "Element | None" = None
    cue: ContentHint = ContentHint.NONE
    inset: bool = False
    first: int = 0
    stop: int | None = None
    article: int | None = None
    offset: int = -1


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. `tags` counts its inner tags, preceding start tags and trailing end tags."""

    text: str
    words: int
    linked_words: int
    tags: int
    element: Element


def find_container(
    element: Element, total_blocks: int, block_threshold: int
) -> Element:
    """Return this element or its nearest ancestor that contains more than `block_threshold` blocks."""
    while (
        element.parent
        and (element.stop or total_blocks) - element.first <= block_threshold
    ):
        element = element.parent
    return element


def _estimate_unspaced_words(text: str) -> int:
    """Estimate how many words whitespace splitting misses in scripts written without spaces."""
    return (
        0
        if text.isascii()
        else sum(map(len, _UNSPACED_SCRIPT_PATTERN.findall(text)))
        // _LETTERS_PER_UNSPACED_WORD
    )


def _classify_element(
    name: str, attributes: str, parent_hint: ContentHint, is_wrapper: bool
) -> ContentHint:
    attrs = (
        {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    keywords = {name} & {"header"}
    for identifier in (
        " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        if attrs
        else ()
    ):
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(identifier)}
        keywords |= (
            set()
            if tokens & _MODIFIER_KEYWORDS
            or (is_wrapper and tokens & _BOILERPLATE_KEYWORDS)
            else tokens
        )
    if (
        name in _BOILERPLATE_ELEMENTS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return ContentHint.FURNITURE
    if name == "main" or attrs.get("role") == "main":
        return ContentHint.MAIN
    # An article's header contains its headline. Any other header is site boilerplate.
    if keywords & _BOILERPLATE_KEYWORDS or (
        "header" in keywords
        and parent_hint < ContentHint.ARTICLE
        and not keywords & {"entry", "post"}
    ):
        return ContentHint.FURNITURE
    if name == "article" or attrs.get("itemprop") == "articleBody":
        return ContentHint.ARTICLE
    return (
        ContentHint.FORM
        if name == "form"
        else (
            ContentHint.CONTENT_NAME
            if keywords & _CONTENT_KEYWORDS
            else ContentHint.NONE
        )
    )


def _inherited(hint: ContentHint, parent_hint: ContentHint) -> ContentHint:
    """Resolve an element's hint against its parent's.

    Descendants of boilerplate, such as sidebar articles, stay boilerplate unless marked as main content. A form's
    hint can be overridden, because some sites wrap the whole page in a form.
    """
    if (
        parent_hint == ContentHint.FURNITURE
        and hint != ContentHint.MAIN
        or hint == ContentHint.NONE
    ):
        return parent_hint
    return hint if hint < ContentHint.NONE else max(hint, parent_hint)


class _BlockParser:
    def __init__(self, wrapper_offsets: Container[int]):
        self.blocks: list[Block] = []
        self._wrappers = wrapper_offsets
        # Stack of open elements, each paired with its nearest block-level ancestor (or itself, if block-level).
        self._open, self._open_names = [(root := Element(""), root)], Counter()
        self._pieces = []
        self._linked_words = 0
        self._tags = 0

    def text(self, raw: str) -> None:
        element, block_element = self._open[-1]
        if element.cue >= min(block_element.cue, ContentHint.NONE):
            self._pieces.append(
                unescape(
                    _CHAR_REF_DIGITS_PATTERN.sub(r"\1", raw) if "&#" in raw else raw
                )
            )
            self._linked_words += (
                len(raw.split()) + _estimate_unspaced_words(self._pieces[-1])
                if self._open_names["a"]
                else 0
            )

    def start(self, name: str, attributes: str, offset: int) -> None:
        if name in _BLOCK_ELEMENTS:
            self.end_block()
            while name != "br" and (
                (open_name := self._open[-1][1].name) == "p"
                or open_name in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._close(open_name)
        self._tags += 1
        if (
            name in _VOID_ELEMENTS
            or name in ("html", "head", "body")
            or attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            return
        parent, block_element = self._open[-1]
        hint = _inherited(
            _classify_element(name, attributes, parent.cue, offset in self._wrappers),
            parent.cue,
        )
        element = Element(
            name,
            block_element,
            hint,
            hint < ContentHint.NONE and (parent.inset or parent.cue > ContentHint.NONE),
            len(self.blocks),
        )
        element.article = (
            element.first
            if parent.article is None and hint == ContentHint.ARTICLE
            else parent.article
        )
        element.offset = offset
        self._open.append(
            (element, element if name in _BLOCK_ELEMENTS else block_element)
        )
        self._open_names[name] += 1

    def end(self, name: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self.end_block()
        if self.blocks and not self._pieces and not self._tags:
            self.blocks[-1].tags += 1
        else:
            self._tags += 1
        if self._open_names[name]:
            self._close(name)

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            word_count = len(words) + _estimate_unspaced_words(text := " ".join(words))
            self.blocks.append(
                Block(
                    text,
                    word_count,
                    min(self._linked_words, word_count),
                    self._tags,
                    self._open[-1][1],
                )
            )
            self._tags = 0
        self._pieces, self._linked_words = [], 0

    def _close(self, name: str) -> None:
        """Close the innermost `name` element and its descendants. Inline end tags never close block-level elements."""
        while name in _BLOCK_ELEMENTS or self._open[-1][0] is not self._open[-1][1]:
            element, _ = self._open.pop()
            element.stop = len(self.blocks)
            self._open_names[element.name] -= 1
            if element.name == name:
                return


def parse_blocks(html: str, wrapper_offsets: Container[int] = ()) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed.

    Elements starting at `wrapper_offsets` are never classified as boilerplate because of their class, id or role.
    """
    parser = _BlockParser(wrapper_offsets)
    pos = int(html.startswith("\N{BYTE ORDER MARK}"))
    while tag := _MARKUP_PATTERN.search(html, pos):
        if pos < tag.start():
            parser.text(html[pos : tag.start()])
        pos, name = tag.end(), (tag["name"] or "").lower()
        if tag["closes"]:
            parser.end(name)
        elif name in _RAW_TEXT_END_PATTERNS and not tag["attributes"].endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
        elif name:
            parser.start(name, tag["attributes"], tag.start())
    parser.text(html[pos:])
    parser.end_block()
    return parser.blocks
