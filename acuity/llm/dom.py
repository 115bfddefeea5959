"""A lenient HTML parser that keeps what extraction needs: the tree of layout containers and their text blocks.

Only content that a browser does not render as text is dropped. Containers whose tag, role, class or id suggests
boilerplate are marked but kept. Parsing time is linear in the size of the markup, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Layout containers, block-level elements, void elements, and controls or media that render no prose.
CONTAINER_TAGS = set(
    "article aside body center div footer form header main menu nav section table td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary th tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTROL_TAGS = set("audio button canvas dialog object select svg video".split())

# The open elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Boilerplate indicators: these tags, and keywords for user comments or other content surrounding an article.
BOILERPLATE_TAGS = set("aside footer form header menu nav".split())
REMARKS, NAMED = "remarks", "named"
COMMENT_KEYWORDS = set("comment comments disqus replies".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)

# A compound name is classified by its last word, skipping layout keywords: `ad-slot` is an ad, but `ad-free` is
# not. Names with a qualifier, such as `has-sidebar`, are ignored because they describe something else.
LAYOUT_KEYWORDS = set(
    "area articles author bar block body bottom box button buttons col column container content entry form holder "
    "icons inner item items left link links list main meta outer panel post posts primary right secondary section "
    "slot stories text thread title top unit wrap wrapper".split()
)
QUALIFIER_KEYWORDS = set("category has no tag with without".split())

_TAG_RE = re.compile(
    r"<(?:(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING_SUFFIXES = (" /", '"/', "'/")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A short numeric suffix on a class name, as in `col2`, distinguishes layout regions. The one in `post-12` does not.
_CLASS_NUMBER_RE = re.compile(r"(?<=[A-Za-z])\d{1,2}(?!\d)")

# Eight digits already exceed the maximum code point, and Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Container(NamedTuple):
    """A layout container.

    `label` is the tag plus the words of its class, id and role. `parent` is an index into `Page.boxes`. `mark` is the
    boilerplate marker, which may be empty.
    """

    tag: str
    label: str
    parent: int
    mark: str


class TextBlock(NamedTuple):
    """A block of text. `tag` is the innermost block-level element. `is_link` is true if most of the text is in links."""

    box: int
    tag: str
    text: str
    is_link: bool


class Page(NamedTuple):
    """A page's containers and text blocks, both in document order. The first container is the page root."""

    boxes: list[Container]
    blocks: list[TextBlock]


class _OpenElement(NamedTuple):
    """An open element, with the depth of the innermost block-level element and any marker on inline ones inside it."""

    tag: str
    box: int
    break_depth: int
    is_hidden: bool
    inline_mark: str


def read_page(html: str | None) -> Page:
    return _PageParser().read(_TAG_RE.split((html or "").removeprefix("\ufeff")))


class _PageParser:
    """Stack-based HTML parser. `depths` maps each tag to its positions in the `open` element stack."""

    def __init__(self) -> None:
        self.page = Page([Container("", "", 0, "")], [])
        self.open = [_OpenElement("", 0, 0, False, "")]
        self.depths = defaultdict(list)
        self.texts = []
        self.link_chars = 0
        self.marks = set()

    def read(self, tokens: list[str | None]) -> Page:
        self.add_text(tokens[0])
        for is_end_tag, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5], strict=True
        ):
            if tag:
                tag = tag.lower()
                if self.texts and tag in BLOCK_TAGS:
                    self.end_block()
                if is_end_tag:
                    self.end(tag)
                elif tag not in VOID_TAGS and (
                    tag in BLOCK_TAGS
                    or not f" {attributes}".endswith(_SELF_CLOSING_SUFFIXES)
                ):
                    self.start(tag, attributes)
            if text:
                self.add_text(text)
        self.end_block()
        return self.page

    def add_text(self, text: str) -> None:
        if not self.open[-1].is_hidden:
            self.texts.append(
                unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
            )
            if n_chars := len(text.strip()):
                self.marks.add(self.open[-1].inline_mark)
                self.link_chars += n_chars if self.depths["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.texts).split()):
            container_idx = self.open[-1].box
            tag = self.open[self.open[-1].break_depth].tag
            # An inline element's boilerplate marker applies only if it covers the whole block.
            if mark := min(self.marks):
                container_idx = self.add_box(
                    Container("span", mark, container_idx, mark)
                )
            self.page.blocks.append(
                TextBlock(container_idx, tag, text, 2 * self.link_chars > len(text))
            )
        self.texts, self.link_chars, self.marks = [], 0, set()

    def add_box(self, container: Container) -> int:
        self.page.boxes.append(container)
        return len(self.page.boxes) - 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost := self.open[self.open[-1].break_depth].tag
            ) == "p" or innermost in tags_to_close:
                self.close_from(self.open[-1].break_depth)
        label, mark, is_hidden = (
            _describe(tag, attributes) if attributes else (tag, "", False)
        )
        _, container_idx, break_depth, parent_hidden, inline_mark = self.open[-1]
        if tag in ("html", "body", "main") or self.depths["pre"] or self.depths["code"]:
            mark = ""
        if tag in BLOCK_TAGS:
            break_depth, inline_mark = len(self.open), ""
            if tag in CONTAINER_TAGS or mark:
                container_idx = self.add_box(
                    Container(
                        tag,
                        label,
                        container_idx,
                        tag if tag in BOILERPLATE_TAGS else mark,
                    )
                )
        else:
            inline_mark = inline_mark or mark
        self.depths[tag].append(len(self.open))
        self.open.append(
            _OpenElement(
                tag,
                container_idx,
                break_depth,
                parent_hidden or is_hidden or tag in CONTROL_TAGS,
                inline_mark,
            )
        )

    def end(self, tag: str) -> None:
        if depths := self.depths[tag]:
            if (
                tag in BLOCK_TAGS
                or tag in CONTROL_TAGS
                or depths[-1] > self.open[-1].break_depth
            ):
                self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()


def _describe(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's label, the boilerplate marker implied by its class, id and role, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    if attrs.keys().isdisjoint(
        ("class", "id", "role", "style", "hidden", "aria-hidden")
    ):
        return tag, "", False
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".split()
    names = [[word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names]
    keywords = {
        next(
            (
                word
                for word in reversed(words)
                if len(word) > 1 and word not in LAYOUT_KEYWORDS
            ),
            "",
        )
        for words in names
        if QUALIFIER_KEYWORDS.isdisjoint(words)
    }
    mark = (
        REMARKS
        if keywords & COMMENT_KEYWORDS
        else NAMED if keywords & BOILERPLATE_KEYWORDS else ""
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    label = " ".join(
        [tag, *map(" ".join, names), *_CLASS_NUMBER_RE.findall(attrs.get("class", ""))]
    )
    return label, mark, bool(is_hidden)
