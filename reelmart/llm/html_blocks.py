"""Single-pass HTML parser that splits a page into text blocks and tolerates malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

BLOCKS_SCHEMA = "array<struct<text: string, link_chars: int, heading: int, focus: int, container: int>>"

# How strongly the markup signals main content, weakest first. `TITLED` covers what follows an h1 in its container.
PAGE, MAIN, TITLED, ARTICLE = range(4)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Eight digits already exceed the Unicode range, and thousands would exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PARAGRAPH_TAGS = {
    *_HEADING_LEVELS,
    *"address blockquote caption dd dl dt figcaption hr li ol p pre summary ul".split(),
}
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_CONTAINER_TAGS = {
    *_BOILERPLATE_TAGS,
    *"article body center details div figure form header main section table td th tr".split(),
}
_CONTROL_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th".split())

_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|sponsor\w*|promo|banner|nav(?:bar|igation)?|menu"
    r"|breadcrumbs?|pagination|masthead|footer|contentinfo|sidebar|complementary|related|share|social|newsletter"
    r"|subscribe|cookies?|consent|notice|alert|popup|modal|dialog|comments?|replies|reply)(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_ARTICLE_NAME = re.compile(
    r"(?<!\S)(?:article|post|entry|story)(?:[-_]*(?:body|content|text))?(?!\S)"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _ElementContext(NamedTuple):
    """Parser state for the text inside an open element. Text in a form is skipped unless marked as content within it.

    `suspect` is the offset of the innermost element flagged as boilerplate only by its class, id or role, or 0 if none.
    """

    tag: str = ""
    is_furniture: bool = False
    suspect: int = 0
    in_form: bool = False
    in_link: bool = False
    heading: int = 0
    focus: int = PAGE
    container: int = 0


def parse_blocks(html: str) -> list[tuple[str, int, int, int, int]]:
    """Parse a page into `BLOCKS_SCHEMA` blocks, skipping scripts, hidden text and boilerplate (menus, ads, comments).

    Name matching can give false positives, such as a "sidebar-layout" wrapper around the whole page. If no main or
    article content remains, a flagged element is included anyway if it has an h1 and more text than all remaining blocks.
    """
    page = _read(html)
    wrapper_offset = max(
        page.titled_suspects, key=page.suspect_chars.__getitem__, default=0
    )
    has_marked_content = any(focus in (MAIN, ARTICLE) for *_, focus, _ in page.blocks)
    if has_marked_content or page.suspect_chars[wrapper_offset] <= sum(
        len(text) for text, *_ in page.blocks
    ):
        return page.blocks
    return _read(html, wrapper_offset).blocks


def _read(html: str, wrapper_offset: int = 0) -> "_Page":
    page, offset = _Page(wrapper_offset), 0
    for markup in _MARKUP.finditer(html):
        page.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["closes"]:
            page.close(markup["tag"].lower())
        elif markup["tag"]:
            page.open(markup["tag"].lower(), markup["attributes"], offset)
    page.add_text(html[offset:])
    page.end_block()
    return page


class _Page:
    def __init__(self, wrapper_offset: int) -> None:
        self.blocks: list[tuple[str, int, int, int, int]] = []
        self.titled_suspects: list[int] = []
        self.suspect_chars = Counter()
        self._wrapper = wrapper_offset
        self._stack = [_ElementContext()]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False
        self._begun_in = None

    def add_text(self, raw: str) -> None:
        context = self._stack[-1]
        if not raw or context.is_furniture or context.in_form:
            return
        if context.suspect not in (0, self._wrapper):
            self.suspect_chars[context.suspect] += len(raw.strip())
            return
        self._pieces.append(text := unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw)))
        if text.strip():
            self._link_chars += len(" ".join(text.split())) if context.in_link else 0
            self._after_break, self._begun_in = False, self._begun_in or context

    def end_block(self) -> None:
        if context := self._begun_in:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                (
                    text,
                    self._link_chars,
                    context.heading,
                    context.focus,
                    context.container,
                )
            )
        self._pieces, self._link_chars, self._after_break, self._begun_in = (
            [],
            0,
            False,
            None,
        )

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.close("p")
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if tag == "h1":
            self.titled_suspects.append((parent := self._stack[-1]).suspect)
            if parent.tag in ("div", "section", "td"):
                self._stack[-1] = parent._replace(focus=max(parent.focus, TITLED))
        if tag not in _VOID_TAGS and not (
            tag in _CONTROL_TAGS and attributes.endswith("/")
        ):
            self._stack.append(
                _build_child_context(self._stack[-1], tag, attributes, offset)
            )
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: str, offset: int
) -> _ElementContext:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    is_main = tag == "main" or attrs.get("role") == "main"
    is_article = (
        tag == "article"
        or attrs.get("itemprop") == "articlebody"
        or bool(_ARTICLE_NAME.search(names))
    )
    # An article's header contains its title, so only the page-level header counts as boilerplate.
    is_page_header = parent.focus == PAGE and (
        tag == "header" or _HEADER_NAME.search(names)
    )
    is_hidden = (
        tag in _CONTROL_TAGS
        or "hidden" in attrs
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    is_boilerplate = parent.is_furniture or tag in _BOILERPLATE_TAGS or is_page_header
    return _ElementContext(
        tag,
        bool(is_hidden or (is_boilerplate and not is_main)),
        0 if is_main else offset if _BOILERPLATE_NAME.search(names) else parent.suspect,
        (parent.in_form or tag == "form") and not (is_main or is_article),
        parent.in_link or (tag == "a" and "href" in attrs),
        _HEADING_LEVELS.get(tag, parent.heading),
        max(parent.focus, ARTICLE if is_article else MAIN if is_main else PAGE),
        offset if tag in _CONTAINER_TAGS else parent.container,
    )
